"""Sharded n-gram counting and id assignment for a corpus.

N-grams are hash-partitioned into shards. Each is stored once, as the ids of its *prefix* and
*suffix* (n-1)-grams, and its own id is ``rank * shards + shard``. Documents stay in their chunks,
encoded as indices into the chunk's own list of distinct n-grams, so nothing is broadcast.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidegate.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    distinct,
    mix64,
    concat_ranges,
    totals,
)
from tidegate.llm.blocks import (
    BLOCK_WRITE_OPTIONS,
    BLOCKS_SCHEMA,
    PartitionBlocks,
    chunks,
    collect_column_sums,
    map_block_partitions,
    filter_by_kind,
    pack_blocks,
    assign_shards,
)
from tidegate.llm.texts import TextBatch
from tidegate.storage import ScratchSpace

# Hash of the end-of-document token, which is also the context of a document's first word.
_END_TOKEN = 0


class NgramCounts:
    """N-gram counts, stored as blocks, for a corpus with columns ``id``, ``trains`` and ``text``.

    ``chunks`` holds the block kinds "docs" (id, training flag, token count) and "tokens".
    ``levels[n]`` holds "grams" (prefix, suffix and count of the repeated n-grams, in rank order),
    "seen" (the first rank not seen in training) and "ranks<n>" (the ranks of each chunk's n-grams,
    routed back to that chunk). ``tokens`` is the number of training tokens, and ``words`` is the
    training vocabulary size.
    """

    def __init__(
        self,
        rows: DataFrame,
        order: int,
        shards: int,
        chunk_bytes: int,
        scratch: ScratchSpace,
    ):
        store = partial(scratch.table, options=BLOCK_WRITE_OPTIONS)
        self.order = order
        self.shards = shards
        self.levels = {}
        tokenized = store(
            rows.mapInArrow(partial(_read_chunks, shards, chunk_bytes), BLOCKS_SCHEMA)
        )
        self.chunks = store(filter_by_kind(tokenized, "docs", "tokens"))
        self.levels[1] = store(self._numbered(1, filter_by_kind(tokenized, "asked")))
        scratch.release(tokenized)
        for level in range(2, order + 1):
            requests = map_block_partitions(
                self.chunk_blocks(level),
                shards,
                partial(_send_ngrams_to_shards, level, shards),
            )
            self.levels[level] = store(self._numbered(level, requests))
        self.tokens, self.words = collect_column_sums(self.levels[1], "totals", 2)

    def _numbered(self, level: int, requests: DataFrame) -> DataFrame:
        count_and_rank = partial(_count_and_rank_ngrams, level, level == self.order)
        return map_block_partitions([requests], self.shards, count_and_rank)

    def chunk_blocks(self, level: int) -> list[DataFrame]:
        """Return the blocks that :func:`iter_chunk_ngrams` needs to iterate up to ``level``."""
        return [
            self.chunks,
            *(filter_by_kind(self.levels[n], f"ranks{n}") for n in range(1, level)),
        ]


class ChunkNgrams(NamedTuple):
    """Each token's index into a chunk's distinct n-grams, and their prefix and suffix ids.

    ``places`` is -1 for tokens too close to the start of their document to end an n-gram.
    """

    places: np.ndarray
    prefixes: np.ndarray | None = None
    suffixes: np.ndarray | None = None


def iter_chunk_ngrams(chunk: PartitionBlocks, shards: int) -> Iterator[ChunkNgrams]:
    """Yield a chunk's n-grams level by level, ordered to match the shard responses."""
    _, _, lengths = chunk.rows("docs", 3)
    (indices,) = chunk.rows("tokens", 1)
    yield ChunkNgrams(indices)
    for level in count(2):
        kind = f"ranks{level - 1}"
        ids = (chunk.rows(kind, 1)[0] * shards + chunk.origins(kind))[indices]
        is_ngram_end = np.ones(len(ids), bool)
        is_ngram_end[
            concat_ranges(
                lengths_to_offsets(lengths)[:-1], np.minimum(lengths, level - 2)
            )
        ] = False
        prefixes = np.roll(ids, 1)[is_ngram_end]
        suffixes = ids[is_ngram_end]
        indices = np.full(len(ids), -1)
        unique_indices, indices[is_ngram_end] = distinct(_key(prefixes, suffixes))
        prefixes = prefixes[unique_indices]
        suffixes = suffixes[unique_indices]
        yield ChunkNgrams(indices, prefixes, suffixes)


def _key(prefixes: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    return mix64(mix64(prefixes) * GOLDEN_GAMMA + suffixes.view(np.uint64))


def _read_chunks(
    shards: int, chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each chunk's tokens and send its vocabulary to the shards for ranking."""
    for chunk_id, chunk in chunks(batches, chunk_bytes):
        hashes, lengths = [], []
        for texts in TextBatch.pieces(chunk["text"]):
            words = texts.words()
            hashes.append(
                np.insert(
                    texts.lower().hashes(words), np.cumsum(words.counts), _END_TOKEN
                )
            )
            lengths.append(words.counts + 1)
        hashes = np.concatenate(hashes)
        lengths = np.concatenate(lengths)
        is_training = chunk["trains"].to_numpy()
        unique_indices, inverse = distinct(hashes)
        counts = np.bincount(
            inverse[np.repeat(is_training, lengths)], minlength=len(unique_indices)
        )
        hashes = hashes[unique_indices]
        for blocks in (
            pack_blocks(
                "docs", chunk_id, chunk_id, chunk["id"].to_numpy(), is_training, lengths
            ),
            pack_blocks("tokens", chunk_id, chunk_id, inverse),
            pack_blocks(
                "asked",
                chunk_id,
                assign_shards(hashes, shards),
                np.zeros_like(hashes),
                hashes,
                counts,
            ),
        ):
            yield from blocks.to_batches()


def _send_ngrams_to_shards(
    level: int, shards: int, chunk: PartitionBlocks
) -> Iterator[pa.Table]:
    """Send a chunk's distinct n-grams to their shards, along with their training counts."""
    _, is_training, lengths = chunk.rows("docs", 3)
    indices, prefixes, suffixes = next(
        islice(iter_chunk_ngrams(chunk, shards), level - 1, None)
    )
    training_indices = indices[np.repeat(is_training > 0, lengths) & (indices >= 0)]
    counts = np.bincount(training_indices, minlength=len(prefixes))
    shard_ids = assign_shards(_key(prefixes, suffixes), shards)
    yield pack_blocks("asked", chunk.part, shard_ids, prefixes, suffixes, counts)


def _count_and_rank_ngrams(
    level: int, is_top: bool, shard: PartitionBlocks
) -> Iterator[pa.Table]:
    """Count and rank a shard's n-grams: repeated first, then singletons, then unseen.

    Highest-order n-grams are never referenced as a prefix or suffix, so at that level all
    singletons share one rank and all unseen n-grams share another.
    """
    prefixes, suffixes, counts = shard.rows("asked", 3)
    unique_indices, inverse = distinct(_key(prefixes, suffixes))
    counts = totals(inverse, counts, len(unique_indices))
    n_repeated = np.count_nonzero(counts > 1)
    n_seen = np.count_nonzero(counts)
    by_rank = np.argsort(-np.frexp(counts)[1].astype(np.int8), kind="stable")
    ranks = np.empty(len(unique_indices), np.int64)
    ranks[by_rank] = np.arange(len(unique_indices))
    yield shard.keep("totals", np.array([counts.sum()]), np.array([n_seen]))
    if is_top:
        ranks = np.where(counts > 1, ranks, n_repeated + 1 - counts)
        n_seen = n_repeated + 1
    yield shard.keep("seen", np.array([n_seen]))
    repeated = by_rank[:n_repeated]
    yield shard.keep(
        "grams",
        prefixes[unique_indices[repeated]],
        suffixes[unique_indices[repeated]],
        counts[repeated],
    )
    yield pack_blocks(
        f"ranks{level}", shard.part, shard.origins("asked"), ranks[inverse]
    )
