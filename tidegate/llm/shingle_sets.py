"""Build per-document word shingle sets, ordered by ascending frequency, for prefix filtering.

Document frequencies are computed exactly over the whole corpus. A shingle unique to one document
can never match, so it only counts towards the set size. Shared shingles are stored as compact ids.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from tidegate.arguments import require_positive
from tidegate.llm.arrays import (
    lengths_to_offsets,
    changes,
    distinct,
    to_list_array,
    mix64,
    owners,
    totals,
)
from tidegate.llm.blocks import (
    BLOCK_WRITE_OPTIONS,
    BLOCKS_SCHEMA,
    PartitionBlocks,
    chunks,
    map_block_partitions,
    filter_by_kind,
    pack_blocks,
    estimate_shard_count,
    assign_shards,
)
from tidegate.llm.columns import DOC_KEY_COLUMNS, doc_key_exprs, text_bytes
from tidegate.llm.memory import with_memory_release
from tidegate.llm.texts import TextBatch, hash_shingles
from tidegate.storage import ScratchSpace

_SHINGLE_SETS_SCHEMA = (
    "id bigint, digest bigint, size bigint, content struct<a: bigint, b: bigint>, "
    "level int, prefix int, shared array<bigint>"
)


@dataclass(frozen=True)
class PrefixRule:
    """The similarity threshold and the maximum prefix overlap that a document may require."""

    threshold: Fraction
    max_level: int

    @classmethod
    def of(cls, threshold: float, max_level: int) -> "PrefixRule":
        """Create a rule, storing the threshold as an exact fraction so ties count as similar."""
        require_positive(max_level=max_level)
        if not 0.001 <= threshold <= 1:
            raise ValueError(f"threshold must lie between 0.001 and 1, got {threshold}")
        return cls(Fraction(threshold).limit_denominator(10**6), max_level)


def build_shingle_sets(
    docs: DataFrame,
    words: int,
    rule: PrefixRule,
    chunk_bytes: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Materialize one row per document, with a unique ``node`` id and its shingle set's ``size``.

    Identical sets have the same ``content`` fingerprint. ``shared`` lists the shingles that also
    occur in other documents, rarest first; its first ``prefix`` entries are the probe tokens. The
    prefixes of two similar documents overlap by at least the lower of their ``level`` values.
    Documents with too many unique shingles to match any other have a ``prefix`` of 0 and an empty
    ``shared`` list.
    """
    require_positive(words=words, chunk_bytes=chunk_bytes)
    shards = estimate_shard_count(docs, chunk_bytes)
    texts = docs.select(*doc_key_exprs(), text_bytes().alias("text"))
    blocks = texts.mapInArrow(
        with_memory_release(partial(_read_chunks, words, shards, chunk_bytes)),
        BLOCKS_SCHEMA,
    )
    blocks = scratch.table(blocks, BLOCK_WRITE_OPTIONS)
    doc_freqs = scratch.table(
        map_block_partitions([filter_by_kind(blocks, "asked")], shards, _count),
        BLOCK_WRITE_OPTIONS,
    )
    inputs = [filter_by_kind(blocks, "docs", "holders", "holder counts"), doc_freqs]
    shingle_sets = map_block_partitions(
        inputs,
        shards,
        partial(_assemble_shingle_sets, shards, rule),
        _SHINGLE_SETS_SCHEMA,
    )
    shingle_sets = shingle_sets.withColumn("node", monotonically_increasing_id())
    shingle_sets = scratch.table(shingle_sets, {"parquet.block.size": str(2**23)})
    scratch.release(blocks, doc_freqs)
    return shingle_sets


def _read_chunks(
    words: int, shards: int, chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each chunk's document metadata, shingle postings and per-shard frequency requests."""
    for chunk_id, chunk in chunks(batches, chunk_bytes):
        shingle_batches = []
        for texts in TextBatch.pieces(chunk["text"]):
            spans = texts.words()
            shingle_batches.append(
                hash_shingles(texts.lower().hashes(spans), spans.counts, words)
            )
        hashes, counts = map(np.concatenate, zip(*shingle_batches))
        first_idx, shingle_idx = distinct(hashes)
        pairs = np.sort(shingle_idx << 32 | owners(counts))
        pairs = pairs[changes(pairs)]
        hashes = hashes[first_idx]
        shingle_idx = pairs >> 32
        doc_idx = pairs & 2**32 - 1

        fingerprints = np.zeros((2, len(counts)), np.uint64)
        np.add.at(fingerprints[0], doc_idx, hashes[shingle_idx])
        np.add.at(fingerprints[1], doc_idx, mix64(hashes)[shingle_idx])
        doc_keys = [chunk[name].to_numpy() for name in DOC_KEY_COLUMNS]
        sizes = np.bincount(doc_idx, minlength=len(counts))
        local_freqs = np.bincount(shingle_idx)
        for blocks in (
            pack_blocks("docs", chunk_id, chunk_id, *doc_keys, sizes, *fingerprints),
            pack_blocks("holders", chunk_id, chunk_id, doc_idx),
            pack_blocks("holder counts", chunk_id, chunk_id, local_freqs),
            pack_blocks(
                "asked",
                chunk_id,
                assign_shards(hashes, shards),
                _delta_encode(hashes, shards),
                local_freqs,
            ),
        ):
            yield from blocks.to_batches()


def _delta_encode(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Delta-encode sorted hashes within each shard's block, reducing their size by a quarter."""
    return np.where(
        changes(assign_shards(hashes, shards)), hashes, hashes - np.roll(hashes, 1)
    )


def _count(shard: PartitionBlocks) -> Iterator[pa.Table]:
    """Emit each requested shingle's document frequency and, if above 1, its shard-local id."""
    (deltas, local_freqs), chunk_ids = shard.rows("asked", 2), shard.origins("asked")
    sums = np.cumsum(deltas)
    block_starts = changes(chunk_ids)
    first_idx, shingle_idx = distinct(
        sums - (sums - deltas)[block_starts][np.cumsum(block_starts) - 1]
    )
    doc_freqs = totals(shingle_idx, local_freqs, len(first_idx))
    local_ids = np.cumsum(doc_freqs > 1) * (doc_freqs > 1)
    yield pack_blocks(
        "counted", shard.part, chunk_ids, doc_freqs[shingle_idx], local_ids[shingle_idx]
    )


def _assemble_shingle_sets(
    shards: int, rule: PrefixRule, chunk: PartitionBlocks
) -> Iterator[pa.Table]:
    ids, digests, sizes, *fingerprints = chunk.rows("docs", 5)
    doc_freqs, local_ids = chunk.rows("counted", 2)
    (local_freqs,), (doc_idx,) = chunk.rows("holder counts", 1), chunk.rows(
        "holders", 1
    )
    is_shared = doc_freqs > 1
    doc_idx = doc_idx[np.repeat(is_shared, local_freqs)]
    tokens = local_ids[is_shared] * shards + chunk.origins("counted")[is_shared]
    tokens, doc_freqs = (
        np.repeat(arr, local_freqs[is_shared]) for arr in (tokens, doc_freqs[is_shared])
    )

    # A similar document must share at least this many of a document's shingles.
    min_overlap = -(-sizes * rule.threshold.numerator // rule.threshold.denominator)
    counts = np.bincount(doc_idx, minlength=len(sizes))
    counts[counts < min_overlap] = 0
    kept_idx = np.flatnonzero(counts[doc_idx])
    kept_idx = kept_idx[
        np.lexsort((tokens[kept_idx], doc_freqs[kept_idx], doc_idx[kept_idx]))
    ]
    levels = choose_prefix_levels(
        doc_freqs[kept_idx], counts, min_overlap, rule.max_level
    )
    yield pa.table(
        {
            "id": ids,
            "digest": digests,
            "size": sizes,
            "content": pa.StructArray.from_arrays(fingerprints, ["a", "b"]),
            "level": levels.astype(np.int32),
            "prefix": np.where(counts > 0, counts - min_overlap + levels, 0).astype(
                np.int32
            ),
            "shared": to_list_array(counts, tokens[kept_idx]),
        }
    )


def choose_prefix_levels(
    doc_freqs: np.ndarray, counts: np.ndarray, min_overlap: np.ndarray, max_level: int
) -> np.ndarray:
    """Choose the level that minimizes each document's estimated probe and verification cost.

    Each level adds a token to the prefix, and that token's postings to the join. In exchange, a
    candidate must match ``level`` tokens, so the same joined rows yield fewer candidates.
    Verifying a candidate costs about one joined row per ten shared shingles.
    """
    levels = np.arange(1, max_level + 1)[:, None]
    starts = lengths_to_offsets(counts)[:-1]
    cum_postings = lengths_to_offsets(doc_freqs - 1)
    join_rows = (
        cum_postings[starts + np.clip(counts - min_overlap + levels, 0, counts)]
        - cum_postings[starts]
    )
    candidates = np.minimum.accumulate(join_rows / levels, axis=0)
    costs = np.where(
        levels <= min_overlap, join_rows + candidates * counts / 10, np.inf
    )
    return costs.argmin(axis=0) + 1
