"""Detect short benchmark items in long documents using size-partitioned MinHash.

An item fully contained in a long document has near-zero Jaccard similarity with it, so plain
MinHash misses it. As in LSH Ensemble (Zhu et al., 2016), items are partitioned by size. For each
partition, a document is split into windows no longer than that partition's items, which restores a
lower bound on the similarity. An item and a document form a candidate pair if any window shares one
of the item's min-hashes. Every candidate is verified by exact containment in the whole document.

Shingling misses items that are shorter than one shingle or lose too many shingles to a single edit.
These items are also matched word by word in the same scan; see :mod:`tidegate.llm.short_items`.

Items are broadcast in blocks of bounded size, and each block requires one scan of the documents.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    flatten,
    length,
    lit,
    size,
    sort_array,
    xxhash64,
)

from tidegate.arguments import require_positive
from tidegate.llm.arrays import (
    lengths_to_offsets,
    changes,
    find,
    to_list_array,
    mix64,
    owners,
    concat_ranges,
    split_by_weight,
    totals,
)
from tidegate.llm.columns import (
    DOC_KEY_COLUMNS,
    join_doc_results,
    doc_key_exprs,
    text_bytes,
    make_temp_column_name,
    with_text_columns,
)
from tidegate.llm.prefix_sums import with_exclusive_prefix_sum
from tidegate.llm.short_items import ShortItemIndex
from tidegate.llm.texts import TextBatch, hash_shingles
from tidegate.storage import ScratchSpace, materialize

_MATCHES_TYPE = "array<struct<item_id: bigint, containment: double>>"

# Window size of each partition. An item is assigned to the largest window not exceeding its size.
_WINDOWS = (1, 8, 32, 128, 512)
_FILTER_MASK = 2**22 - 1
_ITEM_OVERHEAD_BYTES = 64


def flag_contamination(
    docs: DataFrame,
    items: DataFrame,
    min_containment: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
    block_bytes: int = 2**24,
) -> DataFrame:
    """Add ``contaminated``, the maximum ``containment`` (0 if no match) and a ``matches`` array.

    ``items`` has an integer ``item_id`` and a ``text``. A document matches an item if it contains
    at least ``min_containment`` of the item's distinct shingles, at any position. Words are runs of
    letters and digits, with A-Z lowercased. There are no false positives. The false negative rate
    is at most ``miss_rate`` if the shingles are scattered, and far lower if they are contiguous.

    As a fallback, a document containing an item's n words consecutively matches with containment 1,
    however small n is. With one word substituted, inserted or deleted, the containment is
    (n - 1) / n, which must also reach ``min_containment``. Neither case has false negatives.

    Null and empty texts never match, on either side. Matches are deduplicated and sorted by item
    id. Documents are processed independently and their other columns are preserved. If ``items`` is
    empty, no document is flagged.
    """
    require_positive(shingle_words=shingle_words, block_bytes=block_bytes)
    if not (0 < min_containment <= 1 and 0 < miss_rate < 1):
        raise ValueError("min_containment and miss_rate must lie between 0 and 1")
    # An item's min-hash is in the document with probability min_containment. It is then also the
    # minimum of its window at least half of the time, as the window is no larger than the item.
    num_permutations = math.ceil(
        math.log(miss_rate) / math.log(1 - min_containment / 2)
    )

    build_index = partial(
        ContainmentIndex, shingle_words, num_permutations, min_containment
    )
    item_rows = items.select(col("item_id").cast("bigint"), text_bytes().alias("text"))
    item_rows = item_rows.withColumn(
        "size", length("text").cast("bigint") + _ITEM_OVERHEAD_BYTES
    )
    total_bytes = item_rows.agg(F.sum("size")).first()[0] or 0
    matches_col = make_temp_column_name()
    if 0 < total_bytes <= block_bytes:
        scanned_docs = build_index(item_rows.toArrow()).search(docs, matches_col)
    else:
        scanned_docs = _scan_per_index(
            docs,
            map(build_index, _blocks(item_rows, total_bytes, block_bytes)),
            matches_col,
        )
    matches = coalesce(matches_col, array().cast(_MATCHES_TYPE))
    output_columns = {
        "contaminated": size(matches) > 0,
        "containment": coalesce(array_max(matches["containment"]), lit(0.0)),
        "matches": sort_array(array_distinct(matches)),
    }
    return scanned_docs.withColumns(output_columns).drop(matches_col)


def _blocks(items: DataFrame, total_bytes: int, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the items as Arrow tables of approximately ``block_bytes`` each."""
    with ScratchSpace(items.sparkSession, "benchmark") as scratch:
        sort_keys = ["item_id", xxhash64("text")]
        with_offsets = scratch.table(
            with_exclusive_prefix_sum(items, sort_keys, col("size"), "at", scratch)
        )
        for start in range(0, total_bytes, block_bytes):
            block = with_offsets.filter(
                col("at").between(start, start + block_bytes - 1)
            ).toArrow()
            if block.num_rows:
                yield block


def _scan_per_index(
    docs: DataFrame, indexes: Iterator["ContainmentIndex"], output_col: str
) -> DataFrame:
    """Scan the documents once per index, so that a task holds only one index at a time."""
    texts = docs.select("doc_id", "text")
    matches = texts.select(
        *doc_key_exprs(), array().cast(_MATCHES_TYPE).alias("found")
    ).limit(0)
    with ScratchSpace(docs.sparkSession, "decontamination") as scratch:
        for index in indexes:
            matched_docs = index.search(texts, "found").filter(size("found") > 0)
            matches = matches.union(
                scratch.table(matched_docs.select(*doc_key_exprs(), "found"))
            )
        matches_by_doc = matches.groupBy(*DOC_KEY_COLUMNS).agg(
            flatten(collect_set("found")).alias("found")
        )
        joined, result_col = join_doc_results(
            docs, materialize(matches_by_doc, "benchmark-matches")
        )
    return joined.withColumn(output_col, col(result_col)["found"]).drop(result_col)


def _hash_words(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    words = texts.runs(texts.letters() | texts.between("0", "9"))
    return texts.lower().hashes(words), words.counts


class ContainmentIndex:
    """Index of the shingle sets and size-partitioned min-hashes for one block of items."""

    def __init__(
        self,
        shingle_words: int,
        num_permutations: int,
        min_containment: float,
        items: pa.Table,
    ):
        self._width = shingle_words
        self._min_containment = min_containment
        self._item_ids = items["item_id"].combine_chunks()
        hashed_batches = [
            _hash_words(batch) for batch in TextBatch.pieces(items["text"])
        ]
        word_hashes, word_counts = map(np.concatenate, zip(*hashed_batches))
        hashes, counts = hash_shingles(word_hashes, word_counts, shingle_words)
        item_idx = owners(counts)
        hashes = hashes[np.lexsort((hashes, item_idx))]
        is_first = changes(item_idx, hashes)
        self._shingles = hashes[is_first]
        self._sizes = totals(item_idx, is_first, len(counts))
        self._starts = lengths_to_offsets(self._sizes)[:-1]

        # Multiplying by an odd number permutes the 32-bit hashes.
        self._multipliers = (
            mix64(np.arange(1, num_permutations + 1)).astype(np.uint32) | 1
        )
        non_empty = np.flatnonzero(self._sizes)
        hashes32 = self._shingles.astype(np.uint32)
        min_hashes = [
            np.minimum.reduceat(hashes32 * m, self._starts[non_empty])
            for m in self._multipliers
        ]
        partition_ids = np.searchsorted(_WINDOWS, self._sizes[non_empty], "right") - 1
        self._partitions = []
        self._may_be_key = np.zeros(_FILTER_MASK + 1, bool)
        for partition_id in np.unique(partition_ids):
            keys = (
                np.array(min_hashes)[:, partition_ids == partition_id]
                ^ self._multipliers[:, None]
            ).ravel()
            postings = np.tile(
                non_empty[partition_ids == partition_id], num_permutations
            ).astype(np.int32)
            order = np.argsort(keys)
            self._partitions.append(
                (_WINDOWS[partition_id], keys[order], postings[order])
            )
            self._may_be_key[keys & _FILTER_MASK] = True

        short_item_idx = non_empty[
            (self._sizes[non_empty] - shingle_words) / self._sizes[non_empty]
            < min_containment
        ]
        self._short_items = ShortItemIndex(
            word_hashes, word_counts, short_item_idx, shingle_words, min_containment
        )

    def search(self, docs: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col`` with each document's matches. Spark broadcasts the index."""
        return with_text_columns(
            docs,
            f"{output_col} {_MATCHES_TYPE}",
            lambda: lambda texts: {output_col: self.matches(texts)},
        )

    def matches(self, texts: TextBatch) -> pa.ListArray:
        """Return the matching item ids and their containment scores for each text."""
        word_hashes, word_counts = _hash_words(texts)
        hashes, counts = hash_shingles(word_hashes, word_counts, self._width)
        text_idx, item_idx = self._candidates(hashes, counts)
        containment = (
            self._shared(hashes, counts, text_idx, item_idx) / self._sizes[item_idx]
        )
        is_match = containment >= self._min_containment
        shingle_matches = (
            text_idx[is_match] << 32 | item_idx[is_match],
            containment[is_match],
        )
        word_matches = self._short_items.matches(word_hashes, word_counts)
        pairs, containment = map(np.concatenate, zip(shingle_matches, word_matches))
        pairs, first_idx = np.unique(pairs, return_index=True)
        text_idx, item_idx = np.divmod(pairs, 2**32)
        fields = [self._item_ids.take(item_idx), pa.array(containment[first_idx])]
        match_structs = pa.StructArray.from_arrays(fields, ["item_id", "containment"])
        return to_list_array(np.bincount(text_idx, minlength=len(texts)), match_structs)

    def _candidates(
        self, hashes: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text, item) pairs that share a min-hash in at least one window."""
        offsets = lengths_to_offsets(counts)
        hashes32 = hashes.astype(np.uint32)
        pairs = [np.zeros(0, np.int64)]
        for window_size, keys, postings in self._partitions:
            window_counts = -(-counts // window_size)
            text_idx = owners(window_counts)
            starts = offsets[text_idx] + window_size * concat_ranges(0, window_counts)
            windows = hashes32[
                np.minimum(
                    starts + np.arange(window_size)[:, None], offsets[text_idx + 1] - 1
                )
            ]
            min_hashes = np.concatenate(
                [(windows * m).min(axis=0) ^ m for m in self._multipliers]
            )
            filter_hits = np.flatnonzero(
                self._may_be_key.take(min_hashes & _FILTER_MASK)
            )
            probes = np.unique(
                text_idx.take(filter_hits, mode="wrap") << 32 | min_hashes[filter_hits]
            )
            hit_starts = np.searchsorted(keys, probes.astype(np.uint32))
            hit_counts = (
                np.searchsorted(keys, probes.astype(np.uint32), "right") - hit_starts
            )
            for batch in split_by_weight(hit_counts, 2**20):
                item_idx = postings[concat_ranges(hit_starts[batch], hit_counts[batch])]
                pairs.append(
                    np.unique(
                        np.repeat(probes[batch] >> 32, hit_counts[batch]) << 32
                        | item_idx
                    )
                )
        return np.divmod(np.unique(np.concatenate(pairs)), 2**32)

    def _shared(
        self,
        hashes: np.ndarray,
        counts: np.ndarray,
        text_idx: np.ndarray,
        item_idx: np.ndarray,
    ) -> np.ndarray:
        """Count the item's shingles that occur in the text, for each candidate pair."""
        candidate_texts = np.unique(text_idx)
        text_shingles = hashes[
            concat_ranges(
                lengths_to_offsets(counts)[candidate_texts], counts[candidate_texts]
            )
        ]
        text_keys = np.sort(
            text_shingles + np.repeat(mix64(candidate_texts), counts[candidate_texts])
        )
        sizes = self._sizes[item_idx]
        overlaps = np.zeros(len(item_idx), np.int64)
        for batch in split_by_weight(sizes, 2**20):
            item_shingles = self._shingles[
                concat_ranges(self._starts[item_idx[batch]], sizes[batch])
            ]
            _, is_present = find(
                text_keys,
                item_shingles + np.repeat(mix64(text_idx[batch]), sizes[batch]),
            )
            overlaps[batch] = totals(
                owners(sizes[batch]), is_present, len(sizes[batch])
            )
        return overlaps
