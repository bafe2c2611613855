"""Remove long repeated substrings from a corpus using suffix sorting.

No corpus-wide suffix array is built. Texts are split into pieces so that identical windows fall in
pieces with the same key (:mod:`.anchors`), and a piece with a unique key cannot repeat. Pieces that
share a key form a small collection, whose Burrows-Wheeler transform (BWT) and longest common prefix
(LCP) array are built column by column (:mod:`.column_bwt`) and stored. One sequential scan of those
files finds the repeats. Hot keys are split by re-chunking their pieces at a finer granularity, which
preserves all matches.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    count,
    expr,
    inline,
    length,
    lit,
    pmod,
    transform,
    xxhash64,
    zip_with,
)

from tidegate.llm import column_bwt
from tidegate.llm.anchors import MAX_WINDOW, ContentDefinedChunker, Pieces
from tidegate.llm.arrays import changes
from tidegate.llm.blocks import BLOCK_WRITE_OPTIONS
from tidegate.llm.columns import (
    DOC_KEY_COLUMNS,
    join_doc_results,
    doc_key_exprs,
    text_bytes,
)
from tidegate.llm.texts import TextBatch
from tidegate.plans.joins import lookup_join
from tidegate.storage import ScratchSpace, materialize

# A null key marks a span already known to repeat.
_PIECE_LOCATIONS_SCHEMA = (
    "id bigint, digest bigint, start int, length int, shift int, key bigint"
)
_SPANS_SCHEMA = "id bigint, digest bigint, start int, length int"
_INDEX_SCHEMA = (
    f"pieces array<struct<{_PIECE_LOCATIONS_SCHEMA}>>, bwt binary, lcp binary"
)
_COMPRESSED_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(2**23)}
_PIECES_PER_FILE = 4096
_FILES_PER_TASK = 8
_REFINEMENT = 7


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 400, max_collection: int = 4096
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-long substring that occurs more than once.

    Texts are compared as UTF-8 bytes. Matches may overlap or fall within one document, but never
    cross document boundaries, and all occurrences are removed. Adds ``n_bytes``, ``n_removed``, the
    maximal ``removed_spans`` (zero-based ``start`` and ``length``) and ``kept_bytes``, which may be
    cut mid-character. No task receives more than ``max_collection`` pieces with the same key.

    Null, empty and short texts have nothing removed. Ids may be null or non-unique; duplicate rows
    count as repeats of each other. Other columns pass through, and empty input gives empty output.
    """
    if not 1 <= min_bytes <= MAX_WINDOW or max_collection < 2:
        raise ValueError(
            f"min_bytes must be from 1 to {MAX_WINDOW}, and max_collection at least 2"
        )
    texts = docs.select(*doc_key_exprs(), text_bytes().alias("text"))
    with ScratchSpace(docs.sparkSession, "substring-dedup") as scratch:
        span_dfs = _find_repeated_spans(texts, min_bytes, max_collection, scratch)
        spans = materialize(
            _merged(reduce(DataFrame.union, span_dfs)), "repeated-spans"
        )
    return _remove_spans(docs, spans)


def _find_repeated_spans(
    texts: DataFrame, window: int, max_collection: int, scratch: ScratchSpace
) -> Iterator[DataFrame]:
    def to_spans(df: DataFrame) -> DataFrame:
        return df.select(*DOC_KEY_COLUMNS, "start", "length")

    locations = scratch.table(
        texts.mapInArrow(partial(_split_into_pieces, window), _PIECE_LOCATIONS_SCHEMA)
    )
    yield to_spans(locations.filter("key IS NULL"))
    pieces = scratch.table(
        _with_piece_bytes(_find_duplicate_key_pieces(locations, scratch), texts),
        _COMPRESSED_WRITE_OPTIONS,
    )

    is_hot_key = col("sharing") > max_collection
    grain = ContentDefinedChunker(window).choices
    indexable = pieces.filter(~is_hot_key)
    while grain > 1 and not pieces.filter(is_hot_key).isEmpty():
        grain = math.ceil(grain / _REFINEMENT)
        refine = partial(_refine_pieces, window, grain)
        refined = pieces.filter(is_hot_key).mapInArrow(
            refine, f"{_PIECE_LOCATIONS_SCHEMA}, text binary"
        )
        refined = scratch.table(refined, _COMPRESSED_WRITE_OPTIONS)
        yield to_spans(refined.filter("key IS NULL"))
        pieces = _find_duplicate_key_pieces(refined, scratch)
        indexable = indexable.unionByName(pieces.filter(~is_hot_key))
    if grain == 1:
        # These pieces are single windows, and their key is a hash of all their bytes.
        yield to_spans(pieces.filter(is_hot_key))

    index = scratch.table(_build_bwt_index(indexable, window), BLOCK_WRITE_OPTIONS)
    yield index.mapInArrow(partial(_scan_bwt_index, window), _SPANS_SCHEMA)


def _find_duplicate_key_pieces(
    locations: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return pieces with a duplicate key, adding the per-key piece count as ``sharing``."""
    keyed = locations.filter("key IS NOT NULL")
    counts = keyed.groupBy("key").agg(count("*").alias("sharing")).filter("sharing > 1")
    return lookup_join(keyed, scratch.table(counts), ["key"])


def _with_piece_bytes(locations: DataFrame, texts: DataFrame) -> DataFrame:
    """Attach each piece's bytes. Duplicate rows each emit their pieces, as they are true repeats."""
    locations_by_doc = locations.groupBy(*DOC_KEY_COLUMNS).agg(
        expr(
            "sort_array(collect_set(struct(start, length, shift, key, sharing))) AS wanted"
        )
    )

    def extract_piece(data: Column, location: Column) -> Column:
        piece_bytes = data.substr(location["start"] + 1, location["length"])
        return location.withField("text", piece_bytes)

    pieces = _bind_to_variable(
        col("text"),
        lambda data: transform("wanted", lambda loc: extract_piece(data, loc)),
    )
    return texts.join(locations_by_doc.hint("merge"), DOC_KEY_COLUMNS).select(
        *DOC_KEY_COLUMNS, inline(pieces)
    )


def _bind_to_variable(data: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``data`` bound to a lambda variable, to avoid copying it on every use."""
    return transform(array(data), func)[0]


def _split_into_pieces(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunker = ContentDefinedChunker(window)
    for rows, texts in TextBatch.of_rows(batches):
        pieces, repeated = chunker.cut(texts)
        yield _places(rows, pieces, texts.bounds)
        yield _places(rows, repeated, texts.bounds, keyed=False)


def _refine_pieces(
    window: int, grain: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunker = ContentDefinedChunker(window)
    for rows, texts in TextBatch.of_rows(batch.sort_by("key") for batch in batches):
        pieces, repeated = chunker.refine(texts, rows["shift"].to_numpy(), grain)
        doc_offsets, data = (
            texts.bounds[:-1] - rows["start"].to_numpy(),
            texts.data.tobytes(),
        )
        piece_bytes = [
            data[start:end]
            for start, end in zip(pieces.starts.tolist(), pieces.ends.tolist())
        ]
        yield _places(rows, pieces, doc_offsets).append_column(
            "text", pa.array(piece_bytes, pa.binary())
        )
        null_text = pa.nulls(len(repeated.starts), pa.binary())
        yield _places(rows, repeated, doc_offsets, keyed=False).append_column(
            "text", null_text
        )


def _places(
    rows: pa.RecordBatch, pieces: Pieces, doc_offsets: np.ndarray, keyed: bool = True
) -> pa.RecordBatch:
    """Convert pieces to a record batch of document-relative locations.

    ``doc_offsets`` holds the batch offset at which each row's full document would start.
    """
    return pa.record_batch(
        {
            **{name: rows[name].take(pieces.text_of) for name in DOC_KEY_COLUMNS},
            "start": (pieces.starts - doc_offsets[pieces.text_of]).astype(np.int32),
            "length": (pieces.ends - pieces.starts).astype(np.int32),
            "shift": pieces.shifts.astype(np.int32),
            "key": pieces.keys if keyed else pa.nulls(len(pieces.keys), pa.int64()),
        }
    )


def _build_bwt_index(pieces: DataFrame, window: int) -> DataFrame:
    """Build the BWT and LCP files. Each pair covers many collections, built in one batch."""
    num_files = 1 + pieces.count() // _PIECES_PER_FILE
    parallelism = pieces.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(num_files / _FILES_PER_TASK), min(num_files, parallelism)
    )

    def build_index(group: pa.Table) -> pa.Table:
        group = group.sort_by("key")
        locations = group.select(
            [*DOC_KEY_COLUMNS, "start", "length", "shift", "key"]
        ).to_struct_array()
        locations = locations.combine_chunks()
        data = np.frombuffer(b"".join(group["text"].to_pylist()), np.uint8)
        bwt, lcp = column_bwt.build(data, _build_layout(locations), window)
        piece_list = pa.ListArray.from_arrays([0, len(locations)], locations)
        return pa.table({"pieces": piece_list, "bwt": [bwt], "lcp": [lcp]})

    bucketed = pieces.withColumn(
        "file", pmod(xxhash64("key"), lit(num_files)).cast("int")
    )
    return (
        bucketed.repartitionById(num_partitions, "file")
        .groupBy("file")
        .applyInArrow(build_index, _INDEX_SCHEMA)
    )


def _build_layout(locations: pa.StructArray) -> column_bwt.StringLayout:
    keys, shifts, lengths = (
        locations.field(name).to_numpy() for name in ("key", "shift", "length")
    )
    return column_bwt.StringLayout(np.cumsum(changes(keys)), shifts, lengths)


def _scan_bwt_index(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece_list, bwt, lcp in zip(*batch.columns):
            layout = _build_layout(piece_list.values)
            piece_idx, starts, ends = column_bwt.repeats(
                bwt.as_py(), lcp.as_py(), layout, window
            )
            locations = piece_list.values.take(piece_idx)
            yield pa.record_batch(
                {
                    **{name: locations.field(name) for name in DOC_KEY_COLUMNS},
                    "start": pc.add(locations.field("start"), starts.astype(np.int32)),
                    "length": (ends - starts).astype(np.int32),
                }
            )


def _merged(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans.

    With starts and ends sorted independently, a gap occurs wherever a start exceeds the previous end.
    """
    by_document = spans.distinct().groupBy(*DOC_KEY_COLUMNS)
    endpoints = by_document.agg(
        expr("sort_array(collect_list(start)) AS starts"),
        expr("sort_array(collect_list(start + length)) AS ends"),
    )
    starts_sql = "filter(starts, (at, i) -> nvl(at > get(ends, i - 1), true))"
    ends_sql = "filter(ends, (at, i) -> nvl(get(starts, i + 1) > at, true))"
    merged_sql = f"zip_with({starts_sql}, {ends_sql}, (a, z) -> struct(a AS start, z - a AS length))"
    return endpoints.selectExpr(*DOC_KEY_COLUMNS, f"{merged_sql} AS spans")


def _remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    joined, result_col = join_doc_results(docs, spans)
    empty_spans = array().cast("array<struct<start: int, length: int>>")
    removed = coalesce(col(result_col)["spans"], empty_spans)

    def extract_kept_bytes(data: Column) -> Column:
        segments = zip_with(
            array_prepend(
                transform(removed, lambda span: span["start"] + span["length"]), 0
            ),
            array_append(removed["start"], length(data)),
            lambda start, end: data.substr(start + 1, end - start).cast("string"),
        )
        return array_join(segments, "").cast("binary")

    output_cols = {
        "n_bytes": length(text_bytes()).cast("bigint"),
        "n_removed": aggregate(removed["length"], lit(0), lambda acc, x: acc + x).cast(
            "bigint"
        ),
        "removed_spans": removed,
        "kept_bytes": _bind_to_variable(text_bytes(), extract_kept_bytes),
    }
    return joined.withColumns(output_cols).drop(result_col)
