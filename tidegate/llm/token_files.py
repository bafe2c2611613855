"""Write a corpus as compressed token ids in document order, and read it back.

A token directory holds two Parquet tables, so Spark can commit its files safely on any file system:

- ``segments``: each row stores the token ids for about 0.5 MB of text in ``data``, compressed with
  :mod:`.pfor`, plus the ``doc_ids`` and ``lengths`` of the complete documents it contains;
- ``index``: each segment's ``start`` offset in the global token sequence. It is written last, so a
  directory without it is incomplete.
"""

import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    greatest,
    least,
    lit,
    xxhash64,
)

from tidegate.llm import pfor
from tidegate.llm.arrays import lengths_to_offsets
from tidegate.llm.blocks import BLOCK_WRITE_OPTIONS, chunks, estimate_shard_count
from tidegate.llm.columns import text_bytes
from tidegate.llm.memory import with_memory_release
from tidegate.llm.prefix_sums import with_exclusive_prefix_sum
from tidegate.llm.tokenizing import TextEncoder, WordEncoder
from tidegate.plans.joins import lookup_join
from tidegate.storage import ScratchSpace

_SEGMENTS_SCHEMA = "segment bigint, size bigint, doc_ids array<bigint>, lengths array<int>, data binary"
_INDEX_SCHEMA = "segment bigint, size bigint, start bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
_CHUNK_BYTES = 2**22


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    word_by_word: bool = False,
    percentile: float = 90,
    text_bytes_per_file: int = 96 * 2**20,
) -> None:
    """Tokenize each text, append ``end_id``, and write the ids to ``path`` by ascending ``doc_id``.

    ``path`` must not already contain tokens. ``word_by_word`` is much faster, but only correct for
    tokenizers that discard whitespace. Each file covers about ``text_bytes_per_file`` of text.

    A null or empty text is encoded as just ``end_id``. Null document ids sort last, ties are broken
    by a hash of the text, and duplicate rows are preserved. Other columns are ignored, and empty
    input produces a directory with no tokens.
    """
    if not 0 <= end_id < 2**32 or not 0 < percentile <= 100:
        raise ValueError(
            "end_id must fit 32 unsigned bits, and percentile must lie in (0, 100]"
        )
    spark = docs.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = (WordEncoder if word_by_word else TextEncoder)(
            tokenizer_broadcast.value
        )
        segment_id = TaskContext.get().partitionId() << 32
        for _, chunk in chunks(batches, _CHUNK_BYTES):
            doc_ids = chunk["doc_id"].combine_chunks()
            for encoded in encoder.encode(chunk["text"]):
                yield _build_segment(
                    segment_id, doc_ids[: len(encoded)], encoded, end_id, percentile
                )
                segment_id = segment_id + 1
                doc_ids = doc_ids[len(encoded) :]

    sort_cols = [asc_nulls_last("doc_id"), "digest"]
    texts = docs.select(col("doc_id").cast("bigint"), text_bytes().alias("text"))
    partitioned = texts.withColumn("digest", xxhash64("text")).repartitionByRange(
        estimate_shard_count(docs, text_bytes_per_file), *sort_cols
    )
    segments = partitioned.sortWithinPartitions(*sort_cols).mapInArrow(
        with_memory_release(encode_partition), _SEGMENTS_SCHEMA
    )
    segments.write.options(**BLOCK_WRITE_OPTIONS).parquet(f"{path}/segments")
    tokenizer_broadcast.destroy()

    segment_sizes = _read_segments(spark, path).select("segment", "size")
    with ScratchSpace(spark, "token-index") as scratch:
        index = with_exclusive_prefix_sum(
            segment_sizes, ["segment"], col("size"), "start", scratch
        )
        index.write.parquet(f"{path}/index")


def _build_segment(
    segment_id: int,
    doc_ids: pa.Array,
    encoded: pa.ListArray,
    end_id: int,
    percentile: float,
) -> pa.RecordBatch:
    offsets = encoded.offsets.to_numpy()
    token_ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
    return pa.record_batch(
        {
            "segment": [segment_id],
            "size": [len(token_ids)],
            "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
            "lengths": pa.ListArray.from_arrays(
                [0, len(doc_ids)], np.diff(offsets) + 1
            ),
            "data": [pfor.encode(token_ids, percentile)],
        }
    )


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SEGMENTS_SCHEMA).parquet(f"{path}/segments")


def _read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def read_documents(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids``.

    ``start`` is the document's offset in the global token sequence. The checksum covers the token
    ids as little-endian 32-bit integers, so a directory can be audited with ``with_ids=False``.
    """

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment_start, doc_ids, lengths, data in zip(*batch.columns):
                token_ids, offsets = pfor.decode(data.as_py()), lengths_to_offsets(
                    lengths.values.to_numpy()
                )
                columns = {
                    "doc_id": doc_ids.values,
                    "start": segment_start.as_py() + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids_crc32": [
                        zlib.crc32(doc_tokens)
                        for doc_tokens in np.split(token_ids, offsets[1:-1])
                    ],
                }
                if with_ids:
                    list_offsets = offsets.astype(np.int32)
                    columns["ids"] = pa.ListArray.from_arrays(
                        list_offsets, token_ids.astype(np.int64)
                    )
                yield pa.record_batch(columns)

    indexed_segments = lookup_join(
        _read_segments(spark, path), _read_index(spark, path).drop("size"), ["segment"]
    )
    schema = (
        f"{_DOCUMENTS_SCHEMA}, ids array<bigint>" if with_ids else _DOCUMENTS_SCHEMA
    )
    return indexed_segments.select("start", "doc_ids", "lengths", "data").mapInArrow(
        decode_documents, schema
    )


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Return the tokens at offsets ``[start, stop)`` as rows of ``start`` and consecutive ``ids``.

    Uses the index to find the overlapping segments, then decodes only the required blocks.
    """

    def decode_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment_start, data in zip(batch["start"].to_pylist(), batch["data"]):
                token_ids = pfor.decode(
                    data.as_py(), max(start - segment_start, 0), stop - segment_start
                )
                ids_array = pa.ListArray.from_arrays(
                    [0, len(token_ids)], token_ids.astype(np.int64)
                )
                yield pa.record_batch(
                    {"start": [max(start, segment_start)], "ids": ids_array}
                )

    filtered_index = _read_index(spark, path).filter(
        greatest("start", lit(start)) < least(expr("start + size"), lit(stop))
    )
    min_segment, max_segment = filtered_index.agg(
        F.min("segment"), F.max("segment")
    ).first()
    segments = _read_segments(spark, path).filter(
        col("segment").between(min_segment, max_segment)
    )
    indexed_segments = lookup_join(
        segments.select("segment", "data"), filtered_index, ["segment"]
    )
    return indexed_segments.mapInArrow(decode_slices, "start bigint, ids array<bigint>")
