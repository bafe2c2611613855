"""Utilities for shuffling per-token integers as compressed blocks instead of one Spark row each.

A corpus has hundreds of times more tokens than documents, and a Spark row per token takes several
times the corpus size on disk. Instead, documents are processed in *chunks*, and keys such as
n-grams are hash-partitioned into *shards*. A chunk sends each shard one block of distinct keys and
receives one block of results in the same order. A key that appears in every document is still sent
to its shard only once per chunk, so hot keys cause no skew.

Chunk IDs depend on input row order and are nondeterministic. Materialize the initial blocks before
using them so that retried tasks see the same chunks.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, octet_length

from tidegate.llm.arrays import (
    lengths_to_offsets,
    changes,
    concat_ranges,
    split_by_weight,
)
from tidegate.llm.memory import release_memory

BLOCKS_SCHEMA = "kind string, part bigint, origin bigint, size bigint, data binary"

# Blocks are large and already compressed. Small row groups keep reader memory usage low.
BLOCK_WRITE_OPTIONS = {
    "compression": "uncompressed",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**23),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}

_ROW_BYTES = 64

# More shards mean smaller blocks. Small blocks are stored as uncompressed rows of 64-bit integers
# with vectorized encoding and decoding, so the cost never exceeds that of a Spark row per key.
_MIN_ROWS_TO_COMPRESS = 64


def estimate_shard_count(docs_df: DataFrame, chunk_bytes: int) -> int:
    """Return a shard count giving about one chunk of keys per shard, and at least one per core."""
    row_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint") + _ROW_BYTES
    total_bytes = docs_df.agg(F.sum(row_bytes)).first()[0] or 0
    return max(
        math.ceil(total_bytes / chunk_bytes),
        docs_df.sparkSession.sparkContext.defaultParallelism,
    )


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each unsigned hash to a shard ID. Sorted hashes produce sorted shard IDs."""
    return ((hashes >> 32) * np.uint64(num_shards) >> 32).view(np.int64)


def chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[tuple[int, pa.Table]]:
    """Yield a task's documents in chunks of about ``chunk_bytes``, with IDs unique in the stage."""
    chunk_id = TaskContext.get().partitionId()
    buffered_batches = []
    buffered_bytes = 0
    for batch in batches:
        row_bytes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        )
        for row_slice in split_by_weight(row_bytes, chunk_bytes // 8):
            buffered_batches.append(batch[row_slice])
            buffered_bytes += row_bytes[row_slice].sum()
            if buffered_bytes >= chunk_bytes:
                yield chunk_id, pa.Table.from_batches(buffered_batches)
                chunk_id = chunk_id + 2**32
                buffered_batches = []
                buffered_bytes = 0
    if buffered_batches:
        yield chunk_id, pa.Table.from_batches(buffered_batches)


def pack_blocks(
    kind: str, origin: int, parts: np.ndarray | int, *columns: np.ndarray
) -> pa.Table:
    """Serialize numeric columns from ``origin`` into one block per destination partition.

    ``parts`` is either a single partition ID or a sorted array with one ID per row.
    """
    columns = [
        c.view(np.int64) if c.itemsize == 8 else c.astype(np.int64) for c in columns
    ]
    parts = np.broadcast_to(parts, len(columns[0]))
    starts = np.flatnonzero(changes(parts))
    sizes = np.diff(starts, append=len(parts))
    is_uncompressed = sizes < _MIN_ROWS_TO_COMPRESS
    payloads = [
        _encode_uncompressed(columns, starts[is_uncompressed], sizes[is_uncompressed]),
        _encode_compressed(columns, starts[~is_uncompressed], sizes[~is_uncompressed]),
    ]
    block_order = np.argsort(~is_uncompressed, kind="stable")
    return pa.table(
        {
            "kind": pa.repeat(kind, len(starts)),
            "part": parts[starts[block_order]].astype(np.int64),
            "origin": np.full(len(starts), origin, np.int64),
            "size": sizes[block_order],
            "data": pa.concat_arrays(payloads),
        }
    )


def _encode_uncompressed(
    columns: list[np.ndarray], starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    row_indices = concat_ranges(starts, sizes)
    rows = np.column_stack([column[row_indices] for column in columns])
    offsets = (lengths_to_offsets(sizes) * 8 * len(columns)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def _encode_compressed(
    columns: list[np.ndarray], starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    planes = [_split_byte_planes(column) for column in columns]
    byte_widths = bytes(map(len, planes))
    stacked_planes = np.concatenate(planes)
    compress = zstandard.ZstdCompressor(1).compress
    blocks = (
        stacked_planes[:, start : start + size] for start, size in zip(starts, sizes)
    )
    return pa.array(
        [compress(byte_widths + block.tobytes()) for block in blocks], pa.binary()
    )


def _split_byte_planes(column: np.ndarray) -> np.ndarray:
    """Split a column into byte planes, least significant first, omitting all-zero high planes."""
    values = np.ascontiguousarray(column)
    byte_width = (int(values.view(np.uint64).max(initial=0)).bit_length() + 7) // 8
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, :byte_width].T)


class PartitionBlocks:
    """The blocks sent to one logical partition (a chunk or shard), identified by ``part``."""

    def __init__(self, part: int, blocks: pa.Table):
        self.part = part
        self._blocks = blocks

    def _of(self, kind: str) -> pa.Table:
        return self._blocks.filter(pc.equal(self._blocks["kind"], kind)).sort_by(
            "origin"
        )

    def rows(self, kind: str, num_columns: int) -> np.ndarray:
        """Decode all blocks of ``kind`` into ``num_columns`` int64 columns, ordered by origin."""
        blocks = self._of(kind)
        sizes = blocks["size"].to_numpy()
        is_uncompressed = sizes < _MIN_ROWS_TO_COMPRESS
        offsets = lengths_to_offsets(sizes)
        values = np.zeros((num_columns, offsets[-1]), np.int64)
        if is_uncompressed.any():
            data_buffer = (
                blocks["data"].combine_chunks().filter(is_uncompressed).buffers()[2]
            )
            row_indices = concat_ranges(
                offsets[:-1][is_uncompressed], sizes[is_uncompressed]
            )
            flat_values = np.frombuffer(
                data_buffer, np.int64, len(row_indices) * num_columns
            )
            values[:, row_indices] = flat_values.reshape(-1, num_columns).T

        byte_view = values.view(np.uint8).reshape(num_columns, offsets[-1], 8)
        for block_idx in np.flatnonzero(~is_uncompressed):
            payload = np.frombuffer(
                zstandard.decompress(blocks["data"][block_idx].as_buffer()), np.uint8
            )
            planes = iter(payload[num_columns:].reshape(-1, sizes[block_idx]))
            for column, plane_count in zip(byte_view, payload[:num_columns]):
                for byte_idx in range(plane_count):
                    column[offsets[block_idx] : offsets[block_idx + 1], byte_idx] = (
                        next(planes)
                    )
        return values

    def origins(self, kind: str) -> np.ndarray:
        """Return the source partition of each row of ``kind``, used to route its result back."""
        blocks = self._of(kind)
        return np.repeat(blocks["origin"].to_numpy(), blocks["size"].to_numpy())

    def keep(self, kind: str, *columns: np.ndarray) -> pa.Table:
        """Pack columns into a block addressed to this same partition for use in a later step."""
        return pack_blocks(kind, self.part, self.part, *columns)


def filter_by_kind(blocks_df: DataFrame, *kinds: str) -> DataFrame:
    """Return the blocks whose kind is in ``kinds``."""
    return blocks_df.filter(col("kind").isin(*kinds))


def collect_column_sums(blocks_df: DataFrame, kind: str, num_columns: int) -> list[int]:
    """Collect blocks of ``kind`` to the driver and sum each column. Expects one row per shard."""
    return (
        PartitionBlocks(0, filter_by_kind(blocks_df, kind).toArrow())
        .rows(kind, num_columns)
        .sum(axis=1)
        .tolist()
    )


def map_block_partitions(
    input_dfs: Iterable[DataFrame],
    num_tasks: int,
    map_fn: Callable[[PartitionBlocks], Iterable[pa.Table]],
    schema: str = BLOCKS_SCHEMA,
) -> DataFrame:
    """Group blocks by ``part``, assign groups to tasks round-robin, and run ``map_fn`` on each."""

    def process_group(blocks: pa.Table) -> pa.Table:
        result = pa.concat_tables(
            map_fn(PartitionBlocks(blocks["part"][0].as_py(), blocks))
        )
        release_memory()
        return result

    task_id = expr(
        f"int(pmod((part & 4294967295) + shiftright(part, 32) * 7919, {num_tasks}))"
    )
    assigned_df = reduce(DataFrame.unionByName, input_dfs).withColumn("task", task_id)
    return (
        assigned_df.repartitionById(num_tasks, "task")
        .groupBy("task", "part")
        .applyInArrow(process_group, schema)
    )
