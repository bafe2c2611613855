"""Shard-based loaders for external stores that have no Spark connector."""

from collections.abc import Iterable, Iterator
from typing import Any, Protocol

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType


class ShardLoader(Protocol):
    """Reads one shard of an external store. The hooks run on the executors."""

    def open(self, shard: Any) -> Any:
        """Connect to the shard and return the open source."""

    def read(self, source: Any) -> Iterable[pa.RecordBatch]:
        """Yield the source's rows as Arrow record batches."""

    def close(self, source: Any) -> None:
        """Close the source. Called for every opened source, even after a failure."""


class ParquetShardLoader:
    """Loads Parquet file shards from a path or any URI that Arrow supports."""

    def open(self, shard: str) -> pa.NativeFile:
        filesystem, path = pyarrow.fs.FileSystem.from_uri(shard)
        return filesystem.open_input_file(path)

    def read(self, source: pa.NativeFile) -> Iterable[pa.RecordBatch]:
        return pyarrow.parquet.ParquetFile(source).iter_batches()

    def close(self, source: pa.NativeFile) -> None:
        source.close()


def load_shards(shards: DataFrame, loader: ShardLoader, schema: str) -> DataFrame:
    """Load every shard listed in the first column of ``shards`` and cast its rows to ``schema``."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def load_partition(
        shard_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in (
            shard for batch in shard_batches for shard in batch.column(0).to_pylist()
        ):
            source = loader.open(shard)
            try:
                for record_batch in loader.read(source):
                    yield record_batch.select(arrow_schema.names).cast(arrow_schema)
            finally:
                loader.close(source)

    num_partitions = shards.sparkSession.sparkContext.defaultParallelism
    return shards.repartition(num_partitions).mapInArrow(load_partition, schema)
