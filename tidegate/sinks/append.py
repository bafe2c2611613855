"""A Parquet append sink with exactly-once writes per batch ID."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from tidegate.storage import Folder

_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class NothingWritten(LookupError):
    """Raised when a table is read before its first batch, so its schema is unknown."""


class AppendTable:
    """A single-writer Parquet table with one subdirectory per batch.

    Each attempt writes to a new subdirectory, committed by Spark's ``_SUCCESS`` marker, so retries
    are idempotent and require no deletes. ``options`` are passed to the Parquet writer.
    """

    def __init__(self, folder: Folder, options: Mapping[str, str] | None = None):
        self.path = folder.path
        self._folder = folder
        self._options = {**(options or {}), _MARK_SUCCESS: "true"}
        self._schema = None
        committed = [marker.split("/")[0] for marker in folder.glob("batch=*/_SUCCESS")]
        self._parts = {
            int(name.removeprefix("batch=").split("_")[0]): name for name in committed
        }

    @property
    def batches(self) -> list[int]:
        """The committed batch IDs in ascending order."""
        return sorted(self._parts)

    def write(self, df: DataFrame, batch_id: int) -> bool:
        """Write ``df`` unless the batch is already committed. Return whether it was written."""
        self._schema = df.schema
        if batch_id in self._parts:
            return False
        dir_name = self._folder.new_name(f"batch={batch_id:010d}_")
        df.write.options(**self._options).parquet((self._folder / dir_name).path)
        self._parts[batch_id] = dir_name
        return True

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        selected_ids = self.batches if batch_ids is None else batch_ids
        paths = [
            (self._folder / self._parts[batch_id]).path for batch_id in selected_ids
        ]
        if not paths:
            raise NothingWritten(f"no batch has been written to {self.path}")
        reader = self._folder.spark.read
        df = (reader.schema(self._schema) if self._schema else reader).parquet(*paths)
        self._schema = df.schema
        return df

    def size(self, batch_ids: Iterable[int]) -> int:
        """Return the total stored size of the given batches in bytes."""
        return sum(self._folder.size(self._parts[batch_id]) for batch_id in batch_ids)

    def discard_before(self, batch_id: int) -> None:
        """Delete earlier batches written by this instance. Batches from other runs are retained."""
        for old_id in [stored_id for stored_id in self._parts if stored_id < batch_id]:
            if self._folder.discard(self._parts[old_id]):
                del self._parts[old_id]
