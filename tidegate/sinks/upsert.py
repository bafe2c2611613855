"""A keyed Parquet table with idempotent batch upserts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tidegate.arguments import require_positive
from tidegate.sinks.append import AppendTable
from tidegate.storage import Folder

_BATCH = "_batch"
_RULES_FILE = "_rules.json"

_BUCKET = "_bucket"
_MAX_PUSHED_BUCKETS = 10_000
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


class UpsertTable:
    """A merge-on-read table in which each batch stores only the changed keys.

    Every ``compact_every`` batches, the table is compacted into a new base snapshot if the changes
    have reached a quarter of the current base's size. This keeps read cost independent of history
    length and avoids rewriting a large table for small changes. Batch writes are idempotent.

    By default, each key keeps its row from the latest batch. With ``version``, it keeps the row
    with the highest value in that column, so stale results never overwrite newer ones. With
    ``combine``, a mapping from column to ``sum``, ``min`` or ``max``, rows are aggregated by key
    instead. Rows that do not satisfy the SQL predicate ``live`` are deleted.

    A ``bucketed`` table is sorted by key hash to enable data skipping for selective key lookups.
    """

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        version: str | None = None,
        combine: Mapping[str, str] | None = None,
        live: str = "true",
        compact_every: int = 16,
        bucketed: bool = False,
    ):
        require_positive(compact_every=compact_every)
        if version and combine:
            raise ValueError("a table either keeps the newest version or combines rows")
        self._folder = folder
        self._keys = list(keys)
        self._version = version
        self._combine = combine
        self._live = live
        self._rules = {
            "keys": self._keys,
            "version": version,
            "combine": combine,
            "live": live,
        }
        self._rules["bucketed"] = self._bucketed = bucketed
        self._compact_every = compact_every
        self._changes = AppendTable(
            folder / "changes", _SMALL_PAGE_OPTIONS if bucketed else None
        )
        self._bases = AppendTable(
            folder / "bases", _SMALL_PAGE_OPTIONS if bucketed else None
        )

    @classmethod
    def open(cls, folder: Folder) -> UpsertTable:
        """Open an existing table using its stored keys and merge rules."""
        rules = folder.read_json(_RULES_FILE)
        if rules is None:
            raise FileNotFoundError(f"{folder.path} is not an upsert table")
        return cls(folder, **rules)

    @property
    def last_batch(self) -> int | None:
        """The latest committed batch ID, if any."""
        return max(self._changes.batches, default=None)

    def write(self, df: DataFrame, batch_id: int) -> bool:
        """Upsert ``df`` unless this or a later batch is committed. Return whether it was written.

        Without ``version``, a batch must contain at most one row per key.
        """
        if self.last_batch is not None and batch_id <= self.last_batch:
            return False
        if self.last_batch is None and not self._folder.has(_RULES_FILE):
            self._folder.write_json(_RULES_FILE, self._rules)
        base_id, change_ids = self._parts(batch_id)
        if self._needs_new_base(base_id, change_ids):
            merged = self._merged(self.history(batch_id)).filter(self._live)
            if self._bucketed:
                merged = merged.repartitionByRange(_BUCKET).sortWithinPartitions(
                    _BUCKET
                )
            self._bases.write(merged, change_ids[-1])
            # Query plans for this batch still read the previous base and the changes after it.
            self._bases.discard_before(base_id)
            self._changes.discard_before(base_id)
        changes = df.withColumn(_BATCH, F.expr(f"{batch_id}L"))
        if self._version:
            changes = self._merged(changes)
        if self._bucketed:
            changes = changes.withColumn(
                _BUCKET, F.hash(*self._keys)
            ).sortWithinPartitions(_BUCKET)
        return self._changes.write(changes, batch_id)

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the merged rows, optionally prior to batch ``before`` or for the keys in ``only``."""
        df = self.history(before)
        if only is not None:
            df = self._in_buckets_of(only, df) if self._bucketed else df
            lookup_keys = only.selectExpr(
                *[f"`{key}` AS `_only_{key}`" for key in self._keys]
            )
            join_condition = " AND ".join(
                f"`{key}` <=> `_only_{key}`" for key in self._keys
            )
            df = df.join(lookup_keys.distinct(), F.expr(join_condition), "left_semi")
        base_id, change_ids = self._parts(before)
        if base_id >= 0 or len(change_ids) > 1:
            df = self._merged(df)
        return df.filter(self._live).drop(_BATCH, _BUCKET)

    def _in_buckets_of(self, only: DataFrame, df: DataFrame) -> DataFrame:
        """Push down a filter on the keys' buckets, or use a full scan if there are too many."""
        keys = [col(key).cast(df.schema[key].dataType) for key in self._keys]
        buckets = only.select(F.hash(*keys)).distinct().head(_MAX_PUSHED_BUCKETS + 1)
        if len(buckets) > _MAX_PUSHED_BUCKETS:
            return df
        return df.filter(
            f"{_BUCKET} IN ({', '.join(str(row[0]) for row in buckets) or 'NULL'})"
        )

    def history(self, before: int | None = None) -> DataFrame:
        """Read the unmerged rows, including superseded ones. Supports predicate pushdown."""
        base_id, change_ids = self._parts(before)
        if base_id < 0:
            return self._changes.read(change_ids)
        base_df = self._bases.read([base_id])
        return (
            base_df.unionByName(self._changes.read(change_ids))
            if change_ids
            else base_df
        )

    def _needs_new_base(self, base_id: int, change_ids: list[int]) -> bool:
        if not change_ids or len(change_ids) % self._compact_every:
            return False
        return base_id < 0 or 4 * self._changes.size(change_ids) >= self._bases.size(
            [base_id]
        )

    def _parts(self, before: int | None) -> tuple[int, list[int]]:
        """Return the last batch ID in the latest base (-1 if none) and the subsequent batch IDs."""
        limit = float("inf") if before is None else before
        base_id = max(
            (batch_id for batch_id in self._bases.batches if batch_id < limit),
            default=-1,
        )
        return base_id, [
            batch_id for batch_id in self._changes.batches if base_id < batch_id < limit
        ]

    def _merged(self, df: DataFrame) -> DataFrame:
        order_expr = f"struct(`{self._version}`, {_BATCH})" if self._version else _BATCH
        key_columns = [name for name in df.columns if name in (*self._keys, _BUCKET)]
        value_columns = [
            name for name in df.columns if name not in (*key_columns, _BATCH)
        ]
        if self._combine:
            merge_exprs = [
                f"{self._combine[name]}(`{name}`) AS `{name}`" for name in value_columns
            ]
        else:
            merge_exprs = [
                f"max_by(`{name}`, {order_expr}) AS `{name}`" for name in value_columns
            ]
        aggregates = [
            F.expr(expr) for expr in (*merge_exprs, f"max({_BATCH}) AS {_BATCH}")
        ]
        return df.groupBy(*key_columns).agg(*aggregates).select(*df.columns)
