"""Range partitioning of each hot key's ordered rows into slices for parallel processing."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from tidegate.plans.skew import (
    hash_is_in,
    find_hot_key_boundaries,
    key_hash,
    task_count,
)

SLICE = "_slice"
_HASH = "_key_hash"


@dataclass(frozen=True)
class Slices:
    """Slice boundaries for hot keys. Within a key, slice numbers are non-decreasing in ``order``.

    Other keys are not split. Without keys, the whole input is one hot key. The ``order`` columns
    must be integers. Each boundary in ``cuts`` is a key hash followed by values for a prefix of
    those columns. No boundaries are needed if ``numbered_by`` names a column of slice numbers.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[tuple[int, ...], ...]
    tasks: int
    numbered_by: str | None = None

    @classmethod
    def whole(cls, keys: Sequence[str], order: Sequence[str]) -> Slices:
        """Return an instance that does not split any key."""
        return cls(tuple(keys), tuple(order), (), 1)

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
    ) -> Slices:
        """Sample ``df`` for boundaries. Pass ``row_count`` (or an upper bound) to skip a count."""
        dtypes = dict(df.dtypes)
        if any(
            dtypes[name] not in ("bigint", "int", "smallint", "tinyint")
            for name in order
        ):
            raise ValueError(
                f"the order columns {list(order)} must be integers; see unix_micros"
            )
        row_count = df.count() if row_count is None else row_count
        bounds_by_hash = find_hot_key_boundaries(df, keys, order, row_count)
        boundaries = _truncate_boundaries(
            [(h, *bound) for h, bounds in bounds_by_hash.items() for bound in bounds]
        )
        return cls(tuple(keys), tuple(order), boundaries, task_count(df, row_count))

    @property
    def is_split(self) -> bool:
        """Whether any key has multiple slices."""
        return bool(self.cuts or self.numbered_by)

    @property
    def is_cut(self) -> Column:
        """A predicate matching rows whose key is split into slices."""
        if self.numbered_by:
            return lit(True)
        return hash_is_in(self.keys, {boundary[0] for boundary in self.cuts})

    def label(self, df: DataFrame) -> DataFrame:
        """Add the ``SLICE`` column: for hot keys, the number of boundaries at or before the row.

        The binary search is unrolled into one projection per level, which keeps it inside
        generated code. It depends only on row values, so task retries are deterministic.
        """
        if not self.cuts:
            return df.withColumn(
                SLICE, col(self.numbered_by) if self.numbered_by else lit(0)
            )
        labelled = df.withColumns({_HASH: key_hash(self.keys), SLICE: lit(0)})
        start = 1 if self.cuts[0][0] == self.cuts[-1][0] else 0
        for level in reversed(range(len(self.cuts).bit_length())):
            pivots = self.cuts[2**level - 1 :: 2 ** (level + 1)]
            predicate = _at_or_after_boundary_sql(
                list(zip((_HASH, *self.order), zip(*pivots)))[start:]
            )
            labelled = labelled.withColumn(
                SLICE, expr(f"{SLICE} * 2 + if({predicate}, 1, 0)")
            )
        if self.keys:
            hash_partition = expr(f"int(pmod({_HASH}, {self.tasks}))")
            slice_no = when(self.is_cut, col(SLICE)).otherwise(hash_partition)
            labelled = labelled.withColumn(SLICE, slice_no)
        return labelled.drop(_HASH)

    def deal(self, labelled: DataFrame) -> DataFrame:
        """Assign slices to partitions round-robin, which balances load better than hashing."""
        return (
            labelled.repartitionById(self.tasks, col(SLICE))
            if self.is_split
            else labelled
        )


def _truncate_boundaries(
    boundaries: list[tuple[int, ...]],
) -> tuple[tuple[int, ...], ...]:
    """Sort and deduplicate the boundaries, dropping trailing columns that only break rare ties."""
    for length in range(2, max(map(len, boundaries), default=0)):
        prefixes = Counter(boundary[:length] for boundary in boundaries)
        if max(prefixes.values()) <= 2:
            return tuple(sorted(prefixes))
    return tuple(sorted(set(boundaries)))


def _at_or_after_boundary_sql(columns: list[tuple[str, tuple[int, ...]]]) -> str:
    """Build SQL that tests if a row is lexicographically >= the boundary at index ``SLICE``."""
    (name, values), *rest = columns
    value = f"get(from_json('{list(values)}', 'array<bigint>'), {SLICE})"
    if not rest:
        return f"`{name}` >= {value}"
    return f"(`{name}` > {value} OR `{name}` = {value} AND {_at_or_after_boundary_sql(rest)})"
