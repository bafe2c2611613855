"""Grid partitioning of skewed many-to-many joins, based on output size.

A join key value (a *cell*) with m left rows and n right rows produces m * n pairs. A hot key is
salted over a grid: each left row is replicated across one grid row and each right row across one
grid column, so every pair matches in exactly one *slot*. Grids only distribute the work; they never
affect the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
)

from tidegate.plans.joins import require_same_key_types
from tidegate.plans.skew import (
    SLICES_PER_TASK,
    key_hash,
    task_count,
    target_rows_per_task,
    value_by_hash,
)

SLOT = "_slot"
_TASK = "_task"

# Maximum number of keys collected to the driver. Any other key is too small to skew the join.
_DENSEST_CELLS = 8192


@dataclass(frozen=True)
class Grids:
    """Grid ``shapes`` (hash, rows, columns) for hot values of ``columns``, and the task count."""

    columns: Sequence[str]
    shapes: Sequence[Sequence[int]]
    tasks: int

    @classmethod
    def measure(
        cls,
        left: DataFrame,
        right: DataFrame,
        join_keys: Sequence[str],
        by: Sequence[str] = (),
    ) -> Grids:
        """Count the rows per join key on both sides and assign a grid to each hot key.

        ``by`` is an optional subset of ``join_keys``. Keys with the same ``by`` values share the
        grid of the hottest one, which also covers keys whose rows have not arrived yet.
        """
        require_same_key_types(left, right, join_keys)
        hashes = key_hash(join_keys).alias("cell"), key_hash(by or join_keys).alias(
            "group"
        )
        tagged = left.select(*hashes, lit(1).alias("m")).union(
            right.select(*hashes, lit(0))
        )
        counts = tagged.groupBy("cell", "group").agg(
            expr("sum(m) AS m"), expr("count(*) - sum(m) AS n")
        )
        cost_expr = "m * n + m + n"
        # All low-cost keys are aggregated into one row with a null cell, which sorts first.
        top_keys = (
            counts.groupBy(
                expr(
                    f"if({cost_expr} > {target_rows_per_task(left, 0)}, cell, NULL) AS cell"
                )
            )
            .agg(
                F.max("group"),
                F.max("m"),
                F.max("n"),
                expr(f"sum({cost_expr}) AS work"),
            )
            .orderBy(isnotnull("cell"), desc("work"))
            .head(_DENSEST_CELLS)
        )
        total_cost = sum(row.work for row in top_keys)
        task_size = target_rows_per_task(left, total_cost)
        shapes = {}
        for cell_hash, group, m, n, cost in top_keys:
            if cell_hash is not None and cost > task_size / 2:
                shapes.setdefault(
                    group, _choose_grid_shape(m, n, SLICES_PER_TASK * cost / task_size)
                )
        shape_entries = [[group, *shape] for group, shape in shapes.items()]
        return cls(list(by or join_keys), shape_entries, task_count(left, total_cost))

    def spread(
        self, left: DataFrame, right: DataFrame, min_rows: int = 1
    ) -> list[DataFrame]:
        """Salt both sides with a ``SLOT`` join key. Every grid has at least ``min_rows`` rows."""
        heights = {group: max(rows, min_rows) for group, rows, _ in self.shapes}
        widths = {group: columns for group, _, columns in self.shapes}
        height = value_by_hash(self.columns, heights, lit(min_rows))
        width = value_by_hash(self.columns, widths, lit(1))
        left_copies = left.withColumn(SLOT, explode(sequence(lit(0), width - 1)))
        right_copies = right.withColumn(SLOT, explode(sequence(lit(0), height - 1)))
        return [
            left_copies.withColumn(
                SLOT, pmod(F.hash(*left.columns), height) * width + col(SLOT)
            ),
            right_copies.withColumn(
                SLOT, col(SLOT) * width + pmod(F.hash(*right.columns), width)
            ),
        ]


def _choose_grid_shape(m: int, n: int, num_slots: float) -> tuple[int, int]:
    """Return (rows, columns) for about ``num_slots`` slots, kept square to minimize replication."""
    rows = min(
        max(round(math.sqrt(num_slots * m / max(n, 1))), 1), math.ceil(num_slots)
    )
    return rows, math.ceil(num_slots / rows)


def grid_join(left: DataFrame, right: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Perform an inner equi-join with output rows spread roughly evenly across tasks."""
    grids = Grids.measure(left, right, join_keys)
    if not grids.shapes:
        return left.repartition(grids.tasks, *join_keys).join(
            right.repartition(grids.tasks, *join_keys).hint("merge"), list(join_keys)
        )
    # Assign a key's slots to consecutive tasks; hashing them would put several on the same task.
    task = pmod(
        pmod(key_hash(join_keys), lit(grids.tasks)) + col(SLOT), lit(grids.tasks)
    )
    salted_left, salted_right = [
        side.withColumn(_TASK, task.cast("int")).repartitionById(grids.tasks, _TASK)
        for side in grids.spread(left, right)
    ]
    return salted_left.join(salted_right.hint("merge"), [*join_keys, SLOT, _TASK]).drop(
        SLOT, _TASK
    )
