"""Exact per-message event-time progress, based on the slowest active partition of a log."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead, lit
from pyspark.sql.pandas.types import to_arrow_schema

from tidegate.arguments import require_non_negative
from tidegate.operators.messages import LOG_ORDER
from tidegate.plans.slices import SLICE, Slices

_PROGRESS_COLUMNS = ("partition_id", "logged_us", "event_ms")


def partition_progress(
    events: DataFrame, prior_progress: DataFrame | None = None
) -> DataFrame:
    """Return max ``logged_us`` and ``event_ms`` per partition, including any ``prior_progress``."""
    progress = events.select(*_PROGRESS_COLUMNS)
    if prior_progress is not None:
        progress = progress.unionByName(prior_progress)
    return progress.groupBy("partition_id").agg(
        *[F.max(c).alias(c) for c in _PROGRESS_COLUMNS[1:]]
    )


def with_min_partition_progress(
    events: DataFrame,
    slices: Slices,
    idle_ms: int,
    prior_progress: DataFrame | None = None,
) -> DataFrame:
    """Add ``slowest_ms``, the minimum progress across active partitions after each message.

    A partition is active if its latest message was logged at most ``idle_ms`` earlier. ``slices``
    splits the topic by ``LOG_ORDER``. Each slice is processed independently, seeded with one row
    per partition that summarizes the preceding slices and ``prior_progress``, a result of
    :func:`partition_progress`.
    """
    require_non_negative(idle_ms=idle_ms)
    labelled = slices.label(events)
    summaries = labelled.groupBy("partition_id", SLICE).agg(
        *[F.max(name).alias(name) for name in _PROGRESS_COLUMNS[1:]]
    )
    if prior_progress is not None:
        summaries = summaries.unionByName(prior_progress.withColumn(SLICE, lit(-1)))
    window = Window.partitionBy("partition_id").orderBy(SLICE)
    seed_rows = (
        summaries.withColumns(
            {name: F.max(name).over(window) for name in _PROGRESS_COLUMNS[1:]}
        )
        .withColumn("_until", lead(SLICE, 1, len(slices.cuts)).over(window))
        .where(f"{SLICE} < _until")
        .select(
            *_PROGRESS_COLUMNS,
            expr(f"explode(sequence({SLICE} + 1, _until)) AS {SLICE}"),
        )
    )
    seeded = labelled.unionByName(seed_rows, allowMissingColumns=True)
    schema = seeded.withColumn("slowest_ms", col("event_ms")).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_slice(table: pa.Table) -> pa.Table:
        # Spark passes timestamps in the session time zone but requires UTC in the result.
        return _sweep_min_progress(table, idle_ms * 1000).cast(arrow_schema)

    return slices.deal(seeded).groupBy(SLICE).applyInArrow(process_slice, schema)


def _sweep_min_progress(table: pa.Table, idle_us: int) -> pa.Table:
    """Add ``slowest_ms`` to one slice and drop its seed rows.

    A row's progress is valid until its partition has another row or becomes idle.
    """
    is_message = table["msg_offset"].is_valid().to_numpy()
    sort_keys = [table[name].fill_null(0).to_numpy() for name in reversed(LOG_ORDER)]
    table = table.take(np.lexsort([*sort_keys, is_message]))
    pdf = (
        table.select(_PROGRESS_COLUMNS).to_pandas().assign(place=np.arange(len(table)))
    )
    by_partition = pdf.groupby("partition_id")
    next_idx = by_partition["place"].shift(-1, fill_value=len(pdf)).to_numpy()
    idle_idx = np.searchsorted(
        pdf["logged_us"].cummax(), pdf["logged_us"] + idle_us, side="right"
    )
    lengths = np.maximum(np.minimum(next_idx, idle_idx) - pdf["place"].to_numpy(), 1)
    min_progress = covering_minimum(
        lengths, by_partition["event_ms"].cummax().to_numpy()
    )
    return table.append_column("slowest_ms", pa.array(min_progress)).slice(
        int((~is_message).sum())
    )


def covering_minimum(lengths: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, per index, the minimum ``values[i]`` whose range ``[i, i + lengths[i])`` covers it.

    Uses a reverse sparse table: each range is written as two blocks of power-of-two length, which
    are halved level by level, so the cost does not depend on how many ranges overlap.
    """
    levels = np.frexp(lengths)[1] - 1
    minima = np.full(len(values), np.iinfo(np.int64).max)
    for level in range(levels.max(), -1, -1):
        width = 1 << level
        minima[width:] = np.minimum(minima[width:], minima[:-width])
        starts = np.flatnonzero(levels == level)
        np.minimum.at(minima, starts, values[starts])
        np.minimum.at(minima, starts + lengths[starts] - width, values[starts])
    return minima
