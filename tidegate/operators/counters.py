"""Named job-level counters, collected as observed metrics and read after the job completes."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, inline, lit, struct, when


class Counters:
    """A namespace of counters for one Spark action. Counts with the same name are summed.

    Count after the job's last shuffle, where Spark applies each task's counts exactly once, even
    when tasks are retried.
    """

    def __init__(self):
        self._steps: list[tuple[Sequence[str], Observation]] = []

    def count(
        self, df: DataFrame, *names: str, where: Column | None = None
    ) -> DataFrame:
        """Pass ``df`` through, incrementing each counter per row (matching ``where``, if given)."""
        observation = Observation()
        self._steps.append((names, observation))
        row_count = F.count(lit(1)) if where is None else F.count(when(where, 1))
        return df.observe(observation, row_count.alias("rows"))

    def drop(self, df: DataFrame, where: Column, *names: str) -> DataFrame:
        """Drop rows for which ``where`` is true, incrementing each counter per dropped row."""
        should_drop = where.eqNullSafe(True)
        return self.count(df, *names, where=should_drop).filter(~should_drop)

    def values(self) -> dict[str, int]:
        """Return counter values by name. Blocks until an action has run on the observed rows."""
        totals = Counter()
        for names, observation in self._steps:
            totals.update(dict.fromkeys(names, observation.get["rows"]))
        return dict(totals)


def counters_to_df(spark: SparkSession, values: dict[str, int]) -> DataFrame:
    """Convert counter values to a DataFrame of ``counter_name`` and ``counter_value``."""
    rows = [
        struct(lit(name).alias("counter_name"), expr(f"{value}L AS counter_value"))
        for name, value in values.items()
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*rows)))
