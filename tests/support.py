"""Helpers for building small inputs and comparing results as multisets."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def _to_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    fields = {
        name: _ARROW_TYPES[type_name]
        for name, type_name in map(str.split, schema.split(","))
    }
    return pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )


def create_session_with_conf(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    """Create a new session with the given configuration, leaving ``spark`` unchanged."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from literal rows."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def write_rows(path: Path | str, schema: str, rows: Iterable[tuple]) -> str:
    """Write literal rows as one Parquet file and return its path."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)
    return str(path)


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset, converting arrays to tuples."""
    local_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in local_rows
    )


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``actual_df`` has the same columns and rows as the query, ignoring row order."""
    columns, rows = run_sql(data_dir, sql)
    assert actual_df.columns == columns
    assert to_multiset(actual_df) == to_multiset(rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def sum_plan_metric(df: DataFrame, node_prefix: str, metric_name: str) -> int:
    """Sum a metric over plan nodes whose names start with ``node_prefix``.

    ``df`` must already have been collected.
    """
    total = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    visited = set()
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.id() not in visited:
            visited.add(node.id())
            stack += [node.children().apply(i) for i in range(node.children().size())]
            if node.nodeName().startswith(node_prefix):
                total += node.metrics().apply(metric_name).value()
    return total
