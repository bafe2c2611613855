"""Operators that union inputs and split outputs. All support batch and streaming DataFrames."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat, explode, expr, length, lit, when

from tidegate.functions.text import ASCII_WORD_PATTERN, tokens

ORIGIN = "origin"

# The two word count routes, and the prefix added to each word on the rejected route.
MAIN_ROUTE = "main"
REJECTED_ROUTE = "rejected"
REJECTED_PREFIX = "rejected: "


def all_not_null(*names: str) -> Column:
    """Test that all named columns are non-null. Unlike ``dropna``, this pushes down to Parquet."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in names))


def require_same_schema(*inputs: DataFrame) -> None:
    """Raise unless all inputs have the same column names and types, in any order."""
    schemas = [dict(df.dtypes) for df in inputs]
    for schema in schemas[1:]:
        if schema != schemas[0]:
            raise ValueError(f"the inputs' schemas differ: {schemas[0]} and {schema}")


def union_all(*inputs: DataFrame) -> DataFrame:
    """Union inputs with the same schema, keeping duplicates. Types are checked, never coerced."""
    require_same_schema(*inputs)
    return reduce(DataFrame.unionByName, inputs)


def connect(inputs: Mapping[str, DataFrame], tag: str = ORIGIN) -> DataFrame:
    """Union inputs whose schemas may differ, storing each input's name in the column ``tag``.

    Columns missing from an input are filled with nulls.
    """
    tagged = [df.withColumn(tag, lit(name)) for name, df in inputs.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def split_outputs(
    df: DataFrame, routes: Mapping[str, Column], default: str
) -> dict[str, DataFrame]:
    """Send each row to the first matching route, or to the output ``default`` if none match."""
    route = coalesce(*[when(cond, name) for name, cond in routes.items()], lit(default))
    return {name: df.filter(route == name) for name in (*routes, default)}


def word_counts(
    df: DataFrame, text_col: str, pattern: str = ASCII_WORD_PATTERN
) -> DataFrame:
    """Count the ``occurrences`` of each ``word`` in ``text_col``."""
    words = df.select(explode(tokens(text_col, pattern)).alias("word"))
    return words.groupBy("word").agg(expr("count(*) AS occurrences"))


def route_words(counts: DataFrame, max_length: int) -> DataFrame:
    """Add ``route`` to word counts. Words over ``max_length`` go to a side output with a prefix."""
    within_limit = length("word") <= max_length
    return counts.select(
        when(within_limit, MAIN_ROUTE).otherwise(REJECTED_ROUTE).alias("route"),
        concat(when(within_limit, "").otherwise(REJECTED_PREFIX), "word").alias("word"),
        "occurrences",
    )
