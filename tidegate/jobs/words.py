"""Batch and streaming word count jobs with a side output for long words."""

from pyspark.sql import DataFrame, SparkSession

from tidegate.functions.text import ASCII_WORD_PATTERN
from tidegate.operators.routing import (
    MAIN_ROUTE,
    REJECTED_ROUTE,
    route_words,
    union_all,
    word_counts,
)
from tidegate.sinks.tables import write_batch, write_table
from tidegate.sources.files import read_text_lines
from tidegate.sources.tables import DOCUMENTS, TEXT_LINES, read_table
from tidegate.storage import cached
from tidegate.streaming.job import StreamJob, StreamOptions


def count_words(
    spark: SparkSession,
    lines: str,
    output: str,
    max_length: int = 5,
    pattern: str = ASCII_WORD_PATTERN,
    text_files: bool = False,
) -> DataFrame:
    """Write word counts to ``route=main``, or ``route=rejected`` for words over ``max_length``.

    ``lines`` is the path to a table of lines, or to a text file directory if ``text_files`` is set.
    """
    lines_df = (
        read_text_lines(spark, lines)
        if text_files
        else read_table(spark, lines, TEXT_LINES)
    )
    routed_df = route_words(word_counts(lines_df, "line_text", pattern), max_length)
    return write_table(routed_df, output, partition_by=["route"]).select(
        *routed_df.columns
    )


def keep_word_counts(
    spark: SparkSession,
    documents: str,
    output: str,
    max_length: int = 5,
    pattern: str = ASCII_WORD_PATTERN,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Upsert running word counts from a document stream into ``main`` and ``rejected``."""
    job = StreamJob(spark, output, options, max_length=max_length, pattern=pattern)
    routes = (MAIN_ROUTE, REJECTED_ROUTE)
    aggregations = {"occurrences": "sum"}
    tables = {
        route: job.upsert_table(route, ["route", "word"], combine=aggregations)
        for route in routes
    }

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            route_words(word_counts(batch_df, "text", pattern), max_length)
        ) as counts_df:
            updates = {
                tables[route]: counts_df.filter(counts_df["route"] == route)
                for route in routes
            }
            write_batch(spark, updates, batch_id)

    job.run(job.read(documents, DOCUMENTS), upsert_counts)
    return union_all(*[table.read() for table in tables.values()])
