"""Shared constants and helpers for jobs and queries over the feed, event and number tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tidegate.operators.count_windows import POSITION
from tidegate.sources.tables import FEED, read_table

FEED_KEY_COLUMNS = ["feed_key"]
USER_KEY_COLUMNS = ["user_id"]
ARRIVAL_ORDER = ["arrival_ms", "seq"]

# Predicates for feed rows that can be summed and events that can be assigned to a user's window.
HAS_KEY_AND_AMOUNT = "feed_key IS NOT NULL AND amount IS NOT NULL"
HAS_USER_AND_EVENT_TIME = "user_id IS NOT NULL AND event_ms IS NOT NULL"

PAIR_COLUMNS = ("left_seq", "right_seq", "left_amount", "right_amount")

# Name of the job-level input row counter.
ROW_COUNTER = "num-lines"


def read_feeds(spark: SparkSession, *paths: str) -> list[DataFrame]:
    """Read each of ``paths`` using the ``FEED`` schema."""
    return [read_table(spark, path, FEED) for path in paths]


def count_window_aggregates() -> list[Column]:
    """Return aggregates for a count window's first and last ``seq`` and its sum of ``num``."""
    return [
        expr(f"min_by(seq, {POSITION}) AS first_seq"),
        expr(f"max_by(seq, {POSITION}) AS last_seq"),
        expr("sum(num) AS total"),
    ]
