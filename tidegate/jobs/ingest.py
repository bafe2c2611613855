"""Jobs that ingest data from text files and external stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, flatten

from tidegate.functions.lists import array_to_string, collect_ordered_list
from tidegate.jobs.common import HAS_KEY_AND_AMOUNT, FEED_KEY_COLUMNS
from tidegate.operators.routing import connect, all_not_null
from tidegate.sinks.tables import write_partitioned
from tidegate.sources.files import CORRUPT_RECORD_COLUMN, read_csv, read_json_lines
from tidegate.sources.loaders import ShardLoader, load_shards
from tidegate.sources.tables import FEED, KEY_DIMENSION


def ingest_feed_files(
    spark: SparkSession, left_csv: str, right_json: str, output: str
) -> DataFrame:
    """Validate a CSV feed and a JSON Lines feed and write them to one typed table.

    Rows that match the schema and have a non-null key and amount go to ``output=accepted``, and the
    rest to ``output=rejected``. Returns the rows of both partitions.
    """
    feeds = {
        "left": read_csv(spark, left_csv, FEED),
        "right": read_json_lines(spark, right_json, FEED),
    }
    output_label = expr(
        f"if({HAS_KEY_AND_AMOUNT} AND {CORRUPT_RECORD_COLUMN} IS NULL, 'accepted', 'rejected')"
    )
    return write_partitioned(
        connect(feeds, tag="side"), output_label, output
    ).selectExpr(
        "side",
        "seq",
        *FEED_KEY_COLUMNS,
        "amount",
        "arrival_ms",
        "output = 'accepted' AS accepted",
    )


def load_key_dimension(shards: DataFrame, loader: ShardLoader) -> DataFrame:
    """Load a sharded key dimension and return each key's ``row_count`` and sorted ``dim_values``."""
    dimension_df = load_shards(shards, loader, KEY_DIMENSION).filter(
        all_not_null(*FEED_KEY_COLUMNS)
    )
    repeated_values = expr("array_repeat(dim_value, int(copies))")
    sorted_values = flatten(
        collect_ordered_list(
            repeated_values, ["dim_value"], where=all_not_null("dim_value")
        )
    )
    return (
        dimension_df.groupBy(*FEED_KEY_COLUMNS, "dim_value")
        .agg(expr("count(*) AS copies"))
        .groupBy(*FEED_KEY_COLUMNS)
        .agg(
            expr("sum(copies) AS row_count"),
            array_to_string(sorted_values).alias("dim_values"),
        )
    )
