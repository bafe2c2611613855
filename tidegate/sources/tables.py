"""Input table schemas and the readers that apply them."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

ACTIONS = (
    "seq bigint, user_id bigint, item_id bigint, category string, client_ip string, "
    "action_name string, event_ms bigint, arrival_ms bigint"
)
LOG = (
    "topic string, partition_id bigint, msg_offset bigint, logged_at timestamp, "
    "msg_key binary, payload binary"
)
REPLAY_RANGES = "range_id bigint, topic string, partition_id bigint, start_offset bigint, stop_offset bigint"
FEED = "seq bigint, feed_key string, amount int, arrival_ms bigint"
KEY_DIMENSION = "feed_key string, dim_value int"
ITEM_DIMENSION = "item_id bigint, shelf string, price_cents int"
TICKS = "seq bigint, feed_key string, event_ms bigint"
NUMBERS = "seq bigint, num int"
TEXT_LINES = "file_name string, line_text string"
DOCUMENTS = "doc_id bigint, text string"

SCHEMAS = {
    "user_actions": ACTIONS,
    "behavior_log": LOG,
    "replay_ranges": REPLAY_RANGES,
    "left_feed": FEED,
    "right_feed": FEED,
    "key_dimension": KEY_DIMENSION,
    "item_dimension": ITEM_DIMENSION,
    "key_ticks": TICKS,
    "number_feed": NUMBERS,
    "text_lines": TEXT_LINES,
    "documents": DOCUMENTS,
}

_SCHEMA_INFERENCE_ERROR = "UNABLE_TO_INFER_SCHEMA"


def require_columns(spark: SparkSession, path: str, schema: str) -> None:
    """Raise if stored files lack a declared column, which Spark would silently read as null."""
    try:
        actual_columns = {name.lower() for name in spark.read.parquet(path).columns}
    except AnalysisException as error:
        if error.getCondition() == _SCHEMA_INFERENCE_ERROR:
            return
        raise
    missing = [
        name
        for name in DataType.fromDDL(schema).names
        if name.lower() not in actual_columns
    ]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema."""
    require_columns(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load table ``name`` from ``data_dir``."""
    return read_table(spark, table_path(data_dir, name), SCHEMAS[name])


def feed_paths(data_dir: str) -> tuple[str, str]:
    """Return the paths of the left and right feeds in ``data_dir``."""
    return table_path(data_dir, "left_feed"), table_path(data_dir, "right_feed")


def load_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the left and right feeds from ``data_dir``."""
    return load(spark, data_dir, "left_feed"), load(spark, data_dir, "right_feed")
