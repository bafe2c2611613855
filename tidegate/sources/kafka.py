"""Read and write Kafka topics using the log table schema.

Locations have the form ``kafka://host:port[,host:port]``. Spark's ``spark-sql-kafka-0-10`` package
must be on the classpath.
"""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

SCHEME = "kafka://"
EARLIEST = "earliest"
LATEST = "latest"

# ``EARLIEST``, ``LATEST``, a single offset for all partitions, or a partition-to-offset mapping.
Offsets = str | int | Mapping[int, int]


def is_kafka(location: str) -> bool:
    """Return whether a log location refers to Kafka brokers rather than a Parquet directory."""
    return location.startswith(SCHEME)


def require_partition_offsets(offsets: int | Mapping[int, int]) -> Mapping[int, int]:
    """Validate that offsets are given per partition, as the connector requires, and return them."""
    if isinstance(offsets, int):
        raise ValueError("Kafka needs an offset for each partition, such as 0=120,1=75")
    return offsets


def reader_options(
    location: str,
    topic: str | None,
    start: Offsets = EARLIEST,
    stop: Offsets | None = None,
    skip_lost: bool = False,
) -> dict[str, str]:
    """Build connector options for ``topic``, or for all topics if it is ``None``.

    Out-of-range offsets fail the read. With ``skip_lost``, it resumes from the earliest offset.
    """

    def serialize_offsets(offsets: Offsets) -> str:
        if isinstance(offsets, str):
            return offsets
        if topic is None:
            raise ValueError("offsets per partition need a topic")
        return json.dumps({topic: dict(require_partition_offsets(offsets))})

    return {
        "kafka.bootstrap.servers": location.removeprefix(SCHEME),
        **({"subscribePattern": ".*"} if topic is None else {"subscribe": topic}),
        "startingOffsets": serialize_offsets(start),
        **({} if stop is None else {"endingOffsets": serialize_offsets(stop)}),
        "failOnDataLoss": str(not skip_lost).lower(),
    }


def to_log_schema(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the log table schema."""
    return records.selectExpr(
        "topic",
        "bigint(`partition`) AS partition_id",
        "`offset` AS msg_offset",
        "`timestamp` AS logged_at",
        "key AS msg_key",
        "value AS payload",
    )


def read_topic(
    spark: SparkSession,
    location: str,
    topic: str | None,
    start: Offsets,
    stop: Offsets,
    skip_lost: bool = False,
) -> DataFrame:
    """Batch-read the messages in the offset range ``[start, stop)`` of each partition."""
    options = reader_options(location, topic, start, stop, skip_lost)
    return to_log_schema(spark.read.format("kafka").options(**options).load())


def stream_topic(
    spark: SparkSession,
    location: str,
    topic: str | None,
    start: Offsets,
    batch_messages: int,
    skip_lost: bool = False,
) -> DataFrame:
    """Stream messages from ``start``, with at most ``batch_messages`` per micro-batch."""
    options = reader_options(location, topic, start, skip_lost=skip_lost)
    reader = spark.readStream.format("kafka").option(
        "maxOffsetsPerTrigger", batch_messages
    )
    return to_log_schema(reader.options(**options).load())


def publish_messages(messages: DataFrame, location: str, topic: str) -> None:
    """Publish each ``payload`` without a key. Kafka assigns partitions and offsets."""
    options = {"kafka.bootstrap.servers": location.removeprefix(SCHEME), "topic": topic}
    messages.selectExpr("payload AS value").write.format("kafka").options(
        **options
    ).save()
