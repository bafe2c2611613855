"""Spark sessions for running the library in local mode."""

import os

from pyspark.sql import SparkSession

_FILE_SYSTEM_CHECKPOINTS = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"

# Favor throughput over short GC pauses. A larger initial heap and metaspace (for generated
# classes) avoid the full GCs that the JVM would otherwise run as it grows.
_THROUGHPUT_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:InitialRAMPercentage=10 -XX:MetaspaceSize=512m"
)

# In local mode, query planning and small checkpoint files cost more than processing the data.
# These settings reduce that overhead without affecting results.
_LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": _FILE_SYSTEM_CHECKPOINTS,
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": _THROUGHPUT_JVM_OPTIONS,
}


def get_local_session(
    cores: int | str = "*", settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a local session with eight shuffle partitions; ``settings`` override the defaults."""
    config = {
        "spark.sql.shuffle.partitions": "8",
        **_LOCAL_SETTINGS,
        **(settings or {}),
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("tidegate")
    return builder.config(map=config).getOrCreate()


def get_cli_session() -> SparkSession:
    """Return the active or ``spark-submit`` session, falling back to a local session."""
    if SparkSession.getActiveSession() or "PYSPARK_GATEWAY_PORT" in os.environ:
        return SparkSession.builder.getOrCreate()
    return get_local_session()
