"""Text, CSV and JSON Lines file I/O with explicit schemas."""

import uuid

from pyspark.sql import DataFrame, SparkSession

CORRUPT_RECORD_COLUMN = "unreadable_record"

# RFC 4180 with a header line. An empty field is null and "" is the empty string.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files that round-trip losslessly through :func:`read_csv`."""
    df.write.options(**_CSV_DIALECT).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files, capturing records that do not match ``schema`` in ``CORRUPT_RECORD_COLUMN``.

    Values may span lines, so files are not splittable. Use multiple files for parallelism.
    """
    # Spark reads "" as null by default, so set nullValue to a sentinel that no file contains.
    options = {**_CSV_DIALECT, "multiLine": "true", "nullValue": uuid.uuid4().hex}
    return (
        _permissive_reader(spark, schema)
        .options(**options, enforceSchema="false")
        .csv(path)
    )


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON Lines, capturing lines that do not match ``schema`` in ``CORRUPT_RECORD_COLUMN``."""
    return _permissive_reader(spark, schema).json(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text files as rows of ``file_name`` and ``line_text``."""
    return spark.read.text(path).selectExpr("_metadata.file_name", "value AS line_text")


def _permissive_reader(spark: SparkSession, schema: str):
    reader = spark.read.schema(f"{schema}, {CORRUPT_RECORD_COLUMN} string")
    return reader.options(
        mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN
    )
