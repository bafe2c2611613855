"""Column expressions and joins shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    nullif,
    regexp_count,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tidegate.llm.memory import release_memory
from tidegate.llm.texts import TextBatch
from tidegate.plans.joins import fits_broadcast

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"

# Sentinel for null ids, since tasks handle ids as non-nullable integers.
NULL_ID = 2**63 - 1

# Documents are keyed by id and text hash, so ids may be null or duplicated.
DOC_KEY_COLUMNS = ["id", "digest"]

TextFunction = Callable[[TextBatch], dict[str, np.ndarray | pa.Array]]


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(f"{NON_WHITESPACE_PATTERN}+")), lit(0)).cast(
        "bigint"
    )


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("binary"), lit(b""))


def non_null_id() -> Column:
    """Return ``doc_id`` aliased as ``id``, with nulls replaced by ``NULL_ID``."""
    return coalesce(col("doc_id").cast("bigint"), lit(NULL_ID)).alias("id")


def nullable_id(column_name: str) -> Column:
    """Convert ``NULL_ID`` back to null, reversing :func:`non_null_id`."""
    return nullif(col(column_name), lit(NULL_ID))


def doc_key_exprs() -> list[Column]:
    """Return the expressions that compute a document's ``DOC_KEY_COLUMNS``."""
    return [non_null_id(), xxhash64(text_bytes()).alias("digest")]


def make_temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def join_doc_results(
    docs: DataFrame, results_df: DataFrame, sparse: bool = True
) -> tuple[DataFrame, str]:
    """Left-join ``results_df``, which must be unique on ``DOC_KEY_COLUMNS``, as a struct column.

    Returns the joined DataFrame and the struct column's name. ``sparse`` results, which cover only
    some documents, are broadcast if their measured size allows. Otherwise the texts are shuffled.
    """
    temp_column = make_temp_column_name()
    struct_df = results_df.select(struct(*results_df.columns).alias(temp_column))
    if sparse and fits_broadcast(results_df):
        struct_df = broadcast(struct_df)
    join_conditions = [
        column == col(temp_column)[key]
        for key, column in zip(DOC_KEY_COLUMNS, doc_key_exprs())
    ]
    return docs.join(struct_df, join_conditions, "left"), temp_column


def drop_known_duplicates(
    docs: DataFrame, is_duplicate: Column, key_columns: list[str]
) -> DataFrame:
    """Deduplicate on ``key_columns``, shuffling only the rows flagged by ``is_duplicate``."""
    return docs.where(~is_duplicate).union(
        docs.where(is_duplicate).dropDuplicates(key_columns)
    )


def with_text_columns(
    docs: DataFrame, schema: str, make_text_fn: Callable[[], TextFunction]
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF. Only ``text`` is sent to Python workers.

    ``make_text_fn`` is called once per task and returns the function to apply to each text batch.
    """
    struct_type = DataType.fromDDL(schema)
    fields = list(to_arrow_type(struct_type))

    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        text_fn = make_text_fn()
        for batch in batches:
            for result in map(text_fn, TextBatch.pieces(batch)):
                arrays = [pa.array(result[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
        release_memory()

    # Spark would inline a deterministic UDF into each filter on its result and evaluate it twice.
    udf_column = arrow_udf(compute_columns, struct_type).asNondeterministic()(
        text_bytes()
    )
    temp_column = make_temp_column_name()
    result_columns = {field: col(temp_column)[field] for field in struct_type.names}
    return (
        docs.withColumn(temp_column, udf_column)
        .withColumns(result_columns)
        .drop(temp_column)
    )
