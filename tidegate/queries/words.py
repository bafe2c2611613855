"""Word counts that route words longer than five characters to a side output."""

from pyspark.sql import DataFrame, SparkSession

from tidegate.jobs import words as jobs
from tidegate.sources.tables import table_path
from tidegate.storage import scratch_path


def _word_counts_sql(table: str, text_column: str) -> str:
    # Unicode lowercases the dotted capital I to two characters; DuckDB's ``lower`` returns one.
    lowercase_expr = f"lower(replace({text_column}, chr(304), 'i' || chr(775)))"
    return f"""
SELECT if(length(token) > 5, 'rejected', 'main') AS route,
       if(length(token) > 5, 'rejected: ' || token, token) AS word, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all({lowercase_expr}, '[a-z0-9_]+')) AS token FROM {table})
GROUP BY token"""


def word_count_side_output_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the stored text lines for both the main and side outputs."""
    lines_path = table_path(data_dir, "text_lines")
    return jobs.count_words(spark, lines_path, scratch_path(spark, "line-words"))


LINE_WORD_COUNTS_SQL = _word_counts_sql("text_lines", "line_text")


def stream_word_count_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count words in streamed documents for both the main and side outputs."""
    documents_path = table_path(data_dir, "documents")
    return jobs.keep_word_counts(
        spark, documents_path, scratch_path(spark, "document-words")
    )


DOCUMENT_WORD_COUNTS_SQL = _word_counts_sql("documents", "text")
