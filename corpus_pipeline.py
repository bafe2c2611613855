"""Corpus pipeline that filters, deduplicates, decontaminates, mixes and tokenizes raw documents.

``sf_dir`` contains ``documents``, ``labels`` and ``benchmark``; see :mod:`tidegate.llm.queries`.
Token files are written to a new directory at ``spark.tidegate.tokenDir``, or scratch space if unset.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tidegate.llm.decontamination import flag_contamination
from tidegate.llm.jaccard_join import keep_first_of_groups, similar_groups
from tidegate.llm.mixing import apply_mix
from tidegate.llm.queries import (
    fit_and_grade_documents,
    read,
    plan_standard_mix,
    round_trip_tokens,
)
from tidegate.storage import ScratchSpace, materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including all null and empty texts."""
    return (
        fit_and_grade_documents(docs, sf_dir)
        .filter("selected")
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row (smallest ID) per near-duplicate group. All texts without words are kept."""
    return keep_first_of_groups(docs.select(*DOCUMENT_COLUMNS), similar_groups(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that contains a benchmark item. Null and empty texts are kept."""
    flagged_df = flag_contamination(docs, read(spark, sf_dir, "benchmark"))
    return flagged_df.filter("NOT contaminated").select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and truncate rows to meet each source's budget. Texts without words are dropped."""
    mixed_df = apply_mix(docs.select(*DOCUMENT_COLUMNS), plan_standard_mix(docs))
    n_chars = when(col("is_cut"), length("text")).otherwise(col("n_chars"))
    return mixed_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row, including repeats, to token files and return its position and checksum."""
    return round_trip_tokens(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_output", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents, materializing each stage's output for the next.

    Every stage accepts nulls in any column, duplicate rows and empty tables, and drops columns
    that are not in ``DOCUMENT_COLUMNS``.
    """
    docs = read(spark, sf_dir, "documents")
    *filter_stages, (_, encode) = STAGES
    with ScratchSpace(spark, "corpus") as scratch:
        for _, stage in filter_stages:
            docs, previous_docs = scratch.table(stage(spark, docs, sf_dir)), docs
            scratch.release(previous_docs)
        return materialize(encode(spark, docs, sf_dir), "corpus-index")
