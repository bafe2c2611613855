"""Corpus operators with production settings, run on a directory with one ``NAME.parquet`` per table.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic) and ``benchmark`` (item_id, text). Where a result, or its exactly computed columns, can be
expressed in SQL, the equivalent DuckDB SQL follows the query.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, sha2, size

from tidegate.llm.decontamination import flag_contamination
from tidegate.llm.jaccard_join import similar_groups
from tidegate.llm.language_model import score_documents
from tidegate.llm.line_dedup import remove_repeated_lines
from tidegate.llm.mixing import cycling_weights, plan_mix
from tidegate.llm.quality_classifier import fit_ordinal_model
from tidegate.llm.quality_rules import fit_label_model, with_text_signals
from tidegate.llm.substring_dedup import remove_repeated_substrings
from tidegate.llm.token_files import read_documents, write_tokens
from tidegate.llm.toxicity import fit_toxicity_model
from tidegate.sources.tables import table_path
from tidegate.storage import materialize, scratch_path

TOKEN_DIR_SETTING = "spark.tidegate.tokenDir"
TOKENIZER_FILE = "word_bpe_49k.json"
END_TOKEN_ID = 1

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def assign_fold(num_folds: int) -> Column:
    """Assign each row to one of ``num_folds`` folds by the CRC32 of its ``doc_id``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one of five label folds from training."""
    docs = read(spark, data_dir, "documents")
    is_held_out = assign_fold(5) == 0
    model = fit_toxicity_model(
        docs, read(spark, data_dir, "labels").filter(~is_held_out)
    )
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        "predicted",
        "n_hits",
        "n_mentions",
    )


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a data mix with source weights 1, 2, 3, 1, ... and at most three epochs per source."""
    return plan_mix(docs, cycling_weights([1, 2, 3]), share=1.0, max_epochs=3)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix takes from each document."""
    return plan_standard_mix(read(spark, data_dir, "documents")).drop("digest")


MIX_TARGETS_SQL = f"""
WITH sized AS (SELECT doc_id, source, len({_WORDS_SQL}) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized GROUP BY source),
levels AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER smaller - source_size))
        / (sum(weight) OVER () - sum(weight) OVER smaller + weight) AS level
    FROM sources
    WINDOW smaller AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING))
SELECT doc_id, size, source_size,
    least(weight * (SELECT max(level) FROM levels), 3 * source_size) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a bigram model trained on six of seven folds."""
    return score_documents(
        read(spark, data_dir, "documents"), training=assign_fold(7) != 2
    )


def round_trip_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write ``docs`` as token files, then read them back and return per-document metadata.

    Files are written to the new directory set by ``spark.tidegate.tokenDir``, or to scratch space
    if it is unset.
    """
    spark = docs.sparkSession
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    output_path = spark.conf.get(TOKEN_DIR_SETTING, None) or scratch_path(
        spark, "tokens"
    )
    write_tokens(docs, output_path, tokenizer_path, END_TOKEN_ID, word_by_word=True)
    return read_documents(spark, output_path, with_ids=False)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's location, length and checksum in the corpus token files."""
    return round_trip_tokens(read(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items contained in each document."""
    docs = read(spark, data_dir, "documents")
    items = read(spark, data_dir, "benchmark")
    flagged = flag_contamination(docs, items, min_containment=0.8, shingle_words=5)
    return flagged.select("doc_id", "contaminated", "containment", "matches")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes and summarize the result per document."""
    return remove_repeated_substrings(
        read(spark, data_dir, "documents"), min_bytes=400
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def fit_and_grade_documents(docs: DataFrame, data_dir: str) -> DataFrame:
    """Grade ``docs`` 0 (junk), 1 (well written but toxic) or 2 (good), and select 1 and above.

    The model is trained on the labelled documents in the data directory.
    """
    train_docs, labels = (
        read(docs.sparkSession, data_dir, name) for name in ("documents", "labels")
    )
    grade = expr(
        "CASE WHEN quality = 0 THEN 0 WHEN quality = 1 THEN 2 - toxic END AS grade"
    )
    model = fit_ordinal_model(train_docs, labels.select("doc_id", grade), grades=3)
    return model.grade(docs, min_grade=1)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, keep probability and keep decision."""
    docs = fit_and_grade_documents(read(spark, data_dir, "documents"), data_dir)
    return docs.selectExpr(
        "doc_id", "expected_grade", "p_selected AS p_kept", "selected AS kept"
    )


def repeated_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of 3 lines or 50 words and whole documents, keeping the first occurrence."""
    cleaned = remove_repeated_lines(
        read(spark, data_dir, "documents"), min_run=3, min_words=50
    )
    return cleaned.select("doc_id", "n_lines", "n_removed_lines", "text")


DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')),
filled AS (
    SELECT doc_id, number, trim(line, concat(' ', chr(9), chr(11), chr(12), chr(13))) AS content,
        len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS words
    FROM lines WHERE content <> ''),
ahead AS (
    SELECT doc_id, list(number) OVER three AS numbers, list(content) OVER three AS contents,
        list(words) OVER three AS sizes, count(*) OVER (PARTITION BY doc_id) AS n_filled
    FROM filled
    WINDOW three AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)),
runs AS (
    SELECT doc_id, numbers[1] AS head, numbers[n] AS tail, contents[1:n] AS run
    FROM ahead, range(1, 4) AS lengths(n)
    WHERE n <= len(numbers) AND (n = 3 OR n = n_filled OR list_sum(sizes[1:n]) >= 50)),
later AS (
    SELECT * FROM runs
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, head) > 1),
judged AS (
    SELECT *, EXISTS (
        FROM later WHERE later.doc_id = lines.doc_id AND number BETWEEN head AND tail) AS removed
    FROM lines)
SELECT doc_id, count(number) AS n_lines, count(*) FILTER (removed) AS n_removed_lines,
    coalesce(
        string_agg(line, chr(10) ORDER BY number) FILTER (NOT removed), min(left(text, 0))) AS text
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.8 on five-word shingles."""
    docs = read(spark, data_dir, "documents")
    return similar_groups(docs, threshold=0.8, shingle_words=5).drop("digest")


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text signals and check each document against two hard limits and the label model."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    signals = materialize(with_text_signals(docs).drop("text"), "text-signals")
    fails_limits = expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    flag_cols = [
        fails_limits.alias("base_failed"),
        (col("kept") & ~fails_limits).alias("kept"),
    ]
    scored = fit_label_model(signals).judge(signals)
    return scored.select("doc_id", *count_cols, *flag_cols, "p_good", "objections")


TEXT_SIGNALS_SQL = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, {_WORDS_SQL} AS words,
        list_filter(string_split(coalesce(text, ''), chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM numbered),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
        range(5) AS steps(step)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - list_unique(lines) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""
