"""Corpus-wide deduplication of runs of consecutive lines, using only DataFrame functions.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum line hash in every window of
``min_run`` lines, so identical runs of that length always share a fingerprint at the same offset.
Shorter runs are covered by also fingerprinting every long line, and every line of documents with
fewer than ``min_run`` lines. Positions that share a fingerprint are extended in both directions and
compared with the first occurrence of the same content. This avoids a pairwise self-join, no matter
how often a line occurs.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    count,
    expr,
    flatten,
    lit,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tidegate.arguments import require_positive
from tidegate.llm.columns import (
    DOC_KEY_COLUMNS,
    WHITESPACE_PATTERN,
    join_doc_results,
    doc_key_exprs,
    make_temp_column_name,
)
from tidegate.plans.joins import lookup_join
from tidegate.storage import ScratchSpace, materialize

_TRIM_CHARS = " \t\v\f\r"
_RUNS_TYPE = "array<struct<first: int, last: int>>"


def remove_repeated_lines(
    docs: DataFrame, min_run: int = 3, min_words: int = 50
) -> DataFrame:
    """Remove duplicate runs of lines from ``docs``, keeping the first occurrence.

    A run qualifies if it has at least ``min_run`` lines or at least ``min_words`` words. A document
    with exactly the same lines as an earlier one has them removed regardless of its length.

    Occurrences are ordered by document id, then by starting line in the input. Comparison ignores
    leading and trailing whitespace and skips blank lines, but blank lines inside a duplicate run
    are removed with it. The result replaces ``text`` with the remaining text and adds ``n_lines``,
    ``n_removed_lines`` and ``removed_runs`` (with 1-based line numbers).

    Null and empty texts are unchanged and have zero lines. Ties on id are broken by a hash of the
    text. Rows with the same id and text are treated as one document and get the same result. Other
    columns are passed through, and empty input produces empty output.
    """
    require_positive(min_run=min_run, min_words=min_words)
    with ScratchSpace(docs.sparkSession, "line-dedup") as scratch:
        fingerprints = scratch.table(_fingerprint_lines(docs, min_run, min_words))
        duplicate_keys = (
            fingerprints.groupBy("fingerprint")
            .count()
            .filter("count > 1")
            .drop("count")
        )
        matches = lookup_join(
            fingerprints, scratch.table(duplicate_keys), ["fingerprint"]
        )
        windows = scratch.table(_extend_matches(matches, min_run, min_words))

        position = struct(*DOC_KEY_COLUMNS, "first")
        earliest = windows.groupBy("content").agg(
            F.min(position).alias("earliest"), count("*").alias("times")
        )
        earliest = scratch.table(earliest.filter("times > 1").drop("times"))
        duplicates = lookup_join(windows, earliest, ["content"]).filter(
            position > col("earliest")
        )
        runs = materialize(_merged(duplicates), "repeated-lines")
    return _remove_runs(docs, runs)


def _fingerprint_lines(docs: DataFrame, min_run: int, min_words: int) -> DataFrame:
    """Return one row per fingerprinted line, with the context lines needed to extend a match."""

    def to_line_struct(line: Column, index: Column) -> Column:
        # Cap the split at min_words, since higher word counts do not affect the result.
        n_words = size(split(line, f"{WHITESPACE_PATTERN}+", min_words)).alias("words")
        fields = n_words, xxhash64(line).alias("hash"), (index + 1).alias("number")
        return when(line != "", struct(*fields))

    trimmed = transform(split("text", "\n"), lambda line: btrim(line, lit(_TRIM_CHARS)))
    nonblank = array_compact(transform(trimmed, to_line_struct))
    lines = docs.select(*doc_key_exprs(), nonblank.alias("lines"))

    window_hashes = f"slice(lines, start, {min_run}).hash"
    min_positions = f"""transform(
        sequence(1, size(lines) - {min_run - 1}),
        start -> int(start - 1 + array_position({window_hashes}, array_min({window_hashes}))))"""
    # A run shorter than min_run can only reach min_words if some line has at least this many words.
    min_line_words = math.ceil(min_words / max(min_run - 1, 1))
    all_positions = "transform(lines, (line, index) -> index + 1)"
    long_positions = f"filter({all_positions}, at -> element_at(lines, at).words >= {min_line_words})"
    positions = f"if(size(lines) < {min_run}, {all_positions}, array_union({min_positions}, {long_positions}))"
    context_start = f"greatest(at - {min_run - 1}, 1)"
    fingerprints = f"""transform({positions}, at -> named_struct(
        'fingerprint', element_at(lines, at).hash,
        'around', slice(lines, {context_start}, at + {min_run} - {context_start})))"""
    return lines.selectExpr(*DOC_KEY_COLUMNS, f"inline({fingerprints})")


def _extend_matches(matches: DataFrame, min_run: int, min_words: int) -> DataFrame:
    """Extend each match in both directions into all qualifying runs of up to ``min_run`` lines."""
    candidate_runs = f"""flatten(transform(sequence(1, least(size(around), {min_run})), n ->
        transform(sequence(1, size(around) - n + 1), start -> slice(around, start, n))))"""
    # A full window is anchored on its minimum hash, and a shorter run on its longest line.
    # A shorter run spans all of ``around`` only if it is the whole document.
    qualifies = f"""if(size(run) = {min_run}, array_min(run.hash) = fingerprint,
        array_max(run).hash = fingerprint AND (size(run) = size(around)
            OR aggregate(run, 0L, (total, line) -> total + line.words) >= {min_words}))"""
    extensions = f"""transform(filter({candidate_runs}, run -> {qualifies}), run -> named_struct(
        'content', xxhash64(run.hash),
        'first', element_at(run, 1).number,
        'last', element_at(run, -1).number))"""
    return matches.selectExpr(*DOC_KEY_COLUMNS, f"inline({extensions})")


def _merged(windows: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent windows into maximal ``runs``.

    Comparing neighbours in sort order is sufficient: if a window is nested in another, the input
    also contains its extension to the end of the outer window.
    """
    windows_by_doc = windows.groupBy(*DOC_KEY_COLUMNS).agg(
        expr("sort_array(collect_list(struct(first, last))) AS found")
    )
    starts = (
        "filter(found, (each, i) -> i = 0 OR each.first > get(found, i - 1).last + 1)"
    )
    ends = (
        "filter(found, (each, i) -> nvl(get(found, i + 1).first > each.last + 1, true))"
    )
    runs = f"zip_with({starts}, {ends}, (a, z) -> struct(a.first AS first, z.last AS last))"
    return windows_by_doc.selectExpr(*DOC_KEY_COLUMNS, f"{runs} AS runs")


def _remove_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    joined, result_col = join_doc_results(docs, runs)
    removed_runs = coalesce(col(result_col)["runs"], array().cast(_RUNS_TYPE))
    lines_col = make_temp_column_name()

    def slice_between(prev_end: Column, next_start: Column) -> Column:
        return F.slice(lines_col, prev_end + 1, next_start - prev_end - 1)

    gaps = zip_with(
        array_prepend(removed_runs["last"], 0),
        array_append(removed_runs["first"], size(lines_col) + 1),
        slice_between,
    )
    deduped_text = array_join(flatten(gaps), "\n")
    output_columns = {
        "text": when(size(removed_runs) > 0, deduped_text).otherwise(col("text")),
        "n_lines": when(col("text") != "", size(lines_col)).otherwise(0).cast("bigint"),
        "n_removed_lines": aggregate(
            removed_runs,
            lit(0).cast("bigint"),
            lambda acc, run: acc + run["last"] - run["first"] + 1,
        ),
        "removed_runs": removed_runs,
    }
    return (
        joined.withColumn(lines_col, split("text", "\n"))
        .withColumns(output_columns)
        .drop(result_col, lines_col)
    )
