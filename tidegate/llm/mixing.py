"""Weighted mixing of data sources, using only DataFrame functions.

Each source gets a word budget and is repeated for as many full epochs as fit. The remainder is
sampled from its documents in hash order, truncating the last one to meet the budget exactly.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    get,
    least,
    lit,
    sequence,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tidegate.arguments import require_non_negative, require_positive
from tidegate.llm.columns import (
    DOC_KEY_COLUMNS,
    NON_WHITESPACE_PATTERN,
    WHITESPACE_PATTERN,
    join_doc_results,
    doc_key_exprs,
    nullable_id,
    drop_known_duplicates,
    non_null_id,
    word_count,
)
from tidegate.llm.prefix_sums import with_exclusive_prefix_sum
from tidegate.plans.joins import lookup_join
from tidegate.storage import ScratchSpace, materialize

# Adds a ``weight`` column to a table with one row per ``source``.
Weighting = Callable[[DataFrame, ScratchSpace], DataFrame]


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Weight sources by name, falling back to ``default``. ``None`` matches the null source."""
    require_non_negative(weight=min([default, *weights.values()]))

    def assign_weights(sources: DataFrame, scratch: ScratchSpace) -> DataFrame:
        weight_exprs = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn(
            "weight", coalesce(*weight_exprs, lit(float(default)))
        )

    return assign_weights


def cycling_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    require_non_negative(weight=min(weights))

    def assign_weights(sources: DataFrame, scratch: ScratchSpace) -> DataFrame:
        ranked = with_exclusive_prefix_sum(
            sources, [asc_nulls_last("source")], lit(1), "rank", scratch
        )
        weight_index = (col("rank") % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", lit([float(weight) for weight in weights])[weight_index]
        )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each document. Requires a ``source`` column.

    The total budget, ``share`` times the corpus word count, is split across sources by weight. Each
    target is capped at ``max_epochs`` times the source size; the excess is redistributed to other
    sources, or dropped if all are capped. The result has ``doc_id``, ``size``, ``source_size``,
    ``target``, ``taken`` (summed over epochs), ``source`` and ``digest`` (a hash of the text).
    Within each source, ``taken`` sums to the rounded target.

    Null is treated as a regular source. Null and empty texts have size 0 and are never sampled.
    Duplicate rows are counted separately. The plan is deterministic for the same rows and ``seed``,
    regardless of partitioning. Other columns are ignored, and empty input produces empty output.
    """
    require_positive(max_epochs=max_epochs)
    require_non_negative(share=share)
    doc_sizes = docs.select(
        *doc_key_exprs(),
        col("source").cast("string"),
        word_count(col("text")).alias("size"),
    )
    source_key = coalesce(concat(lit("="), "source"), lit("")).alias("source_key")
    order_by = ["source", xxhash64(lit(seed), *DOC_KEY_COLUMNS), *DOC_KEY_COLUMNS]
    with ScratchSpace(docs.sparkSession, "mixing") as scratch:
        doc_offsets = with_exclusive_prefix_sum(
            scratch.table(doc_sizes), order_by, col("size"), "before", scratch
        )
        doc_offsets = scratch.table(doc_offsets)
        sources = doc_offsets.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.min("before").alias("source_start")
        )
        sources = scratch.table(weighting(scratch.table(sources), scratch))
        target = _compute_source_target(sources, share, max_epochs).alias("target")
        budgets = sources.select(source_key, "source_size", "source_start", target)
        joined = lookup_join(
            doc_offsets.select("*", source_key), budgets, ["source_key"]
        )
        plan = joined.withColumns(
            {"doc_id": nullable_id("id"), "taken": _words_to_take()}
        )
        columns = [
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "digest",
        ]
        return materialize(plan.select(*columns), "mix-plan")


def _compute_source_target(sources: DataFrame, share: float, max_epochs: int) -> Column:
    """Compute targets by water-filling: raise words per unit weight until no new source is capped."""
    max_words = col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = col("weight") * level > max_words
        remaining = F.sum("source_size") * float(share) - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return least(col("weight") * level, max_words)
        level = next_level


def _words_to_take() -> Column:
    budget = "bigint(round(target))"
    remainder = f"{budget} % source_size - (before - source_start)"
    n_words = (
        f"({budget} div source_size) * size + least(size, greatest({remainder}, 0))"
    )
    return expr(f"if(source_size = 0, 0, {n_words})")


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit each row of ``docs`` once per ``epoch`` (0-based) in which ``plan`` samples it.

    Copies keep their ``doc_id``. If a source's budget ends mid-document, that text is truncated
    after the last word that fits and flagged with ``is_cut``. Rows with the same id, text and
    source are deduplicated, and all of their copies are generated from the remaining row.
    """
    grouped = plan.filter("taken > 0").groupBy(
        non_null_id(), "digest", "source", "size"
    )
    allocations = grouped.agg(F.sum("taken").alias("taken"), count("*").alias("rows"))
    by_source = collect_list(struct("source", "size", "taken", "rows")).alias(
        "by_source"
    )
    joined, result_col = join_doc_results(
        docs, allocations.groupBy(*DOC_KEY_COLUMNS).agg(by_source), sparse=False
    )

    source = col("source").cast("string")
    doc_plan = col(result_col)
    allocation = get(
        F.filter(
            doc_plan["by_source"], lambda entry: entry["source"].eqNullSafe(source)
        ),
        0,
    )
    sampled = joined.withColumn(result_col, allocation).filter(doc_plan.isNotNull())
    if not allocations.filter("rows > 1").isEmpty():
        sampled = drop_known_duplicates(
            sampled, doc_plan["rows"] > 1, ["doc_id", "text", "source"]
        )

    last_epoch = expr(f"int(({result_col}.taken - 1) div {result_col}.size)")
    remaining_words = doc_plan["taken"] - col("epoch") * doc_plan["size"]
    words = split("text", f"(?<={NON_WHITESPACE_PATTERN})(?={WHITESPACE_PATTERN})")
    truncated_text = array_join(F.slice(words, 1, remaining_words.cast("int")), "")
    return (
        sampled.withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn("is_cut", remaining_words < doc_plan["size"])
        .withColumn("text", when(col("is_cut"), truncated_text).otherwise(col("text")))
        .drop(result_col)
    )
