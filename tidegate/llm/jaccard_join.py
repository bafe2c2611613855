"""Exact Jaccard self-join on word shingles with adaptive prefix filtering, as groups or pairs.

Two similar sets must share one of their rarest shingles. Following Wang, Li and Feng, "Can We Beat
the Prefix Filtering?" (2012), each document's prefix is extended while that lowers its estimated
cost. Longer prefixes require correspondingly more shared tokens before a pair is verified.

Identical sets are deduplicated before the join, so exact duplicates never generate pairs. To find
groups, the documents containing each prefix token are first compared with a single pivot, which
merges most near-duplicates. The full prefix join then runs only between documents that are still in
different groups, so no edge that would change a group is lost.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from tidegate.llm.columns import (
    DOC_KEY_COLUMNS,
    join_doc_results,
    nullable_id,
    drop_known_duplicates,
    non_null_id,
)
from tidegate.llm.shingle_sets import PrefixRule, build_shingle_sets
from tidegate.operators.linking import find_connected_components
from tidegate.plans.grids import grid_join
from tidegate.plans.joins import lookup_join, salted_join
from tidegate.storage import ScratchSpace, materialize

_PREFIX_ENTRY_COLUMNS = ("node", "size", "reach", "level")


def similar_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    max_level: int = 4,
    chunk_bytes: int = 12 * 2**20,
) -> DataFrame:
    """Group documents into connected components linked by Jaccard similarity >= ``threshold``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle yields a
    single shingle of all its words. The result has ``doc_id``, ``n_shingles``, ``component_id``
    (the group's smallest id), ``component_size``, ``is_first`` (true for one row per group, the one
    with the smallest id) and ``digest`` (a hash of the text).

    Texts without words, including nulls, form singleton groups. Each row is a separate document
    even if ids are equal, and repeated rows count as exact duplicates. A group of null ids has a
    null id. Other columns are ignored, and empty input produces an empty result.
    """
    rule = PrefixRule.of(threshold, max_level)
    with ScratchSpace(docs.sparkSession, "jaccard-join") as scratch:
        sets = build_shingle_sets(docs, shingle_words, rule, chunk_bytes, scratch)
        representatives, distinct_sets = _deduplicate_sets(sets, scratch)
        roots = _link_similar_sets(distinct_sets, rule.threshold, scratch)
        groups = _with_group(representatives, roots).select("content", "group")
        members = lookup_join(
            sets.drop("shared"), scratch.table(groups), ["content"], "left"
        )
        return materialize(
            _build_group_results(scratch.table(members), scratch), "similar-groups"
        )


def similar_pairs(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    max_level: int = 4,
    chunk_bytes: int = 12 * 2**20,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

    The first DataFrame has ``left_set``, ``right_set`` and their ``jaccard``. The second has each
    ``doc_id`` with its ``set_id`` and its ``n_links`` to other documents, including exact
    duplicates. Rows are handled as in :func:`similar_groups`. Prefer that function when thousands
    of texts are near-duplicates, since the number of pairs returned here grows quadratically.
    """
    rule = PrefixRule.of(threshold, max_level)
    with ScratchSpace(docs.sparkSession, "jaccard-pairs") as scratch:
        sets = build_shingle_sets(docs, shingle_words, rule, chunk_bytes, scratch)
        representatives, distinct_sets = _deduplicate_sets(sets, scratch)
        entries = _build_prefix_entries(distinct_sets, rule.threshold)
        other_entries = entries.select(
            "token", struct(*_PREFIX_ENTRY_COLUMNS).alias("other")
        )
        token_matches = grid_join(entries, other_entries, ["token"]).filter(
            "node < other.node"
        )
        edges = _verify_candidate_pairs(
            scratch.table(_candidates(token_matches)), distinct_sets, rule.threshold
        )
        pairs = edges.selectExpr("parent AS left_set", "child AS right_set", "jaccard")
        pairs = materialize(pairs, "similar-pairs")
        return pairs, materialize(
            _build_group_memberships(sets, representatives, pairs, scratch),
            "set-members",
        )


def _deduplicate_sets(
    sets: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate sets with a non-empty prefix by content.

    Return each content's representative node and row count, and the sets of those nodes.
    """
    joinable_sets = sets.filter("prefix > 0")
    agg_exprs = F.min("node").alias("node"), count("*").alias("copies")
    representatives = scratch.table(joinable_sets.groupBy("content").agg(*agg_exprs))
    return representatives, scratch.table(
        lookup_join(joinable_sets, representatives.select("node"), ["node"])
    )


def _build_group_memberships(
    sets: DataFrame, representatives: DataFrame, pairs: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    symmetric_edges = pairs.selectExpr(
        "stack(2, left_set, right_set, right_set, left_set) AS (to, node)"
    )
    neighbours = lookup_join(symmetric_edges, representatives, ["node"]).groupBy(
        col("to").alias("node")
    )
    link_counts = representatives.join(
        neighbours.agg(F.sum("copies").alias("similar")), "node", "left"
    )
    link_counts = link_counts.selectExpr(
        "content", "node AS first", "copies - 1 + nvl(similar, 0) AS links"
    )
    return lookup_join(
        sets.drop("shared"), scratch.table(link_counts), ["content"], "left"
    ).select(
        nullable_id("id").alias("doc_id"),
        coalesce("first", "node").alias("set_id"),
        zeroifnull("links").alias("n_links"),
    )


def _link_similar_sets(
    sets: DataFrame, threshold: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Map each set that is similar to another to the root node of its connected component."""
    entries = _build_prefix_entries(sets, threshold)
    pivot_expr = max_by(
        struct(*_PREFIX_ENTRY_COLUMNS), struct(expr("reach / size"), -col("node"))
    )
    pivots = entries.groupBy("token").agg(
        pivot_expr.alias("other"), count("*").alias("held")
    )
    pivots = scratch.table(pivots.filter("held > 1").drop("held"))
    entries = scratch.table(salted_join(entries, pivots, ["token"]))
    pivot_candidates = scratch.table(_candidates(entries.filter("node <> other.node")))
    roots = find_connected_components(
        _verify_candidate_pairs(pivot_candidates, sets, threshold), scratch
    )

    grouped_entries = scratch.table(_with_group(entries.drop("other"), roots))
    candidates = scratch.table(
        _candidates(_join_across_groups(grouped_entries, scratch))
    )
    new_edges = scratch.table(
        _verify_candidate_pairs(candidates, sets, threshold).drop("jaccard")
    )
    return (
        roots
        if new_edges.isEmpty()
        else find_connected_components(roots.union(new_edges), scratch)
    )


def _build_prefix_entries(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per prefix token, with ``reach``, the largest set size it needs to match.

    This is a positional filter: if a token is among the first ``level`` that two sets share, their
    overlap can only slightly exceed the number of tokens after it. That bound must meet the overlap
    required for their combined size.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    max_overlap = "least(listed, listed - place + level - 1)"
    entries = sets.selectExpr(
        "node",
        "size",
        "level",
        "bigint(size(shared)) AS listed",
        "posexplode(slice(shared, 1, prefix)) AS (place, token)",
    )
    max_size_expr = (
        f"{max_overlap} * {numerator + denominator} div {numerator} - size AS reach"
    )
    return entries.selectExpr("token", "node", "size", max_size_expr, "level")


def _candidates(token_matches: DataFrame) -> DataFrame:
    """Return the pairs that share at least as many prefix tokens as their lower level requires."""
    node_cols = "node", "other.node"
    pair_cols = greatest(*node_cols).alias("child"), least(*node_cols).alias("parent")
    size_filtered = token_matches.filter("other.size <= reach AND size <= other.reach")
    overlap_counts = size_filtered.groupBy(
        *pair_cols, least("level", "other.level").alias("wanted")
    ).count()
    return overlap_counts.filter("count >= wanted").select("child", "parent")


def _with_group(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    joined = lookup_join(nodes, roots.toDF("node", "group"), ["node"], "left")
    return joined.withColumn("group", coalesce("group", "node"))


def _join_across_groups(entries: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Self-join entries on token, returning each pair from different groups once.

    Each token's largest group is excluded from the probe side, so it is never joined with itself.
    """
    group_stats = entries.groupBy("token", "group").agg(
        count("*").alias("holders"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    token_stats = group_stats.groupBy("token").agg(
        count("*").alias("groups"),
        max_by("group", "holders").alias("largest"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    cross_group = lookup_join(
        entries, scratch.table(token_stats.filter("groups > 1")), ["token"]
    )
    cross_group = scratch.table(
        cross_group.filter("least_size <= reach AND size <= most_reach")
    )
    other_entry = struct(*_PREFIX_ENTRY_COLUMNS, "group").alias("other")
    probes = cross_group.filter("group <> largest").select("token", other_entry)
    return salted_join(cross_group, probes, ["token"]).filter(
        "group = largest OR group < other.group"
    )


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold.

    Pivots appear in many pairs and skew the join, so each node's join key is salted with a hash of
    the other node, and its set is replicated once per salt in use.
    """
    num_salts = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs_with_sets = pairs
    for side, other_side in (("parent", "child"), ("child", "parent")):
        salt = pmod(xxhash64(other_side), lit(num_salts)).alias("salt")
        side_sets = sets.select(
            col("node").alias(side), struct("size", "shared").alias(f"{side}_set")
        )
        salted_sets = side_sets.join(pairs.select(side, salt).distinct(), side).hint(
            "merge"
        )
        pairs_with_sets = (
            pairs_with_sets.select("*", salt)
            .join(salted_sets, [side, "salt"])
            .drop("salt")
        )
    overlap = size(array_intersect("child_set.shared", "parent_set.shared")).cast(
        "bigint"
    )
    total_size = col("child_set.size") + col("parent_set.size")
    numerator = threshold.numerator
    denominator = threshold.denominator
    verified = pairs_with_sets.filter(
        overlap * (numerator + denominator) >= total_size * numerator
    )
    return verified.select(
        "child", "parent", (overlap / (total_size - overlap)).alias("jaccard")
    )


def _build_group_results(members: DataFrame, scratch: ScratchSpace) -> DataFrame:
    sort_key = struct(*DOC_KEY_COLUMNS, "node")
    groups = members.filter("group IS NOT NULL").groupBy("group")
    groups = groups.agg(F.min(sort_key).alias("first"), count("*").alias("members"))
    joined = lookup_join(members, scratch.table(groups), ["group"], "left")
    return joined.withColumn("first", coalesce("first", sort_key)).select(
        nullable_id("id").alias("doc_id"),
        col("size").alias("n_shingles"),
        nullable_id("first.id").alias("component_id"),
        coalesce("members", lit(1)).alias("component_size"),
        (col("first.node") == col("node")).alias("is_first"),
        "digest",
    )


def keep_first_of_groups(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` to one row per group from :func:`similar_groups`, keeping all columns."""
    duplicates_by_key = groups.filter("component_size > 1").groupBy(
        non_null_id(), "digest"
    )
    keep_flags = duplicates_by_key.agg(
        bool_or("is_first").alias("stays"), count("*").alias("rows")
    )
    keep_flags = materialize(
        keep_flags.filter("NOT stays OR rows > 1"), "dropped-copies"
    )
    joined, result_col = join_doc_results(docs, keep_flags)
    deduplicated = joined.filter(coalesce(col(result_col)["stays"], lit(True)))
    if not keep_flags.filter("stays").isEmpty():
        deduplicated = drop_known_duplicates(
            deduplicated, col(result_col).isNotNull(), ["doc_id", "text"]
        )
    return deduplicated.drop(result_col)
