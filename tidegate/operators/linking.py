"""Group ids that are linked, directly or transitively, by shared attribute values.

This finds connected components by alternating the large-star and small-star steps of Kiveris et
al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows with the
logarithm of a component's size, not with its diameter.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tidegate.plans.joins import lookup_join
from tidegate.plans.skew import max_task_rows
from tidegate.storage import ScratchSpace, materialize

_EDGE_SCHEMA = "child bigint, parent bigint"
_BATCHES_PER_CHUNK = 100
_EDGES_PER_TASK = 500_000


def linked_groups(df: DataFrame, id_col: str, attribute_col: str) -> DataFrame:
    """Return one row per non-null integer id in ``id_col``, with ``group_id`` and ``group_size``.

    Ids that share a non-null ``attribute_col`` value are linked. ``group_id`` is the group's
    minimum id. Each id is linked only to the minimum id per value, to avoid generating all pairs.
    """
    id_values = df.select(
        col(id_col).cast("bigint").alias("child"), col(attribute_col).alias("value")
    )
    with ScratchSpace(df.sparkSession, "linking") as scratch:
        id_values = scratch.table(id_values.filter("child IS NOT NULL").distinct())
        non_null = id_values.filter("value IS NOT NULL")
        min_ids = non_null.groupBy("value").agg(expr("min(child) AS parent"))
        edges = find_connected_components(
            lookup_join(non_null, min_ids, ["value"]), scratch
        )

        members = id_values.select("child").distinct().join(edges, "child", "left")
        grouped = members.selectExpr(
            f"child AS `{id_col}`", "coalesce(parent, child) AS group_id"
        )
        child_counts = edges.groupBy(expr("parent AS group_id")).agg(
            expr("count(*) AS others")
        )
        with_sizes = lookup_join(grouped, child_counts, ["group_id"], "left").select(
            id_col, "group_id", expr("coalesce(others, 0) + 1 AS group_size")
        )
        return materialize(with_sizes, "linked-groups")


def find_connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Reduce arbitrary ``child``-``parent`` edges to one star graph per connected component.

    The component's minimum node is the ``parent``; every other node appears once as ``child``.
    """
    oriented_cols = [
        "greatest(child, parent) AS child",
        "least(child, parent) AS parent",
    ]
    current = scratch.table(edges.filter("child <> parent").selectExpr(*oriented_cols))
    num_partitions = 1 + current.count() // min(
        _EDGES_PER_TASK, max_task_rows(edges.sparkSession)
    )

    def compress_and_materialize(updated: DataFrame) -> DataFrame:
        partitioned = updated.select("child", "parent").repartitionById(
            num_partitions, F.hash("child", "parent")
        )
        materialized = scratch.table(
            partitioned.mapInArrow(_compress_paths, _EDGE_SCHEMA)
        )
        scratch.release(current)
        return materialized

    current = compress_and_materialize(current)
    while not _has_converged(current):
        current = compress_and_materialize(_large_star(current))
        current = compress_and_materialize(_small_star(current))
    return current


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = (
        edges.groupBy("child").agg(F.min("parent")).toDF("parent", "lowest")
    )
    joined = lookup_join(edges, min_neighbours, ["parent"], "left")
    return joined.selectExpr("child", "coalesce(lowest, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("child").agg(expr("min(parent) AS lowest"))
    joined = lookup_join(edges, min_neighbours, ["child"])
    return joined.selectExpr(
        "if(parent = lowest, child, parent) AS child", "lowest AS parent"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every child has exactly one edge and is not also a parent."""
    endpoints = edges.selectExpr(
        "stack(2, child, true, parent, false) AS (node, is_child)"
    )
    node_flags = endpoints.groupBy("node").agg(
        expr("bool_or(is_child) AND count(*) > 1 AS tangled")
    )
    return node_flags.filter("tangled").isEmpty()


def _compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Within each bounded chunk of edges, link every node to the smallest node it can reach."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(chunk)]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        children, parents = np.split(node_indices, 2)
        root = np.arange(len(nodes))
        while (root[children] != root[parents]).any():
            child_roots = root[children]
            parent_roots = root[parents]
            np.minimum.at(
                root,
                np.maximum(child_roots, parent_roots),
                np.minimum(child_roots, parent_roots),
            )
            while (root != root[root]).any():
                root = root[root]
        is_child = root != np.arange(len(nodes))
        yield pa.record_batch(
            {"child": nodes[is_child], "parent": nodes[root[is_child]]}
        )
