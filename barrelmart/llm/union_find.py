"""Distributed union-find over an edge list, using iterative hooking and path compression."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelmart.llm.scratch import Store
from barrelmart.workspace import broadcast_if_within_limit

_JUMPS_PER_PASS = 3


def find_roots(edges: DataFrame, store: Store) -> DataFrame:
    """Map each non-root ``id`` to its ``root``, the smallest node in its connected component.

    ``edges`` has endpoint columns ``a`` and ``b``. Each iteration hooks roots to their smallest
    neighbour, compresses paths and keeps the edges between the remaining roots. It takes O(log n)
    iterations even for a chain, and never collects a whole component in one place.
    """
    forest = edges.select(F.col("a").alias("id"), F.col("b").alias("root")).limit(0)
    while not (edges := store(_canonical_edges(edges))).isEmpty():
        min_neighbours = edges.groupBy(F.col("a").alias("id")).agg(
            F.min("b").alias("root")
        )
        parents = _compress_paths(store(min_neighbours), store)
        forest = _replace_with_parents(forest, "root", parents).unionByName(parents)
        edges = _replace_with_parents(
            _replace_with_parents(edges, "a", parents), "b", parents
        )
    return store(forest.select("id", "root"))


def _canonical_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _compress_paths(parents: DataFrame, store: Store) -> DataFrame:
    """Apply pointer jumping until every node points to a root."""
    n_nodes = parents.count()
    while True:
        lookup = broadcast_if_within_limit(parents, n_nodes)
        if parents.join(
            lookup.select(F.col("id").alias("root")), "root", "semi"
        ).isEmpty():
            return lookup
        for _ in range(_JUMPS_PER_PASS):
            parents = _replace_with_parents(parents, "root", lookup)
        parents = store(parents)


def _replace_with_parents(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its parent, if it has one."""
    parent_lookup = parents.select(
        F.col("id").alias(column), F.col("root").alias("parent")
    )
    joined = df.join(parent_lookup, column, "left")
    return joined.withColumn(column, F.coalesce("parent", column)).drop("parent")
