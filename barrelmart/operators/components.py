"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration relabels every node with the minimum hash among itself and its neighbours, then merges
nodes with the same label. This removes a constant fraction of the nodes regardless of topology,
so even a long chain converges in O(log n) iterations. High-degree nodes are only aggregated or
joined to a single row. XXH64 is a bijection on 64-bit integers, so unrelated nodes never collide.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelmart.workspace import checkpoint


def with_component(
    df: DataFrame, edges: DataFrame, keys: Sequence[str], node_col: str = "node"
) -> DataFrame:
    """Add a ``component`` id, shared by rows with equal ``keys`` whose nodes are connected.

    ``node_col`` is a bigint column of ``df``. ``edges`` has the keys and endpoints ``a`` and ``b``.
    """
    label_maps = []
    edges = checkpoint(_distinct_edges(edges, keys))
    while not edges.isEmpty():
        label_map = checkpoint(_min_neighbour(edges, keys))
        label_maps.append(label_map)
        relabelled_edges = _relabel_nodes(
            _relabel_nodes(edges, "a", label_map, keys), "b", label_map, keys
        )
        edges = checkpoint(_distinct_edges(relabelled_edges, keys))

    # The label mappings shrink with each iteration, so compose them in reverse order.
    composed_map, n_iterations = None, 0
    for label_map in reversed(label_maps):
        composed_map = (
            _relabel_nodes(label_map, "new", composed_map, keys, n_iterations)
            if n_iterations
            else label_map
        )
        n_iterations += 1
    labelled_df = df.withColumn("component", F.col(node_col))
    return (
        _relabel_nodes(labelled_df, "component", composed_map, keys, n_iterations)
        if n_iterations
        else labelled_df
    )


def _distinct_edges(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*keys, *endpoints).distinct()


def _min_neighbour(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    min_hash = F.least(F.xxhash64("a"), F.xxhash64("b"))
    endpoints = edges.select(
        *keys, F.explode(F.array("a", "b")).alias("old"), min_hash.alias("new")
    )
    return endpoints.groupBy(*keys, "old").agg(F.min("new").alias("new"))


def _relabel_nodes(
    df: DataFrame,
    node_col: str,
    label_map: DataFrame,
    keys: Sequence[str],
    n_iterations: int = 1,
) -> DataFrame:
    """Apply a mapping that spans ``n_iterations``. Isolated nodes are hashed once per iteration."""
    isolated_label = F.col(node_col)
    for _ in range(n_iterations):
        isolated_label = F.xxhash64(isolated_label)
    lookup = label_map.select(
        *keys, F.col("old").alias(node_col), F.col("new").alias("_renamed")
    )
    return (
        df.join(lookup, [*keys, node_col], "left")
        .withColumn(node_col, F.coalesce("_renamed", isolated_label))
        .drop("_renamed")
    )
