"""Connected components of one large graph, or of many separate graphs at once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapflow.operators.joins import join_summary
from lapflow.runtime import materialize, spool

MAX_EDGES_PER_ROW = 512


def connected_components(
    edges: DataFrame,
    graph_key: Sequence[str],
    max_edges_per_row: int = MAX_EDGES_PER_ROW,
) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with ``root``, the smallest node in its component.

    ``graph_key`` identifies each graph. Graphs with at most ``max_edges_per_row`` edges are solved within a single
    row; larger ones use an iterative distributed algorithm. Nodes without an edge to another node are omitted.
    """
    key = list(graph_key)
    edges = materialize(_orient_edges(edges, key))
    large_graphs_df = (
        edges.groupBy(*key).count().filter(F.col("count") > max_edges_per_row)
    )
    if large_graphs_df.isEmpty():
        return _small_graph_components(edges, key)
    small_components_df = _small_graph_components(
        join_summary(edges, large_graphs_df, key, "left_anti"), key
    )
    return small_components_df.unionByName(
        _contract_to_stars(join_summary(edges, large_graphs_df, key, "left_semi"), key)
    )


def single_graph_components(edges: DataFrame) -> DataFrame:
    """Compute ``connected_components`` for a single graph, using the distributed algorithm regardless of size."""
    return _contract_to_stars(spool(_orient_edges(edges, []).distinct()), [])


def _orient_edges(edges: DataFrame, key: list[str]) -> DataFrame:
    edges = edges.filter(F.col("a") != F.col("b"))
    return edges.select(
        *key, F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )


def _small_graph_components(edges: DataFrame, key: list[str]) -> DataFrame:
    def add_edge(components: Column, edge: Column) -> Column:
        connected_nodes = F.flatten(
            F.filter(components, lambda component: F.arrays_overlap(component, edge))
        )
        other_components = F.filter(
            components, lambda component: ~F.arrays_overlap(component, edge)
        )
        return F.array_append(other_components, F.array_union(connected_nodes, edge))

    empty_components = F.array().cast(
        f"array<array<{edges.schema['a'].dataType.simpleString()}>>"
    )
    return (
        edges.groupBy(*key)
        .agg(F.collect_set(F.array("a", "b")).alias("edges"))
        .select(
            *key,
            F.explode(F.aggregate("edges", empty_components, add_edge)).alias("nodes"),
        )
        .select(
            *key, F.explode("nodes").alias("node"), F.array_min("nodes").alias("root")
        )
    )


def _contract_to_stars(edges: DataFrame, key: list[str]) -> DataFrame:
    """Alternate large-star and small-star steps until every component is a star around its smallest node.

    See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Edges always have ``a > b``.
    """

    def with_min_neighbour(edges_df: DataFrame) -> DataFrame:
        min_neighbour_df = edges_df.groupBy(*key, "a").agg(
            F.least(F.min("b"), F.col("a")).alias("lowest")
        )
        return join_summary(edges_df, min_neighbour_df, [*key, "a"])

    def link_to_min_neighbour(edges_df: DataFrame, node: Column) -> DataFrame:
        relinked_df = edges_df.select(*key, node.alias("node"), "lowest").filter(
            F.col("node") != F.col("lowest")
        )
        return spool(
            relinked_df.distinct().withColumnsRenamed({"node": "a", "lowest": "b"})
        )

    while True:
        symmetric_edges = edges.unionByName(
            edges.select(*key, F.col("b").alias("a"), F.col("a").alias("b"))
        )
        nodes = symmetric_edges.groupBy(*key, "a").agg(
            F.count("*").alias("degree"), F.min("b").alias("b")
        )
        if nodes.filter((F.col("b") < F.col("a")) & (F.col("degree") > 1)).isEmpty():
            return nodes.select(
                *key, F.col("a").alias("node"), F.least("a", "b").alias("root")
            )
        edges = link_to_min_neighbour(
            with_min_neighbour(symmetric_edges).filter(F.col("b") > F.col("a")),
            F.col("b"),
        )
        edges = link_to_min_neighbour(
            with_min_neighbour(edges), F.explode(F.array("a", "b"))
        )
