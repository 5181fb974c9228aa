"""Graph algorithms on an edge list with the endpoint columns `node` and `other`.

A hub may be adjacent to nearly every node, so neighbours are only aggregated or joined, never
collected into a list. Each iteration is materialized to keep query plans short and to tolerate
executor loss.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    named_struct,
    struct,
    when,
)
from pyspark.sql.functions import col

from rateboard.operators.salting import (
    join_salted_aggregates,
    salted,
    aggregate_salted,
    with_group_aggregates,
)
from rateboard.session import materialize


def _make_edge(src: Column | str, dst: Column | str) -> Column:
    return named_struct(lit("node"), src, lit("other"), dst)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        inline(array(_make_edge("node", "other"), _make_edge("other", "node")))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, identified by the smallest node in it.

    Alternates large-star and small-star steps until each component is a star (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014). Each iteration halves long paths.
    """
    edges = materialize(edges.select("node", "other"))
    star_edges = edges.filter(col("node") != col("other")).select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    while True:
        star_edges = materialize(_small_star(_large_star(star_edges)))
        if _is_star_forest(star_edges):
            break
    self_loops = _symmetrize_edges(edges).select("node", col("node").alias("other"))
    return (
        self_loops.unionByName(star_edges)
        .groupBy("node")
        .agg(F.min("other").alias("component"))
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, ["node"], least("node", F.min("other")).alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        col("other") > col("node")
    )
    return larger_neighbours.select(
        col("other").alias("node"), col("smallest").alias("other")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_src = when(col("other") == col("smallest"), col("node")).otherwise(col("other"))
    edges_with_min = _with_min_neighbour(edges)
    return edges_with_min.select(
        new_src.alias("node"), col("smallest").alias("other")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    edges_by_node = _symmetrize_edges(edges).groupBy("node")
    violates_star = (F.min("other") < col("node")) & (count("*") > 1)
    return (
        edges_by_node.agg(violates_star.alias("off_star")).filter("off_star").isEmpty()
    )


def find_triangles(edges: DataFrame) -> DataFrame:
    """Return one row per triangle, with its three edges in the array column `links`.

    The input must contain each pair of distinct nodes at most once; additional columns are
    preserved. Edges are directed from the lower-degree node to the higher-degree node, so the
    neighbours of a hub are never paired with each other.
    """
    edges = materialize(edges)
    endpoints = edges.select(
        struct(*edges.columns).alias("link"),
        explode(array("node", "other")).alias("end"),
    )
    degree_order = struct("degree", "end")
    directed_edges = materialize(
        with_group_aggregates(endpoints, ["end"], count("*").alias("degree"))
        .groupBy("link")
        .agg(
            min_by("end", degree_order).alias("low"),
            max_by("end", degree_order).alias("high"),
        )
        .select("low", "high", "link")
    )
    first_hops = salted(directed_edges.toDF("low", "middle", "first"), "low")
    second_hops = directed_edges.toDF("middle", "high", "second")
    paths = join_salted_aggregates(
        first_hops,
        second_hops.join(aggregate_salted(first_hops, ["middle"]), "middle"),
        ["middle"],
    )
    triangles = paths.join(directed_edges, ["low", "high"])
    return triangles.select(array("first", "second", "link").alias("links"))
