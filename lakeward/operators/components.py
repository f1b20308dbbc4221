"""Connected components of an undirected graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from lakeward.workspace import materialize_as_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with a representative node as its ``component``.

    Each iteration maps every node to its lowest-ranked neighbour, or itself if it ranks lower, and
    contracts the edges into a smaller graph. Alternate iterations rank nodes by hash, so the number
    of iterations is logarithmic even for a long chain. Each one is materialized in the shared folder.
    """
    edges = materialize_as_parquet(edges.filter("a != b").distinct())
    mappings = []
    while not edges.isEmpty():
        mappings.append(
            materialize_as_parquet(_find_min_neighbours(edges, len(mappings)))
        )
        edges = materialize_as_parquet(_contract_edges(edges, mappings[-1]))

    components = (mappings.pop() if mappings else edges).toDF("node", "component")
    for mapping in reversed(mappings):
        components = mapping.join(
            components.toDF("target", "component"), "target", "left"
        ).select("node", coalesce("component", "target").alias("component"))
    return components


def _find_min_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    def rank(node_col: str) -> Column:
        return xxhash64(node_col, lit(iteration)) if iteration % 2 else col(node_col)

    min_endpoint = when(rank("a") < rank("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("target")
    )
    return candidates.groupBy("node").agg(
        min_by("target", rank("target")).alias("target")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    mapped_edges = edges.join(mapping.toDF("a", "new_a"), "a").join(
        mapping.toDF("b", "new_b"), "b"
    )
    cross_edges = mapped_edges.filter("new_a != new_b")
    return cross_edges.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()
