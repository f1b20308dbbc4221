"""Traversals of a directed graph stored as an edge list, supporting cycles and unbounded depth.

Edges have non-null ``src`` and ``dst`` columns of any one type. Each hop is a join followed by an
aggregation, so high-degree nodes are pre-aggregated before the shuffle and paths never multiply.
State is checkpointed every few hops to keep query plans short and to survive executor loss.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count_if,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from lakeward.operators.relational import aggregate, all_not_null, union_by_name
from lakeward.workspace import (
    materialize_as_parquet,
    checkpoint,
    checkpoint_and_measure,
)

# More hops between checkpoints mean fewer state rewrites, but more revisits of finalised nodes.
HOPS_PER_PASS = 4

AggregateFunction = Callable[[Column], Column]
"""An order- and duplicate-insensitive aggregate, such as ``F.min``, ``F.max`` or ``F.bit_or``."""


def materialize_edges(edges: DataFrame) -> DataFrame:
    """Materialize the edges, since a traversal reads them at every hop, and drop null endpoints."""
    return materialize_as_parquet(edges).filter(all_not_null("src", "dst"))


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Reverse the direction of every edge."""
    return edges.select(col("dst").alias("src"), col("src").alias("dst"))


def expand_frontier(front: DataFrame, edges: DataFrame) -> DataFrame:
    """Advance each row of the frontier ``front`` from its ``node`` to all of its successors.

    Including a hash in the join key gives the join a cheap sort key. It also forces Spark to
    reshuffle a frontier that was just grouped by node; otherwise it could not split the skewed
    partition of a high-degree node.
    """
    payload_cols = [name for name in front.columns if name != "node"]
    join_condition = expr("xxhash64(node) = xxhash64(src) AND node = src")
    return front.join(edges, join_condition).selectExpr("dst AS node", *payload_cols)


def propagate_values(
    edges: DataFrame,
    seeds: DataFrame,
    agg_funcs: Mapping[str, AggregateFunction],
    hop_count_col: str | None = None,
) -> DataFrame:
    """Propagate values along edges until each node has aggregated its own and all its ancestors'.

    ``seeds`` has a ``node`` column and the non-null value columns named in ``agg_funcs``, of which
    ``hop_count_col`` is incremented at each edge. Any other columns are labels, and each label
    propagates independently. A pass starts only from rows changed by the previous pass's last hop.
    """
    keys = [name for name in seeds.columns if name not in agg_funcs]
    unsent = col("unsent")
    value_aggs = {name: agg_func(col(name)) for name, agg_func in agg_funcs.items()}
    sent_aggs = [
        agg_func(when(~unsent, col(name))) for name, agg_func in agg_funcs.items()
    ]
    has_changed = ~struct(*value_aggs.values()).eqNullSafe(struct(*sent_aggs))
    message_aggs = (
        {**value_aggs, hop_count_col: value_aggs[hop_count_col] + 1}
        if hop_count_col
        else value_aggs
    )

    state = seeds.withColumn("unsent", lit(True))
    while True:
        frontier = state.filter(unsent)
        candidates = [state.withColumn("unsent", lit(False))]
        for hop in range(1, HOPS_PER_PASS + 1):
            frontier = aggregate(expand_frontier(frontier, edges), keys, **message_aggs)
            candidates.append(frontier.withColumn("unsent", lit(hop == HOPS_PER_PASS)))
        merged_df = aggregate(
            union_by_name(*candidates), keys, **value_aggs, unsent=has_changed
        )
        state, metrics = checkpoint_and_measure(merged_df, unsent=count_if(unsent))
        if not metrics["unsent"]:
            return state.drop("unsent")


def shortest_distances(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the ``distance`` in hops from the nearest source to each reachable ``node``.

    Sources have distance 0. Other columns of ``sources`` are labels, and distances are computed
    separately per label. Nodes are encoded as integer ids up front, so each hop shuffles two
    integers per edge instead of the node names.

    The sources are materialized too. If they stayed partitioned by a label, Spark would skip the
    shuffle between hops, leaving a few tasks to process every hop for their labels.
    """
    nodes = union_by_name(
        edges.selectExpr("explode(array(src, dst)) AS node"), sources.select("node")
    )
    node_ids = materialize_as_parquet(
        nodes.distinct().withColumn("id", monotonically_increasing_id())
    )

    def encode_nodes(df: DataFrame, column: str) -> DataFrame:
        joined_df = df.join(node_ids.toDF(column, "_id"), column)
        return joined_df.drop(column).withColumnRenamed("_id", column)

    encoded_edges = materialize_edges(
        encode_nodes(encode_nodes(edges.select("src", "dst"), "src"), "dst")
    )
    seeds = materialize_as_parquet(encode_nodes(sources, "node"))
    distances = _breadth_first_search(encoded_edges, seeds).withColumnRenamed(
        "node", "_id"
    )
    return distances.join(node_ids.toDF("node", "_id"), "_id").select(
        *sources.columns, "distance"
    )


def count_reaching_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Count the sources that reach each ``node`` and find the ``distance`` from the nearest one.

    The exact count is returned as ``start_count``. ``sources`` must be distinct nodes, and each
    reaches itself. They are packed into 64-bit bitmasks, so a high-degree node reached by many
    sources does not send one row per source to every descendant.
    """
    indexed_sources = checkpoint(
        sources.select("node", monotonically_increasing_id().alias("number"))
    )
    seeds = indexed_sources.selectExpr(
        "node",
        "number div 64 AS word",
        "shiftleft(1L, int(number % 64)) AS bits",
        "0 AS distance",
    )
    reachable_df = propagate_values(
        edges, seeds, {"bits": bit_or, "distance": F.min}, "distance"
    )
    return aggregate(
        reachable_df,
        ["node"],
        start_count=F.sum(bit_count("bits")),
        distance=F.min("distance"),
    )


def longest_paths(edges: DataFrame) -> DataFrame:
    """Return the ``length`` of the longest path ending at each ``node`` with an incoming edge.

    The length is null for nodes on or downstream of a cycle. The set of nodes that end a walk of k
    edges shrinks as k grows. A node's length is the largest k whose set includes it, or null if it
    never drops out.
    """
    frontier = edges.select(col("src").alias("node")).distinct()
    depth = 0
    pass_results = []
    length = col("length")
    while True:
        levels = []
        for _ in range(HOPS_PER_PASS):
            frontier = expand_frontier(frontier, edges).distinct()
            depth = depth + 1
            levels.append(frontier.withColumn("length", lit(depth)))
        lengths_df, metrics = checkpoint_and_measure(
            aggregate(union_by_name(*levels), ["node"], length=F.max(length)),
            left=count_if(length == depth),
            just_dropped=count_if(length == depth - 1),
        )
        pass_results.append(lengths_df)
        if not (metrics["left"] and metrics["just_dropped"]):
            max_length = F.max(length)
            return aggregate(
                union_by_name(*pass_results),
                ["node"],
                length=when(max_length < depth, max_length),
            )
        frontier = lengths_df.filter(length == depth).select("node")


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` on a cycle or self-loop with its strongly connected ``component``.

    Nodes are ranked by hash, and each gets the minimum rank among its ancestors and among its
    descendants. If the two are equal, the node belongs to that rank's component. Members of any
    other component must still share both values, so edges whose endpoints differ are removed and
    the process repeats on the remaining graph.
    """
    components = []
    while True:
        ranked_edges = _with_min_ranks(_trim_acyclic_edges(edges))
        same_rank_edges = materialize_as_parquet(
            ranked_edges.filter(col("src_ranks") == col("dst_ranks"))
        )
        is_resolved = col("src_ranks.above") == col("src_ranks.below")
        components.append(
            same_rank_edges.filter(is_resolved).select(
                col("src").alias("node"), col("src_ranks.above.node").alias("component")
            )
        )
        edges = same_rank_edges.filter(~is_resolved).select("src", "dst")
        if edges.isEmpty():
            return union_by_name(*components).distinct()


def _breadth_first_search(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute BFS distances. The first distance found is final, so a pass stores only new nodes."""
    keys = sources.columns
    distance = col("distance")
    frontier, depth, visited = sources, 0, []
    while True:
        levels = [] if visited else [sources.withColumn("distance", lit(0))]
        for _ in range(HOPS_PER_PASS):
            frontier = expand_frontier(frontier, edges).distinct()
            depth = depth + 1
            levels.append(frontier.withColumn("distance", lit(depth)))
        min_distances = aggregate(
            union_by_name(*levels), keys, distance=F.min(distance)
        )
        unvisited_df = (
            min_distances.join(union_by_name(*visited), keys, "anti")
            if visited
            else min_distances
        )
        discovered_df, metrics = checkpoint_and_measure(
            unvisited_df, front=count_if(distance == depth)
        )
        visited.append(discovered_df)
        if not metrics["front"]:
            return union_by_name(*visited)
        frontier = discovered_df.filter(distance == depth).drop("distance")


def _union_with_reversed(edges: DataFrame) -> DataFrame:
    """Build the disjoint union of the graph and its reverse, to traverse both directions at once."""

    def tag_node(node_col: str, forward: bool) -> Column:
        return struct(col(node_col).alias("id"), lit(forward).alias("forward"))

    forward_edge = struct(
        tag_node("src", True).alias("src"), tag_node("dst", True).alias("dst")
    )
    backward_edge = struct(
        tag_node("dst", False).alias("src"), tag_node("src", False).alias("dst")
    )
    return edges.select(inline(array(forward_edge, backward_edge)))


def _trim_acyclic_edges(edges: DataFrame) -> DataFrame:
    """Drop edges within a few hops of a source or sink, which is most of a nearly acyclic graph."""
    bidirectional_edges = _union_with_reversed(edges)
    frontier = bidirectional_edges.select(col("dst").alias("node")).distinct()
    for _ in range(2 * HOPS_PER_PASS):
        frontier = expand_frontier(frontier, bidirectional_edges).distinct()
    interior_nodes = checkpoint(
        frontier.groupBy("node.id").count().filter(col("count") == 2)
    )
    return materialize_edges(
        edges.select("src", "dst")
        .join(interior_nodes, col("src") == col("id"), "semi")
        .join(interior_nodes, col("dst") == col("id"), "semi")
    )


def _with_min_ranks(edges: DataFrame) -> DataFrame:
    """Add the minimum ancestor rank and minimum descendant rank for both endpoints of each edge."""
    bidirectional_edges = _union_with_reversed(edges)
    nodes = bidirectional_edges.select(
        explode(array("src", "dst")).alias("node")
    ).distinct()
    rank = struct(xxhash64("node.id").alias("scramble"), col("node.id").alias("node"))
    min_ranks = propagate_values(
        bidirectional_edges, nodes.withColumn("value", rank), {"value": F.min}
    )
    forward = col("node.forward")
    value = col("value")
    node_ranks = aggregate(
        min_ranks,
        ["node.id"],
        ranks=struct(
            F.min(when(forward, value)).alias("above"),
            F.min(when(~forward, value)).alias("below"),
        ),
    )
    return edges.join(node_ranks.toDF("src", "src_ranks"), "src").join(
        node_ranks.toDF("dst", "dst_ranks"), "dst"
    )
