"""Test graph traversals against a pure Python breadth-first search."""

from collections import defaultdict
from functools import cache, partial
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list

from lakeward.operators import graph
from lakeward.operators.components import connected_components
from lakeward.workspace import run_concurrently, create_small_dataframe
from tests.support import assert_rows_equal


def make_cycle(*nodes):
    return list(pairwise([*nodes, nodes[0]]))


def chain_pattern(pattern, times):
    """Repeat an edge pattern on nodes 0 to 3, starting each copy at the previous copy's last node."""
    return [(src + 3 * n, dst + 3 * n) for n in range(times) for src, dst in pattern]


def random_graph(seed, num_nodes, max_edges):
    rng = Random(seed)
    return sorted(
        {(rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(max_edges)}
    )


GRAPHS = {
    "long chain with a shortcut": [*pairwise(range(30)), (0, 20)],
    "diamonds": chain_pattern([(0, 1), (0, 2), (1, 3), (2, 3), (0, 3)], times=10),
    "long ring with a tail": [*make_cycle(*range(1, 20)), (0, 5), (7, 20), (20, 21)],
    "chain of rings": chain_pattern([*make_cycle(0, 1), (0, 2), (2, 3)], times=8),
    "hub": [
        *((n, 0) for n in range(1, 40)),
        *((0, n) for n in range(35, 80)),
        (90, 90),
    ],
    "sparse": random_graph(1, 60, 75),
    "dense": random_graph(2, 40, 90),
}


def compute_hop_distances(edges, source):
    distances, frontier = {source: 0}, {source}
    while frontier:
        next_level = {
            dst: distances[src] + 1
            for src, dst in edges
            if src in frontier and dst not in distances
        }
        distances, frontier = distances | next_level, set(next_level)
    return distances


def get_nodes(edges):
    return {node for edge in edges for node in edge}


def find_cyclic_components(edges):
    reachable = {node: compute_hop_distances(edges, node) for node in get_nodes(edges)}
    cyclic_nodes = {src for src, dst in edges if src in reachable[dst]}
    return {
        frozenset(other for other in reachable[node] if node in reachable[other])
        for node in cyclic_nodes
    }


@pytest.fixture(scope="module")
def on_each_graph(spark):
    """Run ``check(edges, edges_df)`` on all graphs concurrently, as one graph leaves most cores idle."""

    def run(check):
        def check_graph(name):
            edges_df = create_small_dataframe(
                spark, GRAPHS[name], "src int, dst int"
            ).coalesce(1)
            try:
                check(GRAPHS[name], graph.materialize_edges(edges_df))
            except AssertionError as error:
                error.add_note(f"on the graph {name!r}")
                raise

        run_concurrently(spark, *[partial(check_graph, name) for name in GRAPHS])

    return run


def test_all_pairs_shortest_distances(spark, on_each_graph):
    def check(edges, edges_df):
        nodes = get_nodes(edges)
        sources_df = create_small_dataframe(
            spark, zip(nodes, nodes), "node int, start int"
        )
        expected = [
            (n, source, d)
            for source in nodes
            for n, d in compute_hop_distances(edges, source).items()
        ]
        assert_rows_equal(graph.shortest_distances(edges_df, sources_df), expected)

    on_each_graph(check)


def test_sources_with_multiple_paths_are_counted_once(spark, on_each_graph):
    def check(edges, edges_df):
        sources = [node for node in get_nodes(edges) if node % 7]
        distances_by_node = defaultdict(list)
        for source in sources:
            for node, distance in compute_hop_distances(edges, source).items():
                distances_by_node[node].append(distance)
        sources_df = create_small_dataframe(spark, zip(sources), "node int").coalesce(1)
        expected = [
            (node, len(distances), min(distances))
            for node, distances in distances_by_node.items()
        ]
        assert_rows_equal(graph.count_reaching_sources(edges_df, sources_df), expected)

    on_each_graph(check)


def test_max_value_propagates_downstream(spark, on_each_graph):
    def check(edges, edges_df):
        seeds, expected = {
            node: node * 37 % 11 for node in get_nodes(edges) if node % 4 == 0
        }, {}
        for seed, value in seeds.items():
            expected |= {
                node: max(value, expected.get(node, 0))
                for node in compute_hop_distances(edges, seed)
            }
        seeds_df = create_small_dataframe(spark, seeds.items(), "node int, value int")
        assert_rows_equal(
            graph.propagate_values(edges_df, seeds_df, {"value": F.max}),
            expected.items(),
        )

    on_each_graph(check)


def test_longest_path_is_null_for_nodes_reachable_from_cycles(on_each_graph):
    def check(edges, edges_df):
        cyclic_nodes = {
            node for component in find_cyclic_components(edges) for node in component
        }
        unbounded_nodes = {
            node
            for source in cyclic_nodes
            for node in compute_hop_distances(edges, source)
        }

        @cache
        def compute_depth(node):
            return max(
                (compute_depth(src) + 1 for src, dst in edges if dst == node), default=0
            )

        expected = {
            dst: None if dst in unbounded_nodes else compute_depth(dst)
            for _, dst in edges
        }
        assert_rows_equal(graph.longest_paths(edges_df), expected.items())

    on_each_graph(check)


def test_strongly_connected_components(on_each_graph):
    def check(edges, edges_df):
        components_df = (
            graph.strongly_connected_components(edges_df)
            .groupBy("component")
            .agg(collect_list("node"))
        )
        actual = sorted(sorted(nodes) for _, nodes in components_df.collect())
        assert actual == sorted(map(sorted, find_cyclic_components(edges)))

    on_each_graph(check)


def test_long_chain_and_star_each_form_one_connected_component(spark):
    edges = [(n, n + 1) for n in range(60)] + [(n, 500) for n in range(100, 200)]
    component_by_node = dict(
        connected_components(
            create_small_dataframe(spark, edges, "a long, b long")
        ).collect()
    )
    assert len(component_by_node) == 162 and len(set(component_by_node.values())) == 2
    assert all(component_by_node[a] == component_by_node[b] for a, b in edges)
