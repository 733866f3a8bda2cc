"""Compare the graph operators with a reference breadth-first search (BFS)."""

import random
from collections import defaultdict
from itertools import pairwise

from tablesync.operators import components, paths
from tablesync.schemas import BIGINT, schema_of
from tablesync.sources.inputs import create_small_df
from tablesync.storage.folders import Scratch
from tests.support import values


def make_pairs_df(spark, pairs, *columns):
    return create_small_df(
        spark,
        [dict(zip(columns, pair)) for pair in pairs],
        schema_of(**dict.fromkeys(columns, BIGINT)),
    )


def search(edges, sources):
    """Run a multi-source BFS from ``{node: origin}`` and return ``{node: (hops, origin)}``."""
    visited, frontier, hops = {}, dict(sources), 0
    while frontier:
        visited |= {node: (hops, origin) for node, origin in frontier.items()}
        candidates = [
            (frontier[tail], head)
            for tail, head in edges
            if tail in frontier and head not in visited
        ]
        frontier, hops = {
            head: origin for origin, head in sorted(candidates, reverse=True)
        }, hops + 1
    return visited


def test_connected_components_of_chains_stars_and_self_loops(spark):
    rng = random.Random(3)
    chain = pairwise(rng.sample(range(400), 400))
    star = [(1_000, leaf) for leaf in range(1_001, 1_200)]
    edges = [*chain, *star, (5_000, 5_000)]
    edges += [
        (rng.randrange(2_000, 2_200), rng.randrange(2_000, 2_200)) for _ in range(90)
    ]
    with Scratch(spark) as scratch:
        actual = values(
            components.connected_components(
                make_pairs_df(spark, edges, "a", "b"), scratch
            )
        )

    symmetric_edges = [pair for a, b in edges if a != b for pair in ((a, b), (b, a))]
    nodes_by_component = defaultdict(set)
    for node, component in actual:
        nodes_by_component[component].add(node)
    assert [node for node, _ in actual] == sorted({a for a, _ in symmetric_edges})
    assert all(
        members == search(symmetric_edges, {root: 0}).keys()
        for root, members in nodes_by_component.items()
    )


def assert_paths(spark, edges, sources):
    with Scratch(spark) as scratch:
        edges_df = make_pairs_df(spark, edges, "tail", "head")
        sources_df = make_pairs_df(spark, sources.items(), "node", "origin")
        actual = values(paths.shortest_paths(edges_df, sources_df, scratch))
    assert actual == sorted(
        (node, *label) for node, label in search(edges, sources).items()
    )


def test_shortest_paths_on_long_chains_with_cycles_shortcuts_and_merges(spark):
    chain = range(700)
    cycle = [*range(1_000, 1_040), 1_000]
    side_chain = range(2_000, 2_301)
    edges = [*pairwise(chain), *pairwise(cycle), *pairwise(side_chain)]
    edges += [
        (699, 650),
        (100, 600),
        (2_299, 300),
        (1_010, 5),
        (1_020, 1_500),
        (3_000, 3_001),
        (40, 40),
    ]
    assert_paths(spark, edges, {0: 8, 2_000: 7, 4_000: 9})


def test_chain_with_detours_and_unreachable_edges_needs_no_contraction(
    spark, monkeypatch
):
    monkeypatch.delattr(paths, "_contract")
    detour_edges = [
        edge
        for node in range(0, 200, 2)
        for edge in pairwise([node, 1_000 + node, node + 1])
    ]
    unreachable_edges = [(2_000 + node, node) for node in range(0, 200, 2)]
    assert_paths(
        spark, [*pairwise(range(200)), *detour_edges, *unreachable_edges], {0: 1}
    )


def test_10x_longer_chain_with_skip_edges_at_most_doubles_scratch_writes(
    spark, monkeypatch
):
    original_keep, writes = Scratch.keep, []
    monkeypatch.setattr(
        Scratch,
        "keep",
        lambda scratch, df: writes.append(num_nodes) or original_keep(scratch, df),
    )
    for num_nodes in (40, 400):
        edges = [
            (node, node + stride) for node in range(num_nodes) for stride in (1, 2)
        ]
        assert_paths(spark, [*edges, (num_nodes, 5), (-1, 7)], {0: 2, 21: 1})
    assert writes.count(400) <= 2 * writes.count(40)
