"""Test the graph operators and queries against pure-Python reference implementations."""

from collections import Counter, defaultdict

import pytest

from fleetlens.expected import expected_sql
from fleetlens.operators.frames import create_literal_df
from fleetlens.operators.graph import (
    connected_components,
    find_nearest_seeds,
    page_rank,
)
from fleetlens.plans.lineage import (
    installer_families,
    installer_trust_reach,
    writer_influence,
)
from tests.support import assert_same_rows, collect_sorted, fetch_sql_rows

# A chain, a star, a cycle with a tail, a diamond, a duplicate edge and an isolated pair.
EDGE_CASE_GRAPH = [
    *((node, node + 1) for node in range(100, 108)),
    *((200, leaf) for leaf in range(201, 260)),
    *[
        (1, 2),
        (2, 3),
        (3, 1),
        (3, 4),
        (3, 4),
        (10, 12),
        (11, 12),
        (12, 13),
        (11, 14),
        (14, 13),
        (-5, 2**62),
    ],
]


def reference_bfs(edges, seeds):
    visited, frontier, hops = {}, {seed: seed for seed in seeds}, 0
    while frontier:
        visited |= {node: (hops, seed) for node, seed in frontier.items()}
        candidates = sorted(
            (
                (frontier[src], dst)
                for src, dst in edges
                if src in frontier and dst not in visited
            ),
            reverse=True,
        )
        frontier, hops = {node: seed for seed, node in candidates}, hops + 1
    return sorted((node, *nearest) for node, nearest in visited.items())


def components(edges):
    component_by_node = {}
    for edge in edges:
        merged = frozenset().union(
            *(component_by_node.get(node, {node}) for node in edge)
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def reference_pagerank(edges, iterations):
    edges = set(edges)
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    rank = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(rank[node] for node in nodes if not out_degree[node])
        next_rank = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for src, dst in edges:
            next_rank[dst] += 0.85 * rank[src] / out_degree[src]
        rank = next_rank
    return sorted((node, in_degree[node], rank[node]) for node in nodes)


def query_edges(folder, src, dst, condition="subtype = 1003"):
    return fetch_sql_rows(
        folder,
        f"SELECT {src}, {dst} FROM agent_events WHERE {condition} AND 0 NOT IN ({src}, {dst}, {src} - {dst})",
    )


@pytest.fixture
def odd_graph(spark):
    return create_literal_df(spark, EDGE_CASE_GRAPH, "src bigint, dst bigint")


def test_bfs_handles_cycles_and_chains_and_breaks_ties_by_smallest_seed(
    spark, without_broadcasts, odd_graph
):
    seeds = [2, 10, 11, 100, 200, 205, 999]
    reachable_df = find_nearest_seeds(
        odd_graph, create_literal_df(spark, zip(seeds), "node bigint")
    )
    assert collect_sorted(reachable_df) == reference_bfs(EDGE_CASE_GRAPH, seeds)


def test_bfs_with_shortcuts_finds_shortest_paths_on_long_chain(spark):
    # A chain with a bypass that is entered late but is shorter, a second seed mid-chain, and an unreachable cycle.
    chain = [(node, node + 1) for node in range(600)]
    bypass = [
        (0, 1000),
        (0, 1001),
        (1000, 1002),
        (1001, 1002),
        (1000, 1003),
        (1002, 1003),
        (1003, 5),
    ]
    edges = [
        *chain,
        *bypass,
        (-1, 300),
        (2000, 2001),
        (2001, 2002),
        (2002, 2000),
        (2002, 450),
    ]
    edges_df = create_literal_df(spark, edges, "src bigint, dst bigint")
    seeds_df = create_literal_df(spark, zip([0, -1]), "node bigint")
    assert collect_sorted(
        find_nearest_seeds(edges_df, seeds_df, shortcuts_after=1)
    ) == reference_bfs(edges, [0, -1])


def test_connected_components_converges_on_long_chain(spark, without_broadcasts):
    edges = EDGE_CASE_GRAPH + [(node, node + 1) for node in range(1000, 1100)]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        create_literal_df(spark, edges, "src bigint, dst bigint")
    ).collect():
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == components(edges)


@pytest.mark.parametrize("iterations", [1, 7])
def test_page_rank_matches_power_iteration(without_broadcasts, odd_graph, iterations):
    assert_same_rows(
        collect_sorted(page_rank(odd_graph, iterations, 0.85)),
        reference_pagerank(EDGE_CASE_GRAPH, iterations),
    )


def test_installer_trust_reach(spark, rough_fleet):
    seed_predicate = "state_key = 'approved' AND flag_text ILIKE 'installer%'"
    seed_flags = dict(
        fetch_sql_rows(
            rough_fleet,
            f"SELECT antibody_id, {seed_predicate} FROM ({expected_sql('signed_files')})",
        )
    )
    write_edges = [
        edge
        for edge in query_edges(rough_fleet, "process_antibody_id", "antibody_id")
        if seed_flags.keys() >= set(edge)
    ]
    expected = reference_bfs(
        write_edges, [file_id for file_id, is_seed in seed_flags.items() if is_seed]
    )
    assert max(hops for _, hops, _ in expected) > 1
    assert collect_sorted(installer_trust_reach(spark, rough_fleet)) == expected


def test_installer_families(spark, rough_fleet):
    approved_ids = {
        file_id
        for (file_id,) in fetch_sql_rows(
            rough_fleet,
            "SELECT antibody_id FROM antibodies WHERE simple_state ILIKE 'approved%'",
        )
    }
    families = components(
        query_edges(rough_fleet, "antibody_id", "root_antibody_id", condition="true")
    )
    expected = [
        (file_id, min(family), len(family), len(family & approved_ids))
        for family in families
        for file_id in family
    ]
    assert len(families) > 1
    assert collect_sorted(installer_families(spark, rough_fleet)) == sorted(expected)


def test_writer_influence(spark, rough_fleet):
    influence = collect_sorted(writer_influence(spark, rough_fleet))
    assert_same_rows(
        influence,
        reference_pagerank(
            query_edges(rough_fleet, "antibody_id", "process_antibody_id"), 20
        ),
    )
    assert sum(row[-1] for row in influence) == pytest.approx(1)


@pytest.mark.parametrize(
    "query", [installer_trust_reach, installer_families, writer_influence]
)
def test_graph_queries_return_no_rows_without_events(spark, empty_fleet, query):
    assert query(spark, empty_fleet).count() == 0
