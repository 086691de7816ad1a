"""Tests for graph algorithms against brute-force references, on datasets and worst-case graphs."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random
from unittest.mock import patch

import pytest

from ledgermill.files import WorkFolder
from ledgermill.functions.addresses import ZERO_ADDRESS
from ledgermill.operators.graph import cores
from ledgermill.operators.graph.communities import find_communities
from ledgermill.operators.graph.components import connected_components
from ledgermill.operators.graph.cores import k_core
from ledgermill.operators.graph.cycles import strong_components
from ledgermill.operators.graph.page_rank import page_rank
from ledgermill.operators.graph.parts import PartitionedEdges, pack_members
from ledgermill.operators.graph.paths import earliest_arrivals, find_roots
from ledgermill.plans.network.payment_graph import address_clusters, payment_core
from ledgermill.plans.network.transfer_graph import (
    address_communities,
    address_influence,
)
from ledgermill.scratch import Snapshot, snapshot
from ledgermill.session import ROWS_PER_TASK
from tests.support import (
    assert_rows,
    make_dataframe,
    read_records,
    session_settings,
    count_shuffled_rows,
)

on_all_tables = pytest.mark.parametrize(
    "data_dir", ["sf0.01", "awkward", "empty"], indirect=True
)

TIMED_EDGE_SCHEMA = "src string, dst string, at int, id int"


def payment_edges(data_dir):
    return {
        (row["from_address"], row["to_address"])
        for row in read_records(data_dir, "chain_transactions")
        if (row["value"] or 0) > 0 and row["to_address"] is not None
    }


def transfer_edges(data_dir):
    transfers = read_records(data_dir, "chain_token_transfers")
    edges = payment_edges(data_dir) | {
        (t["from_address"], t["to_address"]) for t in transfers
    }
    return {(a, b) for a, b in edges if a != b and not {a, b} & {None, ZERO_ADDRESS}}


def build_adjacency(edges, directed=False):
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b] |= set() if directed else {a}
    return adjacency


def reachable(start, adjacency):
    visited = frontier = {start}
    while frontier := {b for a in frontier for b in adjacency[a]} - visited:
        visited = visited | frontier
    return visited


def reference_components(edges):
    adjacency, components = build_adjacency(edges), {}
    for node in adjacency:
        if node not in components:
            members = reachable(node, adjacency)
            components |= dict.fromkeys(members, (min(members), len(members)))
    return [(node, *component) for node, component in components.items()]


def reference_page_rank(edges, iterations):
    adjacency = build_adjacency(edges, directed=True)
    scores = {node: 1 / len(adjacency) for node in adjacency}
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in adjacency if not adjacency[node])
        previous, scores = scores, {
            node: (0.15 + 0.85 * dangling_mass) / len(adjacency) for node in adjacency
        }
        for a, b in edges:
            scores[b] += 0.85 * previous[a] / len(adjacency[a])
    return scores.items()


def modularity(edges, labels):
    undirected_edges = {frozenset(edge) for edge in edges}
    volumes = Counter(labels[node] for edge in undirected_edges for node in edge)
    internal_count = sum(
        len({labels[node] for node in edge}) == 1 for edge in undirected_edges
    )
    return internal_count / len(undirected_edges) - sum(
        (v / (2 * len(undirected_edges))) ** 2 for v in volumes.values()
    )


@on_all_tables
def test_address_clusters(spark, data_dir):
    assert_rows(
        address_clusters(spark, data_dir), reference_components(payment_edges(data_dir))
    )


def test_connected_components_on_long_path_star_and_self_loop(spark, tiny_tasks):
    edges = [
        *pairwise(range(3000)),
        *[(9000, leaf) for leaf in range(5000, 6000)],
        (-1, -1),
    ]
    assert_rows(
        connected_components(make_dataframe(spark, "src int, dst int", edges)),
        reference_components(edges),
    )


@on_all_tables
def test_address_influence(spark, data_dir):
    assert_rows(
        address_influence(spark, data_dir),
        reference_page_rank(transfer_edges(data_dir), 10),
    )


def test_page_rank_with_salted_hub(spark, tiny_tasks):
    edges = {(0, leaf) for leaf in range(1, 90)} | {
        (leaf, leaf % 7) for leaf in range(10, 60)
    }
    scores_df = page_rank(
        make_dataframe(spark, "src int, dst int", [*edges, *edges]), iterations=3
    )
    assert_rows(scores_df, reference_page_rank(edges, 3))


@on_all_tables
def test_payment_core(spark, data_dir):
    adjacency = build_adjacency((a, b) for a, b in payment_edges(data_dir) if a != b)
    core = set(adjacency)
    while low_degree_nodes := {
        node for node in core if len(adjacency[node] & core) < 3
    }:
        core -= low_degree_nodes
    expected = [
        (node, len(adjacency[node] & core), len(adjacency[node])) for node in core
    ]
    assert_rows(payment_core(spark, data_dir), expected)


def test_k_core_prunes_triangle_strip_attached_to_clique(spark):
    strip_edges = [(node, node - offset) for node in range(4, 12) for offset in (1, 2)]
    edges_df = make_dataframe(
        spark, "src int, dst int", [*combinations(range(4), 2), *strip_edges]
    )
    assert_rows(k_core(edges_df, 3), [(0, 3, 3), (1, 3, 3), (2, 3, 4), (3, 3, 5)])


@pytest.mark.parametrize("clique", [4, 120], ids=["one part", "many parts"])
def test_k_core_prunes_long_triangle_strip_in_few_passes(spark, clique):
    strip_edges = [
        (node, node - offset)
        for node in range(clique, clique + 500)
        for offset in (1, 2)
    ]
    edges_df = make_dataframe(
        spark, "src int, dst int", [*combinations(range(clique), 2), *strip_edges]
    )
    with session_settings(spark, {ROWS_PER_TASK: 600}):
        with patch.object(cores, "_peel", side_effect=cores._peel) as peel_spy:
            core_df = k_core(edges_df, 3)
    assert_rows(core_df.drop("overall"), [(node, clique - 1) for node in range(clique)])
    assert peel_spy.call_count <= 5


def test_connected_components_removes_intermediate_snapshots(spark):
    with patch.object(WorkFolder, "remove_on_exit", autospec=True) as cleanup_mock:
        connected_components(
            make_dataframe(spark, "src int, dst int", pairwise(range(99)))
        )
    (result_folder,) = [
        call.args[0]
        for call in cleanup_mock.call_args_list
        if call.args[0].path.exists()
    ]
    result_folder.remove()


def test_earliest_arrivals_prefers_earlier_path_over_shorter_path(spark):
    edges = [("o", "x", 9), ("o", "a", 1), ("a", "b", 2), ("b", "x", 3), ("x", "y", 5)]
    edges += [
        ("y", "same time", 5),
        ("y", "o", 6),
        ("a", "too early", 0),
        ("b", "x", 3),
    ]
    edges_with_ids = [(*edge, edge_id) for edge_id, edge in enumerate(edges)]
    arrivals_df = earliest_arrivals(
        make_dataframe(spark, TIMED_EDGE_SCHEMA, edges_with_ids), "o"
    )
    assert_rows(arrivals_df, [("a", 1, 1), ("b", 2, 2), ("x", 3, 3), ("y", 5, 4)])


def test_peel_chain_traversal_takes_few_iterations_and_stops_at_non_increasing_time(
    spark, monkeypatch
):
    def get_hop_time(hop):
        return hop if hop <= 400 else hop - 1

    edges = [
        (f"relay{hop - 1}", f"{kind}{hop}", get_hop_time(hop), hop)
        for hop in range(1, 500)
        for kind in ("relay", "peel")
    ]
    original_advance, calls = Snapshot.advance, []
    monkeypatch.setattr(
        Snapshot,
        "advance",
        lambda *args, **kwargs: calls.append(1) or original_advance(*args, **kwargs),
    )
    arrivals_df = earliest_arrivals(
        make_dataframe(spark, TIMED_EDGE_SCHEMA, edges), "relay0"
    )
    assert_rows(arrivals_df, [edge[1:] for edge in edges if edge[3] <= 400])
    assert len(calls) < 30


def test_find_roots_handles_deep_chains_and_cycles(spark):
    chain_rows = [(n, n - 1) for n in range(1, 700)]
    cyclic_rows = [(-1, -1), (-2, -3), (-3, -2), (-4, -3)]
    expected = [(n, parent, 0, n) for n, parent in chain_rows] + [
        (*row, None, None) for row in cyclic_rows
    ]
    assert_rows(
        find_roots(
            make_dataframe(spark, "node int, parent int", chain_rows + cyclic_rows)
        ),
        expected,
    )


def test_strong_components_on_graphs_exceeding_task_size(spark, tiny_tasks):
    rng = Random(5)
    graphs = {
        "ring": [*pairwise(range(30)), (29, 0)],
        "linked rings": [*pairwise(range(18)), *[(n + 2, n) for n in range(0, 18, 3)]],
        "random": [(rng.randrange(40), rng.randrange(40)) for _ in range(65)],
        "no cycle": list(combinations(range(6), 2)),
        "small": [(1, 2), (2, 1), (2, 3), (3, 3)],
    }
    rows, expected = [], []
    for name, int_edges in graphs.items():
        edges = [(str(a), str(b)) for a, b in int_edges]
        rows += [(name, *edge) for edge in edges]
        adjacency = build_adjacency(edges, directed=True)
        for node in adjacency:
            component = {
                other
                for other in reachable(node, adjacency)
                if node in reachable(other, adjacency)
            }
            expected += [(name, node, min(component), len(component))] * (
                len(component) > 1
            )
    edges = make_dataframe(spark, "graph string, src string, dst string", rows)
    assert_rows(strong_components(edges), expected)


def test_find_communities_recovers_planted_cliques_despite_hub(spark, tiny_tasks):
    cliques = [range(start, start + 8) for start in range(0, 48, 8)]
    edges = [edge for clique in cliques for edge in combinations(clique, 2)]
    edges += [(a[0], b[1]) for a, b in pairwise(cliques)] + [
        (99, n) for n in range(0, 48, 2)
    ]
    communities_df = find_communities(
        make_dataframe(spark, "src int, dst int", edges)
    ).filter("node != 99")
    assert_rows(
        communities_df.drop("size"),
        [(node, clique[0]) for clique in cliques for node in clique],
    )


def test_hub_exceeding_partition_size_is_assigned_to_community_of_its_leaves(
    spark, tiny_tasks
):
    stars = {hub: range(hub + 1, hub + 41) for hub in (0, 100)}
    edges = [(hub, leaf) for hub, leaves in stars.items() for leaf in leaves] + [
        (0, 100)
    ]
    communities_df = find_communities(make_dataframe(spark, "src int, dst int", edges))
    assert_rows(
        communities_df,
        [(node, hub, 41) for hub in stars for node in (hub, *stars[hub])],
    )


@pytest.mark.parametrize("hubs", [[], [0, 7]])
def test_partitioned_edges_attach_neighbour_communities_without_shuffling_edges(
    spark, hubs
):
    nodes = range(-150, 150)
    edges = [(a, b, 1.0) for a in nodes for b in nodes if (a - b) % 7 in (0, 1, 6)]
    members = [(node, float(node**2 + 1), node % 11 * 2**40 - 3) for node in nodes]
    labels = {node: label for node, _, label in members}
    community_volumes = Counter()
    for _, volume, label in members:
        community_volumes[label] += volume

    hubs_df = make_dataframe(spark, "node long", zip(hubs)) if hubs else None
    partitioned_edges = PartitionedEdges(
        make_dataframe(spark, "node long, dst long, weight double", edges), 3, hubs_df
    )
    state_df = pack_members(
        partitioned_edges.placed(
            make_dataframe(spark, "node long, volume double, label long", members)
        )
    )
    result_df = partitioned_edges.apply(
        lambda partition: partition.select(
            ["node", "dst", "label", "community_volume"]
        ),
        "node long, dst long, label long, community_volume double",
        snapshot(state_df).rows,
    )
    assert 0 < count_shuffled_rows(result_df) < len(nodes)
    expected = [
        (a, b, labels[b], community_volumes[labels[b]])
        for a, b, _ in edges
        if a not in hubs
    ]
    assert_rows(result_df, expected)
    partitioned_edges.release()


def test_find_communities_detects_large_cliques(spark):
    cliques = [range(300), range(300, 600)]
    edges = [edge for clique in cliques for edge in combinations(clique, 2)] + [
        (0, 300)
    ]
    communities_df = find_communities(make_dataframe(spark, "src int, dst int", edges))
    assert_rows(
        communities_df,
        [(node, clique[0], 300) for clique in cliques for node in clique],
    )


@pytest.mark.parametrize(
    ("data_dir", "least"),
    [("sf0.01", 0.47), ("awkward", 0), ("empty", None)],
    indirect=["data_dir"],
)
def test_address_communities_cover_all_addresses_and_meet_min_modularity(
    spark, data_dir, least
):
    edges = transfer_edges(data_dir)
    rows = address_communities(spark, data_dir).collect()
    labels = {row.address: row.community_id for row in rows}
    assert sorted(row.address for row in rows) == sorted(build_adjacency(edges))
    sizes = Counter(labels.values())
    for address, label, size in rows:
        assert label <= address and labels[label] == label and size == sizes[label]
    assert not edges or modularity(edges, labels) >= least
