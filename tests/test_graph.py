"""Test the graph algorithms against in-memory reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations

import pytest

from kinlake.graph import communities, components, distances, queries
from kinlake.graph.communities import community_levels
from kinlake.graph.components import find_connected_components
from kinlake.graph.cores import find_k_core_edges
from kinlake.graph.distances import compute_shortest_paths
from kinlake.graph.pagerank import pagerank
from kinlake.graph.store import GraphStore
from kinlake.graph.suggestions import suggest_friends
from kinlake.runtime import materialize
from kinlake.schemas import RELATIONSHIPS
from tests.support import (
    assert_same_rows,
    count_calls,
    run_sql_definition,
    execute_and_get_plan,
    create_df,
    rows_of,
    capture_intermediate_plans,
    utc,
    write_tables,
)

EDGE_SCHEMA = "src bigint, dst bigint"


def build_adjacency_list(edges):
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


def compute_hop_counts(source, adjacency):
    hops, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in adjacency[node] - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


def expected_distances(source, adjacency):
    hops = compute_hop_counts(source, adjacency)
    predecessors = {
        node: [other for other in adjacency[node] if hops[other] < hops[node]]
        for node in hops
    }
    return [(node, hops[node], min(predecessors[node], default=None)) for node in hops]


def expected_component(node, adjacency):
    reachable = compute_hop_counts(node, adjacency)
    return min(reachable), len(reachable)


def expected_pagerank(nodes, links, iterations):
    out_degree = Counter(src for src, _ in links)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if not out_degree[node]) / len(nodes),
        )
        for src, dst in links:
            contributions[dst] += scores[src] / out_degree[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


@pytest.fixture(scope="module")
def shapes_dir(tmp_path_factory):
    """Write a friend graph (star with a tail, cycle, pair) and a follow graph (two cliques, non-core periphery)."""
    friends = [(1, leaf) for leaf in range(2, 40)] + [
        (2, 40),
        (3, 40),
        *pairwise(range(40, 46)),
    ]
    friends += [
        *pairwise([50, 51, 52, 53, 50]),
        (-(2**63), 2**63 - 1),
        (60, 60),
        (2, 1),
        (2, 1),
    ]
    periphery = [
        (80, 70),
        (80, 71),
        (80, 72),
        (80, 81),
        (81, 70),
        (81, 90),
        (81, 82),
        (82, 90),
        (82, 91),
    ]
    follows = [
        *permutations(range(70, 75), 2),
        *permutations(range(90, 96), 2),
        (70, 90),
        (70, 70),
        (70, 71),
    ]
    follows += periphery + [(b, a) for a, b in periphery]
    rows = [(*edge, "FRIEND", None) for edge in friends] + [
        (*edge, "FOLLOW", None) for edge in follows
    ]
    rows += [(1, 2, "BLOCKED", None), (45, 50, "friend", None)]
    return write_tables(tmp_path_factory.mktemp("shapes"), {RELATIONSHIPS: rows})


def test_pagerank(spark, sample_dir):
    nodes = [node for (node,) in run_sql_definition(sample_dir, "export_graph_nodes")]
    links = run_sql_definition(sample_dir, "follow_links")
    result = rows_of(queries.follow_pagerank(spark, sample_dir))
    assert {user: score for user, score, _ in result} == pytest.approx(
        expected_pagerank(nodes, links, 20), rel=1e-11
    )
    assert +Counter({user: followers for user, _, followers in result}) == Counter(
        dst for _, dst in links
    )


@pytest.mark.parametrize(
    "links", [[], [(0, dst) for dst in range(1, 9)] + [(1, 0), (2, 0), (2, 3)]]
)
def test_pagerank_with_sharded_sources_or_no_links(spark, links):
    result = pagerank(
        spark.range(10),
        create_df(spark, EDGE_SCHEMA, links),
        iterations=3,
        links_per_shard=2,
    )
    assert dict(rows_of(result.drop("followers"))) == pytest.approx(
        expected_pagerank(range(10), links, 3), rel=1e-12
    )


@pytest.mark.parametrize("tables", ["sample_dir", "shapes_dir", "empty_dir"])
def test_connected_components(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    adjacency = build_adjacency_list(run_sql_definition(data_dir, "friend_arcs"))
    expected = [
        (node, *expected_component(node, adjacency))
        for (node,) in run_sql_definition(data_dir, "export_graph_nodes")
    ]
    assert_same_rows(rows_of(queries.friend_components(spark, data_dir)), expected)


def test_long_chain_forms_single_component(spark):
    chain_df = create_df(spark, EDGE_SCHEMA, pairwise(range(2000)))
    assert_same_rows(
        rows_of(find_connected_components(spark.range(2000), chain_df)),
        [(n, 0, 2000) for n in range(2000)],
    )


@pytest.mark.parametrize("tables", ["sample_dir", "shapes_dir", "empty_dir"])
def test_shortest_paths(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    adjacency = build_adjacency_list(run_sql_definition(data_dir, "friend_arcs"))
    source = min(
        adjacency, key=lambda node: (-len(adjacency[node]), node), default=None
    )
    expected = expected_distances(source, adjacency) if adjacency else []
    assert_same_rows(rows_of(queries.friend_distances(spark, data_dir)), expected)


def test_shortest_paths_on_long_cycle_with_chords(spark):
    rng = random.Random(4)
    ids = rng.sample(range(5000), 1200)
    edges = [
        *pairwise([*ids, ids[0]]),
        *((ids[n], ids[n + rng.randint(2, 3)]) for n in range(0, 1100, 2)),
    ]
    result = compute_shortest_paths(
        create_df(spark, "id bigint", [(ids[0],)]), create_df(spark, EDGE_SCHEMA, edges)
    )
    assert_same_rows(
        rows_of(result), expected_distances(ids[0], build_adjacency_list(edges))
    )


def test_unreachable_component_adds_no_shortest_path_iterations(spark, monkeypatch):
    advance_calls = count_calls(monkeypatch, distances, "_advance")
    chain = list(pairwise(range(33)))
    iteration_counts = []
    for unreachable in ([], list(combinations(range(100, 210), 2))):
        advance_calls.clear()
        result = compute_shortest_paths(
            create_df(spark, "id bigint", [(0,)]),
            create_df(spark, EDGE_SCHEMA, chain + unreachable),
        )
        assert_same_rows(
            rows_of(result), expected_distances(0, build_adjacency_list(chain))
        )
        iteration_counts.append(len(advance_calls))
    assert iteration_counts[0] == iteration_counts[1] < 20


def test_k_core_is_exact_when_block_size_is_capped(spark):
    clique = list(combinations(range(5), 2))
    triangle_strip = [(node, node + step) for node in range(4, 30) for step in (1, 2)]
    core_df = find_k_core_edges(
        create_df(spark, EDGE_SCHEMA, clique + triangle_strip), 4, block_edges=24
    )
    assert_same_rows(rows_of(core_df.select("src", "dst")), clique)


@pytest.mark.parametrize("tables", ["sample_dir", "shapes_dir", "empty_dir"])
def test_mutual_follow_rings(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    links = set(run_sql_definition(data_dir, "follow_links"))
    core = build_adjacency_list((a, b) for a, b in links if (b, a) in links)
    while low_degree_nodes := {node for node in core if len(core[node]) < 4}:
        core = {
            node: neighbours - low_degree_nodes
            for node, neighbours in core.items()
            if node not in low_degree_nodes
        }
    expected = [
        (node, *expected_component(node, core), len(core[node])) for node in core
    ]
    assert_same_rows(rows_of(queries.mutual_follow_rings(spark, data_dir)), expected)


def test_communities_have_high_modularity_and_stay_within_components(spark, sample_dir):
    arcs = run_sql_definition(sample_dir, "friend_arcs")
    adjacency = build_adjacency_list(arcs)
    result = rows_of(queries.friend_communities(spark, sample_dir))
    labels = {user: label for user, label, _ in result}
    members = {
        label: {user for user in labels if labels[user] == label}
        for label in labels.values()
    }
    assert sorted(user for user, _, _ in result) == sorted(adjacency)
    assert all(
        (label, size) == (min(members[label]), len(members[label]))
        for _, label, size in result
    )
    assert all(
        users <= compute_hop_counts(label, adjacency).keys()
        for label, users in members.items()
    )

    internal_fraction = sum(labels[a] == labels[b] for a, b in arcs) / len(arcs)
    expected_fraction = sum(
        (volume / len(arcs)) ** 2
        for volume in Counter(labels[a] for a, _ in arcs).values()
    )
    assert internal_fraction - expected_fraction >= 0.7


def test_communities_recover_planted_cliques_regardless_of_edge_order_and_direction(
    spark, tmp_path
):
    cliques = [range(start, start + 6) for start in (0, 10, 20)]
    edges = [pair for clique in cliques for pair in combinations(clique, 2)] + [
        (0, 10),
        (11, 20),
        (3, 3),
        (0, 1),
    ]
    for name, input_edges in (
        ("forward", edges),
        ("backward", [edge[::-1] for edge in reversed(edges)]),
    ):
        data_dir = write_tables(
            tmp_path / name,
            {RELATIONSHIPS: [(*edge, "FRIEND", None) for edge in input_edges]},
        )
        expected = [(user, clique[0], 6) for clique in cliques for user in clique]
        assert_same_rows(rows_of(queries.friend_communities(spark, data_dir)), expected)


def test_community_iterations_and_levels_avoid_broadcast_joins(
    spark, tmp_path, monkeypatch
):
    cliques = [range(start, start + 4) for start in (0, 10)]
    edges = [pair for clique in cliques for pair in combinations(clique, 2)] + [(0, 10)]
    data_dir = write_tables(
        tmp_path, {RELATIONSHIPS: [(*edge, "FRIEND", None) for edge in edges]}
    )
    plans = capture_intermediate_plans(monkeypatch)
    result = rows_of(queries.friend_communities(spark, data_dir))
    assert_same_rows(
        result, [(user, clique[0], 4) for clique in cliques for user in clique]
    )
    assert any("Join" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)


def test_community_label_resolution_avoids_broadcast_joins(spark, monkeypatch):
    assignments = [[(1, 2), (2, 2), (3, 3), (4, 4)], [(2, 3), (3, 3), (4, 4)]]
    levels = [
        create_df(spark, "id bigint, label bigint", assignment)
        for assignment in assignments
    ]
    monkeypatch.setattr(communities, "community_levels", lambda *_: levels)
    monkeypatch.setattr(components, "checkpoint", materialize)
    plans = capture_intermediate_plans(monkeypatch)
    result = communities.detect_communities(
        create_df(spark, EDGE_SCHEMA, pairwise(range(1, 5)))
    )
    plans.append(execute_and_get_plan(result))
    assert_same_rows(rows_of(result), [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1)])
    assert [("Join" in plan, "Broadcast" in plan) for plan in plans] == [
        (True, False)
    ] * 2


def test_hub_handling_and_adjacency_list_splitting_preserve_communities(
    spark, monkeypatch
):
    cliques = [range(start, start + 4) for start in (0, 10)]
    hub_edges = [(user, 20) for user in (0, 1, 2, 3, 10, 11)]
    edges_df = create_df(
        spark,
        EDGE_SCHEMA,
        [pair for clique in cliques for pair in combinations(clique, 2)] + hub_edges,
    )
    expected = [(user, 0, 5) for user in (*cliques[0], 20)] + [
        (user, 10, 4) for user in cliques[1]
    ]
    assert_same_rows(rows_of(communities.detect_communities(edges_df)), expected)
    monkeypatch.setattr(communities, "HUB_DEGREE", 3)
    monkeypatch.setattr(communities, "TIES_PER_ROW", 2)
    assert_same_rows(rows_of(communities.detect_communities(edges_df)), expected)


def test_communities_converge_to_local_optimum_with_zero_min_gain(spark):
    rng = random.Random(1)
    pairs = combinations(range(60), 2)
    edges = [
        (a, b) for a, b in pairs if rng.random() < (0.5 if a // 20 == b // 20 else 0.01)
    ]
    first_level_df, *_ = community_levels(
        create_df(spark, EDGE_SCHEMA, edges), min_gain=0
    )
    # If the plan size estimate compounds across iterations, computing it soon takes longer than the iterations do.
    assert (
        first_level_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < 10**6
    )
    adjacency = build_adjacency_list(edges)
    labels = dict(rows_of(first_level_df.drop("degree")))

    def compute_gain(node, community):
        volume = sum(
            len(adjacency[other])
            for other in adjacency
            if other != node and labels[other] == community
        )
        edges_to_community = sum(
            labels[other] == community for other in adjacency[node]
        )
        return edges_to_community - len(adjacency[node]) * volume / (2 * len(edges))

    assert all(
        compute_gain(node, labels[node]) >= compute_gain(node, labels[other])
        for node in adjacency
        for other in adjacency[node]
    )


def test_empty_graph_has_no_communities(spark, empty_dir):
    assert rows_of(queries.friend_communities(spark, empty_dir)) == []


@pytest.mark.parametrize("hub_ties", [4, 9])
def test_friend_suggestions_are_exact_with_overlapping_hubs(spark, hub_ties):
    rng = random.Random(hub_ties)
    users = range(150)

    def canonicalize_edges(pairs):
        return {(min(pair), max(pair)) for pair in pairs if pair[0] != pair[1]}

    hub_degrees = {0: 110, 70: 60, 5: 40, 149: 25}
    hub_edges = [
        (hub, user)
        for hub, degree in hub_degrees.items()
        for user in rng.sample(users, degree)
    ]
    friendships = canonicalize_edges(
        hub_edges + [rng.sample(users, 2) for _ in range(120)]
    )
    blocks = canonicalize_edges(
        (rng.choice(users), rng.randrange(8)) for _ in range(60)
    )

    friends = build_adjacency_list(friendships)
    excluded = build_adjacency_list(friendships | blocks)
    expected = []
    for user in users:
        mutual = {
            other: len(friends[user] & friends[other])
            for other in users
            if other not in {user, *excluded[user]}
        }
        ranked = sorted(
            (other for other in mutual if mutual[other]),
            key=lambda other: (-mutual[other], other),
        )
        expected += [
            (user, other, mutual[other], rank)
            for rank, other in enumerate(ranked[:3], start=1)
        ]

    result = suggest_friends(
        create_df(spark, EDGE_SCHEMA, friendships),
        create_df(spark, EDGE_SCHEMA, blocks),
        3,
        hub_ties,
    )
    assert_same_rows(rows_of(result), expected)


def test_graph_store_preserves_parallel_edges_and_appends_idempotently(spark, tmp_path):
    old_edge = (1, 2, "FRIEND", None)
    new_edge = (2, 3, "FOLLOW", utc("2024-01-02"))
    graph = GraphStore(spark, str(tmp_path))
    graph.load(create_df(spark, RELATIONSHIPS, [old_edge]))
    for _ in range(2):
        graph.add_relationships(
            create_df(
                spark,
                RELATIONSHIPS,
                [old_edge, new_edge, new_edge, (8, 9, "ENEMY", None)],
            ),
            version=1,
        )
    assert_same_rows(
        rows_of(graph.edges.read()), [old_edge, old_edge, new_edge, new_edge]
    )
    assert_same_rows(rows_of(graph.nodes.read()), [(1, 0), (2, 0), (3, 1)])
