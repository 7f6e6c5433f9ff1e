"""Test graph jobs against brute-force results on difficult inputs: long chains, hubs and planted communities."""

import random
from collections import Counter, defaultdict

import pytest

from forgelake.network import queries
from forgelake.network.communities import find_communities
from forgelake.network.graph import Graph
from forgelake.network.influence import page_rank
from forgelake.network.sql import LINKS
from forgelake.operators.components import connected_components
from forgelake.operators.similarity import candidate_pairs, most_similar_sets
from forgelake.session import create_local_df
from tests.support import to_multiset, run_sql


def make_graph(spark, links):
    return Graph.from_links(
        create_local_df(spark, sorted(links), "login string, repo_id string")
    )


def collect_groups(node_labels):
    groups = defaultdict(set)
    for node, label in node_labels:
        groups[label].add(node)
    return sorted(map(sorted, groups.values()))


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1200)]
        + [(5000, 5000), (1001, 1000)]
    )
    components = connected_components(
        create_local_df(spark, edges, "a int, b int")
    ).collect()
    assert collect_groups(components) == [list(range(301)), list(range(1000, 1200))]


@pytest.mark.parametrize(
    ("seed", "hub_degree"), [(1, 2), (2, 5), (3, 32), (4, 90), (5, 150)]
)
def test_most_similar_sets_matches_brute_force_with_hubs(spark, seed, hub_degree):
    rng = random.Random(seed)
    sets = {
        f"s{n}": {m for m in range(90) if rng.random() < 0.8 / (m + 1)}
        for n in range(150)
    }
    expected = []
    for name, members in sets.items():
        candidates = {
            other: other_set
            for other, other_set in sets.items()
            if other != name and members & other_set
        }
        scored = [
            (-len(members & other_set) / len(members | other_set), other)
            for other, other_set in candidates.items()
        ]
        expected += [
            (name, rank, other, -score)
            for rank, (score, other) in enumerate(sorted(scored)[:3], start=1)
        ]
    memberships = [
        (name, member) for name, members in sets.items() for member in members
    ]
    memberships_df = create_local_df(spark, memberships, "set_id string, member int")
    actual_df = most_similar_sets(memberships_df, 3, hub_degree)
    assert to_multiset(
        actual_df.select("set_id", "position", "other_id", "jaccard")
    ) == Counter(expected)


def test_two_members_shared_by_all_sets_do_not_cause_all_pairs_join(spark):
    # An all-pairs join of these sets would produce 3.6 billion rows.
    memberships_df = spark.range(60_000).selectExpr(
        "id AS set_id", "explode(array(-1, -2, id)) AS member"
    )
    match_counts_df = (
        most_similar_sets(memberships_df, 2).groupBy("other_id", "jaccard").count()
    )
    assert to_multiset(match_counts_df) == Counter(
        [(0, 0.5, 59_999), (1, 0.5, 59_999), (2, 0.5, 2)]
    )


def test_candidate_pairs_scale_linearly_with_fork_count(spark):
    members_expr = (
        "explode(sequence(-100L, -1L) || sequence(id * 10, id * 10 + id % 3)) AS member"
    )
    forks_df = spark.range(20_000).selectExpr("id AS set_id", members_expr)
    assert candidate_pairs(forks_df, 5).selectExpr(
        "count(*)", "min(shared)", "max(shared)"
    ).first() == (119_994, 100, 100)


def test_page_rank_matches_brute_force_when_hubs_are_salted(spark):
    links = (
        {(f"p{n}", "hub") for n in range(40)}
        | {(f"p{n}", f"r{n % 7}") for n in range(0, 50, 2)}
        | {("hub", "r1")}
    )
    adjacency = defaultdict(list)
    for login, repo in links:
        adjacency["person", login].append(("repository", repo))
        adjacency["repository", repo].append(("person", login))
    expected = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(7):
        expected = {
            node: 0.15 / len(adjacency)
            + 0.85
            * sum(expected[other] / len(adjacency[other]) for other in neighbours)
            for node, neighbours in adjacency.items()
        }
    ranks = page_rank(
        make_graph(spark, links), iterations=7, neighbours_per_row=3
    ).collect()
    assert {
        (row.node_kind, row.node_id): row.influence for row in ranks
    } == pytest.approx(expected)


@pytest.mark.parametrize("unrelated_links", [0, 100_000])
def test_detects_planted_communities_despite_hub_repository(spark, unrelated_links):
    rng = random.Random(5)
    links = {
        (f"{team}/p{n}", f"{team}/r{r}")
        for team in "abcde"
        for n in range(30)
        for r in rng.sample(range(6), 3)
    }
    links |= {(f"{team}/p{n}", "giant") for team in "abcde" for n in range(10)}
    links |= {(f"loner{n}", f"apart{n}") for n in range(unrelated_links)}
    rows = (
        find_communities(make_graph(spark, links))
        .filter("node_id LIKE '%/%'")
        .collect()
    )
    assert collect_groups(
        (row.node_id, row.community_id) for row in rows
    ) == collect_groups((row.node_id, row.node_id[0]) for row in rows)


def test_sample_communities_cover_all_nodes_with_high_modularity(spark, sample_dir):
    links = [
        (link["login"], link["repo_id"])
        for link in run_sql(sample_dir, LINKS).to_pylist()
    ]
    rows = queries.contributor_communities(spark, sample_dir).collect()
    community_by_node = {(row.node_kind, row.node_id): row.community_id for row in rows}
    assert (
        len(rows)
        == len(community_by_node)
        == len({login for login, _ in links}) + len({repo for _, repo in links})
    )
    sizes = Counter((row.community_id, row.node_kind) for row in rows)
    assert all(
        row.community_people == sizes[row.community_id, "person"] for row in rows
    )

    edge_labels = [
        (community_by_node["person", login], community_by_node["repository", repo])
        for login, repo in links
    ]
    volumes = Counter(label for pair in edge_labels for label in pair)
    internal_edge_ratio = sum(a == b for a, b in edge_labels) / len(links)
    assert (
        internal_edge_ratio
        - sum((volume / 2 / len(links)) ** 2 for volume in volumes.values())
        > 0.6
    )


def test_empty_graph_has_no_communities(spark, empty_dir):
    assert queries.contributor_communities(spark, empty_dir).collect() == []
