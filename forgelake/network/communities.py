"""Detect communities of people and repositories by optimizing bipartite modularity (Barber, 2007).

Modularity is the fraction of edges within communities minus the fraction expected under a null model. Each
repository starts as its own community, and people are assigned to one of their repositories' communities. These are
then merged on a graph that is coarsened each iteration, and a final refinement reassigns each node to its best
community. Unlike in plain label propagation, the null-model term stops one giant repository from absorbing
everything. The null model is computed per connected component, so components do not affect each other's communities.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, struct

from forgelake.network.graph import Graph
from forgelake.operators.components import connected_components
from forgelake.operators.joins import lookup_join, unmatched_rows
from forgelake.session import run_concurrently
from forgelake.sources.scratch import LoopState, materialize


def find_communities(graph: Graph) -> DataFrame:
    """Assign each node to a community, identified by the community's highest-degree repository.

    Merging continues until no merge would increase modularity.
    """
    edges = _with_component_edge_count(graph.edges)
    candidates = edges.selectExpr(
        "*", "repository AS community", "repository_degree AS volume", "1L AS links"
    )
    people = _best_community(candidates, "person")
    repositories = graph.nodes.filter("node_kind = 'repository'").selectExpr(
        "node AS repository", "node AS community"
    )

    # Edges from the people in community a to the repositories in community b.
    labelled_edges = lookup_join(edges, people, ["person"])
    flows = labelled_edges.selectExpr(
        "community AS a", "repository AS b", "scale", "1L AS links"
    )
    flow_state, merge_state, label_state = map(LoopState, ("flows", "merges", "labels"))
    flows = flow_state.advance(_sum_edge_weights(flows))
    while not (merges := merge_state.advance(_find_merges(flows))).isEmpty():
        flows, repositories = run_concurrently(
            edges.sparkSession,
            partial(
                flow_state.advance,
                _sum_edge_weights(_relabel(_relabel(flows, "a", merges), "b", merges)),
            ),
            partial(label_state.advance, _relabel(repositories, "community", merges)),
        )

    people = _reassign_nodes(edges, "person", repositories, "repository")
    repositories = _reassign_nodes(edges, "repository", people, "person")
    people = _reassign_nodes(edges, "person", repositories, "repository")
    return _with_community_name_and_size(
        graph.nodes.join(people.union(repositories).toDF("node", "community"), "node")
    )


def _with_component_edge_count(edges: DataFrame) -> DataFrame:
    """Add ``scale``, the number of edges in each edge's connected component."""
    anchors = edges.groupBy("person").agg(F.min("repository").alias("anchor"))
    repo_edges = lookup_join(edges, anchors, ["person"]).selectExpr(
        "repository AS a", "anchor AS b"
    )
    repo_degrees = edges.select("repository", "repository_degree").distinct()
    components = repo_degrees.join(
        connected_components(repo_edges).toDF("repository", "part"),
        "repository",
        "left",
    )
    components = materialize(
        components.withColumn("part", coalesce("part", "repository")), "parts"
    )
    edge_counts = lookup_join(
        components,
        components.groupBy("part").agg(F.sum("repository_degree").alias("scale")),
        ["part"],
    )
    return materialize(
        lookup_join(edges, edge_counts.select("repository", "scale"), ["repository"]),
        "scaled-edges",
    )


def _sum_edge_weights(flows: DataFrame) -> DataFrame:
    return flows.groupBy("a", "b", "scale").agg(F.sum("links").alias("links"))


def _best_community(candidates: DataFrame, node_kind: str) -> DataFrame:
    """For each ``node_kind`` node, select the community with the highest gain (observed minus expected edges)."""
    gain = expr(f"links - {node_kind}_degree * (volume / scale)")
    return candidates.groupBy(node_kind).agg(
        F.max(struct(gain, "community"))["community"].alias("community")
    )


def _reassign_nodes(
    edges: DataFrame, node_kind: str, neighbour_labels: DataFrame, neighbour_kind: str
) -> DataFrame:
    """Reassign all ``node_kind`` nodes at once. No two are adjacent, so each assignment is independently optimal."""
    candidates = (
        lookup_join(edges, neighbour_labels, [neighbour_kind])
        .groupBy(node_kind, f"{node_kind}_degree", "scale", "community")
        .agg(count("*").alias("links"))
    )
    volumes = candidates.groupBy("community").agg(F.sum("links").alias("volume"))
    return materialize(
        _best_community(lookup_join(candidates, volumes, ["community"]), node_kind),
        node_kind,
    )


def _find_merges(flows: DataFrame) -> DataFrame:
    """Return the (``source``, ``target``) community pairs to merge.

    A community merges into its highest-gain neighbour if the gain is positive, the neighbour is larger, and the
    neighbour has no proposed merge of its own.
    """
    endpoints = flows.selectExpr(
        "scale",
        "stack(2, a, b, links, 0L, b, a, 0L, links) AS (source, target, sent, received)",
    )
    volumes = endpoints.groupBy("source").agg(
        F.sum("sent").alias("sent"), F.sum("received").alias("received")
    )
    grouped_pairs = endpoints.filter("source != target").groupBy(
        "source", "target", "scale"
    )
    pairs = lookup_join(
        grouped_pairs.agg(expr("sum(sent + received) AS links")), volumes, ["source"]
    )
    pairs = lookup_join(
        pairs, volumes.toDF("target", "target_sent", "target_received"), ["target"]
    )
    candidate_expr = """struct(
        links - (double(sent) * target_received + double(target_sent) * received) / scale AS gain,
        target,
        (target_sent + target_received, target) > (sent + received, source) AS is_larger
    )"""
    best_targets = (
        pairs.groupBy("source")
        .agg(expr(f"max({candidate_expr}) AS best"))
        .select("source", "best.*")
    )
    proposed_merges = best_targets.filter("gain > 0 AND is_larger").select(
        "source", "target"
    )
    return unmatched_rows(
        proposed_merges, proposed_merges.selectExpr("source AS target"), ["target"]
    )


def _relabel(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Replace each merged community in ``column`` with its merge target."""
    joined = lookup_join(
        df, merges.select(col("source").alias(column), "target"), [column]
    )
    return joined.withColumn(column, coalesce("target", column)).select(*df.columns)


def _with_community_name_and_size(members: DataFrame) -> DataFrame:
    """Add the community's id, person count and repository count to each member."""
    communities = members.groupBy("community").agg(
        expr(
            "min(struct(node_kind = 'person', -degree, node_id)).node_id AS community_id"
        ),
        expr("count_if(node_kind = 'person') AS community_people"),
        expr("count_if(node_kind = 'repository') AS community_repos"),
    )
    return lookup_join(members, communities, ["community"]).drop(
        "community", "node", "degree"
    )
