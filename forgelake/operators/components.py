"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from forgelake.operators.joins import lookup_join
from forgelake.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (``node``, ``component``) for each node that has an edge (``a``, ``b``) to another node.

    A component is identified by one of its nodes. In each round, every node selects the neighbour with the lowest
    hash and contracts along that edge. A star collapses immediately, and any graph, even a long chain, shrinks by a
    constant factor, so the number of rounds is logarithmic and each is cheaper than the last.
    """
    remaining_edges = _deduplicate_edges(edges)
    leaders_by_round = []
    while not remaining_edges.isEmpty():
        leaders = materialize(
            _select_leaders(remaining_edges, seed=len(leaders_by_round)), "leaders"
        )
        leaders_by_round.append(leaders)
        contracted = lookup_join(remaining_edges, leaders.toDF("a", "leader_a"), ["a"])
        contracted = lookup_join(contracted, leaders.toDF("b", "leader_b"), ["b"])
        remaining_edges = _deduplicate_edges(
            contracted.selectExpr("leader_a AS a", "leader_b AS b")
        )

    components = (leaders_by_round.pop() if leaders_by_round else remaining_edges).toDF(
        "node", "component"
    )
    for leaders in reversed(leaders_by_round):
        resolved = lookup_join(
            leaders, components.toDF("leader", "component"), ["leader"]
        )
        components = resolved.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and remove self-loops."""
    return materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct(),
        "edges",
    )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader: its lowest-hash neighbour or that neighbour's own choice, whichever hashes lower."""
    directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, favourite)")
    min_hash_neighbour = expr(
        f"min(struct(xxhash64(favourite, {seed}) AS hash, favourite)) AS draw"
    )
    first_hop = (
        directed_edges.groupBy("node")
        .agg(min_hash_neighbour)
        .select("node", "draw.favourite", "draw")
    )
    second_hop = lookup_join(
        first_hop,
        first_hop.selectExpr("node AS favourite", "draw AS next_draw"),
        ["favourite"],
    )
    return second_hop.selectExpr("node", "least(draw, next_draw).favourite AS leader")
