"""PageRank on the undirected graph of contributors and repositories.

The graph is bipartite, so rank only flows between its two sides. Each step therefore propagates from one side only,
but carries the ranks of two consecutive iterations. This moves half as many rows as propagating in both directions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from forgelake.functions.numbers import integer_divide
from forgelake.network.graph import Graph
from forgelake.session import run_concurrently
from forgelake.sources.scratch import materialize

DAMPING = 0.85
ITERATIONS = 20
STEPS_PER_JOB = 5
NEIGHBOURS_PER_ROW = 1024

_DIRECTIONS = (("person", "repository"), ("repository", "person"))


def page_rank(
    graph: Graph,
    iterations: int = ITERATIONS,
    neighbours_per_row: int = NEIGHBOURS_PER_ROW,
) -> DataFrame:
    """Return each node with its ``degree`` and PageRank (``influence``) after a fixed number of iterations.

    Adjacency lists are salted into rows of about ``neighbours_per_row`` neighbours. A node's rank is replicated to each
    of its rows, which spreads high-degree nodes across tasks, and contributions are summed before the shuffle.
    """
    initial_rank = 1 / max(graph.nodes.count(), 1)
    salts = integer_divide(col("degree") - 1, neighbours_per_row) + 1
    adjacencies = run_concurrently(
        graph.nodes.sparkSession,
        *(
            partial(_adjacency, graph.edges, *direction, salts)
            for direction in _DIRECTIONS
        ),
    )

    # After n steps, the most recently updated side holds iteration n in `current` and n - 1 in `previous`.
    person_nodes = graph.nodes.filter("node_kind = 'person'")
    ranks = person_nodes.withColumns(
        {"previous": lit(None).cast("double"), "current": lit(initial_rank)}
    )
    for step in range(1, iterations + 1):
        ranks = _propagate_ranks(
            ranks, adjacencies[(step - 1) % 2], salts, initial_rank
        )
        if step % STEPS_PER_JOB == 0 or step == iterations:
            ranks = materialize(ranks, "influence")
    other_side_ranks = _propagate_ranks(
        ranks, adjacencies[iterations % 2], salts, initial_rank
    )
    final_ranks = ranks.selectExpr("node", "current AS influence").union(
        other_side_ranks.select("node", "previous")
    )
    return graph.nodes.join(final_ranks, "node").drop("node")


def _adjacency(
    edges: DataFrame, side: str, other_side: str, salts: Column
) -> DataFrame:
    """Materialize the adjacency lists of one side, with one row of ``neighbours`` per ``node`` and ``salt``."""
    directed_edges = edges.selectExpr(
        f"{side} AS node", f"{side}_degree AS degree", f"{other_side} AS neighbour"
    )
    salted = directed_edges.groupBy(
        "node", pmod(xxhash64("neighbour"), salts).alias("salt")
    )
    return materialize(
        salted.agg(collect_list("neighbour").alias("neighbours")), "adjacency"
    )


def _propagate_ranks(
    ranks: DataFrame, adjacency: DataFrame, salts: Column, initial_rank: float
) -> DataFrame:
    """Propagate both rank columns to the other side, advancing one iteration. Null ranks yield ``initial_rank``."""
    rank_cols = ("previous", "current")
    contributions = ((col(name) / col("degree")).alias(name) for name in rank_cols)
    teleport_term = (1 - DAMPING) * initial_rank
    return (
        ranks.select(
            "node", explode(sequence(lit(0), salts - 1)).alias("salt"), *contributions
        )
        .join(adjacency, ["node", "salt"])
        .select(explode("neighbours").alias("node"), *rank_cols)
        .groupBy("node")
        .agg(
            count("*").alias("degree"),
            *(
                coalesce(
                    teleport_term + DAMPING * F.sum(name), lit(initial_rank)
                ).alias(name)
                for name in rank_cols
            ),
        )
    )
