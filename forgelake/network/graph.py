"""The bipartite graph of contributors and repositories."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from forgelake.operators.joins import lookup_join
from forgelake.operators.ranking import with_row_numbers
from forgelake.sources.scratch import materialize


def contribution_links(activities: DataFrame) -> DataFrame:
    """Return distinct (``login``, ``repo_id``) pairs, materialized because graph jobs scan them repeatedly."""
    return materialize(activities.select("login", "repo_id").distinct(), "links")


@dataclass(frozen=True)
class Graph:
    """Contribution graph with integer node IDs, so iterative algorithms shuffle only integers.

    ``nodes`` has node, node_kind, node_id and degree. ``edges`` has person, repository and their degrees.
    """

    nodes: DataFrame
    edges: DataFrame

    @classmethod
    def from_links(cls, links: DataFrame) -> Graph:
        """Build a graph from distinct (``login``, ``repo_id``) pairs."""
        endpoints = links.selectExpr(
            "stack(2, 'person', login, 'repository', repo_id) AS (node_kind, node_id)"
        )
        degrees = endpoints.groupBy("node_kind", "node_id").agg(
            count("*").alias("degree")
        )
        nodes = with_row_numbers(degrees, ["node_kind", "node_id"]).selectExpr(
            *degrees.columns, "position AS node"
        )
        edges = links
        for kind, id_col in (("person", "login"), ("repository", "repo_id")):
            node_lookup = nodes.filter(col("node_kind") == kind).select(
                "node_id", "node", "degree"
            )
            edges = lookup_join(
                edges, node_lookup.toDF(id_col, kind, f"{kind}_degree"), [id_col]
            ).drop(id_col)
        return cls(nodes, materialize(edges, "edges"))
