"""Connected components of repositories linked by shared contributors or shared commits.

Each contributor or commit links all of its repositories to one of them, the *anchor*. This yields the same
components as linking every pair, but needs only one edge per repository.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, when

from forgelake.operators.components import connected_components
from forgelake.operators.joins import lookup_join
from forgelake.sources.scratch import materialize


def _with_component(repositories: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each repository's ``component`` from its anchor edges. An isolated repository is its own component."""
    components = connected_components(
        edges.selectExpr("repo_id AS a", "anchor AS b")
    ).toDF("repo_id", "component")
    labelled = repositories.join(components, "repo_id", "left")
    return materialize(
        labelled.withColumn("component", coalesce("component", "repo_id")), "components"
    )


def collaboration_groups(links: DataFrame) -> DataFrame:
    """Return each linked repository's component: its ID (minimum ``repo_id``), repository and contributor counts."""
    anchors = links.groupBy("login").agg(F.min("repo_id").alias("anchor"))
    edges = materialize(
        lookup_join(links, anchors, ["login"]).groupBy("repo_id", "anchor").count(),
        "ties",
    )
    # Count contributors only at their anchor repository to avoid double counting.
    repositories = edges.groupBy("repo_id").agg(
        expr("sum(if(repo_id = anchor, count, 0)) AS people")
    )
    members = _with_component(repositories, edges)
    component_stats = members.groupBy("component").agg(
        F.min("repo_id").alias("component_id"),
        count("*").alias("component_repos"),
        F.sum("people").alias("component_people"),
    )
    return lookup_join(members, component_stats, ["component"]).drop(
        "component", "people"
    )


def fork_groups(commits: DataFrame) -> DataFrame:
    """Return repositories that share commits, with their fork family and their total and shared commit counts."""
    edges = materialize(
        _commits_per_anchor(commits.select("repo_id", "commit_sha")), "ties"
    )
    repositories = edges.groupBy("repo_id").agg(
        F.sum("count").alias("commits"),
        expr("sum(if(anchor IS NULL, 0, count)) AS shared_commits"),
    )
    members = _with_component(repositories.filter("shared_commits > 0"), edges)
    families = members.groupBy("component").agg(
        F.min("repo_id").alias("family_id"), count("*").alias("family_size")
    )
    return lookup_join(members, families, ["component"]).select(
        "repo_id", "family_id", "family_size", "commits", "shared_commits"
    )


def _commits_per_anchor(repo_commits: DataFrame) -> DataFrame:
    """Count distinct commits per repository and ``anchor``. The anchor is null for unshared commits.

    Nearly every commit belongs to one repository. Those are counted after a single shuffle; only the rest are joined.
    """
    repo_bounds = repo_commits.groupBy("commit_sha").agg(
        F.min("repo_id").alias("anchor"), F.max("repo_id").alias("last")
    )
    shared_sha = when(col("anchor") != col("last"), col("commit_sha")).alias(
        "commit_sha"
    )
    commit_counts = materialize(
        repo_bounds.groupBy("anchor", shared_sha).count(), "holders"
    )
    unshared = commit_counts.filter("commit_sha IS NULL").selectExpr(
        "anchor AS repo_id", "count"
    )
    anchors = commit_counts.filter("commit_sha IS NOT NULL").drop("count")
    shared = (
        lookup_join(repo_commits, anchors, ["commit_sha"], "inner")
        .distinct()
        .groupBy("repo_id", "anchor")
        .count()
    )
    return shared.unionByName(unshared, allowMissingColumns=True)
