"""Named queries on the contribution network of a data directory. Placeholder and bot accounts create no links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgelake.network.communities import find_communities
from forgelake.network.graph import Graph, contribution_links
from forgelake.network.groups import collaboration_groups, fork_groups
from forgelake.network.influence import page_rank
from forgelake.operators.similarity import most_similar_sets
from forgelake.warehouse.models import Models


def _load_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return contribution_links(Models(spark, data_dir).person_activities)


def related_repositories(
    spark: SparkSession, data_dir: str, top_k: int = 5
) -> DataFrame:
    """Return the ``top_k`` most similar repositories for each repository, by Jaccard similarity of contributors."""
    similar = most_similar_sets(
        _load_links(spark, data_dir).selectExpr("repo_id AS set_id", "login AS member"),
        top_k,
    )
    return similar.selectExpr(
        "set_id AS repo_id",
        "position",
        "other_id AS related_repo_id",
        "shared AS shared_people",
        "jaccard",
    )


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of repositories linked by shared contributors."""
    return collaboration_groups(_load_links(spark, data_dir))


def fork_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return families of forks and mirrors. A load keyed by SHA would attribute their shared commits to only one."""
    return fork_groups(Models(spark, data_dir).stg_commits)


def network_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PageRank of every repository and contributor in the contribution network."""
    return page_rank(Graph.from_links(_load_links(spark, data_dir)))


def contributor_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every contributor and repository to a densely connected community."""
    return find_communities(Graph.from_links(_load_links(spark, data_dir)))
