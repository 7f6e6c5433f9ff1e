"""Reports on repositories and their owners, built from the daily snapshots."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_distinct,
    explode,
    lag,
    max_by,
    sort_array,
    struct,
    when,
)

from forgelake.functions.json_text import distinct_strings
from forgelake.functions.numbers import zero_if_null
from forgelake.functions.text import is_human_login, parse_repo_owner
from forgelake.operators.joins import point_in_time_join, lookup_join, matching_rows
from forgelake.operators.ranking import with_rank_of_value
from forgelake.sources.scratch import materialize
from forgelake.warehouse.cleaning import get_active_repositories

TRACKED_ATTRIBUTES = (
    "description",
    "language",
    "license_name",
    "default_branch",
    "archived",
)
VERSION_ATTRIBUTES = ("stargazers_count", "language", "archived")


def growth(snapshots: DataFrame, as_of: date) -> DataFrame:
    """Compute 7- and 30-day star growth and 30-day fork growth, ranked by 7-day star growth."""

    def get_latest_value(counter: str, days_ago: int) -> Column:
        is_available = col(counter).isNotNull() & (
            col("snapshot_date") <= as_of - timedelta(days=days_ago)
        )
        return max_by(counter, when(is_available, col("snapshot_date")))

    stars = get_latest_value("stargazers_count", 0)
    gains = snapshots.groupBy(col("full_name").alias("repo_id")).agg(
        stars.alias("stars"),
        (stars - get_latest_value("stargazers_count", 7)).alias("stars_gained_7d"),
        (stars - get_latest_value("stargazers_count", 30)).alias("stars_gained_30d"),
        (
            get_latest_value("forks_count", 0) - get_latest_value("forks_count", 30)
        ).alias("forks_gained_30d"),
    )
    ranked = with_rank_of_value(
        gains.filter("stars IS NOT NULL"), "stars_gained_7d", "repo_id"
    )
    return ranked.withColumnRenamed("rank", "trend_rank")


def attribute_changes(snapshots: DataFrame) -> DataFrame:
    """Return one row per tracked attribute that changed since the repository's previous snapshot."""
    distinct_snapshots = snapshots.select(
        "full_name", "snapshot_date", *TRACKED_ATTRIBUTES
    ).distinct()
    previous = lag(struct("snapshot_date", *TRACKED_ATTRIBUTES)).over(
        Window.partitionBy("full_name").orderBy("snapshot_date")
    )
    comparisons = ", ".join(
        f"struct('{name}' AS attribute, previous.snapshot_date AS previous_date, "
        f"string(previous.{name}) AS old_value, string({name}) AS new_value)"
        for name in TRACKED_ATTRIBUTES
    )
    return (
        distinct_snapshots.withColumn("previous", previous)
        .filter("previous IS NOT NULL")
        .selectExpr("full_name", "snapshot_date", f"inline(array({comparisons}))")
        .filter("old_value IS DISTINCT FROM new_value")
    )


def commits_with_version(commits: DataFrame, history: DataFrame) -> DataFrame:
    """Join each distinct dated commit to the SCD Type 2 repository version valid at its ``author_date``."""
    events = (
        commits.filter("author_date IS NOT NULL")
        .select("repo_id", "commit_sha", "author_date")
        .distinct()
    )
    versions = history.selectExpr(
        "full_name AS repo_id", "valid_from", "valid_to", *VERSION_ATTRIBUTES
    )
    return point_in_time_join(events, versions, "repo_id", "author_date").drop(
        "valid_to"
    )


def summarize_owner_portfolios(
    snapshots: DataFrame, commits: DataFrame, pull_requests: DataFrame
) -> DataFrame:
    """Summarize each owner's active repositories: count, stars, forks, most starred, commits and contributors."""
    active_repos = get_active_repositories(snapshots).select(
        col("full_name").alias("repo_full_name"),
        zero_if_null("stargazers_count").alias("stars"),
        zero_if_null("forks_count").alias("forks"),
    )
    owner = parse_repo_owner("repo_full_name").alias("owner_login")
    repo_stats = active_repos.groupBy(owner).agg(
        count("*").alias("repo_count"),
        F.sum("stars").alias("stars"),
        F.sum("forks").alias("forks"),
        F.min(struct(bitwise_not("stars"), "repo_full_name"))["repo_full_name"].alias(
            "top_repo_id"
        ),
    )
    contributions = commits.selectExpr(
        "repo_full_name", "sha", "author_login AS login"
    ).unionByName(
        pull_requests.selectExpr("repo_full_name", "user_login AS login"),
        allowMissingColumns=True,
    )
    contribution_stats = (
        matching_rows(contributions, active_repos, ["repo_full_name"])
        .groupBy(owner)
        .agg(
            count_distinct("sha").alias("commits"),
            count_distinct(when(is_human_login("login"), col("login"))).alias("people"),
        )
    )
    return repo_stats.join(contribution_stats, "owner_login", "left").fillna(
        0, ["commits", "people"]
    )


def topic_cooccurrence(snapshots: DataFrame) -> DataFrame:
    """Compute co-occurrence counts and lift for topic pairs across active repositories.

    Pairs are generated from each row's topic array, which avoids a self-join.
    """
    topics = sort_array(distinct_strings(col("topics")))
    repo_topics = get_active_repositories(snapshots).select(
        topics.alias("topics"), zero_if_null("stargazers_count").alias("stars")
    )
    tagged_repos = materialize(repo_topics, "topics").filter("size(topics) > 0")
    topic_counts = (
        tagged_repos.select(explode("topics").alias("topic")).groupBy("topic").count()
    )
    pairs = (
        tagged_repos.selectExpr(
            "topics", "stars", "posexplode(topics) AS (place, topic_a)"
        )
        .selectExpr(
            "topic_a",
            "explode(slice(topics, place + 2, size(topics))) AS topic_b",
            "stars",
        )
        .groupBy("topic_a", "topic_b")
        .agg(count("*").alias("repo_count"), F.sum("stars").alias("stars"))
    )
    pairs_with_counts = lookup_join(
        pairs, topic_counts.toDF("topic_a", "with_a"), ["topic_a"]
    )
    pairs_with_counts = lookup_join(
        pairs_with_counts, topic_counts.toDF("topic_b", "with_b"), ["topic_b"]
    )
    tagged_repo_count = tagged_repos.agg(count("*").cast("double")).scalar()
    lift = (
        col("repo_count")
        * tagged_repo_count
        / (col("with_a").cast("double") * col("with_b"))
    )
    return pairs_with_counts.select(*pairs.columns, lift.alias("lift"))
