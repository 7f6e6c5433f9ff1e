"""Raw feed monitors: per-delivery statistics, and records that incremental loads miss or leave stale."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from forgelake.functions.text import is_truthy
from forgelake.operators.incremental import is_after_watermark, with_delivery_watermarks
from forgelake.schemas import PULL_REQUESTS, Entity


def describe_deliveries(tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Report volume, null keys, new and previously seen keys, and freshness per delivery of the given raw tables."""
    stats_df = reduce(
        DataFrame.unionByName,
        (_delivery_stats(df, entity) for entity, df in tables.items()),
    )
    cumulative_window = Window.partitionBy("table_name").orderBy("drop_date")
    return stats_df.withColumn(
        "mark_after", F.max("max_cursor").over(cumulative_window)
    )


def _delivery_stats(df: DataFrame, entity: Entity) -> DataFrame:
    """Compute per-delivery statistics for one table. Keys are shuffled once, each with its distinct delivery dates."""
    df = df.withColumnRenamed(entity.drop_date, "drop_date")
    has_key = expr(" AND ".join(f"{name} IS NOT NULL" for name in entity.keys))
    volume_stats = df.groupBy(lit(entity.table).alias("table_name"), "drop_date").agg(
        count("*").alias("row_count"),
        count_if(~has_key).alias("null_key_rows"),
        F.max(entity.cursor).alias("max_cursor"),
    )
    key_stats = (
        df.filter(has_key)
        .groupBy(*entity.keys)
        .agg(sort_array(collect_set("drop_date")).alias("drops"))
        .select(posexplode("drops").alias("earlier_drops", "drop_date"))
        .groupBy("drop_date")
        .agg(
            expr("count_if(earlier_drops = 0) AS new_keys"),
            expr("count_if(earlier_drops > 0) AS known_keys"),
        )
    )
    stats_df = volume_stats.join(key_stats, "drop_date", "left").fillna(
        0, ["new_keys", "known_keys"]
    )
    return stats_df.select(
        "table_name",
        "drop_date",
        "row_count",
        "null_key_rows",
        "new_keys",
        "known_keys",
        "max_cursor",
    )


def find_commits_behind_watermark(commits: DataFrame) -> DataFrame:
    """Return late-arriving commits that never passed the watermark set by earlier deliveries.

    The watermark never decreases, so a commit's minimum watermark is the one at its first delivery.
    """
    return (
        with_delivery_watermarks(commits.filter("sha IS NOT NULL"), "author_date")
        .groupBy("sha")
        .agg(
            F.min("file_date").alias("first_file_date"),
            F.min("mark").alias("mark"),
            F.max("author_date").alias("author_date"),
            count("*").alias("deliveries"),
            count_if(is_after_watermark("author_date", col("mark"))).alias("taken"),
        )
        .filter("taken = 0")
        .drop("taken")
    )


def find_stale_open_pull_requests(pull_requests: DataFrame) -> DataFrame:
    """Return pull requests that were open in their first delivery and closed or merged in their last."""

    def get_latest_value(column: str) -> Column:
        return F.max(struct("file_date", column))[column].alias(column)

    closed_file_date = when(
        coalesce("closed_at", "merged_at").isNotNull(), col("file_date")
    )
    return (
        pull_requests.filter("pr_number IS NOT NULL")
        .groupBy(*PULL_REQUESTS.keys)
        .agg(
            F.min("file_date").alias("first_file_date"),
            F.max("file_date").alias("last_file_date"),
            get_latest_value("closed_at"),
            get_latest_value("merged_at"),
            F.min(closed_file_date).alias("first_finished"),
        )
        .filter(
            "first_finished > first_file_date AND coalesce(closed_at, merged_at) IS NOT NULL"
        )
        .drop("first_finished")
    )


def compare_pull_request_feeds(
    pull_requests: DataFrame, issues: DataFrame
) -> DataFrame:
    """Count the pull requests per repository that appear in both feeds or in only one of them."""
    pr_feed_df = pull_requests.selectExpr(
        "repo_full_name", "pr_number AS number", "true AS direct"
    )
    issue_feed_df = issues.filter(is_truthy("is_pull_request")).selectExpr(
        "repo_full_name", "issue_number", "false"
    )
    return (
        pr_feed_df.union(issue_feed_df)
        .filter("number IS NOT NULL")
        .groupBy("repo_full_name", "number")
        .agg(
            expr("bool_or(direct) AS as_pull_request"),
            expr("bool_or(NOT direct) AS as_issue"),
        )
        .groupBy("repo_full_name")
        .agg(
            expr("count_if(as_pull_request AND as_issue) AS in_both"),
            expr("count_if(NOT as_issue) AS only_pull_request_feed"),
            expr("count_if(NOT as_pull_request) AS only_issue_feed"),
        )
    )
