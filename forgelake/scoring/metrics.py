"""Input metrics for repository scoring."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, date_sub, greatest, lit, when

from forgelake.functions.dates import to_utc_date, start_of_day
from forgelake.functions.numbers import zero_if_null, safe_ratio
from forgelake.timeline import RECENT_DAYS
from forgelake.warehouse.marts import (
    build_activity_events,
    to_activity_measures,
    daily_tallies,
)


def _recent_window_start(as_of: date | Column) -> Column:
    return date_sub(lit(as_of), RECENT_DAYS)


def scored_activity(
    commits: DataFrame,
    pull_requests: DataFrame,
    as_of: date | Column,
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Build daily activity that yields the same metrics as the fact table, for use when that table is not stored.

    Commits before the recent window do not affect scores, so they are filtered out at the scan. Earlier pull
    requests only contribute to lifetime totals, so they are aggregated under a single date.
    """
    window_start = _recent_window_start(as_of)
    recent_commits = commits.filter(col("author_date") >= start_of_day(window_start))
    clamped_date = greatest(to_utc_date("created_at"), date_sub(window_start, 1))
    clamped_prs = pull_requests.filter("created_at IS NOT NULL").withColumn(
        "created_at", clamped_date
    )
    return to_activity_measures(
        daily_tallies(
            build_activity_events(recent_commits, clamped_prs, group_keys), group_keys
        )
    )


def repository_metrics(
    repositories: DataFrame,
    activity: DataFrame,
    as_of: date | Column,
    group_keys: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute popularity, recent activity and lifetime pull request metrics for each repository dimension row.

    ``recent_contributors`` sums daily distinct authors, so it counts author-days, and ``avg_pr_close_hours``
    is the unweighted mean of the daily means. Recent and lifetime metrics share one pass over the fact table.
    ``group_keys`` lists additional keys present in both inputs; ``keep`` lists dimension columns to pass through.
    """
    return with_activity_totals(
        repositories, activity_totals(activity, as_of, group_keys), group_keys, keep
    )


def activity_totals(
    activity: DataFrame, as_of: date | Column, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate recent and lifetime metrics for each repository that has any activity."""
    is_recent = col("activity_date") >= _recent_window_start(as_of)

    def when_recent(column: str) -> Column:
        return when(is_recent, col(column))

    return activity.groupBy(*group_keys, "repo_id").agg(
        F.sum(when_recent("commits_count")).alias("recent_commits"),
        F.sum(when_recent("prs_merged")).alias("recent_merged_prs"),
        F.sum(when_recent("unique_committers")).alias("recent_contributors"),
        avg(when_recent("avg_pr_close_hours")).alias("avg_pr_close_hours"),
        F.sum("prs_opened").alias("total_prs"),
        F.sum("prs_merged").alias("merged_prs"),
    )


def with_activity_totals(
    repositories: DataFrame,
    totals: DataFrame,
    group_keys: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Left-join repositories to their :func:`activity_totals` and return the scoring metrics."""
    return repositories.join(totals, [*group_keys, "repo_id"], "left").select(
        *group_keys,
        "repo_id",
        col("stars_count").alias("stargazers_count"),
        "forks_count",
        "watchers_count",
        *(
            zero_if_null(name).alias(name)
            for name in ("recent_commits", "recent_merged_prs", "recent_contributors")
        ),
        "avg_pr_close_hours",
        *(zero_if_null(name).alias(name) for name in ("total_prs", "merged_prs")),
        safe_ratio("merged_prs", "total_prs").alias("pr_merge_ratio"),
        *keep,
    )
