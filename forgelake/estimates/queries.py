"""Named queries that compute approximate results from a data directory."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forgelake.estimates import sketches
from forgelake.functions.text import login_or_placeholder
from forgelake.scoring.queries import base_metrics
from forgelake.sources.tables import StoredTable
from forgelake.timeline import AS_OF, RECENT_DAYS
from forgelake.warehouse.models import Models


def approx_active_contributors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Estimate distinct commit authors for the last week, the last month and all time from stored daily sketches."""
    table = StoredTable(spark, output_dir)
    table.replace(
        sketches.build_daily_author_sketches(Models(spark, data_dir).stg_commits)
    )
    period_starts = {
        "week": as_of - timedelta(days=6),
        "month": as_of - timedelta(days=RECENT_DAYS),
        "all": None,
    }
    return sketches.estimate_authors_per_period(table.read(), period_starts)


def approx_close_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 pull request close times for active repositories, by language."""
    models = Models(spark, data_dir)
    return sketches.close_time_quantiles(
        models.stg_pull_requests, models.dim_repository
    )


def approx_repository_scores(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Score every repository using approximate deciles. Tied values share a bucket."""
    return sketches.approximate_scores(base_metrics(spark, data_dir, as_of))


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the most frequent repositories, authors and committers in the commit feed."""
    dimensions = {
        "repository": col("repo_full_name"),
        "author": login_or_placeholder("author_login"),
        "committer": login_or_placeholder("committer_login"),
    }
    return sketches.find_frequent_values(
        Models(spark, data_dir).raw_commits.filter("sha IS NOT NULL"),
        dimensions,
        min_share,
    )
