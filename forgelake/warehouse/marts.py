"""The star schema, built from the cleaned layer: three dimensions and the daily activity fact table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    date_format,
    explode,
    lit,
    month,
    quarter,
    sequence,
    try_divide,
    weekofyear,
    when,
    year,
)

from forgelake.functions.dates import date_key, to_utc_date, day_of_week
from forgelake.functions.numbers import zero_if_null
from forgelake.functions.text import MISSING_LOGIN, parse_repo_name, parse_repo_owner

CALENDAR_YEARS = 5
FACT_KEYS = ("repo_id", "activity_date")
ADDITIVE_MEASURES = (
    "commits_count",
    "prs_opened",
    "prs_merged",
    "prs_finished",
    "close_hours",
)


def build_repository_dimension(repositories: DataFrame) -> DataFrame:
    """Return one row per cleaned repository. Owner and name are parsed from the id, as raw values may be missing."""
    return repositories.select(
        "repo_id",
        parse_repo_name("repo_id").alias("repo_name"),
        parse_repo_owner("repo_id").alias("owner_login"),
        "description",
        "language",
        "license_name",
        col("stargazers_count").alias("stars_count"),
        "forks_count",
        "watchers_count",
        "created_at",
        "repo_age_days",
        "default_branch",
        "has_wiki",
        "has_pages",
    )


def build_contributor_events(commits: DataFrame, pull_requests: DataFrame) -> DataFrame:
    """Return one row (``login``, ``repo_id``, ``activity_at``) per commit or pull request with a non-null author."""
    commit_events = commits.selectExpr(
        "author_login AS login", "repo_id", "author_date AS activity_at"
    )
    pr_events = pull_requests.selectExpr(
        "user_login AS login", "repo_full_name AS repo_id", "created_at AS activity_at"
    )
    return commit_events.unionByName(pr_events).filter("login IS NOT NULL")


def build_contributor_dimension(
    commits: DataFrame,
    pull_requests: DataFrame,
    excluded_logins: Sequence[str] = (MISSING_LOGIN,),
) -> DataFrame:
    """Return one row per login with its first contribution time, repository count and activity count."""
    return (
        build_contributor_events(commits, pull_requests)
        .filter(~col("login").isin(list(excluded_logins)))
        .groupBy("login")
        .agg(
            F.min("activity_at").alias("first_contribution_at"),
            count_distinct("repo_id").alias("repos_contributed_to"),
            count("*").alias("total_activities"),
        )
        .selectExpr("login AS contributor_id", "*")
    )


def calendar_start(as_of: date | None, years: int = CALENDAR_YEARS) -> Column:
    """Return the start date of a calendar that ends on ``as_of``."""
    return add_months(lit(as_of).cast("date"), -12 * years)


def build_date_dimension(
    spark: SparkSession, as_of: date | None, years: int = CALENDAR_YEARS
) -> DataFrame:
    """Return one row per day for the ``years`` up to and including ``as_of``, sorted ascending in one partition."""
    end_date = lit(as_of).cast("date")
    day = col("full_date")
    dates_df = spark.range(1, numPartitions=1).select(
        explode(sequence(calendar_start(as_of, years), end_date)).alias("full_date")
    )
    return dates_df.select(
        date_key(day).alias("date_id"),
        day,
        year(day).cast("bigint").alias("year"),
        month(day).cast("bigint").alias("month"),
        weekofyear(day).cast("bigint").alias("week_of_year"),
        day_of_week(day).alias("day_of_week"),
        date_format(day, "EEEE").alias("day_name"),
        date_format(day, "MMMM").alias("month_name"),
        day_of_week(day).isin(0, 6).alias("is_weekend"),
        quarter(day).cast("bigint").alias("quarter"),
    ).sortWithinPartitions(day)


def build_date_dimension_from_snapshots(snapshots: DataFrame) -> DataFrame:
    """Build the date dimension up to the run date, taken from the latest repository snapshot."""
    return build_date_dimension(
        snapshots.sparkSession, snapshots.agg(F.max("snapshot_date")).first()[0]
    )


def build_activity_events(
    commits: DataFrame, pull_requests: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per commit or pull request, with its activity date and ``ADDITIVE_MEASURES`` values.

    Merges and close times are attributed to the pull request's creation date. Only commit events have an author.
    """
    commit_events = commits.select(
        *extra_keys,
        "repo_id",
        to_utc_date("author_date").alias("activity_date"),
        "author_login",
        lit(1).alias("commits_count"),
    )
    pr_events = pull_requests.select(
        *extra_keys,
        col("repo_full_name").alias("repo_id"),
        to_utc_date("created_at").alias("activity_date"),
        lit(1).alias("prs_opened"),
        col("is_merged").cast("int").alias("prs_merged"),
        col("time_to_close_hours").isNotNull().cast("int").alias("prs_finished"),
        col("time_to_close_hours").alias("close_hours"),
    )
    return commit_events.unionByName(pr_events, allowMissingColumns=True).fillna(
        0, ADDITIVE_MEASURES
    )


def daily_tallies(events: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Sum events or partial aggregates by repository, day and commit author.

    All pull requests for a repository and day roll up into one row with a null author. Grouping by author
    mitigates skew by spreading even the busiest repository-day across many tasks.
    """
    sums = (F.sum(name).alias(name) for name in ADDITIVE_MEASURES)
    return events.groupBy(*extra_keys, *FACT_KEYS, "author_login").agg(*sums)


def to_activity_measures(aggregates: DataFrame) -> DataFrame:
    """Add the daily fact measures to per-author aggregates. Their sums and means match those of the fact table."""
    return aggregates.withColumns(
        {
            "unique_committers": col("author_login").isNotNull().cast("bigint"),
            "avg_pr_close_hours": try_divide("close_hours", "prs_finished"),
        }
    )


def daily_fact(events: DataFrame) -> DataFrame:
    """Roll up events or partial aggregates to one row per repository and day with a commit or new pull request.

    Groups with a null date or repository still appear in the output, but with zero counts.
    """
    has_valid_keys = col("repo_id").isNotNull() & col("activity_date").isNotNull()
    count_columns = ("commits_count", "unique_committers", "prs_opened", "prs_merged")
    return (
        to_activity_measures(daily_tallies(events))
        .groupBy(*FACT_KEYS)
        .agg(
            date_key("activity_date").alias("date_id"),
            *(
                zero_if_null(when(has_valid_keys, F.sum(name))).alias(name)
                for name in count_columns
            ),
            when(has_valid_keys, F.max("avg_pr_close_hours")).alias(
                "avg_pr_close_hours"
            ),
        )
    )


def daily_activity(commits: DataFrame, pull_requests: DataFrame) -> DataFrame:
    """Build the daily fact table by aggregating the union of cleaned commits and pull requests, avoiding a join."""
    return daily_fact(build_activity_events(commits, pull_requests))
