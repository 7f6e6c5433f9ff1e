"""Reports on human contributors, excluding bots and placeholder logins."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    date_sub,
    desc,
    expr,
    max_by,
    row_number,
    struct,
    when,
)

from forgelake.functions.dates import to_utc_date, week_start, in_date_range
from forgelake.functions.numbers import zero_if_null
from forgelake.functions.text import is_human_login


def weekly_retention(
    activities: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute weekly cohort retention, grouping contributors by their first active week in the date range."""
    # Each contributor's set is bounded by the number of weeks in the date range.
    contributor_weeks = (
        activities.filter(in_date_range("activity_at", start_date, end_date))
        .groupBy("login")
        .agg(collect_set(week_start("activity_at")).alias("weeks"))
    )
    active_counts = (
        contributor_weeks.selectExpr(
            "array_min(weeks) AS cohort_week", "explode(weeks) AS week"
        )
        .groupBy(
            "cohort_week", expr("datediff(week, cohort_week) div 7 AS week_offset")
        )
        .agg(count("*").alias("active_people"))
    )
    # Every contributor is active in their first week, so the maximum weekly count is the cohort size.
    cohorts = active_counts.withColumn(
        "cohort_size", F.max("active_people").over(Window.partitionBy("cohort_week"))
    )
    return cohorts.withColumn("retention", col("active_people") / col("cohort_size"))


def activity_streaks(activities: DataFrame, as_of: date) -> DataFrame:
    """Compute each contributor's active day count, longest daily streak and current streak ending on ``as_of``."""
    active_days = (
        activities.select("login", to_utc_date("activity_at").alias("day"))
        .filter(col("day") <= as_of)
        .distinct()
    )
    # Gaps and islands: date minus row number is constant across consecutive days, so it identifies the streak.
    streak_id = date_sub(
        "day", row_number().over(Window.partitionBy("login").orderBy("day"))
    )
    streaks = (
        active_days.withColumn("run", streak_id)
        .groupBy("login", "run")
        .agg(
            count("*").alias("length"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
    return streaks.groupBy("login").agg(
        F.sum("length").alias("active_days"),
        F.max("length").alias("longest_streak"),
        F.min(struct(-col("length"), "first_day"))["first_day"].alias("longest_start"),
        zero_if_null(F.max(when(col("last_day") == as_of, col("length")))).alias(
            "current_streak"
        ),
    )


def author_concentration(commits: DataFrame) -> DataFrame:
    """Compute each repository's top author and bus factor (the fewest authors covering half of its human commits).

    Authors are bucketed by commit count (``weight``). A repository with n commits has fewer than sqrt(2n)
    distinct counts, so window partitions stay small regardless of the number of authors.
    """
    author_buckets = (
        commits.filter(is_human_login("author_login"))
        .groupBy("repo_id", "author_login")
        .agg(count_distinct("commit_sha").alias("weight"))
        .groupBy("repo_id", "weight")
        .agg(count("*").alias("people"), F.min("author_login").alias("first_login"))
    )
    repo_window = Window.partitionBy("repo_id").orderBy(desc("weight"))
    preceding_window = repo_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = repo_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    commit_sum = F.sum(col("weight") * col("people"))
    # Commits still needed to reach 50% after the higher-ranked buckets, doubled to keep the arithmetic in integers.
    doubled_shortfall = commit_sum.over(full_window) - 2 * zero_if_null(
        commit_sum.over(preceding_window)
    )
    return (
        author_buckets.withColumn("lacking", doubled_shortfall)
        .withColumn(
            "needed",
            expr(
                "least(people, greatest(lacking + 2 * weight - 1, 0) div (2 * weight))"
            ),
        )
        .groupBy("repo_id")
        .agg(
            F.sum("people").alias("people"),
            commit_sum.alias("commits"),
            max_by("first_login", "weight").alias("top_login"),
            (F.max("weight") / commit_sum).alias("top_share"),
            F.sum("needed").alias("bus_factor"),
        )
    )
