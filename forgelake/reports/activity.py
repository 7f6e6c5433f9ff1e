"""Reports on activity over time."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    expr,
    grouping_id,
    lag,
    lead,
    least,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    try_element_at,
    unix_date,
)

from forgelake.functions.dates import to_utc_date, start_of_day, in_date_range
from forgelake.functions.numbers import zero_if_null, safe_ratio
from forgelake.functions.text import BOT_SUFFIX, is_human_login
from forgelake.sources.scratch import materialize
from forgelake.timeline import RECENT_DAYS

# Spike threshold, in standard deviations above the mean of the preceding baseline window.
SPIKE_DEVIATIONS = 4
BASELINE_DAYS = 28

# The feed starts on the first day that reaches this share of typical daily commits. Earlier dates are clock errors.
LIVE_FEED_SHARE = 0.1

_DELTA_COLUMNS = ("commits", "prs", "authors")


def rollup_by_language(
    activity: DataFrame, repositories: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Roll up daily facts or their source events by language, year and month; ``grain`` labels the subtotal level.

    Activity is pre-aggregated by month before the repository join and before the rollup expands the rows.
    """
    monthly = (
        activity.join(dim_date, col("activity_date") == col("full_date"))
        .groupBy("repo_id", "year", "month")
        .agg(
            F.sum("commits_count").alias("commits"),
            expr("sum(if(is_weekend, commits_count, 0)) AS weekend_commits"),
            F.sum("prs_opened").alias("prs_opened"),
            F.sum("prs_merged").alias("prs_merged"),
        )
    )
    grain = lit(["month", "year", "language", "total"])[bit_count(grouping_id())]
    metrics = ("commits", "weekend_commits", "prs_opened", "prs_merged")
    return (
        monthly.join(repositories, "repo_id")
        .rollup("language", "year", "month")
        .agg(
            grain.alias("grain"),
            count_distinct("repo_id").alias("repo_count"),
            *(F.sum(c).alias(c) for c in metrics),
        )
        .select("grain", "language", "year", "month", "repo_count", *metrics)
        .withColumn("merge_ratio", safe_ratio("prs_merged", "prs_opened"))
    )


def trailing_activity(
    repositories: DataFrame, commits: DataFrame, pull_requests: DataFrame, as_of: date
) -> DataFrame:
    """Build a gap-filled series of the last 31 days per repository, with rolling sums and distinct author counts."""
    report_start = as_of - timedelta(days=RECENT_DAYS)
    lookback_start = report_start - timedelta(days=RECENT_DAYS)

    def filter_to_lookback(df: DataFrame, timestamp_col: str) -> DataFrame:
        return df.filter(
            in_date_range(timestamp_col, lookback_start, as_of)
        ).withColumn("activity_date", to_utc_date(timestamp_col))

    opened_prs = filter_to_lookback(pull_requests, "created_at").selectExpr(
        "repo_full_name AS repo_id", "activity_date", "1L AS prs"
    )
    deltas = _daily_commit_deltas(
        filter_to_lookback(commits, "author_date")
    ).unionByName(opened_prs, allowMissingColumns=True)
    # Each repository's map is bounded at 92 entries, one per date that can have a delta.
    delta_maps = (
        deltas.groupBy("repo_id", "activity_date")
        .agg(
            struct(*(F.sum(name).alias(name) for name in _DELTA_COLUMNS)).alias(
                "change"
            )
        )
        .groupBy("repo_id")
        .agg(
            map_from_entries(collect_list(struct("activity_date", "change"))).alias(
                "changes"
            )
        )
    )
    daily_series = (
        repositories.select("repo_id")
        .join(delta_maps, "repo_id", "left")
        .withColumn("activity_date", explode(sequence(lit(lookback_start), lit(as_of))))
        .select(
            "repo_id",
            "activity_date",
            try_element_at("changes", "activity_date").alias("change"),
        )
    )

    repo_window = Window.partitionBy("repo_id").orderBy("activity_date")
    running_totals = daily_series.withColumns(
        {
            f"{name}_so_far": zero_if_null(F.sum(f"change.{name}").over(repo_window))
            for name in _DELTA_COLUMNS
        }
    )

    def rolling_sum(metric: str, window_days: int) -> Column:
        return col(f"{metric}_so_far") - lag(f"{metric}_so_far", window_days, 0).over(
            repo_window
        )

    return running_totals.select(
        "repo_id",
        "activity_date",
        zero_if_null("change.commits").alias("commits"),
        zero_if_null("change.prs").alias("prs_opened"),
        rolling_sum("commits", 7).alias("commits_7d"),
        rolling_sum("commits", RECENT_DAYS + 1).alias("commits_31d"),
        rolling_sum("prs", RECENT_DAYS + 1).alias("prs_opened_31d"),
        col("authors_so_far").alias("authors_31d"),
    ).filter(col("activity_date") >= report_start)


def _daily_commit_deltas(commits: DataFrame) -> DataFrame:
    """Return daily commit counts and deltas for the rolling distinct author count.

    Each author emits +1 on an active day, and -1 when that day leaves the window or on their next active day,
    whichever comes first. A running sum then counts distinct authors without collecting sets of logins.
    """
    author_days = commits.groupBy("repo_id", "author_login", "activity_date").agg(
        count("*").alias("commits")
    )
    next_active_date = lead("activity_date").over(
        Window.partitionBy("repo_id", "author_login").orderBy("activity_date")
    )
    intervals = author_days.withColumn(
        "until", least(next_active_date, date_add("activity_date", RECENT_DAYS + 1))
    )
    return intervals.selectExpr(
        "repo_id",
        "stack(2, activity_date, commits, 1L, until, 0L, -1L) AS (activity_date, commits, authors)",
    )


def punch_card(commits: DataFrame) -> DataFrame:
    """Count distinct commits and authors per repository, weekday and hour, with each bucket's share of commits."""
    hourly_counts = (
        commits.filter("author_date IS NOT NULL")
        .groupBy("repo_id", "day_of_week", "hour_of_day")
        .agg(
            count_distinct("commit_sha").alias("commits"),
            count_distinct("author_login").alias("authors"),
        )
    )
    # Each window partition has at most 168 rows (7 days x 24 hours).
    return hourly_counts.withColumn(
        "share", col("commits") / F.sum("commits").over(Window.partitionBy("repo_id"))
    )


def detect_spikes(commits: DataFrame, start_date: date | None = None) -> DataFrame:
    """Find days on which a repository's distinct commit count far exceeds its trailing four-week baseline.

    Inactive days count as zero. Adding 1 to the variance avoids flagging a few commits after an inactive period.
    The first four weeks from ``start_date`` serve only as a baseline. It defaults to the inferred feed start date.
    """
    by_day = commits.filter("author_date IS NOT NULL").groupBy(
        "repo_id", to_utc_date("author_date").alias("activity_date")
    )
    daily_commits = materialize(
        by_day.agg(count_distinct("commit_sha").alias("commits")), "daily-commits"
    )
    totals = daily_commits.groupBy("activity_date").agg(F.sum("commits").alias("total"))
    typical_volume = totals.agg(expr("sum(pow(total, 2)) / sum(total)")).scalar()
    feed_start = (
        totals.filter(col("total") >= LIVE_FEED_SHARE * typical_volume)
        .agg(F.min("activity_date"))
        .scalar()
    )
    baseline_window = (
        Window.partitionBy("repo_id")
        .orderBy(unix_date("activity_date"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    mean, mean_square = (
        zero_if_null(F.sum(F.pow("commits", power)).over(baseline_window))
        / BASELINE_DAYS
        for power in (1, 2)
    )
    z_score = (col("commits") - mean) / sqrt(mean_square - mean * mean + 1)
    return (
        daily_commits.withColumns({"usual_commits": mean, "deviations": z_score})
        .filter(
            col("activity_date")
            >= date_add(lit(start_date) if start_date else feed_start, BASELINE_DAYS)
        )
        .filter(col("deviations") > SPIKE_DEVIATIONS)
    )


def count_commits_by_author_kind(commits: DataFrame, as_of: date) -> DataFrame:
    """Count the recent commits used in each repository's score by author type: human, bot or unattributed."""
    is_human = is_human_login("author_login")
    is_bot = col("author_login").endswith(BOT_SUFFIX)
    return (
        commits.filter(
            col("author_date") >= start_of_day(as_of - timedelta(days=RECENT_DAYS))
        )
        .groupBy("repo_id")
        .agg(
            count("*").alias("recent_commits"),
            count_if(is_human).alias("by_people"),
            count_if(is_bot).alias("by_robots"),
            count_if(~is_human & ~is_bot).alias("unattributed"),
        )
        .withColumn("robot_share", col("by_robots") / col("recent_commits"))
    )
