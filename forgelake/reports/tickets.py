"""Reports on pull requests and issues. Unless noted otherwise, inputs hold the latest record of each."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    product,
    regexp_extract_all,
    trunc,
    try_divide,
    when,
)

from forgelake.functions.dates import to_utc_date, days_between, hours_between
from forgelake.functions.json_text import distinct_strings
from forgelake.functions.text import is_truthy
from forgelake.operators.joins import lookup_join
from forgelake.operators.ranking import percentile, with_running_counts
from forgelake.warehouse.cleaning import hours_to_close

MEDIAN = Fraction(1, 2)
OLD_ISSUE_DAYS = 30

# Match '#' followed by a number of at most 18 digits, so the value always fits in a bigint.
ISSUE_REFERENCE_PATTERN = r"#(\d{1,18})(?!\d)"


def cycle_times(pull_requests: DataFrame) -> DataFrame:
    """Compute outcome counts and exact time-to-close percentiles per repository and creation month.

    Percentiles come from an hourly histogram, so window partition size depends on the number of distinct
    durations rather than the number of pull requests. The mean and percentiles exclude negative durations.
    """
    hours = hours_to_close()
    group_keys = ["repo_id", "month_start"]
    histogram = (
        pull_requests.filter("created_at IS NOT NULL")
        .groupBy(
            col("repo_full_name").alias("repo_id"),
            trunc(to_utc_date("created_at"), "month").alias("month_start"),
            when(hours >= 0, hours).alias("hours"),
        )
        .agg(
            count("*").alias("prs"),
            count("merged_at").alias("merged"),
            expr("count_if(merged_at IS NULL AND closed_at IS NOT NULL) AS rejected"),
        )
    )
    return (
        with_running_counts(histogram, group_keys, "hours", "prs")
        .groupBy(*group_keys)
        .agg(
            *(F.sum(name).alias(name) for name in ("prs", "merged", "rejected")),
            expr("sum(prs - merged - rejected) AS still_open"),
            expr("sum(hours * prs) / sum(if(hours IS NULL, NULL, prs)) AS mean_hours"),
            percentile("hours", MEDIAN).alias("median_hours"),
            percentile("hours", Fraction(9, 10)).alias("p90_hours"),
        )
    )


def responsiveness(issues: DataFrame, as_of: date) -> DataFrame:
    """Compute the issue close ratio, exact median time to close and age of open issues per repository."""
    hours = hours_between("created_at", "closed_at")
    open_days = when(col("closed_at").isNull(), days_between("created_at", lit(as_of)))
    histogram = (
        issues.filter("created_at IS NOT NULL")
        .groupBy(
            col("repo_full_name").alias("repo_id"),
            when(hours >= 0, hours).alias("hours"),
        )
        .agg(
            count("*").alias("issues"),
            count("closed_at").alias("closed"),
            count_if(open_days > OLD_ISSUE_DAYS).alias("old"),
            F.max(open_days).alias("oldest"),
        )
    )
    return (
        with_running_counts(histogram, ["repo_id"], "hours", "issues")
        .groupBy("repo_id")
        .agg(
            F.sum("issues").alias("issues"),
            F.sum("closed").alias("closed_issues"),
            (F.sum("closed") / F.sum("issues")).alias("close_ratio"),
            percentile("hours", MEDIAN).alias("median_close_hours"),
            F.sum("old").alias("open_over_30d"),
            F.max("oldest").alias("oldest_open_days"),
        )
    )


def daily_backlog(issues: DataFrame) -> DataFrame:
    """Count issues opened and closed per repository and day, along with the end-of-day backlog.

    Close dates are clamped to be no earlier than the creation date, so the backlog cannot go negative.
    """
    intervals = issues.filter("created_at IS NOT NULL").selectExpr(
        "repo_full_name AS repo_id",
        "date(created_at) AS opened_on",
        "if(closed_at IS NULL, NULL, date(greatest(closed_at, created_at))) AS closed_on",
    )
    daily_counts = (
        intervals.selectExpr(
            "repo_id",
            "stack(2, opened_on, 1, 0, closed_on, 0, 1) AS (activity_date, opened, closed)",
        )
        .filter("activity_date IS NOT NULL")
        .groupBy("repo_id", "activity_date")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    )
    cumulative_window = Window.partitionBy("repo_id").orderBy("activity_date")
    return daily_counts.withColumn(
        "backlog", F.sum(col("opened") - col("closed")).over(cumulative_window)
    )


def summarize_labels(pull_requests: DataFrame, issues: DataFrame) -> DataFrame:
    """Compute item, repository and closed counts and mean hours to close per item kind and label."""
    common_columns = ("repo_full_name", "labels", "created_at", "closed_at")
    items = pull_requests.selectExpr(
        "'pull_request' AS item_kind", *common_columns
    ).unionByName(issues.selectExpr("'issue' AS item_kind", *common_columns))
    return (
        items.withColumn("label", explode(distinct_strings(col("labels"))))
        .groupBy("item_kind", "label")
        .agg(
            count("*").alias("item_count"),
            count_distinct("repo_full_name").alias("repo_count"),
            count("closed_at").alias("closed_count"),
            avg(hours_between("created_at", "closed_at")).alias("avg_close_hours"),
        )
    )


def resolve_issue_references(
    commits: DataFrame, pull_requests: DataFrame, issues: DataFrame
) -> DataFrame:
    """Resolve each ``#123`` in a commit message to an issue or pull request in its repository. Takes raw rows."""
    references = (
        commits.filter("sha IS NOT NULL AND contains(message, '#')")
        .select(
            col("repo_full_name").alias("repo_id"),
            col("sha").alias("commit_sha"),
            explode(
                regexp_extract_all("message", lit(ISSUE_REFERENCE_PATTERN), 1).cast(
                    "array<bigint>"
                )
            ).alias("cited_number"),
        )
        .distinct()
    )
    items = pull_requests.select(
        "repo_full_name", "pr_number", "created_at", lit(True)
    ).union(
        issues.select(
            "repo_full_name", "issue_number", "created_at", is_truthy("is_pull_request")
        )
    )
    targets = (
        items.toDF("repo_id", "cited_number", "created_at", "is_pull_request")
        .groupBy("repo_id", "cited_number")
        .agg(
            bool_or("is_pull_request").alias("is_pull_request"),
            F.min("created_at").alias("target_created_at"),
        )
    )
    return lookup_join(references, targets, ["repo_id", "cited_number"]).selectExpr(
        *references.columns,
        "CASE is_pull_request WHEN true THEN 'pull_request' WHEN false THEN 'issue' ELSE 'missing' END AS target_kind",
        "target_created_at",
    )


def survival_by_language(
    pull_requests: DataFrame, repositories: DataFrame, as_of: date
) -> DataFrame:
    """Compute the Kaplan-Meier ``share_open`` of each language's pull requests at the end of each day of age.

    Mean time to close omits the slowest pull requests because they are still open. Here they are right-censored,
    counting as ``at_risk`` up to their age on ``as_of``. Window partitions hold one row per day of age.
    """
    end_date = to_utc_date(coalesce("merged_at", "closed_at"))
    durations = pull_requests.select(
        col("repo_full_name").alias("repo_id"),
        days_between("created_at", least(end_date, lit(as_of))).alias("age_days"),
        (end_date <= as_of).alias("has_ended"),
    ).filter("age_days >= 0")
    counts_by_age = (
        lookup_join(
            durations, repositories.select("repo_id", "language"), ["repo_id"], "inner"
        )
        .groupBy("language", "age_days")
        .agg(count("*").alias("leaving"), count_if("has_ended").alias("finished"))
    )
    language_window = Window.partitionBy("language")
    at_risk = F.sum("leaving").over(language_window.orderBy(desc("age_days")))
    share_open = product(1 - col("finished") / col("at_risk")).over(
        language_window.orderBy("age_days")
    )
    risk_table = counts_by_age.select(
        "language", "age_days", at_risk.alias("at_risk"), "finished"
    )
    return risk_table.withColumn("share_open", share_open)


def newcomer_outcomes(pull_requests: DataFrame, activities: DataFrame) -> DataFrame:
    """Compare pull request outcomes of newcomers and returning contributors per repository.

    An author counts as a newcomer for pull requests created on the day of their first activity in the repository.
    """
    join_keys = ["repo_id", "login"]
    first_activity_dates = activities.groupBy(*join_keys).agg(
        to_utc_date(F.min("activity_at")).alias("first_day")
    )
    renamed_prs = pull_requests.withColumnsRenamed(
        {"repo_full_name": "repo_id", "user_login": "login"}
    )
    hours = hours_to_close()
    return (
        lookup_join(
            renamed_prs.filter("created_at IS NOT NULL"),
            first_activity_dates,
            join_keys,
            "inner",
        )
        .groupBy(
            "repo_id",
            (to_utc_date("created_at") == col("first_day")).alias("is_newcomer"),
        )
        .agg(
            count("*").alias("prs"),
            count(hours).alias("finished"),
            try_divide(count("merged_at"), count(hours)).alias("merge_ratio"),
            avg(when(hours >= 0, hours)).alias("mean_hours"),
        )
    )
