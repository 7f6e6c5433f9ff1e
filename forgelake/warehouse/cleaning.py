"""The cleaned layer: filter raw rows, fill in defaults and add derived columns.

``keep`` lists extra raw columns to pass through, such as the delivery date. Raw columns may also arrive as strings,
as they do in flattened API responses.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, hour, lit, substring, when

from forgelake.functions.dates import (
    day_of_week,
    days_between,
    hours_between,
    parse_utc_timestamp,
)
from forgelake.functions.text import is_human_login, login_or_placeholder, is_truthy
from forgelake.operators.versions import greatest_rows, latest_rows
from forgelake.schemas import COMMITS, ISSUES, PULL_REQUESTS, REPOSITORIES, Entity
from forgelake.warehouse.layouts import (
    with_pull_request_columns,
    with_repository_columns,
)

# Defaults for null repository fields, and the length that commit messages are truncated to.
DEFAULT_DESCRIPTION = "No description"
DEFAULT_LANGUAGE = "Unknown"
MAX_MESSAGE_LENGTH = 200

# Ordering columns that determine the latest record of a pull request or issue.
DELIVERY_ORDER = ("file_date", "updated_at")

# Tie-breakers for conflicting repository states delivered on the same day.
STATE_ORDER = (
    "updated_at",
    "stargazers_count",
    "forks_count",
    "watchers_count",
    "archived",
)

# Snapshot date of a repository row from CSV, where both snapshot_date and file_date may be missing.
SNAPSHOT_DATE_EXPR = "coalesce(snapshot_date, file_date, date(updated_at))"


def cast_to_declared_types(raw: DataFrame, entity: Entity) -> DataFrame:
    """Cast string columns to the entity's schema. Timestamps may use any ISO 8601 format; invalid values become null."""
    target_types = {
        name: entity.columns.get(name, dtype)
        for name, dtype in raw.dtypes
        if dtype == "string"
    }
    casts = {
        name: (
            parse_utc_timestamp(col(name))
            if dtype == "timestamp_ntz"
            else col(name).try_cast(dtype)
        )
        for name, dtype in target_types.items()
        if dtype != "string"
    }
    return raw.withColumns(casts) if casts else raw


def get_active_repositories(
    snapshots: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each repository's latest snapshot, excluding those where ``archived`` is true or null."""
    return latest_rows(snapshots, [*group_cols, "full_name"], "snapshot_date").filter(
        "NOT archived"
    )


def get_latest_repository_states(raw: DataFrame, delivery_date_col: str) -> DataFrame:
    """Return the latest row by ``delivery_date_col`` per non-null ``full_name``, breaking ties with ``STATE_ORDER``."""
    return greatest_rows(
        raw.filter("full_name IS NOT NULL"),
        ["full_name"],
        [delivery_date_col, *STATE_ORDER],
    )


def latest_pull_requests(raw: DataFrame) -> DataFrame:
    """Return the latest record for each pull request with a non-null number."""
    return greatest_rows(
        raw.filter("pr_number IS NOT NULL"), PULL_REQUESTS.keys, DELIVERY_ORDER
    )


def latest_issues(raw: DataFrame) -> DataFrame:
    """Return the latest record for each issue with a non-null number, unless it is flagged as a pull request."""
    latest_df = greatest_rows(
        raw.filter("issue_number IS NOT NULL"), ISSUES.keys, DELIVERY_ORDER
    )
    return latest_df.filter(~is_truthy("is_pull_request"))


def person_activities(commits: DataFrame, pull_requests: DataFrame) -> DataFrame:
    """Return (``login``, ``repo_id``, ``activity_at``) for every raw row with a human author, even if its key is null."""
    commit_activity_df = commits.selectExpr(
        "author_login AS login",
        "repo_full_name AS repo_id",
        "author_date AS activity_at",
    )
    pr_activity_df = pull_requests.selectExpr(
        "user_login AS login", "repo_full_name AS repo_id", "created_at AS activity_at"
    )
    return commit_activity_df.unionByName(pr_activity_df).filter(
        is_human_login("login")
    )


def hours_to_close() -> Column:
    """Return clock hours from a pull request's creation to its merge, or its close if unmerged; null while open."""
    return hours_between("created_at", coalesce("merged_at", "closed_at"))


def clean_repositories(
    repositories: DataFrame, as_of: date, keep: Sequence[str] = ()
) -> DataFrame:
    """Return unarchived repositories with defaults for null text fields and their age on ``as_of``."""
    return with_repository_columns(
        cast_to_declared_types(repositories, REPOSITORIES).filter("NOT archived")
    ).select(
        col("full_name").alias("repo_id"),
        "created_at",
        "updated_at",
        "pushed_at",
        "stargazers_count",
        "watchers_count",
        "open_issues_count",
        "forks_count",
        "size",
        coalesce("description", lit(DEFAULT_DESCRIPTION)).alias("description"),
        coalesce("language", lit(DEFAULT_LANGUAGE)).alias("language"),
        "license_name",
        "default_branch",
        "has_wiki",
        "has_pages",
        days_between("created_at", lit(as_of)).alias("repo_age_days"),
        "archived",
        *keep,
    )


def clean_commits(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return commits with a non-null SHA, filling in missing authors and adding the weekday and hour of ``author_date``."""
    return (
        cast_to_declared_types(raw, COMMITS)
        .filter("sha IS NOT NULL")
        .select(
            col("sha").alias("commit_sha"),
            col("repo_full_name").alias("repo_id"),
            login_or_placeholder("author_login").alias("author_login"),
            "author_date",
            "committer_date",
            day_of_week("author_date").alias("day_of_week"),
            hour("author_date").cast("bigint").alias("hour_of_day"),
            substring("message", 1, MAX_MESSAGE_LENGTH).alias("message"),
            *keep,
        )
    )


def clean_pull_requests(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return pull requests with a non-null number. State is derived from timestamps, as raw values are inconsistent."""
    return with_pull_request_columns(
        cast_to_declared_types(raw, PULL_REQUESTS).filter("pr_number IS NOT NULL")
    ).select(
        "pr_number",
        "created_at",
        "merged_at",
        "closed_at",
        when(col("closed_at").isNotNull(), "closed")
        .otherwise("open")
        .alias("pr_state"),
        col("merged_at").isNotNull().alias("is_merged"),
        col("draft").alias("is_draft"),
        hours_to_close().alias("time_to_close_hours"),
        "user_login",
        "repo_full_name",
        *keep,
    )


def clean_issues(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return issues with a non-null number, excluding the pull requests that also appear in the issue feed."""
    typed_df = cast_to_declared_types(raw, ISSUES)
    return typed_df.filter(
        col("issue_number").isNotNull() & ~is_truthy("is_pull_request")
    ).select(
        "issue_number",
        "title",
        "state",
        "created_at",
        "updated_at",
        "closed_at",
        lit(False).alias("is_pull_request"),
        hours_between("created_at", "closed_at").alias("time_to_close_hours"),
        *keep,
    )
