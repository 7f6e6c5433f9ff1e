"""Named report queries over a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forgelake.reports import activity, people, repositories, tickets
from forgelake.timeline import AS_OF, CALENDAR, DropCalendar
from forgelake.warehouse.maintenance import build_repository_history
from forgelake.warehouse.marts import build_activity_events
from forgelake.warehouse.models import Models


def repository_growth(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report stars and forks gained in the last week and month to identify trending repositories."""
    return repositories.growth(Models(spark, data_dir).raw_repositories, as_of)


def repository_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every change to a repository's description, language, licence, default branch or archived flag."""
    return repositories.attribute_changes(Models(spark, data_dir).raw_repositories)


def commits_at_repository_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each commit with its repository's point-in-time stars, language and archived flag."""
    models = Models(spark, data_dir)
    history_cols = (
        "full_name",
        "updated_at",
        "snapshot_date",
        *repositories.VERSION_ATTRIBUTES,
    )
    history = build_repository_history(models.raw_repositories.select(*history_cols))
    return repositories.commits_with_version(models.stg_commits, history)


def owner_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each owner's active repositories: size, popularity, top repository, commits and contributors."""
    models = Models(spark, data_dir)
    return repositories.summarize_owner_portfolios(
        models.raw_repositories, models.raw_commits, models.raw_pull_requests
    )


def topic_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of topics that co-occur on active repositories."""
    return repositories.topic_cooccurrence(Models(spark, data_dir).raw_repositories)


def activity_rollup(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Roll up daily activity by language, year and month, with subtotals."""
    models = Models(spark, data_dir, as_of)
    events = build_activity_events(models.stg_commits, models.stg_pull_requests)
    return activity.rollup_by_language(events, models.dim_repository, models.dim_date)


def rolling_activity(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build a gap-filled series of the last 31 days for each active repository, with rolling sums."""
    models = Models(spark, data_dir, as_of)
    return activity.trailing_activity(
        models.dim_repository, models.stg_commits, models.stg_pull_requests, as_of
    )


def commit_punch_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each repository's commits by weekday and hour."""
    return activity.punch_card(Models(spark, data_dir).stg_commits)


def commit_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily commit spikes, such as imports or history rewrites, that can distort a repository's score."""
    return activity.detect_spikes(Models(spark, data_dir).stg_commits)


def robot_commit_share(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report how many of each repository's scored commits come from bots and from authors without an account."""
    return activity.count_commits_by_author_kind(
        Models(spark, data_dir).stg_commits, as_of
    )


def pull_request_cycle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pull request outcomes and exact time-to-close percentiles per repository and month."""
    return tickets.cycle_times(Models(spark, data_dir).latest_pull_requests)


def pull_request_survival(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the share of pull requests still open after N days per language, including those not yet closed."""
    models = Models(spark, data_dir, as_of)
    return tickets.survival_by_language(
        models.latest_pull_requests, models.dim_repository, as_of
    )


def newcomer_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pull request merge rate and time to merge for new and existing contributors, per repository."""
    models = Models(spark, data_dir)
    return tickets.newcomer_outcomes(
        models.latest_pull_requests, models.person_activities
    )


def issue_responsiveness(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report issue closures, time to close and the age of open issues per repository."""
    return tickets.responsiveness(Models(spark, data_dir).latest_issues, as_of)


def issue_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count issues opened and closed per repository and day, with the running backlog."""
    return tickets.daily_backlog(Models(spark, data_dir).latest_issues)


def label_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report usage and time to close per label, for issues and for pull requests."""
    models = Models(spark, data_dir)
    return tickets.summarize_labels(models.latest_pull_requests, models.latest_issues)


def commit_issue_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link commits to the issues and pull requests referenced by number in their messages."""
    models = Models(spark, data_dir)
    return tickets.resolve_issue_references(
        models.raw_commits, models.raw_pull_requests, models.raw_issues
    )


def contributor_retention(
    spark: SparkSession, data_dir: str, calendar: DropCalendar = CALENDAR
) -> DataFrame:
    """Compute retention for weekly contributor cohorts over the drop calendar's date range."""
    return people.weekly_retention(
        Models(spark, data_dir).person_activities,
        calendar.history_start,
        calendar.last_day,
    )


def contributor_streaks(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each contributor's longest and current streak of consecutive active days."""
    return people.activity_streaks(Models(spark, data_dir).person_activities, as_of)


def bus_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of authors who account for half of each repository's human-authored commits."""
    return people.author_concentration(Models(spark, data_dir).stg_commits)
