"""Named queries over the landed API responses in a data directory.

CSV output is written to ``output_dir``, or to a scratch folder if none is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgelake.extract.audit import find_incomplete_listings, find_failed_requests
from forgelake.extract.drops import write_drops, write_history
from forgelake.schemas import COMMITS, ISSUES, PULL_REQUESTS, REPOSITORIES, Entity
from forgelake.sources.inputs import read_for_parsing
from forgelake.sources.scratch import create_scratch_folder
from forgelake.timeline import CALENDAR, DropCalendar


def _extract_history(
    spark: SparkSession, data_dir: str, entity: Entity, output_dir: str | None
) -> DataFrame:
    responses = read_for_parsing(spark, data_dir, "api_responses")
    return write_history(
        responses, entity, output_dir or create_scratch_folder(spark, "drops")
    )


def extract_repositories_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the history CSV of all fetched repositories and return its rows."""
    return _extract_history(spark, data_dir, REPOSITORIES, output_dir)


def extract_commits_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the CSV of the commits in the history window and return its rows."""
    return _extract_history(spark, data_dir, COMMITS, output_dir)


def extract_pull_requests_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the CSV of the pull requests created in the history window and return its rows."""
    return _extract_history(spark, data_dir, PULL_REQUESTS, output_dir)


def extract_issues_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the CSV of the issue feed in the history window, with pull requests flagged, and return its rows."""
    return _extract_history(spark, data_dir, ISSUES, output_dir)


def extract_daily_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: DropCalendar = CALENDAR,
) -> DataFrame:
    """Write the history drop and every daily drop of all four entities, and return their row counts."""
    responses = read_for_parsing(spark, data_dir, "api_responses")
    return write_drops(
        responses, output_dir or create_scratch_folder(spark, "drops"), calendar
    )


def audit_api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests that failed or returned a malformed body. Unrecovered requests leave a gap in the extract."""
    return find_failed_requests(read_for_parsing(spark, data_dir, "api_responses"))


def incomplete_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commit, pull request and issue listings to refetch because of missing pages or a full last page."""
    return find_incomplete_listings(read_for_parsing(spark, data_dir, "api_responses"))
