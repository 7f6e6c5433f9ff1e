"""Named queries that stream all available input from a data directory and return the stored result.

A later call with the same ``output_dir`` resumes from the checkpoint and reads only new files.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forgelake.schemas import COMMITS, ISSUES
from forgelake.sources.inputs import stream_table
from forgelake.sources.scratch import create_scratch_folder
from forgelake.sources.tables import StoredTable
from forgelake.streaming import loads
from forgelake.streaming.daily import count_daily_commits
from forgelake.streaming.leaderboard import track_leaderboard
from forgelake.streaming.runner import StreamRunConfig
from forgelake.streaming.sessions import track_sessions
from forgelake.streaming.transitions import log_transitions
from forgelake.timeline import AS_OF


class StreamFolder:
    """A directory holding the checkpoint and tables of one streaming query."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or create_scratch_folder(spark, "stream")
        self.run = StreamRunConfig(f"{self.path}/checkpoint")
        self.result = self.table("result")

    def table(self, name: str) -> StoredTable:
        """Return the named table in this directory, such as a state table."""
        return StoredTable(self.spark, f"{self.path}/{name}")


def stream_extract_commits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten incoming commit pages into history and daily CSV partitions, and return all rows written."""
    stream_folder = StreamFolder(spark, output_dir)
    responses = stream_table(spark, data_dir, "api_responses")
    loads.extract_to_csv(
        responses, COMMITS, f"{stream_folder.path}/commits", stream_folder.run
    ).awaitTermination()
    return loads.read_extracted(spark, COMMITS, f"{stream_folder.path}/commits")


def stream_merge_pull_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return cleaned pull requests, merging from each drop only those created after the high-water mark."""
    stream_folder = StreamFolder(spark, output_dir)
    pull_requests = stream_table(spark, data_dir, "raw_pull_requests")
    loads.merge_pull_request_drops(
        pull_requests, stream_folder.result, stream_folder.run
    ).awaitTermination()
    return stream_folder.result.read()


def stream_snapshot_repositories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the SCD Type 2 repository history, built incrementally from daily snapshots."""
    stream_folder = StreamFolder(spark, output_dir)
    snapshots = stream_table(spark, data_dir, "raw_repositories")
    loads.track_repository_history(
        snapshots, stream_folder.result, stream_folder.run
    ).awaitTermination()
    return stream_folder.result.read().drop("version_id")


def stream_upsert_issues(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the raw issue table after upserting each drop by key."""
    stream_folder = StreamFolder(spark, output_dir)
    loads.upsert_drops(
        stream_table(spark, data_dir, "raw_issues"),
        ISSUES,
        stream_folder.result,
        stream_folder.run,
    ).awaitTermination()
    return stream_folder.result.read()


def stream_daily_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return distinct commit and author counts per repository and day, updated for late-arriving data."""
    stream_folder = StreamFolder(spark, output_dir)
    commits = stream_table(spark, data_dir, "raw_commits")
    count_daily_commits(
        commits, stream_folder.table("seen"), stream_folder.result, stream_folder.run
    ).awaitTermination()
    return stream_folder.result.read()


def stream_pull_request_transitions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one event for each drop in which a pull request is new, closed, merged or reopened."""
    stream_folder = StreamFolder(spark, output_dir)
    log_transitions(
        stream_table(spark, data_dir, "raw_pull_requests"),
        stream_folder.result,
        stream_folder.run,
    ).awaitTermination()
    return stream_folder.result.read()


def stream_commit_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each author's work sessions, merging sessions when a late commit closes the gap between them."""
    stream_folder = StreamFolder(spark, output_dir)
    commits = stream_table(spark, data_dir, "raw_commits")
    track_sessions(
        commits, stream_folder.table("seen"), stream_folder.result, stream_folder.run
    ).awaitTermination()
    return stream_folder.result.read()


def stream_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return the top-ten leaderboard, refreshed whenever snapshots, commits or pull requests arrive."""
    stream_folder = StreamFolder(spark, output_dir)
    streams = (
        stream_table(spark, data_dir, name)
        for name in ("raw_repositories", "raw_commits", "raw_pull_requests")
    )
    track_leaderboard(
        *streams, stream_folder.path, stream_folder.result, as_of, stream_folder.run
    ).awaitTermination()
    return stream_folder.result.read()
