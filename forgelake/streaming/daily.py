"""Exact daily commit and author counts from a stream with late and duplicate records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct
from pyspark.sql.streaming import StreamingQuery

from forgelake.functions.dates import date_key, to_utc_date
from forgelake.operators.incremental import extend_daily_summary
from forgelake.sources.tables import BatchId, StoredTable
from forgelake.streaming.runner import StreamRunConfig
from forgelake.warehouse.cleaning import clean_commits
from forgelake.warehouse.marts import FACT_KEYS


def count_daily_commits(
    commits: DataFrame,
    state_table: StoredTable,
    daily_table: StoredTable,
    run: StreamRunConfig,
) -> StreamingQuery:
    """Update ``daily_table``, recomputing the days affected by each batch from the commits in ``state_table``."""
    dated_commits_df = (
        clean_commits(commits, keep=["file_date"])
        .filter("author_date IS NOT NULL")
        .withColumn("activity_date", to_utc_date("author_date"))
        .select(*FACT_KEYS, "commit_sha", "author_login", "author_date", "file_date")
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        extend_daily_summary(
            daily_table,
            state_table,
            batch_df,
            _aggregate_daily_commits,
            FACT_KEYS,
            batch_id,
        )

    return run.for_each_batch(dated_commits_df, process_batch)


def _aggregate_daily_commits(commits: DataFrame) -> DataFrame:
    return commits.groupBy(*FACT_KEYS).agg(
        date_key("activity_date").alias("date_id"),
        count_distinct("commit_sha").alias("commits_count"),
        count_distinct("author_login").alias("unique_committers"),
        F.max("author_date").alias("last_commit_at"),
    )
