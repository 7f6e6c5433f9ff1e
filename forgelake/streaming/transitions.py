"""Change log of pull request status transitions: new, closed, merged and reopened."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import datediff, expr, lag, lit
from pyspark.sql.streaming import StreamingQuery

from forgelake.operators.joins import matching_rows
from forgelake.schemas import PULL_REQUESTS
from forgelake.sources.tables import BatchId, StoredTable
from forgelake.streaming.runner import StreamRunConfig

_STATUS_EXPR = "CASE WHEN count(merged_at) > 0 THEN 'merged' WHEN count(closed_at) > 0 THEN 'closed' ELSE 'open' END"


def detect_status_transitions(
    batch_df: DataFrame, log: DataFrame | None = None
) -> DataFrame:
    """Return new transitions in ``batch_df``, using each pull request's latest ``log`` event as its current status.

    Rows are first aggregated per pull request and drop, so each window partition gets at most one new row per day.
    """
    keys = PULL_REQUESTS.keys
    statuses_df = (
        batch_df.filter("pr_number IS NOT NULL")
        .groupBy(*keys, "file_date")
        .agg(expr(f"{_STATUS_EXPR} AS new_status"))
    )
    history_df = statuses_df.withColumn("is_new", lit(True))
    if log is not None:
        history_df = history_df.union(
            matching_rows(log, batch_df, keys).select(*statuses_df.columns, lit(False))
        )
    pr_window = Window.partitionBy(*keys).orderBy("file_date", "is_new")
    return (
        history_df.withColumn("old_status", lag("new_status").over(pr_window))
        .filter("old_status IS DISTINCT FROM new_status")
        .withColumn(
            "days_in_old_status",
            datediff("file_date", lag("file_date").over(pr_window)).cast("bigint"),
        )
        .filter("is_new")
        .select(*keys, "file_date", "old_status", "new_status", "days_in_old_status")
    )


def log_transitions(
    pull_requests: DataFrame, log: StoredTable, run: StreamRunConfig
) -> StreamingQuery:
    """Append each transition exactly once. The log is also the state table, so output and state cannot diverge."""

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        log.append(
            detect_status_transitions(
                batch_df,
                log.read_near(batch_df, PULL_REQUESTS.keys) if log.exists() else None,
            ),
            batch_id,
        )

    return run.for_each_batch(
        pull_requests.select(
            *PULL_REQUESTS.keys, "file_date", "closed_at", "merged_at"
        ),
        process_batch,
    )
