"""Incremental updates for the cleaned tables, the repository history and the daily fact table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from forgelake.operators.deliveries import (
    list_delivery_dates,
    delivery_batch_id,
    loaded_delivery_dates,
    in_deliveries,
)
from forgelake.operators.history import compute_scd2_changes, merge_scd2_history
from forgelake.operators.incremental import (
    LookBack,
    extend_daily_summary,
    upsert_greatest,
    merge_incremental,
    merge_window,
)
from forgelake.schemas import COMMITS, PULL_REQUESTS
from forgelake.sources.tables import BatchId, StoredTable
from forgelake.warehouse.cleaning import clean_commits, clean_pull_requests
from forgelake.warehouse.marts import (
    FACT_KEYS,
    build_activity_events,
    daily_fact,
    daily_tallies,
)

_HISTORY_COLUMNS = {
    "key": "full_name",
    "updated": "updated_at",
    "taken": "snapshot_date",
}


def merge_commits(
    table: StoredTable,
    raw_df: DataFrame,
    full_refresh: bool = False,
    look_back: LookBack | None = None,
) -> None:
    """Clean and merge commits authored after the table's high-water mark."""
    merge_incremental(
        table,
        clean_commits(raw_df),
        ["commit_sha"],
        COMMITS.cursor,
        full_refresh,
        look_back,
    )


def merge_recent_commits(
    table: StoredTable, raw_df: DataFrame, look_back: LookBack
) -> None:
    """Clean and merge commits authored after the high-water mark minus the lookback window."""
    merge_window(
        table, clean_commits(raw_df), ["commit_sha"], COMMITS.cursor, look_back
    )


def merge_delivered_commits(table: StoredTable, raw_df: DataFrame) -> None:
    """Clean and upsert commits from all unprocessed deliveries, regardless of author date or arrival time.

    Keeps the latest delivered record per repository and commit, so late-arriving rows, clock skew and forks
    cause no data loss. A delivery must be complete when it is merged.
    """
    pending_dates = set(list_delivery_dates(raw_df)) - loaded_delivery_dates(
        table, COMMITS.table
    )
    if pending_dates or not table.exists():
        new_commits = clean_commits(
            raw_df.filter(in_deliveries(pending_dates)), keep=["file_date"]
        )
        order_columns = ["file_date", "author_date"]
        upsert_greatest(
            table,
            new_commits,
            ["repo_id", "commit_sha"],
            order_columns,
            delivery_batch_id(COMMITS.table, pending_dates),
        )


def merge_pull_requests(
    table: StoredTable,
    raw_df: DataFrame,
    full_refresh: bool = False,
    look_back: LookBack | None = None,
) -> None:
    """Clean and merge pull requests created after the table's high-water mark."""
    cleaned_df = clean_pull_requests(raw_df)
    merge_incremental(
        table,
        cleaned_df,
        PULL_REQUESTS.keys,
        PULL_REQUESTS.cursor,
        full_refresh,
        look_back,
    )


def update_repository_history(table: StoredTable, snapshots: DataFrame) -> None:
    """Add an SCD Type 2 version for each repository whose ``updated_at`` has advanced."""
    merge_scd2_history(table, snapshots, **_HISTORY_COLUMNS)


def build_repository_history(snapshots: DataFrame) -> DataFrame:
    """Build the full SCD Type 2 history from ``snapshots`` without writing it."""
    return compute_scd2_changes(snapshots, **_HISTORY_COLUMNS)


def update_activity_fact(
    fact_table: StoredTable,
    agg_table: StoredTable,
    events: DataFrame,
    batch_id: BatchId,
) -> None:
    """Add a batch of activity events to the daily fact table, recomputing only the affected repository-days.

    ``agg_table`` stores per-author counts, which keep distinct author counts correct when commits arrive late.
    """
    batch_aggregates = daily_tallies(events.dropna(subset=list(FACT_KEYS)))
    extend_daily_summary(
        fact_table, agg_table, batch_aggregates, daily_fact, FACT_KEYS, batch_id
    )


def update_activity_fact_from_drops(
    fact_table: StoredTable,
    agg_table: StoredTable,
    commits: DataFrame,
    pull_requests: DataFrame,
) -> None:
    """Load unprocessed raw deliveries into the daily fact table, completing any interrupted load first."""

    def load_deliveries(commit_dates: set[date], pull_request_dates: set[date]) -> None:
        new_commits = clean_commits(commits.filter(in_deliveries(commit_dates)))
        events = build_activity_events(
            new_commits,
            clean_pull_requests(
                pull_requests.filter(in_deliveries(pull_request_dates))
            ),
        )
        batch_id = delivery_batch_id(COMMITS.table, commit_dates) | delivery_batch_id(
            PULL_REQUESTS.table, pull_request_dates
        )
        update_activity_fact(fact_table, agg_table, events, batch_id)

    sources = {COMMITS.table: commits, PULL_REQUESTS.table: pull_requests}
    pending_dates = {
        name: set(list_delivery_dates(df)) - loaded_delivery_dates(fact_table, name)
        for name, df in sources.items()
    }
    partially_loaded = [
        dates & loaded_delivery_dates(agg_table, name)
        for name, dates in pending_dates.items()
    ]
    unprocessed = [
        dates - loaded_delivery_dates(agg_table, name)
        for name, dates in pending_dates.items()
    ]
    if any(partially_loaded):
        load_deliveries(*partially_loaded)
    if any(unprocessed) or not fact_table.exists():
        load_deliveries(*unprocessed)
