"""Maintain the leaderboard from snapshot, commit and pull request streams that may arrive out of order."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from forgelake.operators.incremental import upsert_greatest
from forgelake.operators.joins import matching_rows
from forgelake.scoring.metrics import activity_totals, with_activity_totals
from forgelake.scoring.scores import leaderboard
from forgelake.session import run_concurrently
from forgelake.sources.tables import BatchId, StoredTable
from forgelake.streaming.runner import StreamRunConfig
from forgelake.warehouse.cleaning import clean_commits, clean_pull_requests
from forgelake.warehouse.maintenance import update_activity_fact
from forgelake.warehouse.marts import build_activity_events

# Repository columns required for scoring.
_REPOSITORY_STATE_COLUMNS = "full_name AS repo_id, snapshot_date, stargazers_count AS stars_count, forks_count, watchers_count, archived"


def track_leaderboard(
    snapshots: DataFrame,
    commits: DataFrame,
    pull_requests: DataFrame,
    state_dir: str,
    leaderboard_table: StoredTable,
    as_of: date,
    run: StreamRunConfig,
) -> StreamingQuery:
    """Update repository states, daily activity and totals under ``state_dir``, then overwrite ``leaderboard_table``.

    The three streams are unioned into one query, so each table has a single writer and each published leaderboard
    reflects a consistent set of source offsets.
    """
    spark = leaderboard_table.spark
    table_names = ("states", "tallies", "activity", "totals")
    states_table, counts_table, activity_table, totals_table = (
        StoredTable(spark, f"{state_dir}/{name}") for name in table_names
    )

    def update_activity(events: DataFrame, batch_id: BatchId) -> None:
        update_activity_fact(activity_table, counts_table, events, batch_id)
        _update_totals(totals_table, activity_table, events, as_of, batch_id)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        run_concurrently(
            spark,
            lambda: upsert_greatest(
                states_table,
                _select_record_type(batch_df, "snapshot"),
                ["repo_id"],
                ["snapshot_date"],
            ),
            lambda: update_activity(_select_record_type(batch_df, "event"), batch_id),
        )
        leaderboard_table.replace(
            leaderboard(
                with_activity_totals(
                    states_table.read().filter("NOT archived"), totals_table.read()
                )
            ),
            batch_id,
        )

    delivery_cols = ["file_date"]
    state_updates_df = snapshots.selectExpr(
        "snapshot_date AS file_date", f"struct({_REPOSITORY_STATE_COLUMNS}) AS snapshot"
    )
    events = build_activity_events(
        clean_commits(commits, delivery_cols),
        clean_pull_requests(pull_requests, delivery_cols),
        delivery_cols,
    )
    combined_df = state_updates_df.unionByName(
        events.selectExpr(*delivery_cols, "struct(*) AS event"),
        allowMissingColumns=True,
    )
    return run.for_each_batch(combined_df, process_batch)


def _update_totals(
    totals_table: StoredTable,
    activity_table: StoredTable,
    events: DataFrame,
    as_of: date,
    batch_id: BatchId,
) -> None:
    """Recompute totals for the repositories in ``events``. Do a full refresh on the first run or if ``as_of`` changes."""

    def compute_totals(daily_df: DataFrame) -> DataFrame:
        return activity_totals(daily_df, as_of).withColumn("as_of", lit(as_of))

    if totals_table.exists() and totals_table.read().select("as_of").first() == (
        as_of,
    ):
        affected_df = matching_rows(
            activity_table.read_near(events, ["repo_id"]), events, ["repo_id"]
        )
        totals_table.upsert(compute_totals(affected_df), ["repo_id"], batch_id)
    else:
        totals_table.replace(compute_totals(activity_table.read()))


def _select_record_type(batch_df: DataFrame, record_type: str) -> DataFrame:
    """Select and flatten the ``snapshot`` or ``event`` records of a batch."""
    return batch_df.filter(f"{record_type} IS NOT NULL").select(f"{record_type}.*")
