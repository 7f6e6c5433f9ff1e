"""Sessionize each author's commits, starting a new session after more than 30 minutes of inactivity.

Time is bucketed into slots the length of the session gap, so an author's commits in one slot always share a session.
Sessionizing slots instead of commits limits skew: even the most active author has at most 48 rows per day to sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, expr, sequence, when
from pyspark.sql.streaming import StreamingQuery

from forgelake.functions.dates import to_utc_date
from forgelake.functions.text import is_human_login
from forgelake.operators.joins import lookup_join, matching_rows, date_pruning_condition
from forgelake.sources.scratch import materialize
from forgelake.sources.tables import BatchId, StoredTable
from forgelake.streaming.runner import StreamRunConfig

SESSION_GAP_MINUTES = 30
_SLOTS_PER_DAY = 24 * 60 // SESSION_GAP_MINUTES


def _to_slot_index(timestamp_col: str) -> Column:
    """Return the index of a timestamp's slot, counted from the Unix epoch."""
    minute_of_day = f"(hour({timestamp_col}) * 60 + minute({timestamp_col}))"
    return expr(
        f"unix_date(date({timestamp_col})) * {_SLOTS_PER_DAY}L + {minute_of_day} div {SESSION_GAP_MINUTES}"
    )


def track_sessions(
    commits: DataFrame,
    state_table: StoredTable,
    sessions_table: StoredTable,
    run: StreamRunConfig,
) -> StreamingQuery:
    """Update ``sessions_table``, recomputing only the sessions that each batch creates, extends or merges."""
    human_commits_df = commits.filter(
        expr("sha IS NOT NULL AND author_date IS NOT NULL")
        & is_human_login("author_login")
    ).select(
        col("author_login").alias("login"),
        to_utc_date("author_date").alias("day"),
        _to_slot_index("author_date").alias("slot"),
        "author_date",
        "sha",
        "repo_full_name",
        "file_date",
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        state_table.append(batch_df.sortWithinPartitions("day"), batch_id)
        existing_sessions_df = (
            sessions_table.read_near(batch_df, ["login"])
            if sessions_table.exists()
            else None
        )
        spans_df = materialize(
            _find_affected_spans(batch_df, existing_sessions_df), "spans"
        )
        superseded_keys_df = spans_df.filter("is_stored").selectExpr(
            "login", "first AS session_start"
        )
        sessions_table.upsert(
            _aggregate_sessions(spans_df, state_table),
            ["login", "session_start"],
            batch_id,
            superseded_keys_df,
        )

    return run.for_each_batch(human_commits_df, process_batch)


def _find_affected_spans(
    batch_df: DataFrame, existing_sessions_df: DataFrame | None
) -> DataFrame:
    """Return the time spans of the batch's slots and affected existing sessions, each with its new ``session_start``."""
    spans_df = batch_df.groupBy("login", "slot").agg(
        F.min("author_date").alias("first"), F.max("author_date").alias("last")
    )
    spans_df = spans_df.selectExpr("login", "first", "last", "false AS is_stored")
    if existing_sessions_df is not None:
        author_sessions_df = matching_rows(existing_sessions_df, batch_df, ["login"])
        spans_df = spans_df.union(
            author_sessions_df.selectExpr(
                "login", "session_start", "session_end", "true"
            )
        )
    login_window = Window.partitionBy("login").orderBy("first", "is_stored")
    max_previous_end = F.max("last").over(
        login_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = max_previous_end.isNull() | (
        col("first")
        > max_previous_end + expr(f"INTERVAL {SESSION_GAP_MINUTES} MINUTES")
    )
    return (
        spans_df.withColumn("start", when(is_session_start, col("first")))
        .withColumn("session_start", F.max("start").over(login_window))
        .withColumn(
            "untouched",
            F.min("is_stored").over(Window.partitionBy("login", "session_start")),
        )
        .filter("NOT untouched")
        .select(*spans_df.columns, "session_start")
    )


def _aggregate_sessions(spans_df: DataFrame, state_table: StoredTable) -> DataFrame:
    """Compute session metrics from all stored commits in the slots covered by ``spans_df``."""
    slots_df = spans_df.select(
        "login",
        "session_start",
        explode(sequence(_to_slot_index("first"), _to_slot_index("last"))).alias(
            "slot"
        ),
    )
    days_df = spans_df.selectExpr("explode(sequence(date(first), date(last))) AS day")
    candidate_commits_df = state_table.read_near(slots_df, ["login", "slot"]).filter(
        date_pruning_condition(days_df, "day")
    )
    return (
        lookup_join(
            candidate_commits_df, slots_df.distinct(), ["login", "slot"], "inner"
        )
        .groupBy("login", "session_start")
        .agg(
            F.max("author_date").alias("session_end"),
            count_distinct("sha").alias("commits"),
            count_distinct("repo_full_name").alias("repo_count"),
        )
    )
