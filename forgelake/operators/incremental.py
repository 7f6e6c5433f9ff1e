"""Incremental load strategies for stored tables. Each is safe to retry after an interrupted run."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from forgelake.functions.dates import start_of_day
from forgelake.operators.joins import (
    broadcast_if_small,
    matching_rows,
    bloom_filter_condition,
    date_pruning_condition,
    unmatched_rows,
)
from forgelake.operators.versions import greatest_rows
from forgelake.sources.scratch import materialize, scratch_scope
from forgelake.sources.tables import BatchId, StoredTable


class LookBack(NamedTuple):
    """Lookback window: how many ``days`` late a row may arrive for a merge that runs on ``as_of``."""

    days: int
    as_of: date


def append_new(
    table: StoredTable, batch: DataFrame, keys: Sequence[str], batch_id: BatchId = None
) -> None:
    """Append rows whose key is not yet in the table. Existing rows are never updated.

    Rows that share a new key are not deduplicated. Rows with a null key are always appended, so only ``batch_id``
    prevents a rerun from duplicating them.
    """
    if table.exists():
        batch = unmatched_rows(batch, table.read_near(batch, keys), keys)
    table.append(batch, batch_id)


@scratch_scope()
def upsert_changes(
    table: StoredTable, batch: DataFrame, keys: Sequence[str], batch_id: BatchId = None
) -> None:
    """Upsert only the new and changed keys from a batch that overlaps heavily with the table.

    A key is skipped if the batch and the table hold the same rows for it, including duplicates. Rewriting those rows
    would supersede identical copies and soon trigger a full table compaction.
    """
    if not table.exists() or table.has_seen(batch_id):
        table.upsert(batch, keys, batch_id)
        return
    existing = materialize(table.read_near(batch, keys), "stored")
    may_exist = expr(
        " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
    ) & bloom_filter_condition(existing, keys)
    inserts = batch.filter(~may_exist)
    candidates = batch.filter(may_exist)
    changed = materialize(_changed_keys(candidates, existing, keys), "changed")
    table.upsert(
        inserts.unionByName(matching_rows(candidates, changed, keys)),
        keys,
        batch_id,
        replacing=changed,
    )


def _changed_keys(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys in ``batch`` whose rows differ from ``existing`` in content or number of duplicates."""
    return (
        batch.withColumn("_is_stored", lit(False))
        .unionByName(existing.withColumn("_is_stored", lit(True)))
        .groupBy(*batch.columns)
        .agg(
            expr("count_if(NOT _is_stored) AS _in_batch"),
            expr("count_if(_is_stored) AS _in_table"),
        )
        .groupBy(*keys)
        .agg(expr("any(_in_batch > 0) AND any(_in_batch != _in_table) AS _is_changed"))
        .filter("_is_changed")
        .select(*keys)
    )


def get_watermark(
    table: StoredTable, cursor_col: str, condition: Column | str = "true"
) -> Column:
    """Return the maximum stored ``cursor_col`` as a literal for predicate pushdown, or null if there is none."""
    if not table.exists():
        return lit(None)
    return _max_cursor_literal(
        table.read(with_superseded=True).filter(condition), cursor_col
    )


def _max_cursor_literal(df: DataFrame, cursor_col: str) -> Column:
    return lit(df.agg(F.max(cursor_col).cast("string")).first()[0]).cast(
        df.schema[cursor_col].dataType
    )


def is_after_watermark(cursor_col: str, watermark: Column) -> Column:
    """Return a predicate matching rows strictly after the watermark, or all rows if the watermark is null."""
    return watermark.isNull() | (col(cursor_col) > watermark)


def merge_incremental(
    table: StoredTable,
    source: DataFrame,
    keys: Sequence[str],
    cursor_col: str,
    full_refresh: bool = False,
    look_back: LookBack | None = None,
) -> None:
    """Upsert source rows newer than the table's watermark minus the optional ``look_back``.

    This reads little data, but misses late-arriving rows, undated rows and updates to old rows until the next
    ``full_refresh``. With a lookback, the watermark ignores future-dated rows, so that one bad timestamp
    cannot block all other rows from loading.
    """
    if full_refresh:
        table.replace(source)
        return
    if look_back and table.exists():
        is_past = col(cursor_col) < start_of_day(look_back.as_of + timedelta(days=1))
        watermark = get_watermark(table, cursor_col, is_past) - lit(
            timedelta(days=look_back.days)
        )
    else:
        watermark = get_watermark(table, cursor_col)
    table.upsert(source.filter(is_after_watermark(cursor_col, watermark)), keys)


def merge_window(
    table: StoredTable,
    source: DataFrame,
    keys: Sequence[str],
    cursor_col: str,
    look_back: LookBack,
) -> None:
    """Upsert source rows newer than the watermark (capped at the end of the run date) minus ``look_back``.

    Once a future-dated row is stored, each run looks back a fixed interval, so runs must be no further apart than
    that. A completed run advances the watermark, so it is only reapplied if its source has grown.
    """
    batch_id = {f"{look_back.days} days back from {look_back.as_of}": [source.count()]}
    if table.exists():
        watermark = _max_cursor_literal(table.read(), cursor_col)
        day_end = start_of_day(look_back.as_of + timedelta(days=1))
        window_start = when(watermark > day_end, day_end).otherwise(watermark) - lit(
            timedelta(days=look_back.days)
        )
        source = source.filter(is_after_watermark(cursor_col, window_start))
    upsert_changes(table, source, keys, batch_id)


def with_delivery_watermarks(df: DataFrame, cursor_col: str) -> DataFrame:
    """Add ``mark``: the maximum ``cursor_col`` across all rows with an earlier ``file_date``.

    This is the watermark a merge would use if it ran after every delivery. The window processes one row per day.
    """
    preceding_window = Window.orderBy("file_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    deliveries = df.groupBy("file_date").agg(F.max(cursor_col).alias("latest"))
    watermarks = deliveries.select(
        "file_date", F.max("latest").over(preceding_window).alias("mark")
    )
    return df.join(broadcast_if_small(watermarks), "file_date", "left")


def upsert_greatest(
    table: StoredTable,
    batch: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    batch_id: BatchId = None,
) -> None:
    """Upsert the greatest row per key by ``order_cols``, even if batches are replayed or arrive out of order."""
    candidates = batch.dropna(subset=list(keys))
    if table.exists():
        candidates = candidates.unionByName(
            matching_rows(table.read_near(candidates, keys), candidates, keys)
        )
    table.upsert(greatest_rows(candidates, keys, order_cols), keys, batch_id)


@scratch_scope()
def extend_daily_summary(
    summary: StoredTable,
    details: StoredTable,
    batch: DataFrame,
    summarize: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    batch_id: BatchId,
) -> None:
    """Append ``batch`` to ``details``, then recompute the summary of the affected keys from all their detail rows.

    This keeps distinct counts exact with late-arriving data. The last of ``keys`` must be a date column. Detail rows
    are sorted by it on write, and lookups in both tables are pruned to the dates in the batch.
    """
    date_col = keys[-1]
    if not summary.exists():
        summary.replace(
            summarize(
                details.append(batch.sortWithinPartitions(date_col), batch_id).read()
            ),
            batch_id,
        )
        return
    batch = materialize(batch.sortWithinPartitions(date_col), "batch")
    date_filter = date_pruning_condition(batch, date_col)
    affected = matching_rows(
        details.append(batch, batch_id).read_near(batch, keys).filter(date_filter),
        batch,
        keys,
    )
    summary.upsert(summarize(affected), keys, batch_id, among=date_filter)
