"""Data profiling for the raw tables: freshness, completeness, arrival lag, name variants and snapshot gaps."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    expr,
    inline,
    lead,
    lit,
    lower,
    to_date,
    trim,
)

from forgelake.functions.dates import days_between
from forgelake.operators.joins import lookup_join
from forgelake.schemas import Entity


def profile_freshness(df: DataFrame, entity: Entity, as_of: date) -> DataFrame:
    """Return a table's row count, maximum cursor value and days between its last drop and ``as_of``.

    ``future_rows`` counts rows whose cursor date is later than their drop date. Such rows can advance the
    watermark of an incremental merge past records that have not arrived yet.
    """
    return df.agg(
        count("*").alias("row_count"),
        F.max(entity.cursor).alias("max_cursor"),
        count_if(to_date(entity.cursor) > col(entity.drop_date)).alias("future_rows"),
        F.max(entity.drop_date).alias("last_drop"),
        days_between(F.max(entity.drop_date), lit(as_of)).alias("days_since_drop"),
    )


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count the null and blank values in every column in a single pass."""
    blank_exprs = {
        name: f"count_if(trim(`{name}`) = '')" if dtype == "string" else "0L"
        for name, dtype in df.dtypes
    }
    stats_sql = ", ".join(
        f"struct('{name}' AS column_name, count(*) AS row_count, "
        f"count_if(`{name}` IS NULL) AS null_rows, {blank_exprs[name]} AS blank_rows)"
        for name in df.columns
    )
    return df.selectExpr(f"array({stats_sql}) AS columns").select(inline("columns"))


def arrival_delays(df: DataFrame, entity: Entity, history_end: date) -> DataFrame:
    """Count keys by days between event and first arrival, excluding keys from the historical load."""
    return (
        df.dropna(subset=list(entity.keys))
        .groupBy(*entity.keys)
        .agg(
            F.min("file_date").alias("arrived"), F.min(entity.cursor).alias("happened")
        )
        .filter((col("arrived") > history_end) & col("happened").isNotNull())
        .groupBy(days_between("happened", "arrived").alias("days_late"))
        .agg(count("*").alias("key_count"))
    )


def with_share_arrived(delays: DataFrame) -> DataFrame:
    """Add the cumulative share of each table's keys that a merge with a ``days_late``-day lookback would load."""
    table_window = Window.partitionBy("table_name")
    key_sum = F.sum("key_count")
    return delays.withColumn(
        "share_arrived",
        key_sum.over(table_window.orderBy("days_late")) / key_sum.over(table_window),
    )


def find_spelling_variants(names: DataFrame) -> DataFrame:
    """Find names, per ``name_kind``, that differ from the most frequent spelling only in case or surrounding spaces."""
    spellings = (
        names.dropna()
        .groupBy("name_kind", "name")
        .agg(count("*").alias("row_count"), lower(trim("name")).alias("folded"))
    )
    canonical_names = (
        spellings.groupBy("name_kind", "folded")
        .agg(
            count("*").alias("spellings"),
            expr("min(struct(-row_count, name)).name AS usual_name"),
        )
        .filter("spellings > 1")
    )
    variants = lookup_join(
        spellings, canonical_names, ["name_kind", "folded"], "inner"
    ).filter("name != usual_name")
    return variants.select("name_kind", "name", "usual_name", "row_count")


def find_snapshot_gaps(snapshots: DataFrame, as_of: date) -> DataFrame:
    """Find date ranges with no snapshot between each repository's first snapshot and ``as_of``."""
    snapshot_dates = (
        snapshots.filter(col("snapshot_date") <= as_of)
        .select("full_name", "snapshot_date")
        .distinct()
    )
    next_snapshot_date = lead("snapshot_date").over(
        Window.partitionBy("full_name").orderBy("snapshot_date")
    )
    gap_end = coalesce(date_sub("next_day", 1), lit(as_of))
    gaps = snapshot_dates.withColumn("next_day", next_snapshot_date).select(
        "full_name",
        date_add("snapshot_date", 1).alias("gap_start"),
        gap_end.alias("gap_end"),
        days_between("snapshot_date", gap_end).alias("missing_days"),
        col("next_day").isNull().alias("still_missing"),
    )
    return gaps.filter("missing_days > 0")
