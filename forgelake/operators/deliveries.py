"""Track the deliveries loaded into a table, so later runs process only new ones, including late arrivals."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from forgelake.sources.tables import BatchId, StoredTable

# Sentinel date for undated deliveries, which are historical files and sort before all others.
UNDATED = date.min


def list_delivery_dates(df: DataFrame) -> list[date]:
    """Return the distinct delivery dates in ``df``, in ascending order."""
    return sorted(
        row.file_date or UNDATED for row in df.select("file_date").distinct().collect()
    )


def in_deliveries(delivery_dates: Collection[date]) -> Column:
    """Return a predicate matching rows from the given deliveries."""
    matches_date = col("file_date").isin(
        [day for day in delivery_dates if day != UNDATED]
    )
    return (
        matches_date | col("file_date").isNull()
        if UNDATED in delivery_dates
        else matches_date
    )


def delivery_batch_id(source: str, delivery_dates: Iterable[date]) -> BatchId:
    """Build the batch ID for the given deliveries of a raw table."""
    return {f"{source}@{day}": [] for day in delivery_dates}


def loaded_delivery_dates(table: StoredTable, source: str) -> set[date]:
    """Return the dates of the ``source`` deliveries written to ``table`` under a :func:`delivery_batch_id`."""
    name_parts = (name.partition("@") for name in table.batch_names())
    return {
        date.fromisoformat(day)
        for prefix, _, day in name_parts
        if day and prefix == source
    }
