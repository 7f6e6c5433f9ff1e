"""Deduplication operators for keys that are delivered more than once.

To handle skewed keys, each input partition is reduced to one row per key before rows are compared across partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    expr,
    row_number,
    spark_partition_id,
    when,
)

from forgelake.operators.joins import lookup_join

# A delivery without a date is a history file, which sorts before all daily deliveries.
_DELIVERY_DATE_EXPR = "coalesce(file_date, DATE '0001-01-01')"


def latest_rows(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Return the row with the highest ``version_col`` per key. Tied rows must be exact duplicates.

    Each column is aggregated separately so that Spark can prune unused columns.
    """
    agg_exprs = [
        expr(f"max_by(`{name}`, `{version_col}`) AS `{name}`")
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def greatest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the greatest row per key, ordered by ``order_by`` and then all other columns, with nulls lowest.

    The ordering is total, so the result is deterministic regardless of partitioning.
    """
    fields = ", ".join(_total_order(df, keys, order_by))
    max_df = df.groupBy(*keys).agg(expr(f"max(struct({fields})) AS _best"))
    return max_df.selectExpr(
        *(f"`{name}`" if name in keys else f"_best.`{name}`" for name in df.columns)
    )


def flag_greatest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true for exactly one row per key, the one :func:`greatest_rows` selects.

    Ranking runs in two stages to limit skew: first within each input partition, then across the partitions' top rows.
    """
    sort_cols = map(desc_nulls_last, _total_order(df, keys, order_by))
    is_top = (
        row_number().over(Window.partitionBy(*keys, "_lane").orderBy(*sort_cols)) == 1
    )
    ranked_df = df.withColumn("_lane", spark_partition_id()).withColumn(
        "_lane", when(~is_top, col("_lane"))
    )
    return ranked_df.withColumn(flag_col, col("_lane").isNull() & is_top).drop("_lane")


def _total_order(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> list[str]:
    tiebreakers = (
        name for name in df.columns if name not in keys and name not in order_by
    )
    return [f"`{name}`" for name in (*order_by, *tiebreakers)]


def first_delivery_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with the earliest ``file_date`` per key. All rows with a null key are kept."""
    return _filter_to_delivery(
        df, df.groupBy(*keys).agg(expr(f"min({_DELIVERY_DATE_EXPR}) AS _drop")), keys
    )


def last_delivery_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with the latest ``file_date`` per key. All rows with a null key are kept."""
    return _filter_to_delivery(
        df, df.groupBy(*keys).agg(expr(f"max({_DELIVERY_DATE_EXPR}) AS _drop")), keys
    )


def _filter_to_delivery(
    df: DataFrame, dates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return (
        lookup_join(df, dates_df, keys)
        .filter(f"_drop IS NULL OR {_DELIVERY_DATE_EXPR} = _drop")
        .select(*df.columns)
    )
