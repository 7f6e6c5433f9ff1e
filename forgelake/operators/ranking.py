"""Exact row numbers, ntile buckets, ranks and percentiles without shuffling a whole group into one task."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    desc_nulls_last,
    expr,
    row_number,
    when,
)

from forgelake.functions.numbers import zero_if_null, integer_divide
from forgelake.operators.joins import broadcast_if_small, lookup_join
from forgelake.sources.scratch import materialize


def with_row_numbers(
    df: DataFrame, order: Sequence[Column | str], groups: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``.

    ``order`` must have no ties and ``groups`` must not be null. Range partitioning splits the sorted rows
    evenly, dividing large groups if needed. Each task numbers its own partition, and a running total of
    partition sizes converts those numbers to positions. The partitions are materialized in between,
    because a second shuffle would sample different range boundaries.
    """
    sorted_df = df.repartitionByRange(*groups, *order).sortWithinPartitions(
        *groups, *order
    )
    partitioned = materialize(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _number",
        ),
        "positions",
    )
    window = Window.partitionBy(*groups).orderBy("_slice")
    preceding = F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, -1))
    total = F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    partition_offsets = (
        partitioned.groupBy(*groups, "_slice")
        .agg(count("*").alias("size"), F.min("_number").alias("first"))
        .select(
            *groups,
            "_slice",
            (zero_if_null(preceding) - col("first") + 1).alias("_shift"),
            total.alias("group_size"),
        )
    )
    joined = partitioned.join(
        broadcast_if_small(partition_offsets), [*groups, "_slice"], "left"
    )
    return joined.select(
        *df.columns, expr("_number + _shift AS position"), "group_size"
    )


def ntile_bucket(position: Column, group_size: Column, num_buckets: int) -> Column:
    """Compute ``ntile(num_buckets)`` for a position. Buckets are equal in size, with any remainder in the first ones."""
    size = integer_divide(group_size, num_buckets)
    remainder = group_size % num_buckets
    index = position - 1
    in_larger = index < remainder * (size + 1)
    return (
        when(in_larger, integer_divide(index, size + 1)).otherwise(
            integer_divide(index - remainder, size)
        )
        + 1
    )


def with_rank_of_score(
    df: DataFrame, score_col: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank`` (1 plus the number of rows in the group with a higher score) and ``group_size``.

    Intended for low-cardinality scores: only the distinct values are sorted.
    """
    window = Window.partitionBy(*groups).orderBy(desc(score_col))
    higher_count = F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    total = F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    ranks = (
        df.groupBy(*groups, score_col)
        .count()
        .select(
            *groups,
            score_col,
            (zero_if_null(higher_count) + 1).alias("rank"),
            total.alias("group_size"),
        )
    )
    return df.join(broadcast_if_small(ranks), [*groups, score_col], "left")


def with_rank_of_value(df: DataFrame, value_col: str, id_col: str) -> DataFrame:
    """Add ``rank`` (1 plus the number of rows with a greater value; null for nulls) for a column of any cardinality."""
    numbered = with_row_numbers(df, [desc_nulls_last(value_col), id_col])
    ranks = numbered.groupBy(value_col).agg(F.min("position").alias("rank"))
    return lookup_join(numbered, ranks, [value_col]).select(*df.columns, "rank")


def top_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column | str], top_k: int
) -> DataFrame:
    """Return the first ``top_k`` rows of each group, numbered by ``position``.

    Spark also applies a ``row_number`` limit before the shuffle, so each task emits at most
    ``top_k`` rows of a skewed group.
    """
    position = row_number().over(Window.partitionBy(*groups).orderBy(*order))
    top_rows = df.withColumn("position", position).filter(col("position") <= top_k)
    return top_rows.withColumn("position", col("position").cast("bigint"))


def with_running_counts(
    histogram: DataFrame, groups: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add running and total counts of non-null values for :func:`percentile`. Expects one row per group and value."""
    non_null_count = F.sum(when(col(value_col).isNotNull(), col(count_col)))
    window = Window.partitionBy(*groups).orderBy(value_col)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "_reached": non_null_count.over(window),
            "_values": non_null_count.over(full_window),
        }
    )


def percentile(value_col: str, quantile: Fraction) -> Column:
    """Aggregate to the nearest-rank percentile: position ``ceil(quantile * n)`` of ``n`` values in ascending order."""
    reaches_quantile = (
        col("_reached") * quantile.denominator >= col("_values") * quantile.numerator
    )
    return F.min(when(reaches_quantile, col(value_col)))
