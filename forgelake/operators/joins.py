"""Joins that tolerate key skew on the large side.

A side is broadcast only after it has been measured as small, usually by adaptive query execution (AQE), which
otherwise splits skewed partitions across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    col,
    desc,
    expr,
    last,
    struct,
    to_date,
)

BROADCAST_ROWS = 100_000

# Bloom filters use one 64-bit word per few keys, up to 32 MB. Overfilling only raises the false positive rate.
FILTER_WORDS = 1 << 22
_KEYS_PER_WORD = 3

_MOST_LISTED_DAYS = 400


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a narrow DataFrame for broadcast if it has at most ``BROADCAST_ROWS`` rows; otherwise return it unchanged.

    AQE would make the same choice, but only after shuffling the large side.
    """
    head = df.limit(BROADCAST_ROWS + 1).toArrow()
    if head.num_rows > BROADCAST_ROWS:
        return df
    return broadcast(df.sparkSession.createDataFrame(head, df.schema))


def _force_shuffle(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Force a shuffle by hiding any existing partitioning on ``keys`` from the planner.

    Spark splits a skewed join only if both sides come directly from a shuffle. A side that was just
    aggregated on the join keys would reuse its partitioning, leaving the hot key in one task.
    """
    return rows.withColumns({key: expr(f"coalesce(`{key}`, `{key}`)") for key in keys})


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``lookup``, which must have at most one row per join key."""
    return rows.join(_force_shuffle(lookup, keys), list(keys), how)


def _filter_by_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys = _force_shuffle(other.select(*keys).distinct(), keys).toDF(
        *(f"_other_{key}" for key in keys)
    )
    return rows.join(
        other_keys, [expr(f"`{key}` = `_other_{key}`") for key in keys], how
    )


def matching_rows(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key exists in ``other`` (left semi join). Null keys never match."""
    return _filter_by_keys(rows, other, keys, "left_semi")


def unmatched_rows(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key does not exist in ``other`` (left anti join), including rows with a null key."""
    return _filter_by_keys(rows, other, keys, "left_anti")


def bloom_filter_condition(other: DataFrame, keys: Sequence[str]) -> Column:
    """Build a Bloom filter predicate that matches every key in ``other``, with few false positives.

    It prefilters a large table at scan time so a join need not shuffle all of it. Key types must match on both sides.
    """
    num_words = min(other.count() // _KEYS_PER_WORD + 1, FILTER_WORDS)
    hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    word_index = expr(f"int(shiftrightunsigned({hash_sql}, 18) % {num_words})")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned({hash_sql}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    zero_words = other.sparkSession.range(num_words).selectExpr(
        "int(id) AS word", "0L AS bits"
    )
    words = (
        zero_words.union(other.select(word_index, mask))
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
    )
    bitset = words.agg(
        expr("sort_array(collect_list(struct(word, bits))).bits")
    ).scalar()
    return bitwise_not(bitset[word_index]).bitwiseAND(mask) == 0


def date_pruning_condition(other: DataFrame, date_col: str) -> Column:
    """Build a predicate that matches every row whose ``date_col`` value occurs in ``other``.

    Dates are inlined as literals so that scans can skip the row groups of other dates. If bad timestamps produce
    too many dates, only the latest are listed and all earlier dates pass the filter.
    """
    latest_dates = (
        other.select(date_col)
        .dropna()
        .distinct()
        .orderBy(desc(date_col))
        .limit(_MOST_LISTED_DAYS)
    )
    dates = [
        f"DATE '{row[0]}'"
        for row in latest_dates.selectExpr(f"string({date_col})").collect()
    ]
    in_sql = f"{date_col} IN ({', '.join(dates)})" if dates else "false"
    return expr(
        f"{in_sql} OR {date_col} < least({', '.join(dates)})"
        if len(dates) == _MOST_LISTED_DAYS
        else in_sql
    )


def point_in_time_join(
    events: DataFrame, versions: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Left join each event to the version of its key where ``valid_from <= time_col < valid_to``.

    Each key's event dates are sorted together with its versions, and the latest version is forward-filled to each
    date. The date then becomes part of the join key, so an event is compared only with that day's versions, and a hot
    key is spread across its dates, whatever range they span.
    """
    version_struct = struct(*versions.drop(key).columns).alias("_version")
    changes = versions.select(key, col("valid_from").alias("_at"), version_struct)
    event_dates = events.select(
        key, to_date(time_col).cast("timestamp_ntz").alias("_at")
    ).distinct()
    last_version = last("_version", ignorenulls=True).over(
        Window.partitionBy(key).orderBy("_at")
    )
    timeline = changes.unionByName(event_dates, allowMissingColumns=True)
    by_day = timeline.select(
        col(key).alias("_key"),
        to_date("_at").alias("_day"),
        last_version.alias("_version"),
    )
    candidates = _force_shuffle(by_day.dropna().distinct(), ["_key"]).select(
        "_key", "_day", "_version.*"
    )
    event_time = col(time_col)
    is_valid = (col("valid_from") <= event_time) & (
        col("valid_to").isNull() | (event_time < col("valid_to"))
    )
    same_key_and_day = (col(key) == col("_key")) & (to_date(event_time) == col("_day"))
    return events.join(candidates, same_key_and_day & is_valid, "left").drop(
        "_key", "_day"
    )
