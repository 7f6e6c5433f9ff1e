"""Data quality checks. Each check identifies violations and passes if there are none."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    to_json,
    when,
)

from forgelake.operators.joins import lookup_join

_JSON_OPTIONS = {"ignoreNullFields": "false"}
_COPIES_PER_STEP = 10_000


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``. Keys containing a null are ignored."""
    key_counts = (
        df.dropna(subset=list(keys)).groupBy(*keys).agg(count("*").alias("row_count"))
    )
    return key_counts.filter("row_count > 1")


def is_missing(column: str) -> Column:
    """Return a predicate that is true where ``column`` is null."""
    return col(column).isNull()


def is_unaccepted(column: str, accepted: Sequence[object]) -> Column:
    """Return a predicate that is true where ``column`` is not in ``accepted``. Nulls are not flagged."""
    return ~col(column).isin(*accepted)


def unaccepted_values(
    df: DataFrame, column: str, accepted: Sequence[object], *extra_aggs: Column
) -> DataFrame:
    """Return values not in ``accepted``, with their ``row_count`` and any ``extra_aggs``. Nulls are ignored."""
    return (
        df.filter(is_unaccepted(column, accepted))
        .groupBy(column)
        .agg(count("*").alias("row_count"), *extra_aggs)
    )


def with_orphan_flag(
    child: DataFrame, parent: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows whose non-null key has no match in ``parent``."""
    joined = lookup_join(
        child, parent.select(key).distinct().withColumn(flag_col, lit(False)), [key]
    )
    return joined.select(
        *child.columns, coalesce(flag_col, col(key).isNotNull()).alias(flag_col)
    )


def as_json(*columns: Column | str) -> Column:
    """Serialize columns to a JSON object string, including null fields."""
    return to_json(F.struct(*columns), _JSON_OPTIONS)


def violations_in_one_pass(
    df: DataFrame,
    columns: Sequence[str],
    row_tests: Mapping[str, Column],
    value_tests: Mapping[str, tuple[str, Column, int]],
) -> DataFrame:
    """Run all tests in one scan and at most one shuffle, returning violations as (``test_name``, ``row`` as JSON).

    A row test is a condition and reports the ``columns`` of each matching row. A value test is (column, condition,
    minimum count) and reports each value found in at least that many matching rows, with its ``row_count``.
    """

    def build_violation(name: str, row_json: Column, value_col: str | None) -> Column:
        values = (
            when(lit(column == value_col), col(column)).alias(column)
            for column in value_cols
        )
        return F.struct(
            lit(name).alias("test_name"), row_json.cast("string").alias("row"), *values
        )

    value_cols = sorted({column for column, _, _ in value_tests.values()})
    conditions = {
        **row_tests,
        **{name: condition for name, (_, condition, _) in value_tests.items()},
    }
    structs = {
        name: build_violation(name, as_json(*columns), None) for name in row_tests
    }
    structs |= {
        name: build_violation(name, lit(None), column)
        for name, (column, _, _) in value_tests.items()
    }
    flagged = df.filter(reduce(or_, conditions.values()))
    violations = flagged.select(
        inline(
            array(*(when(conditions[name], struct) for name, struct in structs.items()))
        )
    )
    violations = violations.filter("test_name IS NOT NULL")
    if not value_tests:
        return violations

    row_count = col("count")
    value_reports = (
        when(
            (col("test_name") == name) & (row_count >= min_count),
            as_json(column, row_count.alias("row_count")),
        )
        for name, (column, _, min_count) in value_tests.items()
    )
    grouped = violations.groupBy(*violations.columns).count()
    copies = expr("if(row IS NULL, 1, count) AS copies")
    report = grouped.select(
        "test_name", coalesce("row", *value_reports).alias("row"), copies
    )
    return _replicate_rows(report.filter("row IS NOT NULL"), "copies")


def _replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, exploding in two stages to keep the arrays small."""
    chunks = df.selectExpr(
        "*", f"explode(sequence({count_col}, 1, -{_COPIES_PER_STEP})) AS _left"
    )
    replicated = chunks.selectExpr(
        "*", f"explode(sequence(1, least(_left, {_COPIES_PER_STEP}))) AS _copy"
    )
    return replicated.drop(count_col, "_left", "_copy")
