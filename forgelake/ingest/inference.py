"""Schema inference for CSV drops, based on a full scan of their values."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, expr, posexplode, when

from forgelake.functions.csv_text import typed_value
from forgelake.ingest.records import with_fields, with_header
from forgelake.sources.csv_drops import CsvDrops

# Candidate types in order of precedence, mapped to their Spark types.
CANDIDATE_TYPES = {
    "boolean": "boolean",
    "bigint": "bigint",
    "double": "double",
    "date": "date",
    "timestamp": "timestamp_ntz",
}
LIKELY_TYPE_THRESHOLD = Fraction(9, 10)


def profile_columns(drops: CsvDrops, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per header column with its file count, value count and inferred types.

    ``inferred_type`` is the first candidate that matches all values. ``likely_type`` is the first that matches
    at least 90%, and ``misfit_count`` counts the rest. Malformed records are ignored. ``group_cols`` lists
    additional file-level columns to group by.
    """
    files_df = with_header(drops.files)
    type_checks = (
        f"bigint({typed_value('field', spark_type)} IS NOT NULL) AS fits_{name}"
        for name, spark_type in CANDIDATE_TYPES.items()
    )
    values_df = (
        with_fields(drops.records, files_df)
        .filter("NOT misshapen")
        .selectExpr(
            *group_cols, "inline(arrays_zip(header, fields)) AS (column_name, field)"
        )
        .filter("field != ''")
        .selectExpr(*group_cols, "column_name", "1L AS value_count", *type_checks)
    )
    headers_df = files_df.selectExpr(
        *group_cols,
        "explode(array_distinct(header)) AS column_name",
        "1L AS file_count",
    )
    combined_df = headers_df.unionByName(values_df, allowMissingColumns=True)
    counts_df = combined_df.groupBy(*group_cols, "column_name").agg(
        *(
            expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in combined_df.columns[len(group_cols) + 1 :]
        )
    )
    return counts_df.selectExpr(
        *group_cols,
        "column_name",
        "file_count",
        "value_count",
        f"{_first_matching_type_sql(Fraction(1))}.type AS inferred_type",
        f"{_first_matching_type_sql(LIKELY_TYPE_THRESHOLD)}.type AS likely_type",
        f"{_first_matching_type_sql(LIKELY_TYPE_THRESHOLD)}.misfits AS misfit_count",
    )


def _first_matching_type_sql(threshold: Fraction) -> str:
    branches = " ".join(
        f"WHEN value_count > 0 AND fits_{name} * {threshold.denominator} >= value_count * {threshold.numerator} "
        f"THEN struct('{name}' AS type, value_count - fits_{name} AS misfits)"
        for name in CANDIDATE_TYPES
    )
    return f"(CASE {branches} ELSE struct('string' AS type, 0L AS misfits) END)"


def infer_column_types(drops: CsvDrops) -> dict[str, str]:
    """Map each column name to a Spark type that can hold all of its values."""
    inferred = profile_columns(drops).select("column_name", "inferred_type").collect()
    return {
        name: CANDIDATE_TYPES.get(data_type, "string")
        for name, data_type in sorted(inferred)
    }


def infer_narrowest_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Map each string column to the first candidate type matching all its values; ``string`` if none does or all are null."""
    if not columns:
        return {}
    values_df = df.select(
        posexplode(array(*(f"`{name}`" for name in columns))).alias("place", "field")
    ).dropna()
    type_checks = (
        expr(f"every({typed_value('field', spark_type)} IS NOT NULL)")
        for spark_type in CANDIDATE_TYPES.values()
    )
    first_matching_type = coalesce(*map(when, type_checks, CANDIDATE_TYPES))
    types_by_position = dict(
        values_df.groupBy("place").agg(first_matching_type).collect()
    )
    return {
        name: types_by_position.get(position) or "string"
        for position, name in enumerate(columns)
    }
