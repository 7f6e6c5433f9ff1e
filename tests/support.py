"""Helpers for building small test inputs and comparing Spark results with reference SQL."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from forgelake.schemas import TABLES, to_ddl

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_TEXT_PARSERS = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow input table. Missing columns are null; dates and timestamps may be ISO strings."""
    columns = TABLES[table_name]

    def parse_value(row: Mapping, column: str) -> object:
        value = row.get(column)
        parser = _TEXT_PARSERS.get(columns[column])
        return parser(value) if parser and isinstance(value, str) else value

    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in columns.items()]
    )
    return pa.Table.from_pylist(
        [{column: parse_value(row, column) for column in columns} for row in rows],
        schema,
    )


def make_df(spark: SparkSession, table_name: str, *rows: Mapping) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), to_ddl(TABLES[table_name])
    )


def write_data_folder(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write each input table as Parquet and return the folder path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(sql).to_arrow_table()


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset of tuples."""
    return Counter(
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def values(rows: DataFrame, column: str) -> list:
    """Collect a column's values in ascending order, nulls first."""
    return [row[0] for row in rows.select(column).orderBy(column).collect()]


def get_executed_plan(rows: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_same_tables(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats to nine significant digits."""
    assert actual.column_names == expected.column_names

    def normalize_rows(table: pa.Table) -> list[tuple[str, list[float]]]:
        rows = zip(*(column.to_pylist() for column in table.columns))
        return sorted(
            (
                repr([... if isinstance(v, float) else v for v in row]),
                [v for v in row if isinstance(v, float)],
            )
            for row in rows
        )

    actual_rows = normalize_rows(actual)
    expected_rows = normalize_rows(expected)
    actual_keys, expected_keys = (
        Counter(key for key, _ in rows) for rows in (actual_rows, expected_rows)
    )
    extra = list(actual_keys - expected_keys)
    missing = list(expected_keys - actual_keys)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus {extra[:3]}, {len(missing)} missing {missing[:3]}"
    for (key, actual_floats), (_, expected_floats) in zip(actual_rows, expected_rows):
        all_close = all(
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            for a, b in zip(actual_floats, expected_floats)
        )
        assert all_close, f"{key}: {actual_floats} instead of {expected_floats}"


def assert_matches_sql(rows: DataFrame, data_dir: str, sql: str) -> None:
    assert_same_tables(rows.toArrow(), run_sql(data_dir, sql))
