"""Full loads that preserve undeclared columns and infer their types from the data."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, lit, struct, translate

from forgelake.functions.csv_text import typed_value
from forgelake.ingest.inference import CANDIDATE_TYPES, infer_narrowest_types
from forgelake.ingest.records import (
    bad_records,
    check_records,
    good_records,
    is_usable_name,
    names_in_headers,
)
from forgelake.schemas import Entity
from forgelake.session import cached
from forgelake.sources.csv_drops import CsvDrops
from forgelake.warehouse.store import Warehouse

_CELLS_SCHEMA = "array<struct<column_name: string, data_type: string, number_value: double, text_value: string>>"


class UndeclaredColumn(NamedTuple):
    """An undeclared column's header ``name``, its name in the table (``stored_as``) and its inferred ``data_type``."""

    name: str
    stored_as: str
    data_type: str


def load_all_columns(
    warehouse: Warehouse, entity: Entity, drops: CsvDrops
) -> list[UndeclaredColumn]:
    """Overwrite an entity's raw table and schema with the valid records in ``drops``, and quarantine invalid ones.

    Each row keeps its ``file_name`` and ``file_date``. Undeclared columns get the narrowest type matching all their loaded
    values, so they never invalidate a record. Columns with unsupported names are stored as ``column_<n>``.
    """
    column_mapping = _sanitize_column_names(
        sorted(names_in_headers(drops) - set(entity.table_columns))
    )
    column_types = {**entity.columns, **dict.fromkeys(column_mapping, "string")}
    with cached(
        check_records(drops, column_types, renamed=column_mapping).drop("header")
    ) as checked_df:
        warehouse.quarantine(entity.table).replace(bad_records(checked_df))
        valid_df = good_records(checked_df)
        inferred_types = infer_narrowest_types(valid_df, list(column_mapping.values()))
        casts = {
            name: typed_value(f"`{name}`", CANDIDATE_TYPES[data_type])
            for name, data_type in inferred_types.items()
            if data_type != "string"
        }
        typed_df = valid_df.selectExpr(
            *(
                f"{casts.get(name, f'`{name}`')} AS `{name}`"
                for name in valid_df.columns
            )
        )
        warehouse.table(entity.table).replace(typed_df)
    return [
        UndeclaredColumn(name, stored_name, inferred_types[stored_name])
        for name, stored_name in column_mapping.items()
    ]


def unpivot_undeclared_columns(
    df: DataFrame, entity: Entity, columns: Sequence[UndeclaredColumn]
) -> DataFrame:
    """Unpivot undeclared columns to one row per non-null value, held in ``number_value`` or ``text_value``."""
    return (
        df.select(
            lit(entity.table).alias("table_name"),
            "file_name",
            col(entity.keys[-1]).cast("string").alias("record_key"),
            array(*map(_cell, columns)).cast(_CELLS_SCHEMA).alias("cells"),
        )
        .selectExpr("* EXCEPT (cells)", "inline(cells)")
        .dropna(how="all", subset=["number_value", "text_value"])
    )


def _sanitize_column_names(names: Sequence[str]) -> dict[str, str]:
    def make_fallback_name(index: int) -> str:
        name = f"column_{index}"
        while name in names:
            name += "_"
        return name

    return {
        name: name if is_usable_name(name) else make_fallback_name(index)
        for index, name in enumerate(names)
    }


def _cell(column: UndeclaredColumn) -> Column:
    value = col(f"`{column.stored_as}`")
    null_value = lit(None)
    if column.data_type == "timestamp":
        value = concat(translate(value.cast("string"), " ", "T"), lit("Z"))
    number_value, text_value = (
        (value, null_value)
        if column.data_type in ("bigint", "double")
        else (null_value, value)
    )
    return struct(
        lit(column.name).alias("column_name"),
        lit(column.data_type).alias("data_type"),
        number_value.cast("double").alias("number_value"),
        text_value.cast("string").alias("text_value"),
    )
