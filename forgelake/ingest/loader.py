"""Load a folder of CSV drops into a warehouse's raw tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from enum import StrEnum
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from forgelake.ingest.inference import infer_column_types
from forgelake.ingest.records import (
    STRICT,
    Leniency,
    bad_records,
    check_entity,
    check_records,
    good_records,
    undeclared_columns,
)
from forgelake.operators.deliveries import (
    delivery_batch_id,
    loaded_delivery_dates,
    in_deliveries,
)
from forgelake.operators.incremental import append_new
from forgelake.operators.joins import unmatched_rows
from forgelake.schemas import (
    COMMITS,
    ISSUES,
    PULL_REQUESTS,
    REPOSITORIES,
    Entity,
    to_ddl,
)
from forgelake.session import cached, create_local_df, run_concurrently
from forgelake.sources.csv_drops import find_drops, read_drops
from forgelake.sources.scratch import scratch_scope
from forgelake.sources.tables import BatchId, StoredTable
from forgelake.warehouse.store import Warehouse


class LoadMode(StrEnum):
    """The operation a load applied to a table. REPLACE, APPEND and UPSERT are also the configurable strategies."""

    SKIP = "SKIP"
    CREATE = "CREATE"
    FULL = "FULL"
    REPLACE = "REPLACE"
    APPEND = "APPEND"
    UPSERT = "UPSERT"


LOAD_STRATEGIES = {
    REPOSITORIES: LoadMode.REPLACE,
    COMMITS: LoadMode.APPEND,
    PULL_REQUESTS: LoadMode.APPEND,
    ISSUES: LoadMode.APPEND,
}


class LoadReport(NamedTuple):
    """Summary of one table load: the mode used, the number of files found and the table's final row count."""

    table_name: str
    mode: LoadMode
    file_count: int
    row_count: int


def scan_csv(
    spark: SparkSession,
    folder: str,
    pattern: str,
    column_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the valid records from all drops matching ``pattern`` into one DataFrame, even if headers differ.

    ``column_types`` maps lowercase column names to types. If omitted, the schema is inferred in an extra pass.
    """
    drops = read_drops(spark, find_drops(spark, folder, pattern))
    return good_records(
        check_records(drops, column_types or infer_column_types(drops))
    ).drop("file_date", "header")


def read_raw_table(table: StoredTable, entity: Entity) -> DataFrame:
    """Read an entity's raw table, or return an empty DataFrame if no file has been loaded yet."""
    if table.exists():
        return table.read()
    return create_local_df(
        table.spark, [], to_ddl({**entity.columns, "file_date": "date"})
    )


def write_batch(
    table: StoredTable,
    batch_df: DataFrame,
    entity: Entity,
    mode: LoadMode,
    batch_id: BatchId = None,
) -> None:
    """Write typed rows to an entity's raw table using the given load mode."""
    if mode is LoadMode.APPEND:
        append_new(table, batch_df, entity.keys, batch_id)
    elif mode is LoadMode.UPSERT:
        table.upsert(batch_df, entity.keys, batch_id)
    elif mode is not LoadMode.SKIP:
        table.replace(batch_df, batch_id)


def load_drops(
    table: StoredTable,
    df: DataFrame,
    entity: Entity,
    mode: LoadMode,
    delivery_dates: Sequence[date],
) -> None:
    """Append or upsert the drops for ``delivery_dates`` as one batch, skipping dates that are already loaded.

    Late-arriving drops give the same result as loading complete batches in order: for each key, appends
    keep the rows from the earliest batch and upserts keep those from the latest.
    """
    loaded_dates = loaded_delivery_dates(table, entity.table)
    new_dates = set(delivery_dates) - loaded_dates
    batch_df = df.filter(in_deliveries(new_dates))
    batch_id = delivery_batch_id(entity.table, new_dates)
    keys = entity.keys
    if not table.exists():
        table.replace(batch_df, batch_id)
        return
    if not new_dates:
        return

    later_dates = {day for day in loaded_dates if day > max(delivery_dates)}
    in_later_batch = in_deliveries(later_dates)
    in_earlier_batch = ~in_deliveries(later_dates.union(delivery_dates)).eqNullSafe(
        True
    )
    if mode is LoadMode.APPEND:
        batch_df = unmatched_rows(
            batch_df, table.read_near(batch_df, keys).filter(in_earlier_batch), keys
        )
    elif later_dates:
        batch_df = unmatched_rows(
            batch_df, table.read_near(batch_df, keys).filter(in_later_batch), keys
        )

    if mode is LoadMode.APPEND and not later_dates:
        table.append(batch_df, batch_id)
    else:
        table.upsert(
            batch_df,
            keys,
            batch_id,
            among=in_later_batch if mode is LoadMode.APPEND else in_earlier_batch,
        )


@scratch_scope()
def load_folder(
    warehouse: Warehouse,
    folder: str,
    full_refresh: bool = False,
    run_id: str | None = None,
    strategies: Mapping[Entity, LoadMode] = LOAD_STRATEGIES,
    leniency: Leniency = STRICT,
    keep_undeclared: bool = False,
) -> list[LoadReport]:
    """Read all drops for each entity in ``strategies``, load valid records and quarantine invalid ones.

    Each table is updated atomically. To resume an interrupted run, rerun it with the same
    ``run_id``: tables it already loaded are left unchanged.

    With ``keep_undeclared``, creating or overwriting a table also adds the files' undeclared columns as strings.
    Subsequent appends and upserts populate only the table's existing columns.
    """

    def load_entity(entity: Entity) -> LoadReport:
        table = warehouse.table(entity.table)
        paths = find_drops(warehouse.spark, folder, entity.file_name("*"))
        mode = _choose_mode(
            bool(paths), table.exists(), full_refresh, strategies[entity]
        )
        if mode is not LoadMode.SKIP:
            drops = read_drops(warehouse.spark, paths)
            if mode in (LoadMode.APPEND, LoadMode.UPSERT):
                extra_cols = table.read().drop(*entity.columns, "file_date").columns
            else:
                extra_cols = (
                    undeclared_columns(drops, entity) if keep_undeclared else []
                )
            with cached(
                check_entity(drops, entity, leniency, extra_cols)
            ) as checked_df:
                warehouse.quarantine(entity.table).replace(
                    bad_records(checked_df), run_id
                )
                valid_df = good_records(checked_df).select(
                    *entity.columns, "file_date", *(f"`{name}`" for name in extra_cols)
                )
                write_batch(table, valid_df, entity, mode, run_id)
        return LoadReport(
            entity.table,
            mode,
            len(paths),
            table.read().count() if table.exists() else 0,
        )

    return run_concurrently(
        warehouse.spark, *(partial(load_entity, entity) for entity in strategies)
    )


def _choose_mode(
    has_files: bool, table_exists: bool, full_refresh: bool, strategy: LoadMode
) -> LoadMode:
    if not has_files:
        return LoadMode.SKIP
    if not table_exists:
        return LoadMode.CREATE
    return LoadMode.FULL if full_refresh else strategy
