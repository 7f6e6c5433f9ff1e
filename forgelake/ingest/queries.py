"""Named queries that inspect a data directory's archived CSV drops or load its raw rows in batches.

Tables are stored in the warehouse at ``output_dir``, or in scratch space if none is given.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from forgelake.ingest.inference import profile_columns
from forgelake.ingest.loader import LoadMode, load_drops
from forgelake.ingest.undeclared import load_all_columns, unpivot_undeclared_columns
from forgelake.operators.deliveries import list_delivery_dates
from forgelake.schemas import (
    COMMITS,
    ENTITIES,
    ISSUES,
    PULL_REQUESTS,
    REPOSITORIES,
    Entity,
)
from forgelake.session import run_concurrently
from forgelake.sources.inputs import read_table
from forgelake.timeline import AS_OF, RUN_DROP_DATE_RANGES
from forgelake.warehouse.cleaning import clean_pull_requests, clean_repositories
from forgelake.warehouse.layouts import OPTIONAL_REPOSITORY_COLUMNS
from forgelake.warehouse.store import Warehouse


def _load_in_batches(
    warehouse: Warehouse, data_dir: str, entity: Entity, mode: LoadMode
) -> DataFrame:
    table = warehouse.table(entity.table)
    source_df = read_table(warehouse.spark, data_dir, entity.table)
    delivery_dates = list_delivery_dates(source_df)
    for start_date, end_date in RUN_DROP_DATE_RANGES:
        load_drops(
            table,
            source_df,
            entity,
            mode,
            [day for day in delivery_dates if start_date <= day <= end_date],
        )
    return table.read()


def load_commits_append_new(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load and return the raw commit table, appending only new commits from each batch."""
    return _load_in_batches(
        Warehouse(spark, output_dir), data_dir, COMMITS, LoadMode.APPEND
    )


def load_issues_append_new(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load and return the raw issue table, appending only new (repository, issue number) keys."""
    return _load_in_batches(
        Warehouse(spark, output_dir), data_dir, ISSUES, LoadMode.APPEND
    )


def load_pull_requests_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load and return the raw pull request table, upserting each batch by key."""
    return _load_in_batches(
        Warehouse(spark, output_dir), data_dir, PULL_REQUESTS, LoadMode.UPSERT
    )
