"""Full builds and incremental refreshes of the warehouse.

Every step is either an atomic table replacement or an idempotent merge, so an interrupted run can
be completed by rerunning it. ``raw`` maps the four raw table names to their DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from forgelake.ingest.loader import (
    LOAD_STRATEGIES,
    LoadMode,
    load_drops,
    read_raw_table,
)
from forgelake.operators.deliveries import list_delivery_dates, loaded_delivery_dates
from forgelake.operators.incremental import LookBack
from forgelake.schemas import ENTITIES, Entity
from forgelake.scoring.metrics import repository_metrics
from forgelake.scoring.scores import leaderboard
from forgelake.session import run_concurrently
from forgelake.sources.inputs import read_table, table_sql
from forgelake.sources.scratch import scratch_scope
from forgelake.warehouse import cleaning, maintenance, marts, views
from forgelake.warehouse.store import LAYER_BY_TABLE, Warehouse, publish_view


def raw_from_folder(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the raw tables from a data directory."""
    return {
        entity.table: read_table(spark, data_dir, entity.table) for entity in ENTITIES
    }


def raw_from_warehouse(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the raw tables from a warehouse. Tables that have not been loaded yet are returned empty."""
    return {
        entity.table: read_raw_table(warehouse.table(entity.table), entity)
        for entity in ENTITIES
    }


def build(
    spark: SparkSession, data_dir: str, output_dir: str | None, as_of: date
) -> dict[str, DataFrame]:
    """Run a full build from the raw tables in ``data_dir`` and return all relations by name."""
    warehouse = Warehouse(spark, output_dir)
    raw = raw_from_folder(spark, data_dir)
    transform(warehouse, raw, as_of, full_refresh=True)
    publish_views(warehouse, as_of, data_dir)
    return open_relations(warehouse, raw, as_of)


def refresh(
    warehouse: Warehouse,
    source_tables: Mapping[str, DataFrame],
    as_of: date,
    date_range: tuple[date, date] | None = None,
    full_refresh: bool = False,
) -> None:
    """Load the source tables into the raw layer, then update all downstream layers.

    Repository snapshots overwrite the stored ones. Activity deliveries that are not loaded yet are appended as one
    batch. To replay a past run, pass its first and last delivery dates as ``date_range``; later deliveries are ignored.
    """
    start, end = date_range or (date.min, date.max)

    def filter_to_end_date(df: DataFrame, entity: Entity) -> DataFrame:
        return df.filter(col(entity.drop_date) <= end) if end < date.max else df

    def load_entity(entity: Entity, mode: LoadMode) -> None:
        table = warehouse.table(entity.table)
        df = filter_to_end_date(source_tables[entity.table], entity)
        if mode is LoadMode.REPLACE:
            table.replace(df)
            return
        skip_dates = set() if date_range else loaded_delivery_dates(table, entity.table)
        load_drops(
            table,
            df,
            entity,
            mode,
            [
                day
                for day in list_delivery_dates(df)
                if day >= start and day not in skip_dates
            ],
        )

    run_concurrently(
        warehouse.spark,
        *(
            partial(load_entity, entity, mode)
            for entity, mode in LOAD_STRATEGIES.items()
        ),
    )
    raw = {
        entity.table: filter_to_end_date(warehouse.table(entity.table).read(), entity)
        for entity in ENTITIES
    }
    transform(warehouse, raw, as_of, full_refresh)
    publish_views(warehouse, as_of)


def transform(
    warehouse: Warehouse,
    raw: Mapping[str, DataFrame],
    as_of: date,
    full_refresh: bool = False,
    look_back_days: int = 0,
    calendar_to_as_of: bool = False,
) -> None:
    """Update the models and the SCD2 repository history. The history is preserved even on a full refresh."""
    history_table = warehouse.table("snap_repositories")
    snapshots = _with_snapshot_date(raw["raw_repositories"])

    def update_history() -> None:
        maintenance.update_repository_history(history_table, snapshots)
        warehouse.publish("snap_repositories")

    run_concurrently(
        warehouse.spark,
        lambda: update_models(
            warehouse, raw, as_of, full_refresh, look_back_days, calendar_to_as_of
        ),
        update_history,
    )


@scratch_scope()
def update_models(
    warehouse: Warehouse,
    raw: Mapping[str, DataFrame],
    as_of: date,
    full_refresh: bool = False,
    look_back_days: int = 0,
    calendar_to_as_of: bool = False,
) -> None:
    """Merge or rebuild the cleaned tables, then rebuild the five marts from the published cleaned layer.

    The date dimension ends on the latest snapshot date, or on ``as_of`` if ``calendar_to_as_of`` is set.
    """
    look_back = LookBack(look_back_days, as_of) if look_back_days else None
    commit_table = warehouse.table("stg_commits")
    pull_request_table = warehouse.table("stg_pull_requests")
    snapshots = _with_snapshot_date(raw["raw_repositories"])
    repositories = _cleaned_views(raw, as_of)["stg_repositories"]

    def build_dim_date() -> DataFrame:
        if calendar_to_as_of:
            return marts.build_date_dimension(warehouse.spark, as_of)
        return marts.build_date_dimension_from_snapshots(snapshots)

    dim_repository, *_ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.publish_table(
            "dim_repository", marts.build_repository_dimension(repositories)
        ),
        lambda: warehouse.publish_table("dim_date", build_dim_date()),
        lambda: maintenance.merge_commits(
            commit_table, raw["raw_commits"], full_refresh, look_back
        ),
        lambda: maintenance.merge_pull_requests(
            pull_request_table, raw["raw_pull_requests"], full_refresh, look_back
        ),
    )
    commits = commit_table.read()
    pull_requests = pull_request_table.read()

    def publish_fact_and_leaderboard() -> None:
        activity = warehouse.publish_table(
            "fact_repo_activity", marts.daily_activity(commits, pull_requests)
        )
        warehouse.publish_table(
            "scoring_repositories",
            leaderboard(repository_metrics(dim_repository, activity, as_of)),
        )

    run_concurrently(
        warehouse.spark,
        publish_fact_and_leaderboard,
        lambda: warehouse.publish_table(
            "dim_contributor", marts.build_contributor_dimension(commits, pull_requests)
        ),
        lambda: warehouse.publish("stg_commits"),
        lambda: warehouse.publish("stg_pull_requests"),
    )


def open_relations(
    warehouse: Warehouse, raw: Mapping[str, DataFrame], as_of: date
) -> dict[str, DataFrame]:
    """Return all existing warehouse relations, keyed by name."""
    tables = {name: warehouse.table(name) for name in LAYER_BY_TABLE if name not in raw}
    stored_dfs = {
        name: table.read() for name, table in tables.items() if table.exists()
    }
    return {**raw, **stored_dfs, **_cleaned_views(raw, as_of)}


def publish_views(
    warehouse: Warehouse, as_of: date, data_dir: str | None = None
) -> None:
    """Register the raw tables (from ``data_dir`` if given, else the warehouse) and both cleaned views in the catalog."""
    spark = warehouse.spark
    table_names = [entity.table for entity in ENTITIES]
    if data_dir:
        queries = {name: table_sql(spark, data_dir, name) for name in table_names}
    else:
        queries = {
            name: warehouse.table(name).sql()
            for name in table_names
            if warehouse.table(name).exists()
        }
    if repositories_sql := queries.get("raw_repositories"):
        from_files = (
            not data_dir
            and "file_date" in warehouse.table("raw_repositories").read().columns
        )
        queries["stg_repositories"] = views.build_repositories_view_sql(
            repositories_sql, as_of, from_files
        )
    if issues_sql := queries.get("raw_issues"):
        queries["stg_issues"] = views.build_issues_view_sql(issues_sql)
    run_concurrently(
        spark,
        *(partial(publish_view, spark, name, query) for name, query in queries.items()),
    )


def publish_all(warehouse: Warehouse, as_of: date, data_dir: str | None = None) -> None:
    """Register all existing warehouse relations in the catalog, e.g. for a new application without a metastore.

    Also registers ``test_failures``, and ``quarantine_<table>`` for each raw table.
    """
    tables = {
        name: warehouse.table(name)
        for name, layer in LAYER_BY_TABLE.items()
        if layer != "bronze"
    }
    tables |= {
        f"quarantine_{entity.table}": warehouse.quarantine(entity.table)
        for entity in ENTITIES
    }
    for name, table in {**tables, "test_failures": warehouse.test_failures()}.items():
        if table.exists():
            publish_view(warehouse.spark, name, table.sql())
    publish_views(warehouse, as_of, data_dir)


def _cleaned_views(raw: Mapping[str, DataFrame], as_of: date) -> dict[str, DataFrame]:
    return {
        "stg_repositories": cleaning.clean_repositories(
            _latest_repository_snapshots(raw["raw_repositories"]), as_of
        ),
        "stg_issues": cleaning.clean_issues(raw["raw_issues"]),
    }


def _latest_repository_snapshots(repositories: DataFrame) -> DataFrame:
    """Return the latest snapshots. Rows loaded from CSV can conflict within a day and need a costlier tie-break."""
    if "file_date" not in repositories.columns:
        return cleaning.get_active_repositories(repositories)
    return cleaning.get_latest_repository_states(
        _with_snapshot_date(repositories), "snapshot_date"
    )


def _with_snapshot_date(repositories: DataFrame) -> DataFrame:
    """Fill a missing ``snapshot_date`` in CSV rows from the file date, falling back to the last update date."""
    if "file_date" not in repositories.columns:
        return repositories
    return repositories.withColumn(
        "snapshot_date", expr(cleaning.SNAPSHOT_DATE_EXPR)
    ).drop("file_date")
