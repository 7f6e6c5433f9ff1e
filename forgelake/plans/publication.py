"""Publish the warehouse to the Spark catalog with one schema per layer, e.g. ``gold.dim_date``.

Tables are registered as external Parquet tables, so readers do not need this package and dropping one deletes no data.
``prefix`` is prepended to each schema name so that several warehouses can share one catalog.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.catalog import Table

from forgelake.plans.release import Release
from forgelake.schemas import ISSUES, REPOSITORIES, to_ddl
from forgelake.session import create_local_df, run_concurrently
from forgelake.sources.files import Folder
from forgelake.sources.scratch import scratch_scope
from forgelake.sources.tables import StoredTable
from forgelake.warehouse import cleaning, maintenance, views
from forgelake.warehouse.store import LAYER_BY_TABLE, LAYERS, VIEWS, Warehouse

_REPORT_SCHEMA = """relation_name string, column_name string, layer string, kind string,
             row_count bigint, null_count bigint, max_value bigint"""


@scratch_scope()
def publish_catalog(
    warehouse: Warehouse, raw: Mapping[str, DataFrame], as_of: date, prefix: str = ""
) -> None:
    """Rebuild all twelve tables and two views from ``raw``, with the date dimension ending on ``as_of``.

    No previously published data is retained, and the catalog is not updated until every table has been written.
    """
    release = Release(warehouse)

    def stage_raw(name: str) -> DataFrame:
        return release.add(name, raw[name])

    def stage_repositories() -> None:
        snapshots = stage_raw(REPOSITORIES.table)
        active_repos = cleaning.clean_repositories(
            cleaning.get_active_repositories(snapshots), as_of
        )
        run_concurrently(
            warehouse.spark,
            lambda: release.add(
                "snap_repositories", maintenance.build_repository_history(snapshots)
            ),
            lambda: release.add_parents(active_repos, as_of),
        )

    run_concurrently(
        warehouse.spark,
        stage_repositories,
        lambda: stage_raw(ISSUES.table),
        lambda: release.add(
            "stg_commits", cleaning.clean_commits(stage_raw("raw_commits"))
        ),
        lambda: release.add(
            "stg_pull_requests",
            cleaning.clean_pull_requests(stage_raw("raw_pull_requests")),
        ),
    )
    release.add_activity_marts(as_of)
    release.commit()
    attach_catalog(warehouse, prefix)


def attach_catalog(warehouse: Warehouse, prefix: str = "") -> None:
    """Register the last published relations in the session catalog, without building or copying data.

    A metastore persists the registrations. Without one, call this once in each new application.
    """
    spark = warehouse.spark
    full_names = {
        name: f"`{prefix}{layer}`.`{name}`" for name, layer in LAYER_BY_TABLE.items()
    }
    for layer in LAYERS:
        # Dropping a schema deletes its directory, so keep it separate from the table data.
        schema_dir = Folder(spark, f"{warehouse.root}/schemas/{prefix}{layer}")
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS `{prefix}{layer}` LOCATION {_sql_string_literal(schema_dir.path)}"
        )
    jobs = (
        partial(_register_table, warehouse.table(name), full_names[name])
        for name in full_names
        if name not in VIEWS
    )
    run_concurrently(spark, *jobs)
    as_of = warehouse.table("dim_date").read().agg(F.max("full_date")).first()[0]
    queries = {
        "stg_repositories": views.build_repositories_view_sql(
            f"TABLE {full_names[REPOSITORIES.table]}", as_of, from_files=False
        ),
        "stg_issues": views.build_issues_view_sql(f"TABLE {full_names[ISSUES.table]}"),
    }
    for name, query in queries.items():
        spark.sql(f"CREATE OR REPLACE VIEW {full_names[name]} AS {query}")


def describe_catalog(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Profile the relations in the layer schemas: one row per column with row count, null count and integer maximum."""

    def profile_relation(layer: str, relation: Table) -> list[tuple]:
        df = spark.table(f"`{prefix}{layer}`.`{relation.name}`")
        null_exprs = (f"count_if(`{name}` IS NULL)" for name in df.columns)
        max_exprs = (
            f"max(`{name}`)" if dtype in ("int", "bigint") else "bigint(NULL)"
            for name, dtype in df.dtypes
        )
        stats_df = df.selectExpr(
            "count(*)",
            f"array({', '.join(null_exprs)})",
            f"array({', '.join(max_exprs)})",
        )
        row_count, *column_stats = stats_df.first()
        kind = "view" if relation.tableType == "VIEW" else "table"
        return [
            (relation.name, name, layer, kind, row_count, *stats)
            for name, *stats in zip(df.columns, *column_stats)
        ]

    relations = [
        (layer, relation)
        for layer in LAYERS
        for relation in spark.catalog.listTables(f"{prefix}{layer}")
    ]
    jobs = (
        partial(profile_relation, layer, relation)
        for layer, relation in relations
        if not relation.isTemporary
    )
    return create_local_df(
        spark,
        [row for rows in run_concurrently(spark, *jobs) for row in rows],
        _REPORT_SCHEMA,
    )


def _register_table(table: StoredTable, name: str) -> None:
    """Create or repoint the external table ``name``. The update is atomic unless the schema has changed."""
    spark = table.spark
    location = _sql_string_literal(table.location())
    dtypes = table.read().dtypes
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is taken by a relation that no publication made. Choose another prefix."
            )
        spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
        if spark.table(name).dtypes == dtypes:
            return
        spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE TABLE {name} ({to_ddl(dict(dtypes))}) USING parquet LOCATION {location}"
    )


def _sql_string_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
