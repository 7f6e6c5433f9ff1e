"""Named queries that run an end-to-end job on a data directory, writing to ``output_dir`` or to scratch space."""

from __future__ import annotations

from datetime import date
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forgelake.extract.cleaned import clean_responses
from forgelake.plans.build import build, raw_from_folder, refresh
from forgelake.plans.leaderboards import SCORED_ENTITIES, score_api_responses
from forgelake.plans.publication import describe_catalog, publish_catalog
from forgelake.plans.validated import publish_validated
from forgelake.schemas import COMMITS, ENTITIES, ISSUES, PULL_REQUESTS, REPOSITORIES
from forgelake.session import create_local_df, run_concurrently
from forgelake.sources.inputs import read_for_parsing, read_table
from forgelake.timeline import AS_OF, PUBLICATION_DATES, RUN_DATES, RUN_DROP_DATE_RANGES
from forgelake.warehouse.store import LAYER_BY_TABLE, VIEWS, Warehouse

# Source columns per cleaned relation: repository, item key, start time and end time, then any derived columns.
_ITEM_COLUMNS = {
    REPOSITORIES: ("repo_id", "NULL", "created_at", "pushed_at"),
    COMMITS: (
        "repo_id",
        "commit_sha",
        "author_date",
        "committer_date",
        "day_of_week",
        "hour_of_day",
    ),
    PULL_REQUESTS: (
        "repo_full_name",
        "pr_number",
        "created_at",
        "closed_at",
        "time_to_close_hours",
    ),
    ISSUES: (
        "repo_full_name",
        "issue_number",
        "created_at",
        "closed_at",
        "time_to_close_hours",
    ),
}


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build and publish the cleaned layer, the history and the marts, and list them with their row counts."""
    relations = build(spark, data_dir, output_dir, as_of)
    names = [name for name, layer in LAYER_BY_TABLE.items() if layer != "bronze"]
    row_counts = run_concurrently(spark, *(relations[name].count for name in names))
    summary = [
        (name, LAYER_BY_TABLE[name], "view" if name in VIEWS else "table", n)
        for name, n in zip(names, row_counts)
    ]
    return create_local_df(
        spark,
        summary,
        "relation_name string, layer string, kind string, row_count bigint",
    )


def refresh_warehouse_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the warehouse once per run date and return the resulting daily fact table."""
    warehouse = Warehouse(spark, output_dir)
    raw = raw_from_folder(spark, data_dir)
    for as_of, date_range in zip(RUN_DATES, RUN_DROP_DATE_RANGES):
        refresh(warehouse, raw, as_of, date_range, full_refresh=as_of == RUN_DATES[0])
    return warehouse.table("fact_repo_activity").read()


def api_to_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Extract, load, clean, model and rank the landed API responses, and return every repository's score."""
    responses = read_for_parsing(spark, data_dir, "api_responses")
    return score_api_responses(responses, output_dir, as_of)


def api_to_cleaned_layer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write the four cleaned relations directly from the API responses and return each row's keys and timestamps."""
    cleaned_dfs = clean_responses(
        read_for_parsing(spark, data_dir, "api_responses"),
        Warehouse(spark, output_dir),
        as_of,
    )
    item_dfs = (
        cleaned_dfs[entity].selectExpr(
            f"'{entity.name}' AS entity",
            f"{repo_col} AS repo_id",
            f"string({key_col}) AS item_key",
            f"{start_col} AS started_at",
            f"{end_col} AS ended_at",
            *derived_cols,
        )
        for entity, (
            repo_col,
            key_col,
            start_col,
            end_col,
            *derived_cols,
        ) in _ITEM_COLUMNS.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), item_dfs
    )


def publish_validated_marts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Publish marts from valid commits and pull requests only, and return raw row counts by validation outcome."""
    raw = {
        entity.table: read_table(spark, data_dir, entity.table)
        for entity in SCORED_ENTITIES
    }
    return publish_validated(Warehouse(spark, output_dir), raw, as_of)


def publish_warehouse_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = PUBLICATION_DATES[-1],
) -> DataFrame:
    """Publish all layers to the catalog for month end and then ``as_of``, and profile the columns in a new session."""
    warehouse = Warehouse(spark, output_dir)
    raw = raw_from_folder(spark, data_dir)
    month_end = PUBLICATION_DATES[0]
    # A scratch warehouse must not overwrite the catalog entries of a persistent one.
    prefix = "" if output_dir else f"scratch_{uuid4().hex}_"
    month_end_raw = {
        entity.table: raw[entity.table].filter(col(entity.drop_date) <= month_end)
        for entity in ENTITIES
    }
    publish_catalog(warehouse, month_end_raw, month_end, prefix)
    publish_catalog(warehouse, raw, as_of, prefix)
    report = describe_catalog(spark.newSession(), prefix)
    return spark.createDataFrame(report.toArrow(), report.schema)
