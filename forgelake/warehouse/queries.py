"""Named queries that each build one warehouse table or view from a data directory.

Tables are written to the warehouse at ``output_dir``, or to a temporary directory if none is given.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forgelake.operators.incremental import LookBack, upsert_greatest
from forgelake.schemas import PULL_REQUESTS
from forgelake.sources.inputs import (
    get_cumulative_batches,
    get_incremental_batches,
    read_table,
    table_sql,
)
from forgelake.timeline import AS_OF, CALENDAR, LOOK_BACK_DAYS, RUN_DATES
from forgelake.warehouse import maintenance
from forgelake.warehouse.cleaning import DELIVERY_ORDER
from forgelake.warehouse.marts import build_date_dimension_from_snapshots
from forgelake.warehouse.models import Models
from forgelake.warehouse.store import Warehouse, publish_view
from forgelake.warehouse.views import build_issues_view_sql, build_repositories_view_sql


def stg_repositories(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish a view of each unarchived repository's latest state, with default values and age."""
    source_sql = table_sql(spark, data_dir, "raw_repositories")
    publish_view(
        spark,
        "stg_repositories",
        build_repositories_view_sql(source_sql, as_of, from_files=False),
    )
    return Models(spark, data_dir, as_of).stg_repositories


def stg_commits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and materialize all commits with a non-null SHA."""
    return Warehouse(spark, output_dir).publish_table(
        "stg_commits", Models(spark, data_dir).stg_commits
    )


def stg_pull_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and materialize all pull requests with a non-null number, adding state and hours to close."""
    return Warehouse(spark, output_dir).publish_table(
        "stg_pull_requests", Models(spark, data_dir).stg_pull_requests
    )


def stg_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a view of issues and their hours to close, excluding pull requests in the issue feed."""
    publish_view(
        spark,
        "stg_issues",
        build_issues_view_sql(table_sql(spark, data_dir, "raw_issues")),
    )
    return Models(spark, data_dir).stg_issues


def merge_commits_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load cleaned commits incrementally, merging only rows past the high-water mark on each scheduled run."""
    table = Warehouse(spark, output_dir).table("stg_commits")
    for batch in get_cumulative_batches(read_table(spark, data_dir, "raw_commits")):
        maintenance.merge_commits(table, batch)
    return table.read()


def merge_commits_lookback(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    days: int = LOOK_BACK_DAYS,
) -> DataFrame:
    """Load cleaned commits incrementally, looking back ``days`` from the high-water mark for late-arriving rows."""
    table = Warehouse(spark, output_dir).table("stg_commits")
    run_dates = [*(day for day in RUN_DATES if day < as_of), as_of]
    batches = get_cumulative_batches(
        read_table(spark, data_dir, "raw_commits"), run_dates=run_dates
    )
    for run_date, batch in zip(run_dates, batches):
        maintenance.merge_recent_commits(table, batch, LookBack(days, run_date))
    return table.read()


def merge_commits_by_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert one cleaned row per repository and commit, processing every new delivery so no commit is missed."""
    table = Warehouse(spark, output_dir).table("delivered_commits", layer="silver")
    for batch in get_cumulative_batches(read_table(spark, data_dir, "raw_commits")):
        maintenance.merge_delivered_commits(table, batch)
    return table.read()


def merge_pull_requests_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load cleaned pull requests incrementally, merging only those created after the high-water mark on each run."""
    table = Warehouse(spark, output_dir).table("stg_pull_requests")
    for batch in get_cumulative_batches(
        read_table(spark, data_dir, "raw_pull_requests")
    ):
        maintenance.merge_pull_requests(table, batch)
    return table.read()


def merge_pull_requests_latest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest record for each pull request, keeping it current as it closes and reopens."""
    table = Warehouse(spark, output_dir).table("current_pull_requests", layer="silver")
    for batch in get_incremental_batches(
        read_table(spark, data_dir, "raw_pull_requests")
    ):
        upsert_greatest(table, batch, PULL_REQUESTS.keys, DELIVERY_ORDER)
    return table.read()


def snap_repositories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 repository history from the historical backfill, then merge the daily deliveries."""
    table = Warehouse(spark, output_dir).table("snap_repositories")
    snapshots = read_table(spark, data_dir, "raw_repositories")
    for batch in get_incremental_batches(
        snapshots, "snapshot_date", [CALENDAR.history_end, CALENDAR.last_day]
    ):
        maintenance.update_repository_history(table, batch)
    return table.read()


def dim_repository(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Materialize the repository dimension: one row per active repository."""
    return Warehouse(spark, output_dir).publish_table(
        "dim_repository", Models(spark, data_dir, as_of).dim_repository
    )


def dim_contributor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize the contributor dimension: one row per commit or pull request author."""
    return Warehouse(spark, output_dir).publish_table(
        "dim_contributor", Models(spark, data_dir).dim_contributor
    )


def dim_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize the date dimension for the five years up to the latest repository snapshot, in ascending order."""
    dates_df = build_date_dimension_from_snapshots(
        read_table(spark, data_dir, "raw_repositories")
    )
    return Warehouse(spark, output_dir).publish_table("dim_date", dates_df)


def fact_repo_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize the daily fact table: commits, authors, pull requests and close time per repository and day."""
    return Warehouse(spark, output_dir).publish_table(
        "fact_repo_activity", Models(spark, data_dir).fact_repo_activity
    )


def extend_fact_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the daily fact table on each scheduled run without a full refresh, excluding rows with a null date."""
    warehouse = Warehouse(spark, output_dir)
    fact_table = warehouse.table("daily_activity", layer="gold")
    agg_table = warehouse.table("daily_tallies", layer="silver")
    batches = (
        get_incremental_batches(read_table(spark, data_dir, name))
        for name in ("raw_commits", "raw_pull_requests")
    )
    for commits, pull_requests in zip(*batches):
        maintenance.update_activity_fact_from_drops(
            fact_table, agg_table, commits, pull_requests
        )
    return fact_table.read()
