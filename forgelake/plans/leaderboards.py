"""Pipelines that score repositories from CSV deliveries or API responses, persisting each layer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forgelake.extract.drops import write_drops
from forgelake.ingest.loader import LoadMode, load_folder, read_raw_table
from forgelake.ingest.records import STRICT, Leniency
from forgelake.schemas import COMMITS, PULL_REQUESTS, REPOSITORIES
from forgelake.scoring.metrics import repository_metrics
from forgelake.scoring.scores import LEADERBOARD_SIZE, SCORE_COLUMNS, rank_repositories
from forgelake.session import run_concurrently
from forgelake.timeline import CALENDAR, DropCalendar
from forgelake.warehouse import cleaning, marts
from forgelake.warehouse.store import Warehouse

SCORED_ENTITIES = (REPOSITORIES, COMMITS, PULL_REQUESTS)


def score_csv_folder(
    spark: SparkSession,
    folder: str,
    output_dir: str | None,
    as_of: date,
    leniency: Leniency = STRICT,
) -> DataFrame:
    """Fully reload a folder of CSV deliveries, write the marts and the leaderboard, and return all scores."""
    warehouse = Warehouse(spark, output_dir)
    _reload_raw_tables(warehouse, folder, leniency)
    return _score_warehouse(warehouse, as_of, delivered="file_date")


def score_api_responses(
    responses: DataFrame,
    output_dir: str | None,
    as_of: date,
    calendar: DropCalendar = CALENDAR,
) -> DataFrame:
    """Extract CSV deliveries to ``output_dir/drops``, then load and score them. Timestamps may have a UTC offset."""
    warehouse = Warehouse(responses.sparkSession, output_dir)
    folder = f"{warehouse.root}/drops"
    write_drops(responses, folder, calendar, SCORED_ENTITIES)
    _reload_raw_tables(warehouse, folder, Leniency(any_iso_time=True))
    return _score_warehouse(warehouse, as_of, delivered="snapshot_date")


def _reload_raw_tables(warehouse: Warehouse, folder: str, leniency: Leniency) -> None:
    """Overwrite the raw tables from ``folder``. An entity without files gets an empty table."""
    strategies = dict.fromkeys(SCORED_ENTITIES, LoadMode.REPLACE)
    reports = load_folder(
        warehouse, folder, full_refresh=True, strategies=strategies, leniency=leniency
    )
    for entity, report in zip(SCORED_ENTITIES, reports):
        if report.mode is LoadMode.SKIP:
            table = warehouse.table(entity.table)
            table.replace(read_raw_table(table, entity).filter("false"))


def _score_warehouse(warehouse: Warehouse, as_of: date, delivered: str) -> DataFrame:
    """Build the marts and rank repositories. ``delivered`` is the date column used to pick each one's latest row."""
    repositories, commits, pull_requests = (
        warehouse.table(entity.table).read() for entity in SCORED_ENTITIES
    )
    latest_repos = cleaning.clean_repositories(
        cleaning.get_latest_repository_states(repositories, delivered), as_of
    )
    fact_df = marts.daily_activity(
        cleaning.clean_commits(commits), cleaning.clean_pull_requests(pull_requests)
    )
    dim_repository, activity = run_concurrently(
        warehouse.spark,
        lambda: warehouse.publish_table(
            "dim_repository", marts.build_repository_dimension(latest_repos)
        ),
        lambda: warehouse.publish_table("fact_repo_activity", fact_df),
    )
    scores = rank_repositories(
        repository_metrics(dim_repository, activity, as_of)
    ).select(*SCORE_COLUMNS)
    warehouse.publish_table(
        "scoring_repositories",
        scores.orderBy("repo_rank", "repo_id").limit(LEADERBOARD_SIZE),
    )
    return scores
