"""Named queries for data quality checks and feed monitoring over a data directory."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count_distinct,
    explode,
    lit,
    when,
)

from forgelake.operators.checks import (
    find_duplicate_keys,
    unaccepted_values,
    with_orphan_flag,
)
from forgelake.plans.build import open_relations, raw_from_folder, update_models
from forgelake.quality import feeds, profiles, suite
from forgelake.schemas import COMMITS, ENTITIES, ISSUES, PULL_REQUESTS, Entity
from forgelake.sources.inputs import read_table
from forgelake.timeline import AS_OF, CALENDAR, DropCalendar
from forgelake.warehouse.cleaning import clean_issues
from forgelake.warehouse.marts import FACT_KEYS
from forgelake.warehouse.models import Models
from forgelake.warehouse.store import Warehouse


def _union_per_table(
    spark: SparkSession,
    data_dir: str,
    entities: Sequence[Entity],
    transform: Callable[[DataFrame, Entity], DataFrame],
) -> DataFrame:
    result_dfs = (
        transform(read_table(spark, data_dir, entity.table), entity).select(
            lit(entity.table).alias("table_name"), "*"
        )
        for entity in entities
    )
    return reduce(DataFrame.unionByName, result_dfs)


def run_data_tests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build the models, run all 33 data tests and return the failure count for each test."""
    warehouse = Warehouse(spark, output_dir)
    raw = raw_from_folder(spark, data_dir)
    update_models(warehouse, raw, as_of, full_refresh=True)
    return suite.run_suite(
        open_relations(warehouse, raw, as_of), warehouse.test_failures()
    ).report()


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate single-column and composite keys in the raw tables."""
    models = Models(spark, data_dir)
    issues = clean_issues(models.raw_issues, keep=["repo_full_name"])
    checks = {
        "repository": (models.raw_repositories, ["full_name"]),
        "commit": (models.raw_commits, ["sha"]),
        "pr_number": (models.raw_pull_requests, ["pr_number"]),
        "pull_request": (models.raw_pull_requests, PULL_REQUESTS.keys),
        "issue_number": (issues, ["issue_number"]),
        "issue": (issues, ISSUES.keys),
    }
    duplicate_dfs = (
        find_duplicate_keys(df, keys).select(
            lit(name).alias("check_name"),
            concat_ws("#", *keys).alias("key_value"),
            "row_count",
        )
        for name, (df, keys) in checks.items()
    )
    return reduce(DataFrame.unionByName, duplicate_dfs)


def check_accepted_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw pull request and issue states other than ``open`` and ``closed``, with counts and first-seen dates."""
    extra_aggs = (
        count_distinct("repo_full_name").alias("repo_count"),
        F.min("file_date").alias("first_file_date"),
    )
    return _union_per_table(
        spark,
        data_dir,
        [PULL_REQUESTS, ISSUES],
        lambda df, _: unaccepted_values(
            df, "state", suite.ACCEPTED_STATES, *extra_aggs
        ),
    )


def check_fact_relationships(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find orphaned fact rows whose repository or date key is missing from its dimension table."""
    models = Models(spark, data_dir, as_of)
    dimensions = {
        "dim_repository": (models.dim_repository, "repo_id"),
        "dim_date": (models.dim_date, "date_id"),
    }
    fact_df = models.fact_repo_activity
    for name, (dim_df, join_key) in dimensions.items():
        fact_df = with_orphan_flag(fact_df, dim_df, join_key, name)
    missing_dimensions = array_compact(
        array(*(when(col(name), name) for name in dimensions))
    )
    return fact_df.select(
        *FACT_KEYS, explode(missing_dimensions).alias("missing_parent")
    )


def check_chronology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pull requests that were closed or merged before they were created."""
    return suite.finished_before_created(Models(spark, data_dir).stg_pull_requests)


def drop_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, null keys, new and previously seen keys, and freshness per raw table and drop date."""
    return feeds.describe_deliveries(
        {entity: read_table(spark, data_dir, entity.table) for entity in ENTITIES}
    )


def late_commits_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits that need a backfill because a daily merge with an author-date watermark never loads them."""
    return feeds.find_commits_behind_watermark(
        read_table(spark, data_dir, "raw_commits")
    )


def stale_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closed or merged pull requests that an append-only load still shows as open."""
    return feeds.find_stale_open_pull_requests(
        read_table(spark, data_dir, "raw_pull_requests")
    )


def reconcile_pull_request_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the pull request feed against the pull requests in the issue feed, per repository."""
    models = Models(spark, data_dir)
    return feeds.compare_pull_request_feeds(models.raw_pull_requests, models.raw_issues)


def table_stats(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Report each raw table's row count, freshness and number of rows dated after their drop date."""
    return _union_per_table(
        spark,
        data_dir,
        ENTITIES,
        lambda df, entity: profiles.profile_freshness(df, entity, as_of),
    )


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and blank values in every column of every raw table."""
    return _union_per_table(
        spark, data_dir, ENTITIES, lambda df, _: profiles.count_missing_values(df)
    )


def delivery_lag(
    spark: SparkSession, data_dir: str, calendar: DropCalendar = CALENDAR
) -> DataFrame:
    """Report the first-arrival lag of commits, pull requests and issues, to size the merge lookback window."""
    delays = _union_per_table(
        spark,
        data_dir,
        [COMMITS, PULL_REQUESTS, ISSUES],
        lambda df, entity: profiles.arrival_delays(df, entity, calendar.history_end),
    )
    return profiles.with_share_arrived(delays)


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of logins and repository names, which the marts count as separate entities."""
    models = Models(spark, data_dir)
    name_dfs = (
        models.raw_commits.select("repo_full_name", "author_login"),
        models.raw_pull_requests.select("repo_full_name", "user_login"),
        models.raw_issues.select("repo_full_name", "user_login"),
        models.raw_repositories.select("full_name", lit(None)),
    )
    names = (
        reduce(DataFrame.union, name_dfs)
        .toDF("repository", "login")
        .unpivot([], None, "name_kind", "name")
    )
    return profiles.find_spelling_variants(names)


def snapshot_gaps(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Find gaps in daily repository snapshots. A repository with an ongoing gap is scored on stale metrics."""
    return profiles.find_snapshot_gaps(
        read_table(spark, data_dir, "raw_repositories"), as_of
    )
