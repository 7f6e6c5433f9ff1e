"""Named queries that score and rank the repositories in a data directory.

Queries that persist their result write to ``output_dir``, or to a scratch directory if none is given.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from forgelake.scoring import backfill, scores
from forgelake.scoring.metrics import repository_metrics, scored_activity
from forgelake.sources.tables import StoredTable
from forgelake.timeline import AS_OF
from forgelake.warehouse.models import Models
from forgelake.warehouse.store import Warehouse


def base_metrics(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute each active repository's scoring inputs: popularity, recent activity and merge statistics."""
    models = Models(spark, data_dir, as_of)
    activity = scored_activity(models.stg_commits, models.stg_pull_requests, as_of)
    return repository_metrics(models.dim_repository, activity, as_of, keep=keep)


def scoring_repositories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Publish the leaderboard of the top ten repositories by weighted decile score."""
    top_repos = scores.leaderboard(base_metrics(spark, data_dir, as_of))
    return Warehouse(spark, output_dir).publish_table("scoring_repositories", top_repos)


def rank_all_repositories(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return every repository's score and rank, with the seven underlying metric deciles."""
    ranked = scores.rank_repositories(base_metrics(spark, data_dir, as_of))
    return ranked.select(
        "repo_id",
        *scores.BUCKET_COLUMN_BY_METRIC.values(),
        *scores.COMPONENTS,
        "score_global",
        "repo_rank",
    )


def rank_repositories_best_first(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    directions: Mapping[str, scores.SortDirection] = scores.BEST_LAST,
) -> DataFrame:
    """Score and rank every repository, favoring high popularity, high activity and short close times."""
    return scores.rank_repositories(
        base_metrics(spark, data_dir, as_of), directions
    ).select(*scores.SCORE_COLUMNS)


def score_tie_ranges(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return every repository's score with its minimum and maximum under any tie-breaking order."""
    return scores.compute_score_ranges(base_metrics(spark, data_dir, as_of))


def leaderboard_by_language(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build one leaderboard per programming language, scoring each repository within its own language."""
    metrics = base_metrics(spark, data_dir, as_of, keep=["language"])
    return scores.rank_repositories_per_group(metrics, "language").withColumnRenamed(
        "group_size", "language_repos"
    )


def leaderboard_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    weeks: int = 6,
) -> DataFrame:
    """Backfill weekly point-in-time scores and ranks, and return them with the previous week's rank."""
    models = Models(spark, data_dir)
    table = StoredTable(spark, output_dir)
    dates = [as_of - timedelta(weeks=n) for n in range(weeks)]
    backfill.backfill_scores(
        table,
        models.raw_repositories,
        models.raw_commits,
        models.raw_pull_requests,
        dates,
    )
    return backfill.with_previous_rank(table.read())
