"""Point-in-time score backfills, using only the data delivered by each date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, unix_date, when

from forgelake.operators.versions import latest_rows
from forgelake.scoring.metrics import repository_metrics, scored_activity
from forgelake.scoring.scores import rank_repositories
from forgelake.session import create_local_df
from forgelake.sources.tables import StoredTable
from forgelake.timeline import RECENT_DAYS
from forgelake.warehouse.cleaning import (
    get_active_repositories,
    clean_commits,
    clean_pull_requests,
)
from forgelake.warehouse.marts import to_activity_measures, daily_tallies


def _with_first_as_of_date(
    df: DataFrame, date_column: str, dates: Sequence[date]
) -> DataFrame:
    """Set ``as_of`` to the earliest of ``dates`` on or after each row's delivery date, dropping rows with none."""
    first_as_of = coalesce(
        *(when(col(date_column) <= day, day) for day in sorted(dates))
    )
    return df.filter(col(date_column) <= max(dates)).withColumn("as_of", first_as_of)


def _expand_to_later_dates(df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Explode each row into one row per date on or after its ``as_of``."""
    applicable_dates = F.filter(
        lit(sorted(set(dates))), lambda day: day >= col("as_of")
    )
    return df.withColumn("as_of", explode(applicable_dates))


def scores_on_dates(
    snapshots: DataFrame,
    commits: DataFrame,
    pull_requests: DataFrame,
    dates: Sequence[date],
) -> DataFrame:
    """Score and rank all repositories on each date, in a single pass over the raw tables.

    Rows are pre-aggregated under their earliest ``as_of`` date, so only the aggregates are replicated to later dates.
    """
    group_keys = ["as_of"]
    new_activity = scored_activity(
        clean_commits(
            _with_first_as_of_date(commits, "file_date", dates), keep=group_keys
        ),
        clean_pull_requests(
            _with_first_as_of_date(pull_requests, "file_date", dates), keep=group_keys
        ),
        min(dates),
        group_keys,
    )
    affects_score = expr(f"prs_opened > 0 OR activity_date >= as_of - {RECENT_DAYS}")
    activity = to_activity_measures(
        daily_tallies(
            _expand_to_later_dates(new_activity, dates).filter(affects_score),
            group_keys,
        )
    )
    latest_snapshots = latest_rows(
        _with_first_as_of_date(snapshots, "snapshot_date", dates),
        [*group_keys, "full_name"],
        "snapshot_date",
    )
    repositories = get_active_repositories(
        _expand_to_later_dates(latest_snapshots, dates), group_keys
    ).withColumnsRenamed({"full_name": "repo_id", "stargazers_count": "stars_count"})
    metrics = repository_metrics(repositories, activity, col("as_of"), group_keys)
    return rank_repositories(metrics, groups=group_keys).select(
        "as_of", "repo_id", "score_global", "repo_rank"
    )


def backfill_scores(
    table: StoredTable,
    snapshots: DataFrame,
    commits: DataFrame,
    pull_requests: DataFrame,
    dates: Sequence[date],
) -> None:
    """Compute and overwrite the stored scores for ``dates``, leaving other dates unchanged."""
    scores = scores_on_dates(snapshots, commits, pull_requests, dates)
    backfill_dates = create_local_df(
        table.spark, [(day,) for day in dates], "as_of date"
    )
    table.upsert(
        scores.sortWithinPartitions("as_of"), ["as_of"], replacing=backfill_dates
    )


def with_previous_rank(scores: DataFrame, days: int = 7) -> DataFrame:
    """Add each repository's rank from exactly ``days`` days earlier, or null if it was unranked on that date."""
    lookback_window = (
        Window.partitionBy("repo_id")
        .orderBy(unix_date("as_of"))
        .rangeBetween(-days, -days)
    )
    return scores.withColumn("previous_rank", F.max("repo_rank").over(lookback_window))
