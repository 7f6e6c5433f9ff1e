"""Named queries that train models on a data directory and return predictions.

Each prediction job logs its evaluation metrics on the held-out rows and writes them with the predictions to
``output_dir``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forgelake.learning.forecast import forecast_commits
from forgelake.learning.issue_types import predict_issue_types
from forgelake.learning.pull_requests import predict_hours, predict_merges
from forgelake.learning.recommendations import recommend
from forgelake.learning.segments import segment
from forgelake.scoring.queries import base_metrics
from forgelake.timeline import AS_OF
from forgelake.warehouse.models import Models

TRAINING_CUTOFF = date(2026, 1, 15)
FORECAST_WEEK = date(2026, 2, 1)


def predict_pull_request_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on pull requests created before ``cutoff`` and predict the merge probability of the rest."""
    return predict_merges(
        Models(spark, data_dir).latest_pull_requests, cutoff
    ).reported("merges", output_dir)


def predict_close_hours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the hours until each held-out pull request is merged or closed."""
    return predict_hours(Models(spark, data_dir).latest_pull_requests, cutoff).reported(
        "close times", output_dir
    )


def classify_issue_type(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict a type label for each held-out issue from its title."""
    return predict_issue_types(Models(spark, data_dir).latest_issues, cutoff).reported(
        "issue types", output_dir
    )


def segment_repositories(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Cluster active repositories into five segments by popularity and activity."""
    return segment(base_metrics(spark, data_dir, as_of))


def recommend_repositories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Recommend five repositories to each contributor, excluding those they have already worked on."""
    return recommend(Models(spark, data_dir).person_activities, cutoff).reported(
        "recommendations", output_dir
    )


def forecast_weekly_commits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    week_start: date = FORECAST_WEEK,
) -> DataFrame:
    """Forecast each repository's commit count for the week beginning ``week_start`` from its history."""
    return forecast_commits(Models(spark, data_dir).raw_commits, week_start).reported(
        "the forecast", output_dir
    )
