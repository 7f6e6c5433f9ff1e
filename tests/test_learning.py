"""Tests that the models beat simple baselines on holdout data, avoid data leakage, and handle edge cases."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, time, timedelta

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date, when

from forgelake.learning import queries
from forgelake.learning.forecast import forecast_commits
from forgelake.learning.issue_types import predict_issue_types
from forgelake.learning.pull_requests import predict_hours, predict_merges
from forgelake.learning.queries import FORECAST_WEEK, TRAINING_CUTOFF
from forgelake.learning.recommendations import recommend
from forgelake.learning.segments import FEATURES, segment
from forgelake.scoring.sql import BASE_METRICS
from forgelake.warehouse.models import Models
from forgelake.warehouse.sql import (
    LATEST_ISSUES,
    MERGE_PULL_REQUESTS_LATEST,
    PERSON_ACTIVITIES,
)
from tests.support import assert_matches_sql, make_df, run_sql, values

HOLDOUT_PULL_REQUESTS = (
    f"FROM ({MERGE_PULL_REQUESTS_LATEST}) WHERE created_at >= '{TRAINING_CUTOFF}'"
)


def test_merge_probabilities_separate_merged_from_rejected(spark, large_dir):
    result = predict_merges(
        Models(spark, large_dir).latest_pull_requests, TRAINING_CUTOFF
    )
    label_expr = "if(ifnull(merged_at, closed_at) IS NULL, NULL, merged_at IS NOT NULL) AS was_merged"
    expected_sql = (
        f"SELECT repo_full_name, pr_number, {label_expr} {HOLDOUT_PULL_REQUESTS}"
    )
    assert_matches_sql(
        result.predictions.drop("merge_probability"), large_dir, expected_sql
    )
    merged_probs, rejected_probs = (
        np.array(values(result.predictions.where(condition), "merge_probability"))
        for condition in ("was_merged", "NOT was_merged")
    )
    auc = (merged_probs[:, None] > rejected_probs).mean()
    assert auc > 0.7
    assert result.quality["area_under_roc"] == pytest.approx(auc, abs=0.005)


def test_close_hours_model_beats_median_baseline(spark, large_dir):
    result = predict_hours(
        Models(spark, large_dir).latest_pull_requests, TRAINING_CUTOFF
    )
    hours_expr = "datediff('hour', created_at, ifnull(merged_at, closed_at))"
    label_expr = f"if({hours_expr} >= 0, {hours_expr}, NULL) AS actual_hours"
    expected_sql = (
        f"SELECT repo_full_name, pr_number, {label_expr} {HOLDOUT_PULL_REQUESTS}"
    )
    assert_matches_sql(
        result.predictions.drop("predicted_hours"), large_dir, expected_sql
    )
    log_hours = np.log1p(
        result.predictions.select("predicted_hours", "actual_hours").dropna().collect()
    )
    log_mae = np.abs(log_hours[:, 0] - log_hours[:, 1]).mean()
    assert log_mae == pytest.approx(result.quality["mean_log_error"])
    assert log_mae < 0.9 * result.quality["mean_log_error_of_median"]


@pytest.mark.parametrize("predict", [predict_merges, predict_hours])
def test_predictions_have_no_target_leakage(spark, awkward_dir, predict):
    latest_df = Models(spark, awkward_dir).latest_pull_requests
    is_training_row = to_date("created_at") < TRAINING_CUTOFF
    leaky_columns = (
        "state",
        "updated_at",
        "closed_at",
        "merged_at",
        "comments",
        "review_comments",
        "file_date",
    )
    masked_df = latest_df.withColumns(
        {name: when(is_training_row, col(name)) for name in leaky_columns}
    )
    full_predictions, masked_predictions = (
        {row[:2]: row[2] for row in predict(df, TRAINING_CUTOFF).predictions.collect()}
        for df in (latest_df, masked_df)
    )
    assert full_predictions and full_predictions == pytest.approx(masked_predictions)
    assert all(0 <= value < math.inf for value in full_predictions.values())


def test_synthetic_signals_generalize_to_holdout_pull_requests(spark):
    def make_pull_request(number):
        created_at = datetime(2026, 1, 1 + number % 27)
        is_easy = number % 2 == 0
        closed_at = created_at + timedelta(hours=2 if is_easy else 200)
        features = {
            "title": "Fix typo" if is_easy else "Rewrite all",
            "labels": [None, "[", '["x"]'][number % 3],
        }
        timestamps = {
            "created_at": created_at,
            "closed_at": closed_at,
            "merged_at": closed_at if is_easy else None,
        }
        return {
            "repo_full_name": f"o/r{number % 7}",
            "pr_number": number,
            **features,
            **timestamps,
        }

    df = make_df(
        spark,
        "raw_pull_requests",
        *map(make_pull_request, range(400)),
        {"pr_number": 400},
    )
    assert predict_merges(df, TRAINING_CUTOFF).quality["area_under_roc"] > 0.99
    assert predict_hours(df, TRAINING_CUTOFF).quality["mean_log_error"] < 0.2


def test_models_work_in_session_with_observed_metrics(spark, awkward_dir):
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("*")).collect()
    assert not queries.predict_pull_request_merge(session, awkward_dir).isEmpty()


def test_predicts_with_empty_or_single_row_training_set(spark):
    df = make_df(
        spark,
        "raw_pull_requests",
        {
            "pr_number": 1,
            "created_at": "2026-01-01 00:00",
            "merged_at": "2026-01-01 05:00",
        },
        {"pr_number": 2, "created_at": "2026-02-01"},
    )
    assert values(
        predict_merges(df, TRAINING_CUTOFF).predictions, "merge_probability"
    ) == [1.0]
    assert values(
        predict_hours(df, TRAINING_CUTOFF).predictions, "predicted_hours"
    ) == [pytest.approx(5)]
    assert values(
        predict_merges(df, date(2020, 1, 1)).predictions, "merge_probability"
    ) == [0.5, 0.5]


def test_issue_classifier_beats_majority_class_baseline(spark, large_dir):
    result = predict_issue_types(
        Models(spark, large_dir).latest_issues, TRAINING_CUTOFF
    )
    expected_sql = f"""
        SELECT repo_full_name, issue_number, if(len(types) = 1, types[1], NULL) AS actual_type
        FROM (SELECT *, list_distinct(list_filter(try(labels ->> '$[*]'), lambda l: l LIKE 'type: %')) AS types
              FROM ({LATEST_ISSUES}) WHERE created_at >= '{TRAINING_CUTOFF}')"""
    assert_matches_sql(
        result.predictions.drop("predicted_type"), large_dir, expected_sql
    )
    accuracy = np.mean(
        [
            row.predicted_type == row.actual_type
            for row in result.predictions.dropna().collect()
        ]
    )
    assert accuracy == pytest.approx(result.quality["accuracy"])
    assert accuracy > result.quality["accuracy_of_commonest"] + 0.3


def test_predicted_issue_type_depends_only_on_title(spark, awkward_dir):
    issues_df = Models(spark, awkward_dir).latest_issues
    predictions_df = predict_issue_types(issues_df, TRAINING_CUTOFF).predictions.join(
        issues_df, ["repo_full_name", "issue_number"]
    )
    pairs = {(row.title or "", row.predicted_type) for row in predictions_df.collect()}
    assert len(pairs) == len(dict(pairs)) > 1
    assert {issue_type for _, issue_type in pairs} <= {"type: defect", "type: docs"}


def test_issue_classifier_handles_thousands_of_classes(spark):
    issues_df = spark.range(20_000).selectExpr(
        "'o/r' AS repo_full_name",
        "id AS issue_number",
        "concat('part', id % 10000) AS title",
        "to_json(array(concat('type: ', id % 10000))) AS labels",
        "if(id < 10000, TIMESTAMP_NTZ '2026-01-01', TIMESTAMP_NTZ '2026-02-01') AS created_at",
    )
    assert predict_issue_types(issues_df, TRAINING_CUTOFF).quality["accuracy"] == 1


def test_segments_are_compact_with_exact_centroid_distances(spark, large_dir):
    metrics = run_sql(large_dir, BASE_METRICS).to_pandas().set_index("repo_id")
    assignments = (
        queries.segment_repositories(spark, large_dir)
        .toPandas()
        .set_index("repo_id")
        .loc[metrics.index]
    )
    log_features = np.log1p(metrics[list(FEATURES)].fillna(0).clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(assignments.segment).mean()
    distances = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert assignments.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(assignments)), assignments.segment]
    )
    assert (distances.argmin(axis=1) == assignments.segment).mean() > 0.95
    assert (assignments.distance**2).mean() < 1.5


def test_segmentation_recovers_five_synthetic_clusters(spark):
    feature_exprs = (
        f"nullif(bigint(pow(20, id % 5)) - 1 + id % 2, 0) AS {name}"
        for name in FEATURES
    )
    rows = segment(
        spark.range(200).selectExpr("id AS repo_id", *feature_exprs)
    ).collect()
    assert (
        len({(row.repo_id % 5, row.segment) for row in rows})
        == len({row.segment for row in rows})
        == 5
    )


@pytest.mark.parametrize("count", [1, 3])
def test_identical_repositories_form_one_segment(spark, count):
    null_or_negative = (f"if(id = 0, NULL, -id) AS {name}" for name in FEATURES)
    metrics_df = spark.range(count).selectExpr(
        "string(id) AS repo_id", *null_or_negative
    )
    assert {row[1:] for row in segment(metrics_df).collect()} == {(0, 0.0)}


@pytest.mark.parametrize(
    ("data", "least_gain"), [("sample_dir", 1.2), ("awkward_dir", 0)]
)
def test_recommends_top_k_unseen_repos_and_beats_popularity_baseline(
    spark, request, data, least_gain
):
    data_dir = request.getfixturevalue(data)
    train = defaultdict(set)
    holdout = defaultdict(set)
    for activity in run_sql(
        data_dir, f"FROM ({PERSON_ACTIVITIES}) WHERE activity_at IS NOT NULL"
    ).to_pylist():
        (train if activity["activity_at"].date() < TRAINING_CUTOFF else holdout)[
            activity["login"]
        ].add(activity["repo_id"])
    user_counts = Counter(repo for repos in train.values() for repo in repos)
    repos_by_popularity = sorted(
        user_counts, key=lambda repo: (-user_counts[repo], repo)
    )

    result = recommend(Models(spark, data_dir).person_activities, TRAINING_CUTOFF)
    recs_by_login = defaultdict(list)
    for row in sorted(result.predictions.collect()):
        recs_by_login[row.login].append(row)
    hits, baseline_hits = [], []
    for login, seen_repos in train.items():
        candidates = [repo for repo in repos_by_popularity if repo not in seen_repos]
        recommended = {row.repo_id for row in recs_by_login[login]}
        scores = [row.score for row in recs_by_login[login]]
        assert recommended <= set(candidates) and len(recommended) == len(
            scores
        ) == min(5, len(candidates))
        assert scores == sorted(scores, reverse=True)
        if relevant := holdout[login] & set(candidates):
            hits.append(bool(relevant & recommended))
            baseline_hits.append(bool(relevant & set(candidates[:5])))
    assert result.quality == {
        "judged": len(hits),
        "hit_rate": pytest.approx(np.mean(hits)),
    }
    assert np.mean(hits) >= least_gain * np.mean(baseline_hits)


def test_forecast_beats_naive_last_week_baseline(spark, large_dir):
    result = forecast_commits(Models(spark, large_dir).raw_commits, FORECAST_WEEK)
    weekly_counts_sql = """
        SELECT repo_full_name AS repo_id,
               count(DISTINCT sha) FILTER (author_date::DATE BETWEEN '2026-02-01' AND '2026-02-07') AS actual,
               count(DISTINCT sha) FILTER (known AND author_date >= '2026-01-25') AS last_week
        FROM (SELECT *, greatest(file_date, author_date) < '2026-02-01' AS known FROM raw_commits)
        WHERE sha IS NOT NULL AND author_date IS NOT NULL GROUP BY 1 HAVING bool_or(known)"""
    joined = result.predictions.toPandas().merge(
        run_sql(large_dir, weekly_counts_sql).to_pandas(), how="outer"
    )
    assert (joined.actual_commits == joined.actual).all() and (
        joined.predicted_commits >= 0
    ).all()
    mae = (joined.predicted_commits - joined.actual).abs().mean()
    assert mae == pytest.approx(result.quality["mean_error"])
    assert mae < 0.9 * (joined.last_week - joined.actual).abs().mean()


def test_forecast_uses_only_rows_available_before_cutoff(spark, sample_dir):
    commits_df = Models(spark, sample_dir).raw_commits
    history_df = commits_df.where(
        (col("file_date") < FORECAST_WEEK) & (to_date("author_date") < FORECAST_WEEK)
    )
    full_forecast_df, history_forecast_df = (
        forecast_commits(df, FORECAST_WEEK).predictions.drop("actual_commits")
        for df in (commits_df, history_df)
    )
    assert dict(full_forecast_df.collect()) == dict(history_forecast_df.collect())


def test_forecast_preserves_constant_commit_rate(spark):
    def make_commit(repository, sha, day):
        author_date = day and datetime.combine(day, time(12))
        return {
            "repo_full_name": repository,
            "sha": sha,
            "author_date": author_date,
            "file_date": day or date(2026, 1, 1),
        }

    days = [FORECAST_WEEK + timedelta(days=n) for n in range(-100, 9)]
    steady_rows = [
        make_commit("o/steady", f"{day}/{n}", day) for day in days for n in range(2)
    ]
    edge_cases = [
        make_commit("o/steady", None, days[99]),
        make_commit("o/undated", "a", None),
        make_commit("o/new", "b", FORECAST_WEEK),
    ]
    df = make_df(
        spark,
        "raw_commits",
        *steady_rows,
        *steady_rows[-40:],
        *edge_cases,
        make_commit("o/ancient", "c", date(1970, 1, 1)),
    )
    forecast_df = forecast_commits(df, FORECAST_WEEK).predictions
    assert sorted(forecast_df.collect()) == [
        ("o/ancient", 0, 0),
        ("o/steady", pytest.approx(14), 14),
    ]


def test_older_weeks_contribute_to_forecast(spark):
    def make_commits(repository, weeks_ago, count):
        day = FORECAST_WEEK - timedelta(weeks=weeks_ago)
        fields = {
            "repo_full_name": repository,
            "author_date": datetime.combine(day, time(12)),
            "file_date": day,
        }
        return [{**fields, "sha": f"{day}/{n}"} for n in range(count)]

    baseline_rows = [
        row
        for name in ("o/calm", "o/once_busy")
        for weeks in range(1, 14)
        for row in make_commits(name, weeks, 5)
    ]
    df = make_df(
        spark, "raw_commits", *baseline_rows, *make_commits("o/once_busy", 12, 50)
    )
    forecasts = dict(
        forecast_commits(df, FORECAST_WEEK).predictions.drop("actual_commits").collect()
    )
    assert forecasts["o/once_busy"] > forecasts["o/calm"]


@pytest.mark.parametrize(
    "query",
    [
        queries.predict_pull_request_merge,
        queries.predict_close_hours,
        queries.classify_issue_type,
        queries.segment_repositories,
        queries.recommend_repositories,
        queries.forecast_weekly_commits,
    ],
)
def test_empty_tables_produce_no_predictions(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
