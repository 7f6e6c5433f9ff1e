"""Predict pull request outcomes from features available at creation time.

Both models are linear in title words, labels, the draft flag, the weekday and target encodings of the
repository and the author. They train on pull requests created before a cutoff and predict on the rest.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    count_distinct,
    dayofweek,
    expm1,
    expr,
    format_string,
    greatest,
    least,
    lit,
    log1p,
    transform,
    when,
)

from forgelake.functions.dates import to_utc_date
from forgelake.functions.json_text import distinct_strings
from forgelake.functions.text import BOT_SUFFIX
from forgelake.learning.features import with_features, with_target_encoding, words
from forgelake.learning.outcome import PredictionResult
from forgelake.schemas import PULL_REQUESTS
from forgelake.sources.scratch import reopen_in_new_session, materialize
from forgelake.warehouse.cleaning import hours_to_close

TARGET_ENCODED_COLUMNS = ("repo_full_name", "user_login")
NUM_HASH_FEATURES = 1 << 14
FIT_PARAMS = {"maxIter": 12, "tol": 1e-4, "regParam": 0.01, "standardization": False}


def predict_merges(pull_requests: DataFrame, cutoff: date) -> PredictionResult:
    """Predict ``merge_probability`` for each held-out pull request, alongside the actual ``was_merged``."""
    was_merged = expr(
        "CASE WHEN merged_at IS NOT NULL THEN true WHEN closed_at IS NOT NULL THEN false END"
    )
    examples, label_stats = _examples(
        pull_requests, cutoff, was_merged, was_merged.cast("double")
    )
    test_df = examples.filter("is_later")
    if label_stats.least != label_stats.greatest:
        test_df = _fit_and_predict(LogisticRegression(**FIT_PARAMS), examples)
        probability = vector_to_array("probability")[1]
    else:
        probability = lit(0.5 if label_stats.mean is None else label_stats.mean)
    predictions = _with_actuals(
        test_df, probability.alias("merge_probability"), "was_merged"
    )

    labeled_df = predictions.selectExpr(
        "merge_probability", "double(was_merged) AS label"
    ).dropna()
    num_labeled, num_classes = labeled_df.agg(
        count("*"), count_distinct("label")
    ).first()
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="merge_probability").evaluate(
            labeled_df
        )
        if num_classes == 2
        else None
    )
    return PredictionResult(predictions, {"judged": num_labeled, "area_under_roc": auc})


def predict_hours(pull_requests: DataFrame, cutoff: date) -> PredictionResult:
    """Predict time to close (``predicted_hours``) for each held-out pull request, using a log-transformed target."""
    hours = when(hours_to_close() >= 0, hours_to_close())
    examples, label_stats = _examples(pull_requests, cutoff, hours, log1p(hours))
    test_df = examples.filter("is_later")
    if label_stats.least != label_stats.greatest:
        test_df = _fit_and_predict(
            LinearRegression(solver="l-bfgs", **FIT_PARAMS), examples
        )
        log_prediction = least(
            greatest("prediction", lit(label_stats.least)), lit(label_stats.greatest)
        )
    else:
        log_prediction = lit(label_stats.mean or 0.0)
    predictions = _with_actuals(
        test_df, expm1(log_prediction).alias("predicted_hours"), "actual_hours"
    )

    log_actual = log1p("actual_hours")
    metrics = predictions.agg(
        count(log_actual).alias("judged"),
        avg(F.abs(log1p("predicted_hours") - log_actual)).alias("mean_log_error"),
        avg(F.abs(lit(label_stats.median) - log_actual)).alias(
            "mean_log_error_of_median"
        ),
    )
    return PredictionResult(predictions, metrics.first().asDict())


def _fit_and_predict(estimator: Estimator, examples: DataFrame) -> DataFrame:
    """Fit on the labeled rows of the materialized ``examples`` and return predictions for the held-out rows.

    Training runs in a separate session because a fitted model references its training session, and Spark 4.1
    cannot serialize a session to executors once it has observed metrics.
    """
    train_df = reopen_in_new_session(examples).filter("label IS NOT NULL")
    model = estimator.fit(with_features(train_df, NUM_HASH_FEATURES))
    return model.transform(
        with_features(examples.filter("is_later"), NUM_HASH_FEATURES)
    )


def _with_actuals(
    examples: DataFrame, prediction: Column, actual_name: str
) -> DataFrame:
    """Materialize predictions with their actual values, so the evaluated and returned rows are identical."""
    predictions = examples.select(
        *PULL_REQUESTS.keys, prediction, col("actual").alias(actual_name)
    )
    return materialize(predictions, "predictions")


def _examples(
    pull_requests: DataFrame, cutoff: date, actual: Column, label: Column
) -> tuple[DataFrame, Row]:
    """Return materialized examples with their ``terms``, and training label statistics. Undated rows are dropped."""
    is_test = to_utc_date("created_at") >= cutoff
    categorical_terms = array(
        format_string("draft=%s", "draft"),
        format_string("robot=%s", col("user_login").endswith(BOT_SUFFIX)),
        format_string("weekday=%s", dayofweek("created_at")),
    )
    label_terms = transform(
        distinct_strings(col("labels")), lambda name: concat(lit("label="), name)
    )
    examples = pull_requests.filter("created_at IS NOT NULL").select(
        *PULL_REQUESTS.keys,
        "user_login",
        concat(words("title"), label_terms, categorical_terms).alias("terms"),
        is_test.alias("is_later"),
        actual.alias("actual"),
        when(~is_test, label).alias("label"),
    )
    examples = materialize(examples, "examples")
    label_stats = examples.selectExpr(
        "avg(label) AS mean",
        "stddev_pop(label) AS deviation",
        "percentile_approx(label, 0.5) AS median",
        "min(label) AS least",
        "max(label) AS greatest",
    ).first()
    if label_stats.least != label_stats.greatest:
        examples = materialize(
            with_target_encoding(
                examples,
                TARGET_ENCODED_COLUMNS,
                label_stats.mean,
                label_stats.deviation,
            ),
            "features",
        )
    return examples, label_stats
