"""Predict an issue's type label from its title using naive Bayes over unigrams and bigrams.

The model is a DataFrame with one row per observed (term, type) pair, so it scales to any number of terms or types.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    log,
    log1p,
    struct,
)

from forgelake.functions.json_text import distinct_strings
from forgelake.learning.features import words
from forgelake.learning.outcome import PredictionResult
from forgelake.operators.joins import lookup_join
from forgelake.schemas import ISSUES
from forgelake.sources.scratch import materialize

TYPE_PREFIX = "type: "

# Interpolation weight of the corpus-wide term distribution, used to smooth each type's term frequencies.
BACKGROUND_WEIGHT = 0.3


def predict_issue_types(issues_df: DataFrame, cutoff: date) -> PredictionResult:
    """Predict the type of each issue created on or after ``cutoff``, training on earlier issues with exactly one type."""
    examples_df = materialize(_examples(issues_df, cutoff), "examples")
    train_df = examples_df.filter("NOT is_later AND actual_type IS NOT NULL")
    test_df = examples_df.filter("is_later")
    class_counts_df = train_df.groupBy("actual_type").agg(
        count("*").alias("issues"), expr("sum(size(terms)) AS type_terms")
    )
    majority_class, majority_count = class_counts_df.orderBy(
        desc("issues"), "actual_type"
    ).drop("type_terms").first() or (None, 1)

    # Classes sharing no terms with a title are scored by prior alone, so among them only the majority class can rank first.
    matched_terms_df = test_df.select(
        *ISSUES.keys, explode("terms").alias("term")
    ).join(_weights(train_df, class_counts_df), "term")
    scores_df = matched_terms_df.groupBy(*ISSUES.keys, "actual_type", "issues").agg(
        F.sum("weight").alias("weight")
    )
    margin = F.round(col("weight") + log(col("issues") / majority_count), 9)
    best_df = (
        scores_df.filter(margin > 0)
        .groupBy(*ISSUES.keys)
        .agg(F.min(struct(-margin, "actual_type")).alias("best"))
    )
    predicted_type = coalesce("best.actual_type", lit(majority_class)).alias(
        "predicted_type"
    )
    classified_df = test_df.join(best_df, list(ISSUES.keys), "left").select(
        *ISSUES.keys, predicted_type, "actual_type"
    )
    predictions_df = materialize(classified_df, "types")

    actual_type = col("actual_type")
    metrics_df = predictions_df.agg(
        count(actual_type).alias("judged"),
        avg((actual_type == col("predicted_type")).cast("int")).alias("accuracy"),
        avg((actual_type == lit(majority_class)).cast("int")).alias(
            "accuracy_of_commonest"
        ),
    )
    return PredictionResult(predictions_df, metrics_df.first().asDict())


def _weights(train_df: DataFrame, class_counts_df: DataFrame) -> DataFrame:
    """Compute the log ratio of each (term, type) pair's smoothed likelihood to its background-only likelihood."""
    pair_counts_df = (
        train_df.select("actual_type", explode("terms").alias("term"))
        .groupBy("term", "actual_type")
        .count()
    )
    term_counts_df = pair_counts_df.groupBy("term").agg(F.sum("count").alias("overall"))
    total_terms = class_counts_df.agg(F.sum("type_terms")).scalar()
    lift = expr("count / type_terms") / (col("overall") / total_terms)
    weight = log1p((1 - BACKGROUND_WEIGHT) / BACKGROUND_WEIGHT * lift).alias("weight")
    joined_df = lookup_join(
        lookup_join(pair_counts_df, term_counts_df, ["term"]),
        class_counts_df,
        ["actual_type"],
    )
    return joined_df.select("term", "actual_type", "issues", weight)


def _examples(issues_df: DataFrame, cutoff: date) -> DataFrame:
    """Extract title ``terms`` for issues with a creation date, plus ``actual_type`` if they have exactly one type label."""
    type_labels = F.filter(
        distinct_strings(col("labels")), lambda label: label.startswith(TYPE_PREFIX)
    )
    bigrams = "transform(words, (word, n) -> concat(coalesce(get(words, n - 1), ''), ' ', word))"
    tokenized_df = issues_df.filter("created_at IS NOT NULL").withColumns(
        {"types": type_labels, "words": words("title")}
    )
    return tokenized_df.selectExpr(
        *ISSUES.keys,
        f"array_union(words, {bigrams}) AS terms",
        "if(size(types) = 1, types[0], NULL) AS actual_type",
        f"date(created_at) >= DATE '{cutoff}' AS is_later",
    )
