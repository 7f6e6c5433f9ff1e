"""Toxicity scoring with weak supervision (Ratner et al., 2017).

1. Lexicon and regex voters (labelling functions) vote on every document. If labels are available, additional word and
   stem lexicons are induced from them to cover languages and slang missing from the built-in lists.
2. A generative label model estimates the voters' accuracies and correlations from the counts of all vote patterns, and
   assigns each document a posterior label.
3. A logistic regression over words, stems and voter evidence is trained on those labels and scores the texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    log,
    when,
    xxhash64,
)

from forgelake.llm.frames import (
    filter_by_key,
    sample_per_class,
    map_text_column,
    stored,
)
from forgelake.llm.label_model import UNLABELLED, LabelModel, fit_label_model, sigmoid
from forgelake.llm.text import slice_batches
from forgelake.llm.voters import FORMS, PATTERNS, Features, BagOfWords, builtin_lexicons
from forgelake.operators.joins import lookup_join

Lexicons = Mapping[str, np.ndarray]

# Minimum toxic-to-clean frequency ratio for a discriminative key. The difference must also be significant.
_MIN_RATE_RATIO = 20

# A vote pattern is encoded as a base-3 integer. Most voters abstain on most texts, so few distinct patterns occur.
_MAX_PATTERNS = 200_000


class ToxicityModel(NamedTuple):
    """The voters' ``lexicons``, their ``label_model``, and the classifier's weights for its ``keys`` and the voters."""

    lexicons: Lexicons
    label_model: LabelModel
    keys: np.ndarray
    weights: np.ndarray
    bias: float

    def voter_accuracies(self) -> dict[str, float]:
        """Return the estimated accuracy of each voter."""
        return dict(
            zip([*self.lexicons, *PATTERNS], self.label_model.accuracies.tolist())
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame | None = None, sample_size: int = 4000
) -> ToxicityModel:
    """Fit a toxicity model on the ``text`` column of ``docs`` and optional ``labels`` (``doc_id``, ``toxic``).

    The label model uses vote counts from all distinct texts. Lexicons are induced from at most ``sample_size`` labelled
    documents per class, and the classifier is trained on at most that many texts per posterior class. Null labels and
    labels without a matching document are ignored. Conflicting labels resolve to toxic.
    """
    labels = (
        docs.selectExpr("doc_id", "0 AS toxic").limit(0) if labels is None else labels
    )
    gold_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(expr("int(max(int(toxic)) > 0) AS label"))
    )
    texts = docs.select("doc_id", col("text").cast("string"))
    gold_labels = stored(
        gold_labels.join(texts.select("doc_id").distinct(), "doc_id"), "labels"
    )
    lexicons = builtin_lexicons() | _induce_lexicons(texts, gold_labels, sample_size)
    lexicons["any_listed"] = np.unique(np.concatenate(list(lexicons.values())))

    label_model, posteriors = _weak_labels(texts, gold_labels, lexicons)
    sample = _training_sample(texts, posteriors, sample_size)
    keys = np.union1d(
        _select_discriminative_keys(sample)["key"].to_numpy(), lexicons["any_listed"]
    )
    return ToxicityModel(
        lexicons, label_model, keys, *_fit_classifier(sample, lexicons, keys)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the columns ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5, else 0).

    Only ``text`` is read, without truncation. Null and empty texts get the baseline score of a text with no evidence.
    All rows are preserved, including duplicates, and no shuffle is required.
    """
    return docs.withColumn("score", _score_column(model)).withColumn(
        "predicted", (col("score") >= 0.5).cast("int")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` predicts to be toxic, preserving the input schema."""
    return docs.filter(_score_column(model) < 0.5)


def _extract_features(
    texts: pa.Array, lexicons: Lexicons, keys: np.ndarray
) -> Features:
    bag = BagOfWords(texts)
    evidence = bag.evidence(lexicons)
    rows, voters = np.nonzero(evidence)
    return Features(
        *map(
            np.append,
            bag.features(keys),
            (rows, len(keys) + voters, evidence[rows, voters]),
        )
    )


def _score_column(model: ToxicityModel) -> Column:
    def score(texts: pa.Array) -> np.ndarray:
        rows, columns, values = _extract_features(texts, model.lexicons, model.keys)
        return sigmoid(
            np.bincount(rows, values * model.weights[columns], len(texts)) + model.bias
        )

    return map_text_column(score, "double")


def _induce_lexicons(
    texts: DataFrame, gold_labels: DataFrame, sample_size: int
) -> dict[str, np.ndarray]:
    """Induce one lexicon per word form from a sample of the labelled documents."""
    sampled_labels = sample_per_class(
        gold_labels.withColumn("key", xxhash64("doc_id")), ["label"], sample_size
    )
    sample = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(expr("double(max(label)) AS target"))
    )
    discriminative_keys = _select_discriminative_keys(sample)
    keys = discriminative_keys["key"].to_numpy()
    forms = discriminative_keys["form"].to_numpy()
    return {
        f"induced_stems_{form}" if form else "induced_words": np.sort(
            keys[forms == form]
        )
        for form in FORMS
    }


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each key's occurrences in toxic and clean texts. Each distinct word counts once per text."""
    for batch in slice_batches(batches):
        bag = BagOfWords(batch["text"])
        text_ids, word_ids, _ = bag.uses(np.ones(len(bag.keys), bool))
        target = batch["target"].to_numpy()[text_ids]
        word_idx, form_idx = np.nonzero(bag.keys)
        toxic, clean = (
            np.bincount(word_ids, weights, len(bag.keys)).astype(float)[word_idx]
            for weights in (target, 1 - target)
        )
        key_columns = {
            "key": bag.keys[word_idx, form_idx],
            "form": np.array(FORMS)[form_idx],
        }
        yield pa.record_batch(key_columns | {"toxic": toxic, "clean": clean})


def _select_discriminative_keys(sample: DataFrame) -> pa.Table:
    """Select the ``key`` and ``form`` of words and stems associated with a high ``target`` (likelihood-ratio test)."""
    schema = "key bigint, form bigint, toxic double, clean double"
    grouped = (
        sample.select("text", "target")
        .mapInArrow(_count_keys, schema)
        .groupBy("key", "form")
    )
    counts = stored(
        grouped.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")),
        "key-counts",
    )
    totals = counts.agg(count("*"), F.sum("toxic"), F.sum("clean")).first()
    n_tests, total_toxic, total_clean = ((total or 0) + 1 for total in totals)

    def llr_term(observed_col: str, total: float) -> Column:
        expected = expr("toxic + clean") * total / (total_toxic + total_clean)
        return col(observed_col) * log(
            greatest(col(observed_col), lit(1e-9)) / expected
        )

    scored = counts.withColumn(
        "surprise",
        F.round(llr_term("toxic", total_toxic) + llr_term("clean", total_clean), 6),
    )
    meets_rate_ratio = (
        col("toxic") / total_toxic >= _MIN_RATE_RATIO * col("clean") / total_clean
    )
    discriminative_keys = scored.filter(
        meets_rate_ratio & (col("surprise") >= float(np.log(n_tests)))
    )
    return discriminative_keys.select("key", "form").toArrow()


def _weak_labels(
    texts: DataFrame, gold_labels: DataFrame, lexicons: Lexicons
) -> tuple[LabelModel, DataFrame]:
    """Return the fitted label model and the posterior ``target`` of each distinct text, identified by hash ``key``."""
    powers = 3 ** np.arange(len(lexicons) + len(PATTERNS))
    pattern = map_text_column(
        lambda batch: BagOfWords(batch).votes(lexicons) @ powers, "bigint"
    )
    votes = texts.select(
        "doc_id", xxhash64("text").alias("key"), pattern.alias("pattern")
    )
    label = coalesce(F.max("label"), lit(UNLABELLED)).alias("label")
    votes = stored(
        lookup_join(votes, gold_labels, ["doc_id"])
        .groupBy("key", "pattern")
        .agg(label),
        "votes",
    )

    table = (
        votes.groupBy("pattern", "label")
        .count()
        .orderBy("pattern", "label")
        .limit(_MAX_PATTERNS + 1)
        .toArrow()
    )
    if table.num_rows > _MAX_PATTERNS:
        raise ValueError(f"the votes form more than {_MAX_PATTERNS} patterns")
    patterns, labels, counts = (column.to_numpy() for column in table.columns)
    model = fit_label_model(patterns[:, None] // powers % 3, counts, labels)

    def posterior(column: pa.Array) -> pa.Array:
        return pa.array(model.posterior(column.to_numpy()[:, None] // powers % 3))

    target = arrow_udf(posterior, "double")("pattern")
    return model, stored(votes.select("key", target.alias("target")), "posteriors")


def _training_sample(
    texts: DataFrame, posteriors: DataFrame, sample_size: int
) -> DataFrame:
    """Return a class-stratified sample of ``key``, ``text`` and ``target`` with an inverse-probability ``weight``."""
    classified = posteriors.withColumn("likely", col("target") >= 0.5)
    sampled_keys = stored(
        sample_per_class(classified, ["likely"], sample_size), "sample-keys"
    )
    class_counts, sample_counts = (
        dict(df.groupBy("likely").count().collect())
        for df in (classified, sampled_keys)
    )
    toxic_weight, clean_weight = (
        class_counts.get(label, 1) / sample_counts.get(label, 1)
        for label in (True, False)
    )
    weighted = sampled_keys.select(
        "key",
        "target",
        when(col("likely"), toxic_weight).otherwise(clean_weight).alias("weight"),
    )
    sample = filter_by_key(
        texts.select("text"), xxhash64("text"), sampled_keys.select("key"), keep=True
    ).distinct()
    return stored(
        sample.withColumn("key", xxhash64("text")).join(broadcast(weighted), "key"),
        "training-texts",
    )


def _iter_feature_entries(
    lexicons: Lexicons, keys: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        rows, columns, values = _extract_features(batch["text"], lexicons, keys)
        entries = pa.table(
            {"key": batch["key"].take(rows), "column": columns, "value": values}
        )
        summed = entries.group_by(["key", "column"], use_threads=False).aggregate(
            [("value", "sum")]
        )
        yield from summed.rename_columns(entries.column_names).to_batches()


def _fit_classifier(
    sample: DataFrame,
    lexicons: Lexicons,
    keys: np.ndarray,
    steps: int = 600,
    l2_penalty: float = 2e-3,
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on soft targets with Adam. Weights stay non-negative so no word can offset abuse."""
    examples = sample.drop("text").toArrow().sort_by("key")
    entries = sample.mapInArrow(
        partial(_iter_feature_entries, lexicons, keys),
        "key bigint, column bigint, value double",
    ).toArrow()
    sorted_entries = entries.sort_by([("key", "ascending"), ("column", "ascending")])
    text_keys, columns, values = (
        column.to_numpy() for column in sorted_entries.columns
    )
    rows = np.searchsorted(examples["key"].to_numpy(), text_keys)
    targets = examples["target"].to_numpy()
    sample_weights = (
        examples["weight"].to_numpy()
        * len(targets)
        / max(examples["weight"].to_numpy().sum(), 1)
    )

    params, first_moment, second_moment = np.zeros(
        (3, len(keys) + len(lexicons) + len(PATTERNS) + 1)
    )
    weights, bias = params[:-1], params[-1:]
    for step in range(1, steps + 1):
        errors = sample_weights * (
            sigmoid(np.bincount(rows, values * weights[columns], len(targets)) + bias)
            - targets
        )
        weight_gradient = (
            np.bincount(columns, values * errors[rows], len(weights))
            + l2_penalty * weights
        )
        # One clean pseudo-observation with no features keeps the bias negative when the sample is uninformative.
        gradient = np.append(weight_gradient, errors.sum() + sigmoid(bias))
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        params -= (
            0.3
            * (1 - step / steps)
            * first_moment
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-3)
        )
        np.maximum(weights, 0, out=weights)
    return weights.copy(), float(bias[0])
