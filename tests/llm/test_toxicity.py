"""Tests for weakly supervised toxicity classification. All abusive text and slang is synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from forgelake.llm.label_model import SILENT, STRONG, UNLABELLED, fit_label_model
from forgelake.llm.toxicity import (
    _select_discriminative_keys,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from forgelake.llm.voters import LEXICONS, PATTERNS, BagOfWords, builtin_lexicons
from forgelake.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

INSULTS = ["idiot", "Moron!", "pathetic", "loser,", "scum", "DISGUSTING"]
SLANG = [
    f"zorgl{suffix}"
    for suffix in ("ax", "ing", "ub", "oth", "ette", "ino", "ak", "ump")
]


def corpus(seed, count, toxic_words):
    """Generate (doc_id, text) rows, inserting a few toxic words into every sixth document."""
    rng, rows = random.Random(seed), []
    for doc_id in range(count):
        words = generate_text(rng, rng.choice([20, 80, 400])).split()
        for _ in range((3 + len(words) // 50) * (doc_id % 6 == 0)):
            words.insert(rng.randrange(len(words)), rng.choice(toxic_words))
        rows.append((doc_id, " ".join(words)))
    return rows


def count_misclassified(spark, rows, model):
    return (
        score_toxicity(documents(spark, rows), model)
        .filter("predicted != int(doc_id % 6 = 0)")
        .count()
    )


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(40_000) < 0.15
    rates = np.where(
        is_toxic[:, None],
        [0.7, 0.6, 0.5, 0.6, 0.4, 0.1],
        [0.01, 0.02, 0.01, 0.03, 0.08, 0.1],
    )
    votes = rng.random(rates.shape) < rates
    votes = np.column_stack([votes, votes[:, 4]])
    patterns, counts = np.unique(votes * STRONG, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), UNLABELLED))
    assert model.accuracies == pytest.approx(
        [is_toxic[column].mean() for column in votes.T], abs=0.04
    )
    assert model.parents[6] == 4 or model.parents[4] == 6
    assert model.posterior(np.array([[0, 0, 0, 0, STRONG, 0, STRONG]])) < 0.1


def test_each_pattern_matches_only_its_own_category():
    texts = [
        "You are such a disgrace",
        "i will hurt you",
        "Drop dead.",
        "just shut up",
        "what the f**k",
        "STOP THAT!!",
    ]
    votes = BagOfWords(pa.array([*texts, "a kind word", None])).votes(
        builtin_lexicons()
    )[:, len(LEXICONS) :]
    assert (votes != SILENT).tolist() == np.eye(
        len(texts) + 2, len(PATTERNS), dtype=bool
    ).tolist()


def test_classifier_trains_on_weak_labels_only(spark):
    model = fit_toxicity(documents(spark, corpus(1, 600, INSULTS)))
    assert count_misclassified(spark, corpus(2, 300, INSULTS), model) <= 2
    assert model.voter_accuracies()["contempt"] > 0.9


def test_classifier_learns_out_of_lexicon_slang_from_noisy_labels(spark):
    rows = corpus(3, 900, SLANG[:6])
    noisy_labels = [(n, int((n % 6 == 0) != (n % 61 == 0))) for n in range(400)]
    labels_df = create_local_df(
        spark,
        [*noisy_labels, (0, 0), (None, 1), (5, None), (10**6, 1)],
        "doc_id bigint, toxic int",
    )
    edge_case_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    model = fit_toxicity(
        with_conflicting_columns(documents(spark, rows + EDGE_CASE_ROWS)),
        with_conflicting_columns(labels_df),
        sample_size=300,
    )
    assert count_misclassified(spark, corpus(4, 300, SLANG), model) <= 4

    scores = score_toxicity(edge_case_df, model).select("score", "predicted").collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 < score < 0.5 and not predicted for score, predicted in scores
    )
    filtered_df = drop_toxic(
        edge_case_df.union(
            with_conflicting_columns(documents(spark, [(None, rows[6][1])]))
        ),
        model,
    )
    assert filtered_df.dtypes == edge_case_df.dtypes and filtered_df.count() == len(
        EDGE_CASE_ROWS
    )


def test_selects_all_discriminative_words_in_large_vocabulary(spark):
    toxic_text, clean_text = (
        " ".join(f"{stem}{n}" for n in range(3000)) for stem in ("zorgl", "plain")
    )
    sample_df = create_local_df(
        spark, [(toxic_text, 1.0), (clean_text, 0.0)] * 30, "text string, target double"
    ).coalesce(1)
    toxic_keys = set(BagOfWords(pa.array([toxic_text])).keys[:, 0].tolist())
    assert (
        len(toxic_keys & set(_select_discriminative_keys(sample_df)["key"].to_pylist()))
        == 3000
    )
