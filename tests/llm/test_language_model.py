"""Tests for the Pitman-Yor model: sampling against exact posteriors, and scoring against a sequential Gibbs sampler."""

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest

from forgelake.llm import parcels, seating
from forgelake.llm.perplexity import score_texts
from forgelake.llm.pitman_yor import SamplingConfig, fit_pitman_yor
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
    split_words,
)

FAST_SAMPLING = SamplingConfig(
    discount=0.6, strength=2.0, burn_in=1, samples=2, ranked_words=12, shard_tokens=1500
)
WORDS = [f"w{n}" for n in range(40)]


def generate_markov_texts(seed, num_texts):
    """Generate texts from a Markov chain in which each word has two likely successors."""
    rng, texts = random.Random(seed), []
    for _ in range(num_texts):
        word_ids = [rng.randrange(40)]
        while rng.random() < 0.93:
            word_ids.append(
                (word_ids[-1] * 3 + rng.choice([1, 2])) % 40
                if rng.random() < 0.8
                else int(40 * rng.random() ** 2)
            )
        texts.append(" ".join(WORDS[n] for n in word_ids))
    return texts


def extract_bigrams(text):
    return list(zip([" ", *split_words(text)], [*split_words(text), " "]))


def run_reference_sampler(texts, discount, strength, sweeps=12):
    """Run a Chinese restaurant Gibbs sampler with table sizes per (context, word) and return its predictive function."""
    rng = random.Random(0)
    tables = defaultdict(list)
    totals = defaultdict(lambda: np.zeros(2))
    bigrams = [bigram for text in texts for bigram in extract_bigrams(text)]
    uniform_prob = 1 / (len({word for _, word in bigrams}) + 1)

    def compute_weights(context, word):
        parent_prob = uniform_prob if context is None else predict_prob(None, word)
        new_table_weight = (strength + discount * totals[context][1]) * parent_prob
        return [*(size - discount for size in tables[context, word]), new_table_weight]

    def predict_prob(context, word):
        return sum(compute_weights(context, word)) / (strength + totals[context][0])

    def update_seating(context, word, delta):
        sizes = tables[context, word]
        (table,) = rng.choices(
            range(len(sizes) + 1),
            compute_weights(context, word) if delta > 0 else [*sizes, 0],
        )
        new_sizes = [
            size + delta * (index == table) for index, size in enumerate([*sizes, 0])
        ]
        tables[context, word] = list(filter(None, new_sizes))
        totals[context] += (
            delta,
            table_delta := len(tables[context, word]) - len(sizes),
        )
        if table_delta and context is not None:
            update_seating(None, word, table_delta)

    for sweep in range(sweeps):
        for bigram in bigrams:
            for delta in (-1, 1)[not sweep :]:
                update_seating(*bigram, delta)
    return predict_prob


@pytest.fixture(scope="module")
def training():
    return generate_markov_texts(1, 300)


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_pitman_yor(documents(spark, list(enumerate(training))), FAST_SAMPLING)


def test_sampled_table_counts_match_exact_posterior():
    discount, rate = 0.3, 1.7
    # Three customers have one seating arrangement with one table, three with two tables, and one with three tables.
    weights = np.array(
        [(1 - discount) * (2 - discount) * rate, 3 * (1 - discount) * rate**2, rate**3]
    )
    samples = seating.sample_table_counts(
        np.full(50_000, 3), np.full(50_000, rate), discount, np.random.default_rng(0)
    )
    assert np.bincount(samples)[1:] / len(samples) == pytest.approx(
        weights / weights.sum(), abs=0.01
    )


@pytest.mark.parametrize("discount", [0.3, 0.8])
@pytest.mark.parametrize("rate", [0.01, 2.0, 40.0, 3000.0])
def test_large_count_approximation_is_close_to_exact_sampling(
    monkeypatch, discount, rate
):
    def estimate_mean_tables():
        return seating.sample_table_counts(
            np.full(3000, 300), np.full(3000, rate), discount, np.random.default_rng(0)
        ).mean()

    approximate_mean = estimate_mean_tables()
    monkeypatch.setattr(seating, "EXACT_CUSTOMERS", 300)
    assert approximate_mean == pytest.approx(estimate_mean_tables(), rel=0.1)


def test_held_out_scores_match_reference_sampler_and_beat_unigram_baseline(
    spark, training, model
):
    texts = generate_markov_texts(2, 60)
    predict_prob = run_reference_sampler(
        training, FAST_SAMPLING.discount, FAST_SAMPLING.strength
    )
    scores = score_texts(documents(spark, list(enumerate(texts))), model).toPandas()
    expected = sum(
        math.log10(predict_prob(*bigram))
        for text in texts
        for bigram in extract_bigrams(text)
    )
    assert model.shards > 1 and scores.score.sum() == pytest.approx(expected, rel=0.01)
    assert scores.score.sum() > 0.75 * scores.base_score.sum()


def test_samples_are_normalised_and_averaged_for_prediction(spark, model):
    texts = [f"{word} unknown" for word in [*WORDS, "unknown"]] + [
        "",
        "unknown unknown unknown",
    ]
    scores = (
        score_texts(documents(spark, list(enumerate(texts))), model)
        .orderBy("doc_id")
        .toPandas()
        .score.to_numpy()
    )
    word_stats = model.words.toPandas()
    for sample in range(FAST_SAMPLING.samples):
        assert word_stats[f"root_{sample}"].sum() + model.unknown[
            f"root_{sample}"
        ] == pytest.approx(1)
    assert 10 ** (scores[-1] - scores[-3]) == pytest.approx(
        np.mean([model.unknown["root_0"], model.unknown["root_1"]])
    )
    assert (10**scores).sum() < 1


def test_scores_are_independent_of_partitioning_fan_out_and_input_size(
    spark, training, model, set_conf, monkeypatch
):
    docs = documents(spark, list(enumerate(training)))
    expected = dict(score_texts(docs, model).select("doc_id", "score").collect())
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    monkeypatch.setattr(parcels, "FAN_OUT", 2)
    refitted_model = fit_pitman_yor(docs.repartition(2), FAST_SAMPLING)
    scores = score_texts(
        documents(spark, list(enumerate(training)) * 3), refitted_model
    ).collect()
    assert [row.score for row in scores] == pytest.approx(
        [expected[row.doc_id] for row in scores]
    )


def test_edge_case_rows_have_exact_token_counts_and_base_scores(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    model = fit_pitman_yor(
        docs.where("doc_id IS DISTINCT FROM 905"),
        replace(SamplingConfig(), burn_in=0, samples=1),
    )
    counts = Counter(
        word
        for row in EDGE_CASE_ROWS
        if row[0] != 905
        for _, word in extract_bigrams(row[1])
    )
    total = counts.total() + len(counts) + 1
    expected = []
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        frequencies = np.array([counts[word] for _, word in extract_bigrams(text)])
        expected.append(
            (
                doc_id,
                len(frequencies),
                np.count_nonzero(frequencies),
                round(np.log10((frequencies + 1) / total).sum(), 3),
            )
        )
    scores = score_texts(docs, model).collect()
    assert Counter((*row[:3], round(row.base_score, 3)) for row in scores) == Counter(
        expected
    )
    assert all(-math.inf < row.score < 0 and row.perplexity > 1 for row in scores)
