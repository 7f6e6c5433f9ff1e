"""Tests for raking to multiple margins and for the topic model used by the topic margin."""

import random

import numpy as np
import pytest

from forgelake.llm.mixing import (
    Margin,
    mix_documents,
    mixture_report,
    rake,
    sample_mixture,
)
from forgelake.llm.topics import (
    _count_matrix,
    _word_counts,
    fit_topics,
    topic_and_length,
)
from forgelake.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import values

CELL_SCHEMA = "source string, lang string, n_tokens bigint"


@pytest.fixture(scope="module")
def lopsided(spark):
    rng = random.Random(2)
    sources = rng.choices(["web", "books", "code", "spam"], [10, 3, 2, 1], k=6000)
    languages = [
        rng.choice(["en"] * (6 if source == "code" else 2) + ["de"])
        for source in sources
    ]
    texts = [generate_text(rng, rng.randrange(5, 40)) for _ in sources]
    return documents(spark, list(zip(range(len(texts)), texts, languages, sources)))


def test_sample_matches_all_target_margins(lopsided):
    source_shares = {"web": 0.4, "books": 0.35, "code": 0.25}
    lang_shares = {"en": 0.6, "de": 0.4}
    margins = [
        Margin("source", source_shares),
        Margin("lang", lang_shares),
        Margin("topic", power=0.5),
    ]
    rows = mix_documents(lopsided, margins, token_share=0.3).toPandas()
    expected_tokens = rows.n_tokens * rows.probability
    sampled_tokens = rows.n_tokens * rows.sampled
    topic_weights = np.sqrt(rows.groupby("topic").n_tokens.sum())
    assert expected_tokens.sum() == pytest.approx(0.3 * rows.n_tokens.sum())
    target_shares = {
        "source": {**source_shares, "spam": 0},
        "lang": lang_shares,
        "topic": dict(topic_weights / topic_weights.sum()),
    }
    for column, shares in target_shares.items():
        assert dict(
            expected_tokens.groupby(rows[column]).sum() / expected_tokens.sum()
        ) == pytest.approx(shares, abs=1e-6)
        assert dict(
            sampled_tokens.groupby(rows[column]).sum() / sampled_tokens.sum()
        ) == pytest.approx(shares, abs=0.04)


def test_rare_category_shortfall_is_redistributed_and_reported(lopsided):
    with pytest.warns(UserWarning, match="taken whole"):
        report = {
            row.value: row
            for row in mixture_report(
                lopsided, [Margin("source", power=0)], 0.32
            ).collect()
        }
    budget = 0.32 * sum(row.available for row in report.values())
    spam = report.pop("spam")
    assert (spam.expected, spam.shortfall) == pytest.approx(
        (spam.available, budget / 4 - spam.available)
    )
    assert [row.expected for row in report.values()] == pytest.approx(
        [(budget - spam.available) / 3] * 3
    )


def test_high_cardinality_margin_has_per_source_targets(spark):
    docs = documents(
        spark,
        [(n, "word " * (16 if n % 2 else 4), "en", f"source{n}") for n in range(1000)],
    )
    rows = (
        mix_documents(docs, [Margin("source"), Margin("lang")])
        .orderBy("doc_id")
        .collect()
    )
    assert [row.probability for row in rows] == pytest.approx([5 / 6, 5 / 12] * 500)


def test_distributed_raking_matches_in_memory_raking(spark, monkeypatch):
    rows = [
        ("a", "x", 4000),
        ("a", None, 2000),
        ("b", "x", 2000),
        ("b", None, 1000),
        (None, "x", 1),
        ("c", "x", 0),
    ]
    cells = create_local_df(spark, rows, CELL_SCHEMA).coalesce(1)
    probabilities = []
    for max_local_cells in (len(rows), 0):
        monkeypatch.setattr("forgelake.llm.mixing.LOCAL_CELLS", max_local_cells)
        with pytest.warns(UserWarning, match="taken whole"):
            raked_df = rake(cells, [Margin("source"), Margin("lang")], 0.5).cells
        probabilities.append({row[:2]: row.probability for row in raked_df.collect()})
    assert (
        probabilities[1] == pytest.approx(probabilities[0])
        and probabilities[1][None, "x"] == 1
    )


@pytest.mark.parametrize("lang, source", [("en", None), (None, "new")])
def test_singleton_category_is_fully_sampled_and_token_share_is_preserved(
    spark, lopsided, lang, source
):
    docs = lopsided.union(documents(spark, [(-1, "one stray row", lang, source)]))
    with pytest.warns(UserWarning, match="taken whole"):
        rows = mix_documents(
            docs, [Margin("source"), Margin("lang", power=0.7)]
        ).toPandas()
        assert (
            rows.n_tokens * rows.probability
        ).sum() / rows.n_tokens.sum() == pytest.approx(0.5)
    assert rows.probability[rows.doc_id == -1].tolist() == pytest.approx([1])


def test_raking_preserves_odds_ratio(spark):
    cells = create_local_df(
        spark,
        [("a", "x", 400), ("a", "y", 100), ("b", "x", 100), ("b", "y", 100)],
        CELL_SCHEMA,
    )
    raked_df = rake(
        cells,
        [Margin("source", {"a": 1, "b": 1}), Margin("lang", {"x": 1, "y": 1})],
        3 / 7,
    ).cells
    fitted_tokens = np.reshape(
        [row.n_tokens * row.probability for row in sorted(raked_df.collect())], (2, 2)
    )
    assert fitted_tokens == pytest.approx(np.array([[100, 50], [50, 100]]))


def test_infeasible_targets_warn_or_raise(spark):
    cells = create_local_df(spark, [("a", "x", 100), ("b", "y", 100)], CELL_SCHEMA)
    with pytest.warns(UserWarning, match="conflict"):
        rake(
            cells,
            [Margin("source", {"a": 1, "b": 1}), Margin("lang", {"x": 9, "y": 1})],
            0.2,
        )
    with pytest.raises(ValueError, match="a value that occurs"):
        rake(cells, [Margin("source", {"c": 1})], 0.2)


def test_sampling_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    margins = [
        Margin("source", power=1),
        Margin("lang", power=1),
        Margin("topic", power=1),
    ]
    mixture_df = mix_documents(docs, margins)
    sample_df = sample_mixture(docs.repartition(2), margins)
    assert values(mixture_df.where("n_tokens > 0"), "probability") == pytest.approx(
        [0.5] * 8
    )
    assert mixture_df.where("probability BETWEEN 0 AND 1").count() == len(
        EDGE_CASE_ROWS
    )
    assert sample_df.dtypes == docs.dtypes and values(sample_df, "doc_id") == values(
        mixture_df.where("sampled"), "doc_id"
    )


def test_topics_cluster_by_subject_not_language(spark):
    rng = random.Random(3)
    alphabets = {"en": "abcdefghij", "de": "klmnopqrst"}
    subjects = ["goal match team coach league", "atom quark boson field spin"]
    rows = [
        (
            n,
            " ".join(
                [
                    generate_text(rng, 40, alphabets[lang], 50),
                    *rng.choices(subjects[n % 2].split(), k=20),
                ]
            ),
            lang,
            "a",
        )
        for n, lang in enumerate(rng.choices(list(alphabets), k=200))
    ]
    docs = documents(spark, rows)
    assignments = docs.select(
        "doc_id", topic_and_length(fit_topics(docs, topics=2))["topic"]
    ).collect()
    assert (
        len({(doc_id % 2, topic) for doc_id, topic in assignments})
        == len({topic for _, topic in assignments})
        == 2
    )


def test_topic_fitting_uses_texts_outside_initial_sample(spark):
    texts = [f"{('goal match', 'atom quark')[n % 2]} term{n}" for n in range(300)]
    docs = documents(spark, list(enumerate(texts)))
    weights = fit_topics(docs, topics=2, max_texts=16, passes=2)
    assert (np.abs(weights).max(axis=1) > 1e-4).sum() > 200
    assert fit_topics(
        docs.coalesce(1), topics=2, max_texts=16, passes=2
    ) == pytest.approx(weights)


def test_small_and_large_word_counts_round_trip(spark):
    counts = [1, 63, 64, 126, 70_000]
    column = (
        documents(spark, [(n, "word " * n) for n in counts], 1)
        .select(_word_counts())
        .toArrow()["counts"]
    )
    assert sorted(_count_matrix(column.combine_chunks()).max(axis=1)) == counts
