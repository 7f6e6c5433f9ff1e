"""Tests for prediction by partial matching (PPM) language ID, using a byte-level reference coder and held-out texts."""

import math
import random
from collections import Counter, defaultdict

import pytest

from forgelake.llm.frames import sample_by_language
from forgelake.llm.language_id import fit_language_models, identify_languages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

# The first two languages have the same letters, and differ only in how they combine them.
ALPHABET_BY_LANGUAGE = {"aa": "abcdefghij", "bb": "badcfehgji", "cc": "äbçdéfgжi漢"}


def corpus(seed, num_docs, num_words):
    rng = random.Random(seed)
    languages = rng.choices(list(ALPHABET_BY_LANGUAGE), k=num_docs)
    return [
        (n, generate_text(rng, num_words, ALPHABET_BY_LANGUAGE[lang]), lang, "a")
        for n, lang in enumerate(languages)
    ]


def code_bits(training_texts, text, order):
    def extract_contexts(data):
        padded = b"\xff" * order + data
        return [
            (byte, [padded[i + offset : i + order] for offset in range(order + 1)])
            for i, byte in enumerate(data)
        ]

    context_counts, bits = defaultdict(Counter), 0.0
    for byte, suffixes in (
        entry
        for sample in training_texts
        for entry in extract_contexts(sample.encode())
    ):
        for context in suffixes:
            context_counts[context][byte] += 1
    for byte, suffixes in extract_contexts(text.encode()):
        excluded = set()
        for counts in filter(None, map(context_counts.get, suffixes)):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts[byte] or len(counts)))
            if counts[byte]:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 4])
def test_code_lengths_match_reference_coder(spark, order):
    training_rows = corpus(1, 30, 20)
    test_rows = [*corpus(2, 8, 6), (50, "Unseen bytes: 🚀"), (51, "b")]
    models = fit_language_models(documents(spark, training_rows), order)
    for row in identify_languages(documents(spark, test_rows), models).collect():
        bits = {
            lang: code_bits(
                [t for _, t, label, _ in training_rows if label == lang],
                row.text,
                order,
            )
            for lang in ALPHABET_BY_LANGUAGE
        }
        min_bits = min(bits.values())
        assert (bits[row.lang_pred], row.code_bits) == pytest.approx(
            (min_bits, min_bits)
        )
        assert row.score == pytest.approx(
            1 / sum(2 ** (min_bits - lang_bits) for lang_bits in bits.values())
        )


def test_identifies_held_out_texts_with_bounded_training_sample(spark):
    training_df = documents(spark, corpus(3, 600, 50) * 2)
    assert Counter(
        row.lang for row in sample_by_language(training_df, 90, 10**9).collect()
    ) == dict.fromkeys(ALPHABET_BY_LANGUAGE, 30)
    predictions_df = identify_languages(
        documents(spark, corpus(4, 300, 25)),
        fit_language_models(training_df, max_bytes=30_000),
    )
    assert predictions_df.filter("lang_pred = lang").count() >= 297


def test_returns_undetermined_for_text_without_letters_or_empty_model(spark):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (1, "12 + 3 €")])
    )
    results = identify_languages(docs, fit_language_models(docs)).drop("text").collect()
    assert Counter(row.doc_id for row in results if row.lang_pred == "und") == Counter(
        [1, 900, 901, 902, None]
    )
    assert len(results) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= row.score <= 1 and row.key == "mine" for row in results
    )
    empty_model_df = identify_languages(
        docs, fit_language_models(docs.filter("lang IS NULL"))
    )
    assert set(empty_model_df.select("lang_pred", "score", "code_bits").collect()) == {
        ("und", 0.0, None)
    }


def test_breaks_ties_alphabetically(spark):
    docs = documents(spark, [(1, "same", "zz", "a"), (2, "same", "aa", "a")])
    assert set(
        identify_languages(docs, fit_language_models(docs))
        .select("lang_pred", "score")
        .collect()
    ) == {("aa", 0.5)}
