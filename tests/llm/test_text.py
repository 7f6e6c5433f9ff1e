"""Tests for the text and array helpers against pure Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from forgelake.llm.arrays import pack, unpack
from forgelake.llm.text import (
    hash_strings,
    slice_batches,
    split_terms,
    word_counts,
    word_hashes,
)
from tests.llm.corpus import split_words

TEXTS = st.lists(
    st.none() | st.text("aAbZ é漢 \t\n\x0b\x00\x1c", max_size=40), max_size=8
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_word_counts_and_hashes_match_reference(texts):
    column = pa.array(["sliced off", *texts], pa.string())[1:]
    assert word_counts(column).tolist() == [len(split_words(text)) for text in texts]
    words = [word for text in texts for word in split_words(text)]
    hashes = word_hashes(column).values.tolist()
    assert hashes == hash_strings(words).tolist() and len(set(hashes)) == len(
        set(words)
    )


def test_hash_depends_on_every_byte_of_long_word():
    words = ["a" * i + "b" + "a" * (40 - i) for i in range(41)] + [
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
    ]
    assert len(set(hash_strings(words).tolist())) == len(words)


def test_split_terms_lowercases_strips_punctuation_and_preserves_numbers():
    terms = split_terms(pa.array(["“ÉTÉ”—1,250.5 €, Straße!", None]))
    assert (
        terms.hashes().tolist() == hash_strings(["été", "1,250.5", "straße"]).tolist()
    )


def test_slice_batches_preserves_rows_and_order():
    batch = pa.record_batch({"text": ["a" * 7, None, "b" * 50, "", "c", "d" * 9]})
    chunks = [
        chunk["text"].to_pylist() for chunk in slice_batches([batch, batch[:0]], 10)
    ]
    assert len(chunks) > 1 and sum(chunks, []) == batch["text"].to_pylist()


@given(st.lists(st.integers(-(2**63), 2**63 - 1), max_size=20))
@settings(deadline=None, database=None)
def test_pack_unpack_round_trip(values):
    column = np.array(values, np.int64)
    payload = pack(column, np.sort(column), 0 * column)
    assert unpack(payload).tolist() == [values, sorted(values), [0] * len(values)]
