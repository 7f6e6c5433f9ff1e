"""Exact round-trip tests for Simple-8b encoding, the caching tokenizer and token files."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from forgelake.llm import simple8b, tokenizing
from forgelake.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def encode_with_reference_tokenizer(texts, name="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


TOKEN_RUNS = st.tuples(
    st.sampled_from([0, 1, 6, 254, 4095, 32_766, 32_767, 50_256, 2**32 - 1]),
    st.integers(1, 500),
)


@given(
    st.lists(TOKEN_RUNS | st.tuples(st.integers(0, 70_000), st.just(1)), max_size=30),
    st.data(),
)
@settings(deadline=None, database=None)
def test_simple8b_round_trips_any_range(runs, data):
    ids = np.array([value for value, count in runs for _ in range(count)], np.uint32)
    packed = simple8b.encode(ids)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert simple8b.decode(packed, 0, len(ids)).tolist() == ids.tolist()
    assert simple8b.decode(packed, start, stop).tolist() == ids[start:stop].tolist()


def test_simple8b_bit_layout_matches_spec():
    packed = simple8b.encode(np.array([0] * 60 + [4999, 50_000, 0, 1], np.uint32))
    assert packed.words.tolist() == [
        2 << 60 | (1 << 60) - 1,
        12 << 60 | 5000 | 1 << 30 | 2 << 45,
    ]
    assert packed.escapes.tolist() == [50_000 - simple8b.FIRST_ESCAPED_ID]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_tokenizer_matches_reference(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_CACHED_PIECES", 3000)
    rng = random.Random(3)
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\x0b",
        "\x1c",
        "\x85",
        " ",
        " ",
        "　",
        "a",
        "The",
        "'s",
    ]
    fragments += [
        "'",
        "ll",
        "é",
        "ж",
        "漢",
        "🚀",
        "12",
        ".",
        "!?",
        "\x00",
        "<|endoftext|>",
    ]
    tokenizer = tokenizing.CachingTokenizer(
        Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    )
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) or None
        for _ in range(4000)
    ]
    actual = []
    for start in range(0, len(texts), 500):
        ids, offsets = tokenizer.encode(pa.array(texts[start : start + 500]))
        actual += [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
    assert actual == encode_with_reference_tokenizer(texts, name)
    assert tokenizer.encode(pa.array([None, ""], pa.string())).offsets.tolist() == [
        0,
        0,
        0,
    ]


def test_token_files_round_trip_all_documents_in_order(spark, tmp_path):
    rng = random.Random(4)
    rows = [
        (doc_id, generate_text(rng, rng.randrange(300)))
        for doc_id in rng.sample(range(-50, 800), 200)
    ] + EDGE_CASE_ROWS
    docs = with_conflicting_columns(documents(spark, rows))
    write_token_files(docs, tmp_path, get_tokenizer_path(), text_bytes_per_file=400_000)
    loaded_rows = read_token_files(spark, tmp_path).orderBy("start").collect()

    expected = [
        (row[0], [*ids, 0])
        for row, ids in zip(
            rows, encode_with_reference_tokenizer([row[1] for row in rows])
        )
    ]
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in loaded_rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert [row.doc_id for row in loaded_rows] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start for row in loaded_rows] == np.cumsum(
        [0, *(row.n_tokens for row in loaded_rows[:-1])]
    ).tolist()
    range_df = read_token_files(
        spark, tmp_path, loaded_rows[40].start - 1, loaded_rows[90].start
    )
    assert range_df.orderBy("start").collect() == loaded_rows[40:90]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs, tmp_path, get_tokenizer_path())
