"""Tests for vector bin packing: balanced bytes, tokens and rows, co-located groups and contiguous slots."""

import random
from collections import Counter

import numpy as np
import pytest

from forgelake.llm.sharding import pack_shards, place_by_dot_product, with_load_metrics
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
    split_words,
)


def pack_and_collect(docs, num_shards, **options):
    rows = pack_shards(with_load_metrics(docs), num_shards, **options).toPandas()
    for _, shard in rows.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    return rows


def compute_relative_range(totals):
    return (totals.max() - totals.min()) / totals.mean()


def test_assigns_load_to_shard_with_best_matching_residual_capacity():
    residual = np.array([[5.0, 9, 1], [5, 1, 9]])
    assert place_by_dot_product(
        np.array([[1.0, 0, 4], [1, 4, 0], [9, 0, 0]]), residual
    ).tolist() == [1, 0, 0]


def test_balances_bytes_tokens_and_rows_across_shards(spark):
    rng = random.Random(1)
    texts = [
        f"{n} " + rng.choice(["x ", "x" * 40 + " "]) * int(rng.paretovariate(2.5) * 9)
        for n in range(4000)
    ]
    docs = documents(spark, list(enumerate(texts + rng.choices(texts[:40], k=800))))
    rows = pack_and_collect(docs, 8, leading_groups=6, lane_groups=125)
    by_shard = rows.groupby("shard")
    assert compute_relative_range(by_shard["size"].sum()) < 0.002
    assert (
        compute_relative_range(by_shard.n_tokens.sum()) < 0.03
        and compute_relative_range(by_shard.size()) < 0.03
    )
    assert rows.groupby("text").shard.nunique().max() == 1
    repartitioned = pack_and_collect(
        docs.repartition(5), 8, leading_groups=6, lane_groups=125
    )
    assert set(
        zip(repartitioned.doc_id, repartitioned.shard, repartitioned.slot)
    ) == set(zip(rows.doc_id, rows.shard, rows.slot))


def test_splits_group_exceeding_shard_capacity(spark):
    rows = pack_and_collect(
        documents(
            spark, [(n, "the same" if n % 3 == 0 else f"text {n}") for n in range(6000)]
        ),
        8,
    )
    assert compute_relative_range(rows.groupby("shard")["size"].sum()) < 0.01


def test_assigns_all_edge_case_rows_to_shards(spark):
    rows = pack_and_collect(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), 16
    )
    expected = [
        (len((row[1] or "").encode()) + 1, len(split_words(row[1])))
        for row in EDGE_CASE_ROWS
    ]
    assert Counter(zip(rows["size"], rows.n_tokens)) == Counter(expected)
    assert set(rows.shard) <= set(range(16)) and set(rows.position) == set(
        rows.group
    ) == {"mine"}


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError):
        pack_shards(with_load_metrics(documents(spark, [])), 0)
