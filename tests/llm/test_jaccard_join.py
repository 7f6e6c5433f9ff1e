"""Tests for the prefix-tree Jaccard join against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forgelake.llm.jaccard_join import (
    JoinConfig,
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_pairs,
)
from forgelake.llm.prefix_tree import PrefixTree
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, values


def shingles(text, width=5):
    words = split_words(text)
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    )


def is_similar(left, right, threshold=Fraction(4, 5)):
    return (
        0
        < threshold * max(len(left), len(right))
        <= len(left & right)
        >= threshold * len(left | right)
    )


def generate_near_duplicates(seed):
    """Generate texts by repeatedly replacing, deleting and inserting words, so that many pairs are near the threshold."""
    rng, texts = random.Random(seed), []
    shared_suffix = generate_text(rng, 60)
    for _ in range(12):
        variants = [
            split_words(
                generate_text(rng, rng.choice([3, 9, 40, 120]))
                + rng.choice(["", f" {shared_suffix}"])
            )
        ]
        for _ in range(14):
            words = list(rng.choice(variants))
            pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[pos : pos + rng.randrange(3)] = split_words(
                generate_text(rng, rng.randrange(4))
            )
            variants.append(words)
        texts += [" ".join(words) for words in variants]
    texts += [texts[0].upper(), texts[1].replace(" ", "\n"), shared_suffix]
    rng.shuffle(texts)
    return list(enumerate(texts))


@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 7)), st.integers(0, 2)),
        min_size=1,
        max_size=14,
    ),
    st.integers(1, 10),
)
@settings(deadline=None, database=None)
def test_prefix_tree_matches_brute_force(set_specs, threshold_tenths):
    weights = np.array([1, 3, 1, 2, 1, 1, 5, 1])
    threshold = Fraction(threshold_tenths, 10)
    sets = [np.array(sorted(members), int) for members, _ in set_specs]
    sizes = np.array(
        [
            weights[members].sum() + num_unshared
            for members, (_, num_unshared) in zip(sets, set_specs)
        ]
    )
    overlaps = {
        (i, j): weights[np.intersect1d(a, b)].sum()
        for i, a in enumerate(sets)
        for j, b in enumerate(sets)
    }
    expected = {
        (i, j): n
        for (i, j), n in overlaps.items()
        if n and n >= threshold * int(sizes[i] + sizes[j] - n)
    }
    matches = PrefixTree(sets, sizes, weights).similar(sets, sizes, threshold)
    assert {
        (i, j): n for i, probes, counts in matches for j, n in zip(probes, counts)
    } == expected


@pytest.mark.parametrize(
    "chosen", [JoinConfig(), JoinConfig(2, Fraction(1, 2), tile_size=4)]
)
def test_near_duplicate_groups_match_brute_force(spark, set_conf, chosen):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    rows = generate_near_duplicates(chosen.width) + EDGE_CASE_ROWS
    sets = [shingles(row[1], chosen.width) for row in rows]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if is_similar(sets[a], sets[b], chosen.threshold):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    member_ids = [
        [row[0] for row, label in zip(rows, labels) if label == group_label]
        for group_label in labels
    ]
    group_stats = [
        (min(set(members) - {None}, default=None), len(members))
        for members in member_ids
    ]
    expected = [
        (row[0], len(shingle_set), *stats)
        for row, shingle_set, stats in zip(rows, sets, group_stats)
    ]
    assert to_multiset(
        group_near_duplicates(with_conflicting_columns(documents(spark, rows)), chosen)
    ) == Counter(expected)


def test_finds_all_similar_pairs_of_distinct_sets(spark, monkeypatch):
    monkeypatch.setattr("forgelake.llm.parcels.FAN_OUT", 2)
    rows = generate_near_duplicates(7)
    pairs_df, membership_df = find_similar_pairs(
        documents(spark, rows), JoinConfig(tile_size=5)
    )
    sets = {
        set_id: shingles(rows[doc_id][1]) for doc_id, set_id in membership_df.collect()
    }
    expected_pairs = [
        (a, b) for a, b in combinations(sorted(sets), 2) if is_similar(sets[a], sets[b])
    ]
    assert len(expected_pairs) > 100
    assert to_multiset(pairs_df) == Counter(
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in expected_pairs
    )


def test_deduplicates_large_cluster_and_exact_duplicates(spark):
    # A pairwise comparison of this cluster would take 450 million steps.
    base_text = generate_text(random.Random(1), 40)
    cluster_df = spark.range(1000, 31_000).selectExpr(
        "id", f"concat('{base_text} ', id)", "'en'", "'a'"
    )
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS).union(cluster_df))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert values(deduplicated_df, "doc_id") == [
        None,
        None,
        900,
        901,
        902,
        904,
        905,
        905,
        906,
        907,
        908,
        1000,
    ]
