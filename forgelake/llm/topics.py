"""Derive coarse topics for an unlabelled corpus by clustering hashed TF-IDF vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from forgelake.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
)
from forgelake.llm.frames import map_text_column, stored
from forgelake.llm.kmeans import kmeans, nearest_centroid
from forgelake.llm.text import to_utf8_bytes, word_hashes
from forgelake.sources.scratch import scratch_scope

_DIMENSIONS = 1024
_BLOCK_ROWS = 64

# A record packs a feature index in its high bits and a count in its low bits. Larger counts span several records.
_RECORD_DTYPE = np.dtype("<u2")
_COUNT_BITS = 6
_MAX_COUNT = (1 << _COUNT_BITS) - 1

# Vectors are quantized to integer multiples of this step so that sums do not depend on row order.
_QUANTIZATION_STEP = 2.0**-20

SINGLE_TOPIC_WEIGHTS = np.zeros((_DIMENSIONS, 1), np.float32)


def fit_topics(
    docs: DataFrame, topics: int = 8, max_texts: int = 2000, passes: int = 12
) -> np.ndarray:
    """Fit at most ``topics`` topics on all texts that contain words and return the feature-by-topic weight matrix.

    A sample of ``max_texts`` texts only initializes the centroids; up to ``passes`` Lloyd iterations then refine them.
    Language directions are projected out first, since the clusters would otherwise just separate the languages.
    """
    with scratch_scope():
        term_counts = stored(
            docs.select(xxhash64("lang").alias("lang"), _word_counts()), "word-counts"
        ).dropna()
        doc_counts, doc_freqs = _cluster_sums(
            term_counts,
            lambda languages, counts: (np.zeros_like(languages), np.sign(counts)),
        )
        if not len(doc_counts):
            return SINGLE_TOPIC_WEIGHTS
        idf = np.log((doc_counts[0] + 1) / (doc_freqs[0] + 1))
        _, language_sums = _cluster_sums(
            term_counts,
            lambda languages, counts: (languages, _l2_normalize(counts * idf)),
        )
        _, singular_values, language_axes = np.linalg.svd(
            _l2_normalize(language_sums), full_matrices=False
        )
        vectorize = partial(_topic_vectors, idf, language_axes[singular_values > 1e-9])
        centroids = kmeans(
            vectorize(_initial_sample(term_counts, max_texts)),
            topics,
            np.random.default_rng(0),
        )
        for _ in range(passes):
            cluster_sizes, sums = _cluster_sums(
                term_counts, partial(_assign_to_centroids, vectorize, centroids)
            )
            previous, centroids = centroids, sums / cluster_sizes[:, None]
            if (
                previous.shape == centroids.shape
                and np.abs(previous - centroids).max() < _QUANTIZATION_STEP
            ):
                break
    return (_l2_normalize(centroids) * idf).T.astype(np.float32, order="C")


def topic_and_length(weights: np.ndarray) -> Column:
    """Return a struct of each text's nearest ``topic`` (0 if it has no words) and its word count, ``n_tokens``."""

    def assign_topics(texts: pa.Array) -> pa.Array:
        feature_indices, offsets = _word_feature_indices(texts)
        topic_scores = segment_sums(weights.take(feature_indices, axis=0), offsets)
        return pa.StructArray.from_arrays(
            [topic_scores.argmax(axis=1), np.diff(offsets)], ["topic", "n_tokens"]
        )

    return map_text_column(assign_topics, "struct<topic: bigint, n_tokens: bigint>")


def _word_feature_indices(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = word_hashes(texts)
    return hashes.view(np.int64) & (_DIMENSIONS - 1), offsets


def _word_counts() -> Column:
    """Return a binary column of packed (feature index, count) records, or null for texts without words."""

    def encode_counts(texts: pa.Array) -> pa.Array:
        feature_indices, offsets = _word_feature_indices(texts)
        flat_indices, counts = np.unique(
            offsets_to_segment_ids(offsets) * _DIMENSIONS + feature_indices,
            return_counts=True,
        )
        starts = lengths_to_offsets(-(-counts // _MAX_COUNT))
        partial_counts = np.full(starts[-1], _MAX_COUNT)
        partial_counts[starts[:-1]] = (counts - 1) % _MAX_COUNT + 1
        records = (
            (
                np.repeat(flat_indices % _DIMENSIONS, np.diff(starts)) << _COUNT_BITS
                | partial_counts
            )
            .astype(_RECORD_DTYPE)
            .tobytes()
        )
        bounds = (
            starts[
                np.searchsorted(flat_indices, np.arange(len(texts) + 1) * _DIMENSIONS)
            ]
            * _RECORD_DTYPE.itemsize
        )
        return pa.array(
            [records[start:end] or None for start, end in zip(bounds, bounds[1:])],
            pa.binary(),
        )

    return map_text_column(encode_counts, "binary").alias("counts")


def _count_matrix(packed_counts: pa.Array) -> np.ndarray:
    data, offsets = to_utf8_bytes(packed_counts)
    records = data.view(_RECORD_DTYPE)
    size = len(packed_counts) * _DIMENSIONS
    flat_indices = np.repeat(
        np.arange(0, size, _DIMENSIONS), np.diff(offsets) // _RECORD_DTYPE.itemsize
    ) + (records >> _COUNT_BITS)
    return np.bincount(flat_indices, records & _MAX_COUNT, size).reshape(
        -1, _DIMENSIONS
    )


def _initial_sample(term_counts: DataFrame, sample_size: int) -> np.ndarray:
    keyed = term_counts.select(xxhash64("counts").alias("key"), "counts")
    sampled_keys = keyed.select("key").distinct().orderBy("key").limit(sample_size)
    sample = (
        keyed.join(broadcast(sampled_keys), "key").distinct().toArrow().sort_by("key")
    )
    return _count_matrix(sample["counts"].combine_chunks())


def _topic_vectors(
    rarity: np.ndarray, language_axes: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return unit TF-IDF vectors with the language axes projected out, or zero where only rounding error remains."""
    vectors = _l2_normalize(counts * rarity)
    vectors -= vectors @ language_axes.T @ language_axes
    return _l2_normalize(vectors, least=1e-4)


def _assign_to_centroids(
    vectors: Callable, centroids: np.ndarray, languages: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    points = vectors(counts)
    return nearest_centroid(points, centroids), points


def _cluster_sums(
    term_counts: DataFrame, assign: Callable
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's size and vector sum. ``assign(languages, counts)`` maps each text to a group and a vector."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for start in range(0, batch.num_rows, _BLOCK_ROWS):
                block = batch.slice(start, _BLOCK_ROWS)
                groups, vectors = assign(
                    block["lang"].to_numpy(), _count_matrix(block["counts"])
                )
                vectors *= 1 / _QUANTIZATION_STEP
                unique_groups = np.unique(groups)
                membership = groups == unique_groups[:, None]
                sums = np.column_stack(
                    [membership.sum(axis=1), membership @ np.rint(vectors, out=vectors)]
                )
                for group, subtotal in zip(
                    unique_groups.tolist(), sums.astype(np.int64)
                ):
                    totals[group] = totals.get(group, 0) + subtotal
        for group, total in totals.items():
            yield pa.record_batch(
                {
                    "group": np.full(len(total), group),
                    "slot": np.arange(len(total)),
                    "total": total,
                }
            )

    partial_sums = term_counts.mapInArrow(
        aggregate_partition, "group bigint, slot bigint, total bigint"
    )
    table = (
        partial_sums.groupBy("group", "slot")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    sorted_table = table.sort_by([("group", "ascending"), ("slot", "ascending")])
    totals = sorted_table["total"].to_numpy().reshape(-1, 1 + _DIMENSIONS)
    return totals[:, 0], totals[:, 1:] * _QUANTIZATION_STEP


def _l2_normalize(vectors: np.ndarray, least: float = 1e-9) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors * ((norms > least) / np.maximum(norms, least))[:, None]
