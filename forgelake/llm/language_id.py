"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts up to a fixed order. A byte is encoded in the longest context in which it was
observed, after an escape from each longer one (method C, with exclusion). Counts are frozen after training, so the code
length of a text is an exact sum over its bytes. The predicted language is the one with the shortest code length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from forgelake.llm.arrays import factorize, lookup_sorted, segment_sums
from forgelake.llm.frames import map_text_column, sample_by_language
from forgelake.llm.text import RaggedArray, slice_batches, to_utf8_bytes

UNDETERMINED = "und"

_PREDICTION_FIELDS = ["lang_pred", "score", "code_bits"]
_PREDICTION_SCHEMA = "struct<lang_pred string, score double, code_bits double>"
_SCORING_SLICE_BYTES = 3 << 20


class _Level(NamedTuple):
    """The sorted contexts of one length and their observed ``grams`` (a context plus the next byte)."""

    contexts: np.ndarray
    totals: np.ndarray
    distinct: np.ndarray
    ruled_out: np.ndarray
    grams: np.ndarray
    counts: np.ndarray


class ContextTree:
    """Byte statistics for one language. N-grams are little-endian integers, so a right shift drops the oldest byte."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._levels: list[_Level] = []
        for length in range(order + 1):
            level_ngrams, inverse = np.unique(
                ngrams >> 8 * (order - length), return_inverse=True
            )
            level_counts = np.bincount(inverse, counts)
            contexts, context_idx = np.unique(
                level_ngrams & ((1 << 8 * length) - 1), return_inverse=True
            )
            # After an escape, the counts of this context's bytes are excluded from the next shorter context.
            parent_counts = (
                self._levels[-1].counts[
                    lookup_sorted(self._levels[-1].grams, level_ngrams >> 8)
                ]
                if length
                else None
            )
            sums = (
                np.bincount(context_idx, weights)
                for weights in (level_counts, None, parent_counts)
            )
            self._levels.append(_Level(contexts, *sums, level_ngrams, level_counts))

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        probs = np.ones(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded_counts = np.zeros(len(ngrams))
        for length, level in reversed(list(enumerate(self._levels))):
            context_idx = lookup_sorted(
                level.contexts, ngrams & ((1 << 8 * length) - 1)
            )
            ngram_idx = lookup_sorted(level.grams, ngrams)
            has_context = context_idx >= 0
            is_escape = ngram_idx < 0
            weight = np.where(
                is_escape, level.distinct[context_idx], level.counts[ngram_idx]
            )
            probs[pending[has_context]] *= (
                weight
                / (
                    level.totals[context_idx]
                    - excluded_counts
                    + level.distinct[context_idx]
                )
            )[has_context]
            excluded_counts = np.where(has_context, level.ruled_out[context_idx], 0)[
                is_escape
            ]
            pending = pending[is_escape]
            ngrams = ngrams[is_escape] >> 8
        probs[pending] /= 256 - excluded_counts
        return -np.log2(probs)


class LanguageModels(NamedTuple):
    """The frozen context trees of all trained languages."""

    order: int
    trees: dict[str, ContextTree]


def fit_language_models(
    docs: DataFrame, order: int = 4, max_texts: int = 4000, max_bytes: int = 16 << 20
) -> LanguageModels:
    """Fit a context tree for each non-null ``lang`` that has at least one non-empty text.

    Training samples at most ``max_texts`` distinct, untruncated texts and about ``max_bytes``, split evenly across
    languages. This also bounds the size of the trees.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be from 0 to 6")
    sample = sample_by_language(
        docs.filter(col("lang").isNotNull()), max_texts, max_bytes
    )
    partial_counts = sample.mapInArrow(
        partial(_count_ngrams, order), "lang string, gram bigint, count bigint"
    )
    counts = (
        partial_counts.groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    trees = {
        language: ContextTree(rows["gram"].to_numpy(), rows["count"].to_numpy(), order)
        for language, rows in _group_by_language(counts)
    }
    return LanguageModels(order, trees)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add or replace ``lang_pred``, its posterior ``score`` under a uniform prior, and the text's ``code_bits``.

    Only ``text`` is read, in full. If it is null or has no letters, or if no language was trained, the result is
    ``und`` with score 0 and null bits. Ties are broken by language name. All rows are kept, without a shuffle.
    """
    prediction = map_text_column(
        partial(_predict, models), _PREDICTION_SCHEMA, _SCORING_SLICE_BYTES
    )
    if not models.trees:
        prediction = struct(lit(UNDETERMINED), lit(0.0), lit(None)).cast(
            _PREDICTION_SCHEMA
        )
    return docs.withColumns({name: prediction[name] for name in _PREDICTION_FIELDS})


def _group_by_language(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[str, pa.Table | pa.RecordBatch]]:
    for language in sorted(rows["lang"].unique().to_pylist()):
        yield language, rows.filter(pc.equal(rows["lang"], language))


def _extract_ngrams(texts: pa.Array, order: int) -> RaggedArray:
    """Return each byte with the preceding ``order`` bytes. Texts are left-padded with 0xFF, which UTF-8 never uses."""
    data, offsets = to_utf8_bytes(texts, b"\xff" * order)
    windows = np.ndarray(
        len(data), "<i8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    is_complete = np.ones(len(data), bool)
    is_complete[offsets[1:, None] - np.arange(1, order + 1)] = False
    ngrams = windows[is_complete]
    ngrams &= (1 << 8 * (order + 1)) - 1
    return RaggedArray(ngrams, offsets - order * np.arange(len(offsets)))


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        for language, rows in _group_by_language(batch):
            ngrams, counts = np.unique(
                _extract_ngrams(rows["text"], order).values, return_counts=True
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(ngrams)),
                    "gram": ngrams,
                    "count": counts,
                }
            )


def _predict(models: LanguageModels, texts: pa.Array) -> pa.Array:
    """Predict the language of each text, scoring each distinct n-gram in the batch once per language."""
    ngrams, offsets = _extract_ngrams(texts, models.order)
    distinct_ngrams, inverse = factorize(ngrams)
    sort_order = np.argsort(distinct_ngrams)
    code_lengths = np.empty(len(distinct_ngrams))
    bits = np.empty((len(texts), len(models.trees)))
    for language_idx, tree in enumerate(models.trees.values()):
        code_lengths[sort_order] = tree.code_lengths(distinct_ngrams[sort_order])
        bits[:, language_idx] = segment_sums(code_lengths[inverse], offsets)

    min_bits = bits.min(axis=1)
    has_letter = (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    language = pa.array([*models.trees, UNDETERMINED]).take(
        np.where(has_letter, bits.argmin(axis=1), bits.shape[1])
    )
    posterior = np.where(
        has_letter, 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1), 0.0
    )
    return pa.StructArray.from_arrays(
        [language, pa.array(posterior), pa.array(min_bits, mask=~has_letter)],
        _PREDICTION_FIELDS,
    )
