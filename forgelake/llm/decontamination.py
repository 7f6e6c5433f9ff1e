"""Detect benchmark contamination in a corpus, either verbatim or with substituted numbers, names and units.

Documents and benchmark items are split into n-gram windows, ignoring case and punctuation, in both literal and
templated form (see :mod:`forgelake.llm.templates`). A bounded-size Bloom filter prunes nearly all non-matching corpus
windows, and a hash join finds the matches. Matches that share an alignment with an item are then checked for slot
consistency: a re-parameterised question substitutes values one-to-one throughout, while a coincidental match does not.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    dense_rank,
    expr,
    inline,
    lit,
    size,
    xxhash64,
)

from forgelake.llm.arrays import segment_sums
from forgelake.llm.frames import filter_by_key, stored
from forgelake.llm.templates import LITERAL, WINDOW_SCHEMA, canonicalize, iter_windows
from forgelake.llm.text import slice_batches
from forgelake.operators.joins import lookup_join

# The Bloom filter is capped at 2 ** 27 bits. Overfilling it adds false positives to the join, but no false negatives.
_FILTER_BITS_PER_WINDOW = 128
_FILTER_MAX_ADDRESS_BITS = 27
_FILTER_SHIFTS = (0, 18, 36)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for contamination detection.

    Each window has ``width`` terms. A text is contaminated if it matches as many of an item's windows as a span of
    ``passage`` terms contains, or all of them. Items shorter than ``width`` form a single window, and items under
    ``shortest`` terms are ignored as too generic. ``consistency`` is the minimum fraction of slot values that must
    map one-to-one. Placeholders alone would match any table, so a templated match must contain at least half a
    window's worth of literal terms over its whole length.
    """

    width: int = 8
    passage: int = 13
    shortest: int = 5
    consistency: float = 0.75

    def __post_init__(self) -> None:
        if not 1 <= self.shortest <= self.width <= self.passage:
            raise ValueError(
                "shortest, width and passage must be positive and in ascending order"
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Flag documents that contain benchmark items.

    Returns ``doc_id``, ``contaminated``, the best-matching ``item_id``, ``matched_windows`` and ``changed_slots`` for
    every input row, including duplicates.

    ``benchmark`` must have ``item_id`` and ``text``. Ties are broken by the lowest item ID, and a window shared by
    several items is attributed to the lowest. Null and empty texts on either side never match, an empty benchmark
    yields no matches, and other columns are ignored.
    """
    doc_hashes = docs.select("doc_id", xxhash64("text").alias("text_hash"))
    return lookup_join(
        doc_hashes, _find_contaminated_texts(docs, benchmark, matching), ["text_hash"]
    ).selectExpr(
        "doc_id",
        "matched_windows IS NOT NULL AS contaminated",
        "item_id",
        "coalesce(matched_windows, 0) AS matched_windows",
        "coalesce(changed_slots, 0) AS changed_slots",
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that :func:`find_leaks` flags as contaminated, preserving all columns."""
    contaminated_hashes = _find_contaminated_texts(docs, benchmark, matching).select(
        "text_hash"
    )
    return filter_by_key(docs, xxhash64("text"), contaminated_hashes, keep=False)


def _find_contaminated_texts(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    index = _build_window_index(benchmark, matching)
    num_windows, widths = index.agg(count("*"), collect_set("width")).first()
    texts = docs.select(xxhash64("text").alias("text_hash"), col("text").cast("string"))
    scan_partition = partial(
        _corpus_windows, widths, _build_bloom_filter(index, num_windows)
    )
    candidates = texts.mapInArrow(
        scan_partition, f"{WINDOW_SCHEMA}, text_hash bigint"
    ).distinct()
    matches = lookup_join(candidates, index, ["templated", "window"], "inner")
    return stored(
        _select_best_matches(_filter_consistent_matches(matches, matching.consistency)),
        "leaks",
    )


def _build_window_index(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Index the benchmark with one row per distinct window, so common phrases cannot cause join fan-out."""
    items = benchmark.groupBy(expr("string(text) AS text")).agg(
        F.min("item_id").alias("item_id")
    )
    schema = f"{WINDOW_SCHEMA}, item_id {dict(items.dtypes)['item_id']}, width bigint, needed bigint"
    first_occurrence = expr(
        "min(struct(item_id, position AS item_position, slots AS item_slots, width)) AS first"
    )
    windows = items.mapInArrow(partial(_item_windows, matching), schema)
    index = windows.groupBy("templated", "window").agg(
        first_occurrence, F.min("needed").alias("needed")
    )
    return stored(
        index.select("templated", "window", "first.*", "needed"), "benchmark-windows"
    )


def _item_windows(
    matching: MatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each benchmark item's windows with the number of matches ``needed`` to flag contamination."""
    widths = range(matching.shortest, matching.width + 1)
    for batch in slice_batches(batches):
        templates = canonicalize(batch["text"])
        literal_counts = segment_sums(
            (templates.kinds == LITERAL).astype(np.int64), templates.offsets
        )
        for item_indices, width, windows in iter_windows(
            templates, widths, lambda hashes: np.arange(len(hashes))
        ):
            lengths = np.diff(templates.offsets)[item_indices]
            item_columns = {
                "item_id": batch["item_id"].take(item_indices),
                "width": np.full(len(item_indices), width),
                "needed": np.minimum(lengths, matching.passage) - width + 1,
            }
            enriched_windows = pa.record_batch(
                dict(zip(windows.column_names, windows.columns)) | item_columns
            )
            can_match = ~windows["templated"].to_numpy(zero_copy_only=False) | (
                2 * literal_counts[item_indices] >= width
            )
            yield enriched_windows.filter(
                can_match & (np.minimum(lengths, matching.width) == width)
            )


def _build_bloom_filter(index: DataFrame, num_windows: int) -> np.ndarray:
    num_bits = 1 << min(
        ((num_windows + 1) * _FILTER_BITS_PER_WINDOW).bit_length(),
        _FILTER_MAX_ADDRESS_BITS,
    )
    bit_indices_sql = ", ".join(
        f"shiftrightunsigned(window, {shift}) & {num_bits - 1}"
        for shift in _FILTER_SHIFTS
    )
    bits_by_word = index.selectExpr(
        f"explode(array({bit_indices_sql})) AS bit"
    ).groupBy(expr("bit div 64 AS word"))
    bitset_words = bits_by_word.agg(
        expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")
    ).toArrow()
    bits = np.zeros(num_bits // 64, np.int64)
    bits[bitset_words["word"].to_numpy()] = bitset_words["bits"].to_numpy()
    return bits


def _probe_bloom_filter(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the Bloom filter."""
    indices = np.arange(len(hashes))
    hashes = hashes.view(np.int64)
    for shift in _FILTER_SHIFTS:
        bit_indices = (hashes >> shift) & (64 * len(bits) - 1)
        hits = np.flatnonzero((bits[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1)
        indices, hashes = indices[hits], hashes[hits]
    return indices


def _corpus_windows(
    widths: Sequence[int], bits: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        for text_indices, _, windows in iter_windows(
            canonicalize(batch["text"]), widths, partial(_probe_bloom_filter, bits)
        ):
            yield windows.append_column(
                "text_hash", batch["text_hash"].take(text_indices)
            )


def _filter_consistent_matches(matches: DataFrame, min_consistency: float) -> DataFrame:
    """Keep matches from alignments where at least a ``min_consistency`` fraction of slot values map one-to-one."""
    group_keys = ["text_hash", "templated", "item_id"]
    alignments = matches.groupBy(
        *group_keys, expr("position - item_position AS shift")
    ).agg(
        expr(
            "collect_list(struct(position, window, needed, width, literals)) AS matches"
        ),
        expr(
            "array_distinct(flatten(collect_list(arrays_zip(item_slots, slots)))) AS pairs"
        ),
    )
    num_one_to_one = expr(
        "least(size(array_distinct(pairs.item_slots)), size(array_distinct(pairs.slots)))"
    )
    num_changed_slots = expr(
        "size(filter(pairs, pair -> pair.item_slots != pair.slots))"
    )
    consistent_df = alignments.filter(
        num_one_to_one >= min_consistency * size("pairs")
    ).withColumn("changed_slots", num_changed_slots)
    literal_counts = consistent_df.withColumn(
        "aligned_literals", expr("size(array_distinct(flatten(matches.literals)))")
    )
    return literal_counts.select(
        *group_keys, "changed_slots", "aligned_literals", inline("matches")
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Select the best-matching item for each text with enough matches, either to one item or in one contiguous run.

    Literal terms are counted per alignment or per run, because a repeated window is aligned to only one position.
    """
    text_window_spec = Window.partitionBy("text_hash", "templated")
    run_id = col("position") - dense_rank().over(text_window_spec.orderBy("position"))
    run_window_spec = Window.partitionBy("text_hash", "templated", "stretch")
    preceding_window_spec = run_window_spec.orderBy("position").rowsBetween(
        Window.unboundedPreceding, -1
    )
    matched_items = (
        matches.withColumn("stretch", run_id)
        .withColumn(
            "seen",
            coalesce(F.max(array_max("literals")).over(preceding_window_spec), lit(-1)),
        )
        .withColumn(
            "stretch_literals",
            F.sum(expr("size(filter(literals, place -> place > seen))")).over(
                run_window_spec
            ),
        )
        .withColumn("unbroken", count("*").over(run_window_spec))
        .filter(
            "NOT templated OR 2 * greatest(aligned_literals, stretch_literals) >= width"
        )
        .groupBy("text_hash", "templated", "item_id")
        .agg(
            count_distinct("window").alias("matched_windows"),
            F.max("changed_slots").alias("changed_slots"),
            F.max("unbroken").alias("unbroken"),
            F.min("needed").alias("needed"),
        )
        .filter("greatest(matched_windows, unbroken) >= needed")
    )
    best_match_expr = expr(
        "min(struct(-matched_windows, templated, item_id, matched_windows, changed_slots)) AS best"
    )
    best_matches = matched_items.groupBy("text_hash").agg(best_match_expr)
    return best_matches.select(
        "text_hash", "best.item_id", "best.matched_windows", "best.changed_slots"
    )
