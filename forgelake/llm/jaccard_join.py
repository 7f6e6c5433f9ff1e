"""Exact Jaccard self-join on word n-grams using prefix trees, and near-duplicate grouping based on it.

Each document is represented by its set of distinct ``width``-word shingles, with A to Z lowercased. A shorter text
yields a single shingle, and a null or blank text yields the empty set, which matches nothing. Shingles and sets are
compared by 64-bit hashes; nothing else is approximate.

1. Identical sets are deduplicated, so each is joined once regardless of how many documents share it.
2. A prefilter drops sets that overlap too little with the whole corpus to have a match. This removes most sets.
3. The remaining shingles are sorted in one global order, rarest first. Shingles that occur in exactly the same sets
   are merged into one weighted element.
4. Similar sets share a prefix element. Each such element selects its most central set as a hub, and the sets
   assigned to the same hub form a cell.
5. Cells are split into tiles of bounded size, and each tile is joined using a :class:`PrefixTree`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    inline,
    lit,
)

from forgelake.llm.arrays import (
    find_run_offsets,
    factorize,
    lookup_sorted,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
    to_list_array,
)
from forgelake.llm.frames import filter_by_key, map_text_column, row_key, stored
from forgelake.llm.parcels import (
    PARCEL,
    shuffle_messages,
    pack_messages,
    unpack_messages,
)
from forgelake.llm.prefix_tree import PrefixTree
from forgelake.llm.text import RaggedArray, slice_batches, window_hashes, word_hashes
from forgelake.operators.components import connected_components
from forgelake.operators.joins import lookup_join

# The prefilter extends each prefix by 1 / _PREFILTER_MARGIN of the set size.
_PREFILTER_MARGIN = 10
_PREFILTER_BATCH_BYTES = 16 << 20
_SHINGLES_PER_BUCKET = 4_000_000

# Prefilter sentinel for a posting with no set id or a partial count with no shingle. Equals the id of the empty set.
_NONE = 0


@dataclass(frozen=True)
class JoinConfig:
    """Shingle ``width`` in words, inclusive similarity ``threshold``, and approximate sets per tile side."""

    width: int = 5
    threshold: Fraction = Fraction(4, 5)
    tile_size: int = 256

    def __post_init__(self) -> None:
        if self.width < 1 or self.tile_size < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width and tile_size must be positive, and threshold in (0, 1]"
            )


def group_near_duplicates(
    docs: DataFrame, settings: JoinConfig = JoinConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row of ``docs``.

    ``component_id`` is the minimum id in the connected component. Duplicate rows are preserved and match each other.
    A row with a null id is matched like any other but does not determine the component id. Other columns are ignored.
    """
    return _assign_components(docs, settings).select(
        "doc_id", "n_shingles", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinConfig = JoinConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each group, with all its columns. Rows without words are always kept."""
    duplicates = _assign_components(docs, settings).filter("component_size > 1")
    row_counts = duplicates.groupBy("row", expr("row = kept_row AS kept")).count()
    duplicate_keys = stored(row_counts.filter("NOT kept OR count > 1"), "surplus-rows")
    unique_docs = filter_by_key(
        docs, row_key(), duplicate_keys.select("row"), keep=False
    )
    repeated_keys = duplicate_keys.filter("kept").select("row")
    if repeated_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_key(docs, row_key(), repeated_keys, keep=True).dropDuplicates(
            ["doc_id", "text"]
        )
    )


def find_similar_pairs(
    docs: DataFrame, settings: JoinConfig = JoinConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar set pairs (``a`` < ``b``, ``similarity``), and each row's ``doc_id`` and ``set_id``.

    The pair count is quadratic in the group size. Use :func:`group_near_duplicates` if only the groups are needed.
    """
    summaries = _summarize_docs(docs, settings)
    sets = _ordered_sets(docs, summaries, settings)
    members = _assign_cells(sets, settings).withColumns(
        {"probes": lit(True), "in_tree": lit(True)}
    )
    return _join_cells(
        members, sets, settings, spanning=False
    ).distinct(), summaries.select("doc_id", "set_id")


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the distinct shingle hashes of each text, in ascending order."""
    words, offsets = word_hashes(texts)
    lengths = np.diff(offsets)
    # Zero padding stops windows from spanning two texts and completes the single window of a short text.
    starts = offsets[:-1] + np.arange(len(lengths)) * width
    padded = np.zeros(len(words) + len(lengths) * width, np.uint64)
    padded[concat_ranges(starts, lengths)] = words
    counts = np.maximum(lengths - width + 1, lengths > 0)
    shingles = window_hashes(padded, width)[concat_ranges(starts, counts)]
    bounds = lengths_to_offsets(counts)
    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        shingles[start:end].sort()
    distinct_idx = find_run_offsets(offsets_to_segment_ids(bounds), shingles)[:-1]
    return RaggedArray(shingles[distinct_idx], np.searchsorted(distinct_idx, bounds))


def _set_ids(sets: RaggedArray) -> np.ndarray:
    return segment_sums(mix64(sets.values), sets.offsets).view(np.int64)


def _meets_threshold(count: Column, min_ratio: Fraction, total: Column) -> Column:
    return count * min_ratio.denominator >= total * min_ratio.numerator


def _summarize_docs(docs: DataFrame, settings: JoinConfig) -> DataFrame:
    """Return ``doc_id``, ``row``, ``set_id`` and ``n_shingles`` for each row."""

    def summarize(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, settings.width)
        return pa.StructArray.from_arrays(
            [_set_ids(sets), np.diff(sets.offsets)], ["set_id", "n_shingles"]
        )

    summary = map_text_column(summarize, "struct<set_id: bigint, n_shingles: bigint>")
    summaries = docs.select("doc_id", row_key().alias("row"), summary.alias("summary"))
    return stored(summaries.select("doc_id", "row", "summary.*"), "set-summaries")


def _prefilter_candidates(
    docs: DataFrame, summaries: DataFrame, settings: JoinConfig
) -> DataFrame:
    """Return the ``row`` key of one document for each set that may have a match.

    If two sets are similar, their hash-ordered prefixes, each extended by ``m`` shingles, share ``m`` shingles.
    A set is therefore pruned if too few shingles of its extended prefix occur in those of other documents.
    """
    total_shingles = summaries.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        total_shingles // _SHINGLES_PER_BUCKET,
    )
    postings = shuffle_messages(
        docs.select("text").mapInArrow(
            partial(_emit_prefixes, settings, buckets), PARCEL
        ),
        buckets,
    )
    partial_counts = postings.groupBy("route").applyInArrow(
        lambda bucket: _count_shared(bucket, buckets), PARCEL
    )
    shared_counts = (
        shuffle_messages(partial_counts, buckets)
        .groupBy("route")
        .applyInArrow(_sum_shared_counts, "set_id bigint, shared bigint")
    )
    sets = summaries.groupBy("set_id").agg(
        F.min("row").alias("row"), F.min("n_shingles").alias("size")
    )
    has_min_overlap = _meets_threshold(
        col("shared"), settings.threshold / _PREFILTER_MARGIN, col("size")
    )
    return stored(
        sets.join(shared_counts, "set_id").filter(has_min_overlap).select("row"),
        "screened",
    )


def _emit_prefixes(
    settings: JoinConfig, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each extended-prefix shingle to its bucket, at most once per batch regardless of its frequency.

    Each message is (bucket, set id, shingle, partial count). A shingle that repeats within the batch is emitted
    without a set id and is added to the partial counts of its sets on the map side.
    """
    for batch in slice_batches(batches, _PREFILTER_BATCH_BYTES):
        prefix_chunks = [
            _extended_prefixes(chunk["text"], settings)
            for chunk in slice_batches([batch])
        ]
        set_ids, lengths, shingles = map(np.concatenate, zip(*prefix_chunks))
        order = np.argsort(shingles)
        shingles = shingles[order]
        set_idx = offsets_to_segment_ids(lengths_to_offsets(lengths))[order]
        run_offsets = find_run_offsets(shingles)
        is_repeated = np.diff(run_offsets) > 1
        local_counts = np.bincount(
            set_idx[np.repeat(is_repeated, np.diff(run_offsets))],
            minlength=len(set_ids),
        )
        distinct = shingles[run_offsets[:-1]].view(np.int64)
        set_idx = np.where(is_repeated, -1, set_idx[run_offsets[:-1]])

        set_order = np.argsort(set_idx)
        nonzero_idx = np.flatnonzero(local_counts)
        distinct = distinct[set_order]
        posting_set_ids = np.append(set_ids, _NONE)[set_idx[set_order]]
        postings = [
            distinct % buckets,
            posting_set_ids,
            distinct,
            np.zeros_like(distinct),
        ]
        partial_counts = [
            set_ids[nonzero_idx] % buckets,
            set_ids[nonzero_idx],
            np.full_like(nonzero_idx, _NONE),
            local_counts[nonzero_idx],
        ]
        yield from pack_messages(
            list(map(np.append, postings, partial_counts)), buckets
        ).to_batches()


def _extended_prefixes(
    texts: pa.Array, settings: JoinConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's set id and extended prefix length, and the concatenated shingles of those prefixes."""
    sets = shingle_sets(texts, settings.width)
    sizes = np.diff(sets.offsets)
    max_distance = 1 - settings.threshold
    lengths = np.minimum(
        sizes,
        sizes * max_distance.numerator // max_distance.denominator
        - (-sizes // _PREFILTER_MARGIN),
    )
    return (
        _set_ids(sets),
        lengths,
        sets.values[concat_ranges(sets.offsets[:-1], lengths)],
    )


def _count_shared(parcels: pa.Table, buckets: int) -> pa.Table:
    """Count each set's shared shingles in one bucket, and route the partial counts by set id for aggregation."""
    _, set_ids, shingles, partial_counts = unpack_messages(parcels)
    _, codes = factorize(shingles)
    shared_counts = np.where(
        partial_counts > 0, partial_counts, np.bincount(codes)[codes] > 1
    )
    valid_idx = np.flatnonzero((shared_counts > 0) & (set_ids != _NONE))
    set_ids, shared_counts = _sum_by_set(set_ids[valid_idx], shared_counts[valid_idx])
    return pack_messages([set_ids % buckets, set_ids, shared_counts], buckets)


def _sum_shared_counts(parcels: pa.Table) -> pa.Table:
    return pa.table(_sum_by_set(*unpack_messages(parcels)[1:]), ["set_id", "shared"])


def _sum_by_set(set_ids: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    distinct_ids, codes = factorize(set_ids)
    return [distinct_ids, np.bincount(codes, counts).astype(np.int64)]


def _ordered_sets(
    docs: DataFrame, summaries: DataFrame, settings: JoinConfig
) -> DataFrame:
    """Return ``set_id``, ``size`` and ``elements`` (``holders``, ``element``, ``weight``) for each candidate set.

    Elements follow the global order. Shingles that occur in only one set would sort first and are omitted.
    """

    def build_sets(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, settings.width)
        shingles = to_list_array(sets.values.view(np.int64), sets.offsets)
        return pa.StructArray.from_arrays(
            [pa.array(_set_ids(sets)), shingles], ["set_id", "shingles"]
        )

    texts = (
        filter_by_key(
            docs, row_key(), _prefilter_candidates(docs, summaries, settings), keep=True
        )
        .select("text")
        .distinct()
    )
    shingled = texts.select(
        map_text_column(
            build_sets, "struct<set_id: bigint, shingles: array<bigint>>"
        ).alias("set")
    )
    sets = stored(
        shingled.selectExpr("set.*", "bigint(size(set.shingles)) AS size"),
        "shingle-sets",
    )
    postings = sets.select("set_id", explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), expr("bit_xor(xxhash64(set_id)) AS element")
    )
    elements = (
        lookup_join(postings, shingle_stats.filter("holders > 1"), ["shingle"], "inner")
        .groupBy("set_id", "holders", "element")
        .agg(F.count("*").alias("weight"))
        .groupBy("set_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(holders, element, weight))) AS elements"
            ),
            F.sum("weight").alias("shared"),
            expr("sum(weight * holders) AS company"),
        )
    )
    with_sizes = elements.join(sets.select("set_id", "size"), "set_id")
    return stored(
        with_sizes.filter(
            _meets_threshold(col("shared"), settings.threshold, col("size"))
        ),
        "ordered-sets",
    )


def _prefix_elements(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each set's prefix: the elements that could be the first it shares with a matching set.

    ``early`` marks the shorter prefix that applies to matches of equal or larger size, which require more overlap.
    """
    early_threshold = 2 * threshold / (1 + threshold)
    for batch in batches:
        elements = batch["elements"].flatten()
        offsets = lengths_to_offsets(batch["elements"].value_lengths().to_numpy())
        set_idx = offsets_to_segment_ids(offsets)
        cum_weights = lengths_to_offsets(elements.field("weight").to_numpy())
        remaining = cum_weights[offsets[1:]][set_idx] - cum_weights[:-1]
        sizes = batch["size"].to_numpy()[set_idx]
        prefix_idx = np.flatnonzero(
            remaining * threshold.denominator >= sizes * threshold.numerator
        )
        is_early = (
            remaining[prefix_idx] * early_threshold.denominator
            >= sizes[prefix_idx] * early_threshold.numerator
        )
        prefix_rows = batch.select(["set_id", "centrality"]).take(set_idx[prefix_idx])
        with_elements = prefix_rows.append_column(
            "element", elements.field("element").take(prefix_idx)
        )
        yield with_elements.append_column("early", pa.array(is_early))


def _assign_cells(sets: DataFrame, settings: JoinConfig) -> DataFrame:
    """Return (``hub``, ``set_id``) assignments such that any two similar sets share a hub."""
    prefixes = sets.selectExpr(
        "set_id", "size", "elements", "company / size AS centrality"
    ).mapInArrow(
        partial(_prefix_elements, settings.threshold),
        "set_id bigint, centrality double, element bigint, early boolean",
    )
    hubs = (
        prefixes.groupBy("element")
        .agg(
            expr("max(struct(centrality, set_id)).set_id AS hub"),
            expr("count(*) > 1 AND any(early) AS needed"),
        )
        .filter("needed")
    )
    return stored(
        lookup_join(prefixes, hubs, ["element"], "inner")
        .select("hub", "set_id")
        .distinct(),
        "cells",
    )


def _join_cells(
    members: DataFrame, sets: DataFrame, settings: JoinConfig, spanning: bool
) -> DataFrame:
    """Join each cell's probe side (``probes``) with its build side (``in_tree``), in tiles of bounded size."""

    def count_blocks(side: str) -> Column:
        return ceil(count_if(side) / settings.tile_size).alias(f"{side}_blocks")

    grid = (
        members.groupBy("hub")
        .agg(count_blocks("probes"), count_blocks("in_tree"))
        .filter("probes_blocks * in_tree_blocks > 0")
    )
    tiles = expr(
        """concat(
            IF(probes, transform(sequence(0, in_tree_blocks - 1), other ->
                struct(pmod(set_id, probes_blocks) AS x, other AS y, true AS is_probe)), array()),
            IF(in_tree, transform(sequence(0, probes_blocks - 1), other ->
                struct(other AS x, pmod(set_id, in_tree_blocks) AS y, false AS is_probe)), array()))"""
    )
    member_sets = lookup_join(
        lookup_join(members, grid, ["hub"], "inner"), sets, ["set_id"], "inner"
    )
    tiled = member_sets.select("hub", inline(tiles), "set_id", "size", "elements")

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, settings.threshold, spanning)

    return tiled.groupBy("hub", "x", "y").applyInArrow(
        join_tile, "a bigint, b bigint, similarity double"
    )


def _join_tile(tile: pa.Table, threshold: Fraction, spanning: bool) -> pa.Table:
    """Return the similar pairs in one tile. If ``spanning``, skip pairs that earlier edges already connect."""
    element_lists = tile["elements"].combine_chunks()
    frequencies, element_ids, weights = (
        column.to_numpy() for column in element_lists.flatten().flatten()
    )
    _, first_idx, inverse = np.unique(
        element_ids, return_index=True, return_inverse=True
    )
    order = np.argsort(frequencies[first_idx], kind="stable")
    sets = np.split(
        np.argsort(order)[inverse],
        np.cumsum(element_lists.value_lengths().to_numpy())[:-1],
    )
    set_ids, sizes, is_probe = (
        tile[name].to_numpy() for name in ("set_id", "size", "is_probe")
    )
    probe_rows = np.flatnonzero(is_probe)
    build_rows = np.flatnonzero(~is_probe)

    tree = PrefixTree(
        [sets[row] for row in build_rows], sizes[build_rows], weights[first_idx][order]
    )
    labels = set_ids.copy()
    edges = [np.zeros((3, 0), np.int64)]
    for build_idx, probe_idx, overlaps in tree.similar(
        [sets[row] for row in probe_rows], sizes[probe_rows], threshold
    ):
        row, matched_rows = build_rows[build_idx], probe_rows[probe_idx]
        matched_labels, new_idx = np.unique(labels[matched_rows], return_index=True)
        new_idx = new_idx[matched_labels != labels[row]]
        edges.append(
            np.stack(
                [np.full(len(new_idx), row), matched_rows[new_idx], overlaps[new_idx]]
            )
        )
        if spanning and len(new_idx):
            labels[lookup_sorted(matched_labels, labels) >= 0] = labels[row]
    left, right, overlap = np.concatenate(edges, axis=1)
    a, b = np.sort([set_ids[left], set_ids[right]], axis=0)
    return pa.table(
        {"a": a, "b": b, "similarity": overlap / (sizes[left] + sizes[right] - overlap)}
    )


def _spanning_edges(sets: DataFrame, settings: JoinConfig) -> DataFrame:
    """Return a subset of edges with the same connected components as the full similarity graph.

    Each hub probes its cell first. Matching members are connected through the hub, so only the unmatched members
    also need to probe the cell. The cost of a near-duplicate group is therefore linear in its size.
    """
    cells = _assign_cells(sets, settings).withColumn("in_tree", expr("set_id != hub"))
    hub_pairs = _join_cells(
        cells.withColumn("probes", ~col("in_tree")), sets, settings, spanning=False
    )
    hub_edges = stored(hub_pairs.select("a", "b"), "spokes")
    matched = hub_edges.selectExpr(
        "stack(2, a, b, b, a) AS (hub, set_id)", "true AS reached"
    ).distinct()
    members = cells.join(matched, ["hub", "set_id"], "left").withColumn(
        "probes", expr("in_tree AND reached IS NULL")
    )
    return hub_edges.union(
        _join_cells(members, sets, settings, spanning=True).select("a", "b")
    )


def _assign_components(docs: DataFrame, settings: JoinConfig) -> DataFrame:
    """Return each row's summary with its ``component_id``, ``component_size`` and the component's ``kept_row``."""
    summaries = _summarize_docs(docs, settings)
    edges = _spanning_edges(_ordered_sets(docs, summaries, settings), settings)
    labels = connected_components(edges).toDF("set_id", "label")
    labelled = lookup_join(summaries.filter("n_shingles > 0"), labels, ["set_id"])
    labelled = stored(
        labelled.withColumn("label", coalesce("label", "set_id")), "labelled-rows"
    )
    min_doc = expr("min(struct(doc_id IS NULL, doc_id, row))")
    components = labelled.groupBy("label").agg(
        min_doc["doc_id"].alias("component_id"),
        F.count("*").alias("component_size"),
        min_doc["row"].alias("kept_row"),
    )
    empty_docs = summaries.filter("n_shingles = 0").selectExpr(
        "*", "doc_id component_id", "1L component_size", "row kept_row"
    )
    return (
        lookup_join(labelled, components, ["label"])
        .drop("label")
        .unionByName(empty_docs)
    )
