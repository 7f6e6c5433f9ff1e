"""Shard documents by vector bin packing, balancing bytes, tokens and rows while co-locating duplicate texts.

Each group of identical texts is assigned to the shard that maximizes the dot product of the group's load and the
shard's residual capacity (Panigrahy et al., 2011). A bounded number of the largest groups is assigned first,
sequentially. The rest are hashed into buckets (lanes) of bounded size, which are packed in parallel, each into its own
share of the remaining capacity. A few swaps then reduce the byte skew.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from forgelake.llm.frames import map_text_column, stored
from forgelake.llm.text import word_counts
from forgelake.operators.joins import lookup_join
from forgelake.operators.ranking import with_row_numbers

_LOAD_COLUMNS = ("bytes", "tokens", "rows")
_ASSIGNMENT_SCHEMA = "group bigint, shard int"

# Groups larger than a shard are split into chunks, sized so that about this many fill one shard.
_PIECES_PER_SHARD = 16

# Rebalancing weights byte imbalance ten times as much as token or row imbalance, and caps swap candidates per shard.
_IMBALANCE_WEIGHTS = np.array([10, 1, 1])
_MAX_SWAP_CANDIDATES = 96


def with_load_metrics(docs: DataFrame) -> DataFrame:
    """Add or replace ``size`` (UTF-8 bytes plus a separator), ``n_tokens`` (words) and ``text_hash``.

    Null text has the same size as an empty string.
    """
    size = coalesce(octet_length("text"), lit(0)).cast("bigint") + 1
    return docs.withColumns(
        {
            "size": size,
            "n_tokens": map_text_column(word_counts, "bigint"),
            "text_hash": xxhash64("text"),
        }
    )


def pack_shards(
    docs: DataFrame, num_shards: int, leading_groups: int = 32, lane_groups: int = 1024
) -> DataFrame:
    """Add or replace zero-based ``shard`` and ``slot`` columns. Requires the columns from :func:`with_load_metrics`.

    Byte balance takes priority; tokens and rows are balanced as far as that allows. Rows with the same ``text_hash``,
    including duplicate rows, share a shard unless their total size exceeds a shard's capacity, in which case they are
    split by ``doc_id``. Slots are contiguous and ordered by ``doc_id``, nulls first. Empty input gives empty output.

    The largest ``leading_groups`` groups per shard are assigned first. The rest are packed in buckets of about
    ``lane_groups`` groups per shard.
    """
    if num_shards < 1:
        raise ValueError("shards must be positive")
    row_struct = struct(
        *(docs[f"`{name}`"] for name in docs.drop("shard", "slot").columns)
    )
    df = stored(
        docs.select("doc_id", "text_hash", "size", "n_tokens", row_struct.alias("row")),
        "shard-loads",
    )
    totals = df.agg(F.sum("size"), F.sum("n_tokens"), count("*")).first()
    capacity = np.array([max(total or 0, 1) for total in totals]) / num_shards

    df = df.withColumn("group", _group_key(df, capacity[0]))
    loads = zip(
        _LOAD_COLUMNS, (F.sum("size"), F.sum("n_tokens"), count("*")), capacity.tolist()
    )
    groups = stored(
        df.groupBy("group").agg(
            *((load / limit).alias(name) for name, load, limit in loads)
        ),
        "groups",
    )
    assignments = _assign_groups_to_shards(
        groups, num_shards, num_shards * leading_groups, num_shards * lane_groups
    )
    assigned_df = lookup_join(df, assignments, ["group"])
    numbered_df = with_row_numbers(
        stored(assigned_df, "placed-rows"), ["doc_id", "text_hash"], ["shard"]
    )
    return numbered_df.select("row.*", "shard", (col("position") - 1).alias("slot"))


def place_by_dot_product(loads: np.ndarray, residual: np.ndarray) -> np.ndarray:
    """Assign each load to a bin, in order. ``residual`` has one row of capacities per bin and is updated in place.

    The first dimension is a hard limit. A load that fits in no bin goes to the one with the most capacity left in
    that dimension.
    """
    bins = np.empty(len(loads), np.int32)
    for index, load in enumerate(loads):
        fits = residual[:, 0] >= load[0]
        bins[index] = np.argmax(
            np.where(fits, residual @ load, -np.inf) if fits.any() else residual[:, 0]
        )
        residual[bins[index]] -= load
    return bins


def _group_key(df: DataFrame, shard_bytes: float) -> Column:
    """Return the text hash, salted for groups larger than a shard. There are fewer such groups than shards."""
    sizes = df.groupBy("text_hash").agg(F.sum("size").alias("bytes"))
    key = col("text_hash")
    for text_hash, size in sizes.filter(col("bytes") > float(shard_bytes)).collect():
        salt = pmod(
            xxhash64("doc_id"), lit(int(_PIECES_PER_SHARD * size / shard_bytes))
        )
        key = when(
            col("text_hash") == text_hash, xxhash64("text_hash", salt)
        ).otherwise(key)
    return key


def _pack_groups(groups: pa.Table, residual: np.ndarray) -> pa.Table:
    groups = groups.sort_by("group")
    groups = groups.take(_packing_order(_to_load_matrix(groups)))
    bins = place_by_dot_product(_to_load_matrix(groups), residual)
    _rebalance_bytes(_to_load_matrix(groups), bins, residual)
    return pa.table({"group": groups["group"], "shard": bins})


def _packing_order(loads: np.ndarray) -> np.ndarray:
    """Return the indices of the loads in packing order.

    Sorting by size alone would exhaust the byte capacity before most rows were assigned. Instead, loads are grouped by
    dominant dimension and sorted largest first, and the groups are interleaved so that they progress at the same rate.
    """
    by_size = np.argsort(-loads.sum(axis=1), kind="stable")
    dominant_dims = loads[by_size].argmax(axis=1)
    sizes = loads[by_size].sum(axis=1)
    progress = np.zeros(len(loads))
    for dim in np.unique(dominant_dims):
        dim_sizes = sizes[dominant_dims == dim]
        progress[dominant_dims == dim] = (
            dim_sizes.cumsum() - dim_sizes
        ) / dim_sizes.sum()
    return by_size[np.argsort(progress, kind="stable")]


def _rebalance_bytes(loads: np.ndarray, bins: np.ndarray, residual: np.ndarray) -> None:
    """Swap loads between the bins with the least and most free byte capacity while that reduces the imbalance."""
    for _ in range(4 * len(residual)):
        fullest, emptiest = residual[:, 0].argmin(), residual[:, 0].argmax()
        bin_members = (np.flatnonzero(bins == bin_id) for bin_id in (fullest, emptiest))
        outgoing, incoming = (
            members[:: len(members) // _MAX_SWAP_CANDIDATES + 1]
            for members in bin_members
        )
        deltas = loads[outgoing, None] - loads[incoming]
        imbalance = residual[emptiest] - residual[fullest]
        costs = np.linalg.norm((imbalance - 2 * deltas) * _IMBALANCE_WEIGHTS, axis=2)
        if costs.min(initial=np.inf) >= np.linalg.norm(imbalance * _IMBALANCE_WEIGHTS):
            return
        out_idx, in_idx = np.unravel_index(costs.argmin(), costs.shape)
        bins[outgoing[out_idx]], bins[incoming[in_idx]] = emptiest, fullest
        residual[fullest] += deltas[out_idx, in_idx]
        residual[emptiest] -= deltas[out_idx, in_idx]


def _to_load_matrix(groups: pa.Table) -> np.ndarray:
    return np.column_stack([groups[name].to_numpy() for name in _LOAD_COLUMNS])


def _assign_groups_to_shards(
    groups: DataFrame, num_shards: int, leading_groups: int, lane_groups: int
) -> DataFrame:
    """Assign each group to a shard. Loads are expressed as fractions of one shard's capacity."""
    largest = (
        groups.orderBy(expr(" + ".join(_LOAD_COLUMNS)).desc(), "group")
        .limit(leading_groups)
        .toArrow()
    )
    residual = np.ones((num_shards, len(_LOAD_COLUMNS)))
    assigned_df = groups.sparkSession.createDataFrame(
        _pack_groups(largest, residual), _ASSIGNMENT_SCHEMA
    )
    free_capacity = np.maximum(residual, 1e-12)
    shares = free_capacity / free_capacity.sum(axis=0)

    def pack_bucket(bucket: pa.Table) -> pa.Table:
        return _pack_groups(
            bucket, shares * np.sort(_to_load_matrix(bucket), axis=0).sum(axis=0)
        )

    bucket_id = pmod("group", lit(groups.count() // lane_groups + 1))
    unassigned_df = groups.join(
        broadcast(assigned_df), "group", "left_anti"
    ).withColumn("lane", bucket_id)
    return (
        unassigned_df.groupBy("lane")
        .applyInArrow(pack_bucket, _ASSIGNMENT_SCHEMA)
        .union(assigned_df)
    )
