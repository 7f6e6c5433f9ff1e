"""Shuffle large numbers of small records, such as bigrams and shingles, as compressed messages instead of rows.

A record is a few integers, the first of which is its target id. Each task packs its records into one message per
target. With more than ``FAN_OUT`` targets those messages would shrink to single records, so each message then covers
many targets, and intermediate shuffle hops merge and re-split them. One hop supports 4 million targets, and two
support 8 billion.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from forgelake.llm.arrays import mix64, pack, group_indices_by_key, unpack

PARCEL = "route bigint, payload binary"
FAN_OUT = 2048


def pack_messages(
    columns: list[np.ndarray] | np.ndarray, n_targets: int, hop: int = 0
) -> pa.Table:
    """Pack columnar records into ``PARCEL`` rows. Target ids must be non-negative; ``n_targets`` may be approximate."""
    routes = columns[0]
    if route_counts := _routes_per_hop(n_targets)[hop:]:
        routes = mix64(routes.astype(np.uint64)) % np.uint64(route_counts[0])
    payloads = {
        route: pack(*(column[rows] for column in columns))
        for route, rows in group_indices_by_key(routes)
    }
    return pa.table(
        {
            "route": pa.array(payloads, pa.int64()),
            "payload": pa.array(payloads.values(), pa.binary()),
        }
    )


def shuffle_messages(messages: DataFrame, n_targets: int) -> DataFrame:
    """Shuffle messages until each ``route`` is a target id. Each intermediate task handles about one target's data.

    Records packed for the same target by a single :func:`pack_messages` call keep their order.
    """
    for hop, n_routes in enumerate(_routes_per_hop(n_targets), 1):
        salt = pmod(xxhash64("payload"), lit(n_targets // n_routes)).alias("lane")
        messages = _shuffle_hop(messages.select("*", salt), n_targets, hop)
    return messages


def unpack_messages(messages: pa.Table) -> np.ndarray:
    """Unpack one or more messages into an array of shape ``(n_columns, n_records)``."""
    return np.concatenate(
        [unpack(payload.as_py()) for payload in messages["payload"].drop_null()], axis=1
    )


def _shuffle_hop(messages: DataFrame, n_targets: int, hop: int) -> DataFrame:
    return messages.groupBy("route", "lane").applyInArrow(
        lambda group: pack_messages(unpack_messages(group), n_targets, hop), PARCEL
    )


def _routes_per_hop(n_targets: int) -> list[int]:
    """Return the number of routes into each hop. Each count divides the next, so routes split but never merge."""
    route_counts = []
    while FAN_OUT ** (len(route_counts) + 1) < n_targets:
        route_counts.append(FAN_OUT ** (len(route_counts) + 1))
    return route_counts
