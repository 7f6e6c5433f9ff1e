"""Count and look up corpus bigrams using compressed payloads instead of one row per bigram.

Text is split on ASCII whitespace, with A to Z lowercased. A boundary token ends each text and serves as the context of
its first word. The most frequent words are keyed by rank, and all others by their hash with the sign bit set: ranks
compress well, and the frequent vocabulary is small enough to broadcast. Bigrams are sharded by their own hash and each
text block emits a bigram only once, so a hot word or bigram cannot cause task skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count

from forgelake.llm.arrays import (
    GOLDEN_GAMMA,
    representative_indices,
    factorize,
    lookup_sorted,
    mix64,
    pack,
)
from forgelake.llm.frames import stored
from forgelake.llm.parcels import (
    PARCEL,
    shuffle_messages,
    pack_messages,
    unpack_messages,
)
from forgelake.llm.text import hash_strings, slice_batches, word_hashes

BLOCK_BYTES = 6 << 20

_BOUNDARY_HASH = int(hash_strings([" "]).view(np.int64)[0])
_SIGN = np.iinfo(np.int64).min


class Ranks(NamedTuple):
    """Lookup table from the sorted ``hashes`` of frequent words to their frequency ``ranks``."""

    hashes: np.ndarray
    ranks: np.ndarray

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Return each word's key: its rank if it has one, otherwise its hash with the sign bit set."""
        indices = lookup_sorted(self.hashes, hashes)
        return np.where(indices >= 0, self.ranks[indices], hashes | _SIGN)


class Block(NamedTuple):
    """A tokenized batch of texts: sorted word ``keys``, ``tokens`` as indices into them, and per-text ``lengths``."""

    keys: np.ndarray
    tokens: np.ndarray
    lengths: np.ndarray

    def pair_codes(self) -> np.ndarray:
        """Encode bigrams as ``context * len(keys) + token``. The final boundary token is the first token's context."""
        return np.roll(self.tokens, 1) * len(self.keys) + self.tokens

    def pairs(self, codes: np.ndarray, shards: int) -> list[np.ndarray]:
        """Return the shard ID, context key and word key of each encoded bigram."""
        contexts, words = (
            self.keys[indices] for indices in np.divmod(codes, len(self.keys))
        )
        return [
            (hash_bigrams(contexts, words) % np.uint64(shards)).view(np.int64),
            contexts,
            words,
        ]


def hash_bigrams(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each (context, word) key pair."""
    return mix64(mix64(contexts.view(np.uint64) + GOLDEN_GAMMA) + words.view(np.uint64))


def tokenize_block(batch: pa.RecordBatch, ranks: Ranks) -> Block:
    """Tokenize the ``text`` column of a batch. Null text is treated as empty and yields only a boundary token."""
    hashes, lengths = _token_hashes(batch)
    unique_hashes, codes = factorize(hashes)
    keys, key_indices = np.unique(ranks.keys(unique_hashes), return_inverse=True)
    return Block(keys, key_indices[codes], lengths)


def count_words(docs: DataFrame, max_ranked_words: int) -> tuple[DataFrame, Ranks]:
    """Return each distinct token's ``key`` and ``count``, and the ranks of the ``max_ranked_words`` most frequent."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, BLOCK_BYTES):
            hashes, counts = np.unique(_token_hashes(batch)[0], return_counts=True)
            yield pa.record_batch({"hash": hashes, "count": counts})

    partial_counts = docs.select(col("text").cast("string")).mapInArrow(
        count_partition, "hash bigint, count bigint"
    )
    counts = stored(
        partial_counts.groupBy("hash").agg(F.sum("count").alias("count")), "word-counts"
    )
    ranks = _rank_words(counts, max_ranked_words)
    key_udf = arrow_udf(
        lambda hashes: pa.array(ranks.keys(hashes.to_numpy())), "bigint"
    )
    return counts.select(key_udf("hash").alias("key"), "count"), ranks


def count_bigrams(docs: DataFrame, ranks: Ranks, shards: int) -> DataFrame:
    """Count bigrams, returning two rows per ``shard``: one for singletons and one for ``repeated`` bigrams.

    The ``pairs`` payload packs the contexts, words and counts of ``n_pairs`` bigrams, of which ``n_twice`` occur
    exactly twice.
    """
    texts = docs.select(col("text").cast("string"))
    messages = shuffle_messages(
        texts.mapInArrow(partial(_emit_partial_counts, ranks, shards), PARCEL), shards
    )
    schema = (
        "shard bigint, repeated boolean, n_pairs bigint, n_twice bigint, pairs binary"
    )
    return stored(
        messages.groupBy("route").applyInArrow(_merge_counts, schema), "pair-counts"
    )


def _token_hashes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    chunks = [word_hashes(chunk["text"]) for chunk in slice_batches([batch])]
    hashes = [
        np.insert(chunk.values.view(np.int64), chunk.offsets[1:], _BOUNDARY_HASH)
        for chunk in chunks
    ]
    return np.concatenate(hashes), np.concatenate(
        [np.diff(chunk.offsets) + 1 for chunk in chunks]
    )


def _rank_words(counts: DataFrame, limit: int) -> Ranks:
    """Rank the boundary token first, then up to ``limit`` words by descending frequency.

    The histogram is safe to collect because N tokens have at most sqrt(2N) distinct counts.
    """
    histogram = (
        counts.groupBy("count")
        .agg(count("*").alias("words"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    excluded_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"].to_numpy()) > limit
    ]
    frequent_words = counts.filter(
        (col("count") > int(excluded_counts.max(initial=0)))
        & (col("hash") != _BOUNDARY_HASH)
    )
    ranked_words = frequent_words.toArrow().sort_by(
        [("count", "descending"), ("hash", "ascending")]
    )
    hashes = np.append(_BOUNDARY_HASH, ranked_words["hash"].to_numpy())
    return Ranks(np.sort(hashes), np.argsort(hashes).astype(np.int32))


def _emit_partial_counts(
    ranks: Ranks, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, BLOCK_BYTES):
        block = tokenize_block(batch, ranks)
        codes, counts = np.unique(block.pair_codes(), return_counts=True)
        yield from pack_messages(
            [*block.pairs(codes, shards), counts], shards
        ).to_batches()


def _merge_counts(parcels: pa.Table) -> pa.Table:
    shard_ids, contexts, words, counts = unpack_messages(parcels)
    _, bigram_ids = factorize(hash_bigrams(contexts, words))
    unique_indices = representative_indices(bigram_ids)
    counts = np.bincount(bigram_ids, counts).astype(np.int64)
    contexts = contexts[unique_indices]
    words = words[unique_indices]
    rows = []
    for is_repeated in (False, True):
        indices = np.flatnonzero((counts > 1) == is_repeated)
        indices = indices[np.lexsort((words[indices], contexts[indices]))]
        stats = {"n_pairs": len(indices), "n_twice": int((counts[indices] == 2).sum())}
        payload = pack(contexts[indices], words[indices], counts[indices])
        rows.append(
            {"shard": shard_ids[0], "repeated": is_repeated, **stats, "pairs": payload}
        )
    return pa.Table.from_pylist(rows)
