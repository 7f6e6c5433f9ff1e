"""Perplexity scoring with a :mod:`forgelake.llm.pitman_yor` model that is too large to broadcast.

Texts are stored as blocks of tokens. Each block sends lookup requests for its distinct bigrams to the model's shards,
and is then scored using the responses and the statistics of its unranked words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, monotonically_increasing_id

from forgelake.llm.arrays import (
    lengths_to_offsets,
    pack,
    segment_sums,
    stable_argsort,
    to_list_array,
    unpack,
)
from forgelake.llm.bigrams import (
    BLOCK_BYTES,
    Block,
    Ranks,
    hash_bigrams,
    tokenize_block,
)
from forgelake.llm.frames import stored
from forgelake.llm.parcels import (
    PARCEL,
    shuffle_messages,
    pack_messages,
    unpack_messages,
)
from forgelake.llm.pitman_yor import PitmanYorModel, WordStats
from forgelake.llm.text import slice_batches

_BLOCK_SCHEMA = "doc_ids array<bigint>, n_tokens bigint, keys binary, tokens binary, lengths binary, unranked array<bigint>"
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


def score_texts(docs: DataFrame, model: PitmanYorModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

    ``score`` is the log10 probability of the text including its end token, with each token's probability averaged over
    the sampled seating arrangements. ``base_score`` is the equivalent under a unigram model with add-one smoothing, and
    ``n_known`` counts the tokens seen in training. Null text is treated as empty and has one token. Null and duplicate
    ids are preserved, empty input gives empty output, and other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    tokenized = texts.mapInArrow(partial(_tokenize, model.ranks), _BLOCK_SCHEMA)
    blocks = stored(
        tokenized.withColumn("block", monotonically_increasing_id()), "token-blocks"
    )

    bigram_counts = stored(
        _lookup_bigram_counts(blocks, model).withColumnRenamed("route", "block"),
        "pair-answers",
    )
    blocks_with_counts = blocks.drop("unranked").unionByName(
        bigram_counts, allowMissingColumns=True
    )
    unranked_stats = blocks.select("block", explode("unranked").alias("key")).join(
        model.words, "key"
    )
    scores = stored(
        _score_blocks(
            blocks_with_counts, stored(unranked_stats, "word-answers"), model
        ),
        "scores",
    )
    return scores.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))


def _tokenize(
    ranks: Ranks, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, BLOCK_BYTES):
        block = tokenize_block(batch, ranks)
        unranked = block.keys[block.keys < 0]
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays(
                    [0, batch.num_rows], batch["doc_id"]
                ),
                "n_tokens": [len(block.tokens)],
                "keys": [pack(block.keys)],
                "tokens": [pack((block.tokens - len(unranked)) % len(block.keys))],
                "lengths": [pack(block.lengths)],
                "unranked": to_list_array(unranked, np.array([0, len(unranked)])),
            }
        )


def _deserialize_block(table: pa.Table | pa.RecordBatch, row: int) -> Block:
    """Decode a block from :func:`_tokenize`, which numbers tokens from the first ranked word to keep most ids small."""
    keys, tokens, lengths = (
        unpack(table[name][row].as_py())[0] for name in Block._fields
    )
    return Block(keys, (tokens + np.searchsorted(keys, 0)) % len(keys), lengths)


def _lookup_bigram_counts(blocks: DataFrame, model: PitmanYorModel) -> DataFrame:
    """Return messages with (block, shard, customer count, summed table count) for each block's distinct bigrams.

    If the input is much larger than the training corpus, each shard is replicated to spread the load.
    """
    n_blocks, n_tokens = blocks.selectExpr(
        "count(*)", "coalesce(sum(n_tokens), 0)"
    ).first()
    copies = max(1, n_tokens // (model.shards * model.sampling.shard_tokens))
    requests = blocks.drop("doc_ids", "unranked").mapInArrow(
        partial(_emit_lookup_requests, model.shards, copies), PARCEL
    )
    requests_by_route = shuffle_messages(requests, model.shards * copies).groupBy(
        "route"
    )
    shards = model.pairs.selectExpr(
        "pairs",
        f"explode(sequence(shard * {copies}, (shard + 1) * {copies} - 1)) route",
    )
    cogrouped = requests_by_route.cogroup(shards.groupBy("route"))
    return shuffle_messages(
        cogrouped.applyInArrow(
            lambda shard_requests, shard: _serve_lookup_requests(
                shard_requests, shard, n_blocks
            ),
            PARCEL,
        ),
        n_blocks,
    )


def _emit_lookup_requests(
    shards: int, copies: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, block_id in enumerate(batch["block"].to_pylist()):
            block = _deserialize_block(batch, row)
            replica = np.random.default_rng(block_id).integers(copies)
            codes, _ = np.unique(block.pair_codes(), return_counts=True)
            shard_ids, contexts, words = block.pairs(codes, shards)
            columns = [
                shard_ids * copies + replica,
                np.full(len(codes), block_id),
                contexts,
                words,
            ]
            yield from pack_messages(columns, shards * copies).to_batches()


def _serve_lookup_requests(
    requests: pa.Table, shard: pa.Table, n_blocks: int
) -> pa.Table:
    """Return the customer and summed table counts of the requested bigrams. Bigrams seen once report zero tables."""
    if not requests.num_rows:
        return requests
    hashes = [np.zeros(0, np.uint64)]
    count_chunks = []
    for contexts, words, customers, *tables in map(unpack, shard["pairs"].to_pylist()):
        hashes.append(hash_bigrams(contexts, words))
        count_chunks.append([customers, *(tables or [0 * customers])])
    counts = np.concatenate([*count_chunks, [[0], [0]]], axis=1)
    routes, block_ids, contexts, words = unpack_messages(requests)
    indices = (
        pc.index_in(hash_bigrams(contexts, words), pa.array(np.concatenate(hashes)))
        .fill_null(-1)
        .to_numpy()
    )
    return pack_messages([block_ids, routes, *counts.take(indices, axis=1)], n_blocks)


def _discounted_counts(
    responses: pa.Table, discount: float, n_samples: int
) -> np.ndarray:
    """Return each bigram's customer count minus ``discount`` times its mean table count, in (shard, request) order."""
    _, shard_ids, customers, tables = unpack_messages(responses)
    return (
        customers - discount * np.where(customers > 1, tables / n_samples, customers)
    )[stable_argsort(shard_ids)]


def _score_blocks(
    blocks_with_counts: DataFrame, unranked_stats: DataFrame, model: PitmanYorModel
) -> DataFrame:
    word_stats = WordStats.collect(model.words, model.ranks, model.unknown)
    shards = model.shards
    discount = model.discount
    sampling = model.sampling
    base_total = model.tokens + model.vocabulary + 1

    def score_block(block_rows: pa.Table, unranked_rows: pa.Table) -> pa.Table:
        row = pc.index(block_rows["keys"].is_valid(), True).as_py()
        block = _deserialize_block(block_rows, row)
        codes, bigram_indices = np.unique(block.pair_codes(), return_inverse=True)
        discounted = np.empty(len(codes))
        discounted[stable_argsort(block.pairs(codes, shards)[0])] = _discounted_counts(
            block_rows, discount, sampling.samples
        )

        context, word = np.divmod(codes, len(block.keys))
        counts, *samples = word_stats.of(block.keys, unranked_rows)
        probabilities = discounted / (sampling.strength + counts[context])
        for root, backoff in zip(samples[::2], samples[1::2]):
            probabilities += backoff[context] * root[word] / sampling.samples
        offsets = lengths_to_offsets(block.lengths)
        return pa.table(
            {
                "doc_id": block_rows["doc_ids"][row].values,
                "n_tokens": block.lengths,
                "n_known": segment_sums(
                    (counts > 0).astype(np.int64)[block.tokens], offsets
                ),
                "base_score": segment_sums(
                    np.log10((counts + 1) / base_total)[block.tokens], offsets
                ),
                "score": segment_sums(np.log10(probabilities)[bigram_indices], offsets),
            }
        )

    return (
        blocks_with_counts.groupBy("block")
        .cogroup(unranked_stats.groupBy("block"))
        .applyInArrow(score_block, _SCORES_SCHEMA)
    )
