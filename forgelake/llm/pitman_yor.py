"""Fit a hierarchical Pitman-Yor bigram model (Teh, 2006) on the full vocabulary of a corpus.

In the Chinese restaurant process, each context word has a restaurant whose customers are the tokens that follow it.
Each table contributes one customer to a shared root restaurant, which backs off to a uniform distribution over the
vocabulary plus one unknown word. A Gibbs sweep resamples the bigram table counts per shard, using the root's predictive
probabilities from the previous sweep, and then resamples the root. Samples after burn-in are kept so that their
predictions can be averaged.

Nothing is pruned. Only the statistics of the bounded set of ranked words are broadcast; those of all other words are
joined to the shards that need them. Each sweep is checkpointed and is deterministic given the seed and the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, inline, lit, pmod

from forgelake.llm.arrays import factorize, lookup_sorted, pack, unpack
from forgelake.llm.bigrams import Ranks, count_bigrams, count_words
from forgelake.llm.frames import stored
from forgelake.llm.seating import sample_concentrations, sample_table_counts
from forgelake.sources.scratch import LoopState

_SEATING_SCHEMA = "shard bigint, pairs binary, sharing array<struct<key bigint, in_restaurant bigint, for_dish bigint>>"
_SAMPLE_SCHEMA = "own_tables bigint, appetite float, customers bigint, tables bigint"


@dataclass(frozen=True)
class SamplingConfig:
    """Model hyperparameters and Gibbs sampler settings.

    If ``discount`` is None, it is estimated for each level from the number of items seen once and twice.
    ``ranked_words`` limits the broadcast size, and ``shard_tokens`` limits how much data a task holds at a time.
    """

    discount: float | None = None
    strength: float = 100.0
    burn_in: int = 2
    samples: int = 3
    seed: int = 0
    ranked_words: int = 1 << 19
    shard_tokens: int = 1 << 20

    def __post_init__(self) -> None:
        if (
            self.samples < 1
            or self.strength <= 0
            or self.discount is not None
            and not 0 < self.discount < 1
        ):
            raise ValueError(
                "samples and strength must be positive, and discount between 0 and 1"
            )


class WordStats(NamedTuple):
    """Task-local lookup of word table ``columns``, with one row per ranked word and one for unknown words."""

    columns: Sequence[str]
    ranked: np.ndarray

    @classmethod
    def collect(
        cls, words: DataFrame, ranks: Ranks, defaults: dict[str, float]
    ) -> WordStats:
        """Collect the columns named in ``defaults``, which maps each to its value for out-of-vocabulary words."""
        table = words.filter("key >= 0").select("key", *defaults).toArrow()
        ranked = np.tile(
            np.array(list(defaults.values()), float), (len(ranks.ranks) + 1, 1)
        )
        for col_idx, name in enumerate(defaults):
            ranked[table["key"].to_numpy(), col_idx] = table[name].to_numpy()
        return cls(list(defaults), ranked)

    def of(self, keys: np.ndarray, unranked_stats: pa.Table) -> np.ndarray:
        """Look up ``keys``, returning one row per column. Unranked keys are read from ``unranked_stats``."""
        stats = self.ranked[np.maximum(keys, -1)]
        unranked_idx = np.flatnonzero(keys < 0)
        unranked_stats = unranked_stats.sort_by("key")
        row_idx = lookup_sorted(unranked_stats["key"].to_numpy(), keys[unranked_idx])
        for col_idx, name in enumerate(self.columns):
            stats[unranked_idx[row_idx >= 0], col_idx] = unranked_stats[
                name
            ].to_numpy()[row_idx[row_idx >= 0]]
        return np.ascontiguousarray(stats.T)


class PitmanYorModel(NamedTuple):
    """A fitted model, stored in the checkpoint directory.

    ``words`` holds each word's ``key`` and ``count`` and, for each sample ``i``, its root probability ``root_i`` and
    its backoff weight as a context, ``backoff_i``. ``unknown`` holds the defaults for out-of-vocabulary words.
    ``pairs`` holds packed (context, word, count) arrays; repeated bigrams also have table counts summed over samples.
    """

    words: DataFrame
    unknown: dict[str, float]
    pairs: DataFrame
    ranks: Ranks
    shards: int
    tokens: int
    vocabulary: int
    discount: float
    sampling: SamplingConfig


def fit_pitman_yor(
    docs: DataFrame, config: SamplingConfig = SamplingConfig()
) -> PitmanYorModel:
    """Fit the model on the ``text`` column.

    Null text is treated as empty, and rows are not deduplicated. Empty input gives a model with only the unknown word.
    """
    words, ranks = count_words(docs, config.ranked_words)
    corpus_stats = words.selectExpr(
        "coalesce(sum(count), 0)",
        "count(*)",
        "count_if(count = 1)",
        "count_if(count = 2)",
    )
    tokens, vocab_size, *rare_words = corpus_stats.first()
    num_shards = tokens // config.shard_tokens + 1
    bigrams = count_bigrams(docs, ranks, num_shards)
    rare_bigrams = bigrams.selectExpr(
        "sum(IF(repeated, 0, n_pairs))", "sum(n_twice)"
    ).first()
    discount, root_discount = (
        config.discount or _estimate_discount(*counts)
        for counts in (rare_bigrams, rare_words)
    )

    repeated = bigrams.filter("repeated")
    seating_state = LoopState("seating")
    unranked_keys = stored(
        repeated.select("shard", explode(_unranked_word_keys("pairs")).alias("key")),
        "unranked-words",
    )
    root = _RootRestaurant(words, tokens, vocab_size, discount, root_discount, config)
    for sweep in range(config.burn_in + config.samples):
        stats = WordStats.collect(root.words, ranks, {"appetite": 1.0, "root": 1.0})
        unranked_df = unranked_keys.join(
            root.words.select("key", *stats.columns), "key"
        )
        repeated = stored(
            _resample_bigram_tables(
                repeated, unranked_df, stats, discount, config, sweep
            ),
            seating_state,
        )
        root.reseat(repeated.select(inline("sharing")), keep=sweep >= config.burn_in)

    packed_bigrams = (
        bigrams.filter("NOT repeated")
        .select("shard", "pairs")
        .union(repeated.select("shard", "pairs"))
    )
    words = root.words.select("key", *root.unknown)
    return PitmanYorModel(
        words,
        root.unknown,
        packed_bigrams,
        ranks,
        num_shards,
        tokens,
        vocab_size,
        discount,
        config,
    )


def _estimate_discount(n_once: int | None, n_twice: int | None) -> float:
    """Return the leave-one-out estimate of Ney, Essen and Kneser (1994), clamped away from 0 and 1."""
    return min(max(n_once / (n_once + 2 * n_twice), 0.1), 0.95) if n_once else 0.5


def _unranked_word_keys(column: str) -> Column:
    def extract_keys(blobs: pa.Array) -> pa.Array:
        bigram_keys = (unpack(blob.as_py())[:2] for blob in blobs)
        return pa.array(
            [np.unique(keys[keys < 0]) for keys in bigram_keys], pa.list_(pa.int64())
        )

    return arrow_udf(extract_keys, "array<bigint>")(column)


def _resample_bigram_tables(
    bigrams: DataFrame,
    unranked_df: DataFrame,
    stats: WordStats,
    discount: float,
    config: SamplingConfig,
    sweep: int,
) -> DataFrame:
    """Resample the table counts of all repeated bigrams. A bigram seen once always has exactly one table.

    ``sharing`` holds customers minus tables for each word, as a context (``in_restaurant``) and as a target
    (``for_dish``).
    """

    def resample_shard(shard: pa.Table, unranked_stats: pa.Table) -> pa.Table:
        contexts, targets, customers, *table_sums = unpack(shard["pairs"][0].as_py())
        keys, codes = factorize(np.append(contexts, targets))
        (context_idx, target_idx), (concentrations, root_probs) = np.split(
            codes, 2
        ), stats.of(keys, unranked_stats)
        rng = np.random.default_rng([config.seed, sweep + 1, shard["shard"][0].as_py()])
        tables = sample_table_counts(
            customers,
            concentrations[context_idx] * root_probs[target_idx],
            discount,
            rng,
        )

        shared = (
            np.bincount(idx, customers - tables, len(keys)).astype(np.int64)
            for idx in (context_idx, target_idx)
        )
        by_word = pa.StructArray.from_arrays(
            [keys, *shared], ["key", "in_restaurant", "for_dish"]
        )
        sharing = pa.ListArray.from_arrays([0, len(keys)], by_word)
        blob = pack(
            contexts,
            targets,
            customers,
            sum(table_sums) + tables * (sweep >= config.burn_in),
        )
        return pa.table({"shard": shard["shard"], "pairs": [blob], "sharing": sharing})

    shards = bigrams.select("shard", "pairs").groupBy("shard")
    return shards.cogroup(unranked_df.groupBy("shard")).applyInArrow(
        resample_shard, _SEATING_SCHEMA
    )


class _RootRestaurant:
    """Per-word sampler state across sweeps: the root's table counts and each context's auxiliary concentration."""

    def __init__(
        self,
        words: DataFrame,
        tokens: int,
        vocab_size: int,
        discount: float,
        root_discount: float,
        config: SamplingConfig,
    ):
        self._vocabulary = vocab_size
        self._sampling = config
        self._state = LoopState("words")
        self._discount = discount
        self._root_discount = root_discount
        self._tables = vocab_size
        self._random = np.random.default_rng(config.seed)
        self.unknown = {"count": 0.0}
        # Initialize with one table per customer.
        initial_cols = {
            "appetite": config.strength + discount * col("count"),
            "root": col("count") / max(tokens, 1),
        }
        self.words = stored(words, self._state).withColumns(initial_cols)

    def reseat(self, sharing: DataFrame, keep: bool) -> None:
        """Resample the root given the contexts' current table counts, and record the sample if ``keep`` is set."""
        strength = self._sampling.strength
        root_discount = self._root_discount
        words = stored(self._drawn(sharing), self._state)
        customers, self._tables = (
            total or 0
            for total in words.agg(F.sum("customers"), F.sum("tables")).first()
        )
        oov_prob = (
            (strength + root_discount * self._tables)
            / (strength + customers)
            / (self._vocabulary + 1)
        )
        root_prob = (col("customers") - root_discount * col("tables")) / (
            strength + customers
        ) + oov_prob
        self.words = words.withColumn("root", root_prob)
        if keep:
            sample_idx = len(self.unknown) // 2
            backoff = (strength + self._discount * col("own_tables")) / (
                strength + col("count")
            )
            self.words = self.words.withColumns(
                {f"root_{sample_idx}": root_prob, f"backoff_{sample_idx}": backoff}
            )
            self.unknown |= {
                f"root_{sample_idx}": oov_prob,
                f"backoff_{sample_idx}": 1.0,
            }

    def _drawn(self, sharing: DataFrame) -> DataFrame:
        strength = self._sampling.strength
        discount = self._discount
        root_discount = self._root_discount
        rate = sample_concentrations(
            self._tables, root_discount, strength, self._random
        ) / (self._vocabulary + 1)
        seed = int(self._random.integers(1 << 62))

        def resample_partition(words: pa.Table, shared: pa.Table) -> pa.Table:
            rng = np.random.default_rng([seed, words["part"][0].as_py()])
            words = words.drop_columns("part").sort_by("key")
            context_tables, customers = np.tile(words["count"].to_numpy(), (2, 1))
            row_idx = lookup_sorted(words["key"].to_numpy(), shared["key"].to_numpy())
            context_tables[row_idx] -= shared["in_restaurant"].to_numpy()
            customers[row_idx] -= shared["for_dish"].to_numpy()
            sampled_cols = {
                "own_tables": context_tables,
                "appetite": sample_concentrations(
                    context_tables, discount, strength, rng
                ).astype(np.float32),
                "customers": customers,
                "tables": sample_table_counts(
                    customers, np.full(len(customers), rate), root_discount, rng
                ),
            }
            return pa.table(dict(zip(words.column_names, words.columns)) | sampled_cols)

        words_df = self.words.select("key", *self.unknown)
        totals = sharing.groupBy("key").agg(
            *(F.sum(name).alias(name) for name in ("in_restaurant", "for_dish"))
        )
        partition_key = pmod(
            "key", lit(16 * self._vocabulary // self._sampling.shard_tokens + 1)
        )
        left, right = (
            df.withColumn("part", partition_key).groupBy("part")
            for df in (words_df, totals)
        )
        return left.cogroup(right).applyInArrow(
            resample_partition,
            f"{words_df.schema.toNullable().toDDL()}, {_SAMPLE_SCHEMA}",
        )
