"""Turn raw documents into balanced training shards using five stages from :mod:`forgelake.llm`.

Each stage takes the Spark session, the previous stage's output, and the data directory, which also contains the
``labels`` and ``benchmark`` tables. The first four stages only filter rows and leave the columns unchanged. All stages
accept nulls in any column, empty texts and empty tables, and never truncate long texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgelake.llm.decontamination import drop_leaks
from forgelake.llm.frames import stored
from forgelake.llm.jaccard_join import drop_near_duplicates
from forgelake.llm.mixing import sample_mixture
from forgelake.llm.queries import SHARDS, read_corpus_table
from forgelake.llm.sharding import pack_shards, with_load_metrics
from forgelake.llm.toxicity import drop_toxic, fit_toxicity
from forgelake.sources.scratch import LoopState


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a weakly supervised classifier. Null and empty texts are kept."""
    return drop_toxic(
        docs, fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id in each group. Texts with no words are always kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, even with its values changed. Null and empty texts are kept."""
    return drop_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, flattening the source, language and topic distributions. Null is its own category."""
    return sample_mixture(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the ``size``, ``n_tokens``, ``text_hash``, ``shard`` and ``slot`` columns, keeping every row."""
    return pack_shards(with_load_metrics(docs), SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is checkpointed as Parquet and read back."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoint_state = LoopState("corpus")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), checkpoint_state)
    return docs
