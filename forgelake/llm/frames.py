"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from forgelake.llm.text import SLICE_BYTES, slice_batches
from forgelake.operators.ranking import top_per_group
from forgelake.session import SKEW_SETTINGS, set_defaults
from forgelake.sources.scratch import LoopState, materialize

BROADCAST_KEYS = 1_000_000

# Texts are long, so limit the Arrow batches sent to Python workers by bytes rather than row count.
_SETTINGS = {
    **SKEW_SETTINGS,
    "spark.sql.execution.arrow.maxBytesPerBatch": str(12 << 20),
}
_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Sample about this many rows per salt bucket, so a large class is spread across many tasks.
_LANE_ROWS = 16


@contextmanager
def _shuffle_file_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_DROP_SHUFFLE_FILES)
    spark.conf.set(_DROP_SHUFFLE_FILES, "true")
    try:
        yield
    finally:
        spark.conf.set(_DROP_SHUFFLE_FILES, previous_value)


def stored(rows: DataFrame, target: str | LoopState) -> DataFrame:
    """Materialize ``rows`` in the shared checkpoint directory and clean up shuffle files that are no longer needed.

    ``target`` is either a label for a new table or the loop state to replace.
    """
    set_defaults(rows.sparkSession, _SETTINGS)
    with _shuffle_file_cleanup(rows.sparkSession):
        return (
            materialize(rows, target)
            if isinstance(target, str)
            else target.advance(rows)
        )


def map_text_column(
    func: Callable[[pa.Array], pa.Array | np.ndarray],
    kind: str,
    size: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF with return type ``kind``, in chunks of about ``size`` bytes."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = [
            func(chunk["text"])
            for chunk in slice_batches([pa.record_batch({"text": texts})], size)
        ]
        return pa.concat_arrays(
            [
                result if isinstance(result, pa.Array) else pa.array(result)
                for result in results
            ]
        )

    return arrow_udf(apply_in_chunks, kind)(col("text").cast("string"))


def row_key() -> Column:
    """Return a 64-bit document hash key that tolerates null or duplicate IDs. Duplicate rows share a key."""
    return xxhash64("doc_id", "text")


def filter_by_key(
    rows: DataFrame, key: Column, keys: DataFrame, keep: bool
) -> DataFrame:
    """Keep or drop the rows whose ``key`` is in the materialized single-column table ``keys``.

    Up to ``BROADCAST_KEYS`` keys are broadcast to avoid shuffling ``rows``. Above that, both sides are shuffled.
    """
    key_name = f"key_{uuid4().hex}"
    lookup_df = (
        broadcast(keys.toDF(key_name))
        if keys.count() <= BROADCAST_KEYS
        else keys.toDF(key_name)
    )
    return rows.join(
        lookup_df, key == col(key_name), "left_semi" if keep else "left_anti"
    )


def sample_per_class(
    rows: DataFrame, class_columns: Sequence[str], count: int
) -> DataFrame:
    """Return a deterministic stratified sample of at most ``count`` rows per class, selected by their hash ``key``."""
    num_buckets = -(-count // _LANE_ROWS)
    salted_df = rows.withColumn("lane", pmod("key", lit(num_buckets)))
    return top_per_group(
        salted_df, [*class_columns, "lane"], ["key"], count // num_buckets
    ).select(rows.columns)


def sample_by_language(docs: DataFrame, max_texts: int, max_bytes: int) -> DataFrame:
    """Return a deterministic training sample of distinct, untruncated texts as ``lang`` and ``text``.

    Both budgets are split equally across languages, and each language includes the text that exhausts its byte budget.
    Sampling runs on hashes, so only the selected texts are shuffled.
    """
    num_languages = max(docs.select("lang").distinct().count(), 1)
    if num_languages > max_texts:
        raise ValueError(
            f"a sample of {max_texts} texts cannot cover {num_languages} languages"
        )
    texts = docs.select("lang", "text").filter(col("text") != "")
    key = xxhash64("lang", "text")
    text_sizes = texts.select(
        "lang", key.alias("key"), octet_length("text").alias("size")
    ).distinct()
    preceding_bytes = F.sum("size").over(
        Window.partitionBy("lang").orderBy("key")
    ) - col("size")
    candidates = sample_per_class(
        text_sizes, ["lang"], max_texts // num_languages
    ).withColumn("before", preceding_bytes)
    sampled_keys = stored(
        candidates.filter(col("before") * num_languages < max_bytes).select("key"),
        "sample-keys",
    )
    return filter_by_key(texts, key, sampled_keys, keep=True).distinct()
