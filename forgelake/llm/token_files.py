"""Read and write token files: a corpus's token ids as one stream in document order, packed with Simple-8b.

A directory contains ``segments`` and ``parts``. Both use Spark's Parquet writer, so any file system is supported and
task retries leave no duplicate output. A segment is a run of whole documents: their ids and lengths, plus the four
byte strings of :mod:`forgelake.llm.simple8b`. ``parts`` records the stream offset of each segment file. It is written
last, so it also serves as the completion marker.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, octet_length, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forgelake.llm import simple8b
from forgelake.llm.arrays import lengths_to_offsets
from forgelake.llm.text import slice_batches
from forgelake.llm.tokenizing import CachingTokenizer
from forgelake.operators.joins import broadcast_if_small
from forgelake.session import set_defaults
from forgelake.sources.files import escape_glob

_SEGMENT_SCHEMA = (
    "position bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, "
    + ", ".join(f"{name} binary" for name in simple8b.LAYOUT)
)
_SEGMENT_TEXT_BYTES = 2 << 20

# Texts and segments are large, so limit Arrow batches by byte size rather than row count.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 0,
    text_bytes_per_file: int = 64 << 20,
) -> None:
    """Tokenize each ``text`` without truncation, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    A null text is treated as empty and produces only ``end_id``. Null document ids sort first, ties are broken by text
    hash, and duplicate rows are preserved. Special-token strings within a text are encoded as ordinary text. Empty
    input produces an empty stream, and other columns are ignored. Fails if ``path`` already contains token files.
    """
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    set_defaults(spark, _SMALL_BATCH_CONF)
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    min_partitions = min(
        spark.sparkContext.defaultParallelism, text_bytes // _SEGMENT_TEXT_BYTES + 1
    )
    n_partitions = max(min_partitions, text_bytes // text_bytes_per_file)
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_texts = texts.repartitionByRange(
        n_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)

    schema = to_arrow_schema(StructType.fromDDL(_SEGMENT_SCHEMA))
    encode = partial(
        _encode_part, Path(tokenizer_path).read_text(encoding="utf-8"), end_id, schema
    )
    segments = sorted_texts.mapInArrow(encode, _SEGMENT_SCHEMA).withColumn(
        "part", spark_partition_id()
    )
    row_group_options = {
        "parquet.block.size": str(8 << 20),
        "parquet.page.size.row.check.min": "1",
    }
    segments.write.options(compression="none", **row_group_options).parquet(
        f"{path}/segments"
    )

    part_sizes = (
        _read_segments(spark, path).groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    )
    part_start = F.sum("n_ids").over(Window.orderBy("part")) - col("n_ids")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_token_files(
    spark: SparkSession, path: str, start: int = 0, stop: int | None = None
) -> DataFrame:
    """Read one row per document: ``doc_id``, stream offset ``start``, ``n_tokens`` and ``ids`` (little-endian uint32).

    Only documents whose stream offset is in ``[start, stop)`` are returned, and only their blocks are decoded.
    """
    set_defaults(spark, _SMALL_BATCH_CONF)
    stop = np.iinfo(np.int64).max if stop is None else stop
    parts = spark.read.schema("part int, part_start bigint").parquet(
        escape_glob(f"{path}/parts")
    )
    segments = _read_segments(spark, path).join(broadcast_if_small(parts), "part")
    segments = segments.withColumn("position", expr("part_start + position"))
    overlapping = segments.where(
        (col("position") < stop) & (expr("position + n_ids") > start)
    )
    return overlapping.mapInArrow(
        partial(_decode_segments, start, stop),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_SEGMENT_SCHEMA}, part int").parquet(
        escape_glob(f"{path}/segments")
    )


def _encode_part(
    definition: str, end_id: int, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = CachingTokenizer(definition)
    position = 0
    for batch in slice_batches(batches, _SEGMENT_TEXT_BYTES):
        ids, offsets = tokenizer.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        packed = simple8b.encode(ids)._asdict()
        segment = {
            name: packed[name].astype(dtype).tobytes()
            for name, dtype in simple8b.LAYOUT.items()
        }
        segment |= {"position": position, "n_ids": len(ids)}
        segment |= {
            "doc_ids": batch["doc_id"].to_pylist(),
            "lengths": np.diff(offsets) + 1,
        }
        yield pa.RecordBatch.from_pylist([segment], schema)
        position += len(ids)


def _decode_segments(
    start: int, stop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            packed = {
                name: np.frombuffer(batch[name][row].as_py(), dtype)
                for name, dtype in simple8b.LAYOUT.items()
            }
            position = batch["position"][row].as_py()
            offsets = lengths_to_offsets(batch["lengths"][row].values.to_numpy())
            start_doc, stop_doc = np.searchsorted(
                position + offsets[:-1], [start, stop]
            )
            offsets = offsets[start_doc : stop_doc + 1]
            ids = simple8b.decode(
                simple8b.PackedIds(**packed), offsets[0], offsets[-1]
            ).astype("<u4", copy=False)
            buffers = [
                None,
                pa.py_buffer((4 * (offsets - offsets[0])).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_ids"][row].values[start_doc:stop_doc],
                    "start": position + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.Array.from_buffers(
                        pa.binary(), stop_doc - start_doc, buffers
                    ),
                }
            )
