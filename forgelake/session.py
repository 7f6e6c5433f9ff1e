"""Spark session settings and small helpers for running jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

# Split skewed join partitions even if that adds a shuffle downstream.
SKEW_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression slows query planning for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A warehouse run generates several hundred classes, and recurring runs and streams reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    **SKEW_SETTINGS,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("forgelake").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting unless it is already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if it is disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent jobs concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame through Arrow, so it needs no Python workers and has a known size."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type)
