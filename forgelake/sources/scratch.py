"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from forgelake.sources.files import Folder, escape_glob

# Skip the _SUCCESS marker when no consumer polls for it.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="forgelake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def _create_temp_folder(
    spark: SparkSession, prefix: str
) -> tuple[str, Callable[[], None]]:
    path, cleanup = Folder(spark, _get_scratch_root(spark)).create_temporary(prefix)
    if scope := _scope.get():
        scope.callback(cleanup)
    return path, cleanup


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder shared by all executors, deleted on scope exit or, without a scope, on application exit."""
    return _create_temp_folder(spark, prefix)[0]


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created inside the block on exit. Use for work whose results are stored elsewhere."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Compute ``df`` once, write it to shared storage and read it back.

    This truncates the lineage in a way that survives executor loss. The Parquet copy also gives
    the optimizer accurate size statistics and allows column pruning for each consumer.
    """
    return _write_and_reload(df, create_scratch_folder(df.sparkSession, prefix))


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("append").options(**NO_SUCCESS_MARKER_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


class LoopState:
    """Materialized state for an iterative computation. Only the latest iteration is kept in storage."""

    def __init__(self, label: str):
        self._label = label
        self._remove_previous: Callable[[], None] = lambda: None

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and delete the previous call's result, which can no longer be read afterwards."""
        path, cleanup = _create_temp_folder(df.sparkSession, self._label)
        materialized_df = _write_and_reload(df, path)
        self._remove_previous()
        self._remove_previous = cleanup
        return materialized_df


def reopen_in_new_session(materialized_df: DataFrame) -> DataFrame:
    """Reload a result of :func:`materialize` in a new session of the same application."""
    paths = (escape_glob(unquote(uri)) for uri in materialized_df.inputFiles())
    return (
        materialized_df.sparkSession.newSession()
        .read.schema(materialized_df.schema)
        .parquet(*paths)
    )
