"""Parquet tables with atomic overwrite, append and upsert.

Spark cannot overwrite a directory it is reading from, and a failed overwrite loses the existing data. Each
write therefore goes to a new subdirectory and is committed by publishing a manifest of the active subdirectories.
A job that fails before the commit leaves the table unchanged. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from forgelake.operators.joins import bloom_filter_condition
from forgelake.schemas import to_ddl
from forgelake.session import get_broadcast_threshold
from forgelake.sources.files import Folder, escape_glob, parquet_sql
from forgelake.sources.scratch import NO_SUCCESS_MARKER_OPTIONS, create_scratch_folder

SMALL_WRITE_BYTES = 128 << 20

# An upsert triggers compaction once the delete files exceed both this size and this fraction of the total table size.
TOLERATED_LIST_BYTES = 8 << 20
MAX_SUPERSEDED_RATIO = 0.02

# A batch name, or a mapping from each source to the batch's end offset in that source.
BatchId = str | Mapping[str, list[int]] | None


@dataclass(frozen=True)
class _Version:
    """Table manifest: data directories (``writes``) and delete files (``superseded``) keyed by ``keys`` and write ID."""

    number: int = 0
    columns: dict[str, str] = field(default_factory=dict)
    writes: list[str] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)
    superseded: list[str] = field(default_factory=list)
    batches: dict[str, list[int]] = field(default_factory=dict)


class StagedWrite(NamedTuple):
    """An uncommitted write. ``commit()`` overwrites the table with ``rows``; ``discard()`` drops them."""

    rows: DataFrame
    commit: Callable[[], None]
    discard: Callable[[], None]


class StoredTable:
    """A versioned Parquet table at ``path``, or in a scratch directory if no path is given.

    Writes with a ``batch_id`` are idempotent: a batch that was committed at any point in the past is skipped, so a
    failed job can be rerun from the start without creating duplicates.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self._folder = Folder(spark, path or create_scratch_folder(spark, "table"))
        self.path = self._folder.path

    def exists(self) -> bool:
        """Return whether the table has a committed version, even an empty one."""
        return self._current().number > 0

    def batch_names(self) -> set[str]:
        """Return the batch and source names recorded by all committed writes."""
        return set(self._current().batches)

    def has_seen(self, batch_id: BatchId) -> bool:
        """Return whether ``batch_id`` is already committed, so that a write with it would be skipped."""
        return not _is_new_batch(batch_id, self._current())

    def read(self, with_superseded: bool = False) -> DataFrame:
        """Read the current snapshot. The DataFrame stays valid across later writes, including at most one overwrite.

        ``with_superseded`` includes rows deleted by upserts since the last compaction, which avoids the anti join.
        """
        version = self._current()
        if not version.number:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        return self._rows(
            replace(version, superseded=[]) if with_superseded else version
        )

    def read_near(self, batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Read a small superset of the rows whose key is in ``batch_df``, so that join cost scales with the batch."""
        return self.read().filter(self._near(batch_df, keys))

    def sql(self) -> str:
        """Return a SQL query equivalent to :meth:`read` that runs in any Spark session."""
        version = self._current()
        from_clause = parquet_sql(self.path, version.writes)
        if version.superseded:
            from_clause += f" ANTI JOIN {parquet_sql(self.path, version.superseded)} USING ({_quote_identifiers(version.keys)}, _write)"
        return f"SELECT {_quote_identifiers(version.columns)} FROM {from_clause}"

    def location(self) -> str:
        """Return the single Parquet directory holding all rows. The last write must have been a full rewrite."""
        version = self._current()
        if len(version.writes) != 1 or version.superseded:
            raise ValueError(f"The rows of {self.path} do not lie in one folder")
        return f"{self.path}/{version.writes[0]}"

    def replace(self, df: DataFrame, batch_id: BatchId = None) -> StoredTable:
        """Overwrite the table with ``df``. The schema may change."""
        version = self._current()
        if _is_new_batch(batch_id, version):
            self._switch(version, self._written_anew(version, df), batch_id)
        return self

    def draft(self, df: DataFrame) -> StagedWrite:
        """Stage a :meth:`replace` without committing, so the new data can be validated while readers see the old."""
        version = self._current()
        staged_version = self._written_anew(version, df)
        return StagedWrite(
            self._rows(staged_version),
            commit=lambda: self._switch(version, staged_version, None),
            discard=lambda: self._folder.give_up(staged_version.writes),
        )

    def append(self, df: DataFrame, batch_id: BatchId = None) -> StoredTable:
        """Append ``df``, matching columns by name."""
        version = self._current()
        if not version.number:
            return self.replace(df, batch_id)
        if _is_new_batch(batch_id, version):
            self._publish(
                replace(version, writes=[*version.writes, self._write(version, df)]),
                batch_id,
            )
        return self

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        batch_id: BatchId = None,
        replacing: DataFrame | None = None,
        among: Column | str = "true",
    ) -> StoredTable:
        """Delete existing rows whose key is in ``replacing`` (default: ``df``), then insert ``df``.

        Null keys never match, and only rows satisfying ``among`` are deleted. Deletes are merge-on-read: the keys go
        to delete files, and readers filter those rows out until the next :meth:`compact` rewrites the data files.
        """
        version = self._current()
        if not version.number:
            return self.replace(df, batch_id)
        if version.superseded and version.keys != list(keys):
            version = self.compact()._current()
        if _is_new_batch(batch_id, version):
            new_data_dir = self._write(version, df)
            delete_keys_df = (
                self._scan(version, keys, [new_data_dir])
                if replacing is None
                else replacing
            )
            existing_df = (
                self._scan(version, version.columns, version.writes)
                .filter(among)
                .filter(self._near(delete_keys_df, keys))
            )
            candidates_df = existing_df.select(*keys, "_write").distinct()
            new_delete_dirs = [
                self._save(
                    candidates_df.join(
                        delete_keys_df.select(*keys).distinct(), list(keys), "left_semi"
                    )
                )
            ]
            delete_dirs = version.superseded + (
                []
                if self._scan(version, keys, new_delete_dirs).isEmpty()
                else new_delete_dirs
            )
            new_version = replace(
                version,
                writes=[*version.writes, new_data_dir],
                keys=list(keys),
                superseded=delete_dirs,
            )
            self._publish(new_version, batch_id)
            if self._size(delete_dirs) > max(
                TOLERATED_LIST_BYTES, MAX_SUPERSEDED_RATIO * self._folder.size()
            ):
                self.compact()
        return self

    def compact(self, small_bytes: int = SMALL_WRITE_BYTES) -> StoredTable:
        """Compact the small writes left by frequent loads. If there are delete files, rewrite the table to apply them.

        Only small writes are rebalanced into larger files. Large writes are copied without a shuffle.
        """
        version = self._current()
        small_dirs = [
            name for name in version.writes if self._size([name]) < small_bytes
        ]
        dirs_to_compact = version.writes if version.superseded else small_dirs
        if len(dirs_to_compact) > 1:
            dfs = (
                [self._rows(replace(version, writes=small_dirs)).hint("rebalance")]
                if small_dirs
                else []
            )
            if large_dirs := [
                name for name in dirs_to_compact if name not in small_dirs
            ]:
                dfs.append(self._rows(replace(version, writes=large_dirs)))
            compacted_dir = self._write(version, reduce(DataFrame.unionByName, dfs))
            unchanged_dirs = [
                name for name in version.writes if name not in dirs_to_compact
            ]
            self._publish(
                replace(
                    version, writes=[*unchanged_dirs, compacted_dir], superseded=[]
                ),
                None,
            )
            self._folder.retire([*dirs_to_compact, *version.superseded])
        return self

    def unused_folders(self) -> list[str]:
        """List orphaned directories from old versions and failed jobs, for a retention job to delete between runs."""
        version = self._current()
        active_paths = {
            f"{self.path}/{name}" for name in (*version.writes, *version.superseded)
        }
        return [
            path for path in self._folder.glob("rows-*") if path not in active_paths
        ]

    def _size(self, dir_names: Sequence[str]) -> int:
        return sum(
            Folder(self.spark, f"{self.path}/{name}").size() for name in dir_names
        )

    def _near(self, batch_df: DataFrame, keys: Sequence[str]) -> Column:
        """Build a Bloom filter predicate on the batch's keys, unless the table is small enough to broadcast anyway."""
        if self._folder.size() <= get_broadcast_threshold(self.spark):
            return lit(True)
        column_types = self._current().columns
        return bloom_filter_condition(
            batch_df.select(*(col(key).cast(column_types[key]) for key in keys)), keys
        )

    def _rows(self, version: _Version) -> DataFrame:
        df = self._scan(version, version.columns, version.writes)
        if not version.superseded:
            return df.drop("_write")
        deletes_df = self._scan(version, version.keys, version.superseded)
        join_condition = [df[name] == deletes_df[name] for name in deletes_df.columns]
        if self._size(version.superseded) <= get_broadcast_threshold(self.spark):
            return df.join(deletes_df, join_condition, "left_anti").drop("_write")
        # The deletes are too large to broadcast. Join only Bloom filter matches to avoid shuffling the whole table.
        maybe_deleted = bloom_filter_condition(deletes_df, deletes_df.columns)
        false_positives_df = df.filter(maybe_deleted).join(
            deletes_df, join_condition, "left_anti"
        )
        return df.filter(~maybe_deleted).unionByName(false_positives_df).drop("_write")

    def _scan(
        self, version: _Version, columns: Sequence[str], dir_names: Sequence[str]
    ) -> DataFrame:
        schema = to_ddl(
            {name: version.columns[name] for name in columns} | {"_write": "int"}
        )
        return self.spark.read.schema(schema).parquet(
            *(escape_glob(f"{self.path}/{name}") for name in dir_names)
        )

    def _written_anew(self, version: _Version, df: DataFrame) -> _Version:
        empty_version = _Version(
            version.number, dict(df.dtypes), batches=version.batches
        )
        return replace(empty_version, writes=[self._write(empty_version, df)])

    def _switch(
        self, old_version: _Version, new_version: _Version, batch_id: BatchId
    ) -> None:
        self._publish(new_version, batch_id)
        self._folder.retire([*old_version.writes, *old_version.superseded])

    def _write(self, version: _Version, df: DataFrame) -> str:
        if dict(df.dtypes) != version.columns:
            raise ValueError(
                f"The rows have columns {dict(df.dtypes)}, but the table has {version.columns}"
            )
        return self._save(df.withColumn("_write", lit(version.number + 1)))

    def _save(self, df: DataFrame) -> str:
        dir_name = self._folder.claim("rows")
        df.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(f"{self.path}/{dir_name}")
        return dir_name

    def _current(self) -> _Version:
        latest_manifest = self._folder.last_name("versions/*.json")
        return (
            _Version(
                **json.loads(self._folder.read_text(f"versions/{latest_manifest}"))
            )
            if latest_manifest
            else _Version()
        )

    def _publish(self, staged_version: _Version, batch_id: BatchId) -> None:
        version = replace(
            staged_version,
            number=staged_version.number + 1,
            batches=staged_version.batches | _get_batch_offsets(batch_id),
        )
        self._folder.create_text(
            f"versions/{version.number:010d}.json", json.dumps(asdict(version))
        )


def _get_batch_offsets(batch_id: BatchId) -> dict[str, list[int]]:
    return {batch_id: []} if isinstance(batch_id, str) else dict(batch_id or {})


def _is_new_batch(batch_id: BatchId, version: _Version) -> bool:
    committed_offsets = version.batches
    batch_offsets = _get_batch_offsets(batch_id)
    return not batch_offsets or any(
        name not in committed_offsets or committed_offsets[name] < offset
        for name, offset in batch_offsets.items()
    )


def _quote_identifiers(names: Sequence[str]) -> str:
    return ", ".join(f"`{name}`" for name in names)
