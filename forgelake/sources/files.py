"""List folders and write small control files on any file system that Spark supports."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import SparkSession

# Subfolders claimed by this application, and each folder's most recently retired subfolders, pending deletion.
_claimed: set[str] = set()
_pending_deletions: dict[str, list[str]] = {}


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def parquet_sql(folder: str, names: Sequence[str]) -> str:
    """Build a Spark SQL relation over the named Parquet files or subfolders."""
    pattern = f"{escape_glob(folder)}/{{{','.join(names)}}}"
    return f"parquet.`{pattern.replace('`', '``')}`"


class Folder:
    """A folder on a Hadoop-compatible file system. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        jvm_path = self._hadoop_path(str(path))
        self._fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._fs.makeQualified(jvm_path).toString()

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _matches(self, pattern: str):
        return (
            self._fs.globStatus(
                self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )

    def is_file(self) -> bool:
        """Return whether the path is a regular file rather than a folder."""
        return self._fs.isFile(self._hadoop_path(self.path))

    def size(self) -> int:
        """Return the total size in bytes of all files under the path, or of the file itself."""
        return self._fs.getContentSummary(self._hadoop_path(self.path)).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted full paths that match a glob pattern."""
        return [status.getPath().toString() for status in self._matches(pattern)]

    def count(self, pattern: str) -> int:
        """Count the paths that match a glob pattern."""
        return len(self._matches(pattern))

    def last_name(self, pattern: str) -> str | None:
        """Return the file name of the last :meth:`glob` match without fetching the other paths."""
        statuses = self._matches(pattern)
        return statuses[-1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        target_path = self._child(name)
        temp_path = self._hadoop_path(target_path.getParent(), f"_draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def claim(self, prefix: str) -> str:
        """Reserve a unique name for a subfolder that this application is about to write."""
        _claimed.add(name := f"{prefix}-{uuid4().hex}")
        return name

    def retire(self, names: Sequence[str]) -> None:
        """Mark subfolders for deletion, and delete those marked by the previous call, which are no longer being read.

        Only subfolders claimed by this application are deleted. Output from earlier applications is left in place.
        """
        self.give_up(_pending_deletions.get(self.path, []))
        _pending_deletions[self.path] = list(names)

    def give_up(self, names: Sequence[str]) -> None:
        """Delete the given subfolders, skipping any not claimed by this application."""
        for name in _claimed.intersection(names):
            self._fs.delete(self._child(name), True)
            _claimed.discard(name)

    def create_temporary(self, prefix: str) -> tuple[str, Callable[[], None]]:
        """Create a uniquely named subfolder that is deleted when the application exits.

        Returns its path and a cleanup callback that deletes it sooner.
        """
        name = f"{prefix}-{uuid4().hex}"
        temp_path = self._child(name)
        self._fs.mkdirs(temp_path)
        self._fs.deleteOnExit(temp_path)

        def cleanup() -> None:
            self._fs.delete(temp_path, True)
            self._fs.cancelDeleteOnExit(temp_path)

        return f"{self.path}/{name}", cleanup
