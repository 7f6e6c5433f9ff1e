"""Storage layout and catalog registration for warehouse tables and views."""

from __future__ import annotations

from collections import defaultdict
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from forgelake.sources.scratch import create_scratch_folder
from forgelake.sources.tables import StoredTable

LAYERS = {
    "bronze": ("raw_repositories", "raw_commits", "raw_pull_requests", "raw_issues"),
    "silver": ("stg_repositories", "stg_commits", "stg_pull_requests", "stg_issues"),
    "snapshots": ("snap_repositories",),
    "gold": (
        "dim_repository",
        "dim_contributor",
        "dim_date",
        "fact_repo_activity",
        "scoring_repositories",
    ),
}
LAYER_BY_TABLE = {name: layer for layer, names in LAYERS.items() for name in names}
VIEWS = ("stg_repositories", "stg_issues")

# Replacing a catalog view is not atomic, so jobs within an application share one lock per view name.
_VIEW_LOCKS: dict[str, Lock] = defaultdict(Lock)


def publish_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a view in the current database, visible to every session that shares the catalog."""
    with _VIEW_LOCKS[name]:
        spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS {query}")


class Warehouse:
    """Manage tables under ``root/<layer>/<name>``. Published tables can be read by name from Spark's catalog.

    Without a ``root``, the warehouse starts empty in a temporary directory that lasts until the application ends.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or create_scratch_folder(spark, "warehouse"))

    def table(self, name: str, layer: str | None = None) -> StoredTable:
        """Return the named table. ``layer`` is required for tables not listed in ``LAYERS``."""
        return StoredTable(
            self.spark, f"{self.root}/{layer or LAYER_BY_TABLE[name]}/{name}"
        )

    def quarantine(self, name: str) -> StoredTable:
        """Return the quarantine table for records that could not be loaded into the named raw table."""
        return self.table(name, layer="quarantine")

    def test_failures(self) -> StoredTable:
        """Return the audit table of rows that failed a data test in its latest run."""
        return self.table("test_failures", layer="audit")

    def publish_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table and :meth:`publish` it."""
        self.table(name).replace(df)
        return self.publish(name)

    def publish(self, name: str) -> DataFrame:
        """Register a catalog view over the table's current rows and return them."""
        table = self.table(name)
        publish_view(self.spark, name, table.sql())
        return table.read()
