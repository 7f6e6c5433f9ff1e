"""Slowly changing dimension (SCD) Type 2 history: one row per version of a key, with its validity interval."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead, lit

from forgelake.sources.tables import StoredTable


def compute_scd2_changes(
    snapshots: DataFrame,
    key: str,
    updated: str,
    taken: str,
    open_versions: DataFrame | None = None,
) -> DataFrame:
    """Return the new versions created by ``snapshots`` and the ``open_versions`` they close.

    Snapshots are applied in ``taken`` order. A snapshot opens a version if its ``updated`` timestamp is strictly
    later than all preceding ones. Snapshots with the same key and timestamp are first deduplicated to the earliest,
    so the window processes one row per change regardless of how often a key is delivered.
    """
    attributes_sql = ", ".join(
        f"`{name}`" for name in snapshots.columns if name not in (key, updated, taken)
    )
    changes = (
        snapshots.dropna(subset=[key, updated])
        .groupBy(key, updated)
        .agg(
            expr(
                f"min(struct(`{taken}`{', ' if attributes_sql else ''}{attributes_sql})) AS _first"
            )
        )
        .select(key, updated, "_first.*", lit(True).alias("_new"))
    )
    if open_versions is not None:
        existing = open_versions.drop("version_id", "valid_from", "valid_to")
        changes = changes.unionByName(existing.withColumn("_new", lit(False)))

    window = Window.partitionBy(key).orderBy("_new", taken, updated)
    prev_max_updated = F.max(updated).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        changes.withColumn(
            "_opens", prev_max_updated.isNull() | (col(updated) > prev_max_updated)
        )
        .filter("_opens")
        .withColumn("valid_to", lead(updated).over(window))
        .filter("_new OR valid_to IS NOT NULL")
        .selectExpr(
            *(f"`{name}`" for name in snapshots.columns),
            f"md5(concat_ws('|', `{key}`, `{updated}`)) AS version_id",
            f"`{updated}` AS valid_from",
            "valid_to",
        )
    )


def merge_scd2_history(
    table: StoredTable, snapshots: DataFrame, key: str, updated: str, taken: str
) -> None:
    """Merge snapshots into an SCD Type 2 table. Reprocessing a snapshot is a no-op."""
    is_open = "valid_to IS NULL"
    open_versions = table.read().filter(is_open) if table.exists() else None
    changes = compute_scd2_changes(snapshots, key, updated, taken, open_versions)
    table.upsert(changes, [key, "valid_from"], among=is_open)
