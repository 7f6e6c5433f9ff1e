"""Partition flattened rows into the history drop and the daily drops, and write them as CSV."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from posixpath import basename

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, when

from forgelake.extract.responses import flatten, flatten_entities
from forgelake.functions.dates import parse_local_date
from forgelake.functions.evaluation import evaluate_once
from forgelake.schemas import ENTITIES, REPOSITORIES, Entity
from forgelake.session import create_local_df, run_concurrently
from forgelake.sources.csv_export import export_csv, read_export
from forgelake.sources.files import Folder
from forgelake.sources.scratch import materialize, scratch_scope
from forgelake.timeline import CALENDAR, HISTORY, DropCalendar


def with_bucket(
    df: DataFrame, entity: Entity, calendar: DropCalendar = CALENDAR
) -> DataFrame:
    """Add a ``bucket`` column (``history`` or the row's date) and filter out rows outside the calendar.

    Activity is bucketed by the local date of its event timestamp, falling back to history if that is missing or
    invalid. For repositories, history contains only the snapshot from the last day of the history window.
    """
    if entity is REPOSITORIES:
        dated_df = df.withColumn("_day", col("snapshot_date"))
        first_day = calendar.history_end
    else:
        dated_df = df.withColumn(
            "_day", evaluate_once(parse_local_date(col(entity.cursor)))
        )
        first_day = calendar.history_start
    day = col("_day")
    return (
        dated_df.filter(day.isNull() | day.between(first_day, calendar.last_day))
        .withColumn(
            "bucket",
            when(day > calendar.history_end, day.cast("string")).otherwise(HISTORY),
        )
        .drop("_day")
    )


def write_history(
    responses: DataFrame, entity: Entity, folder: str, calendar: DropCalendar = CALENDAR
) -> DataFrame:
    """Write ``raw_<entity>_history.csv`` to ``folder``, overwriting any existing export, and read it back.

    Activity is limited to the history window. Repositories have no event time, so all of them are kept.
    """
    df = flatten(responses, entity)
    if entity is REPOSITORIES:
        df = df.drop("snapshot_date")
    else:
        df = (
            with_bucket(df, entity, calendar)
            .filter(col("bucket") == HISTORY)
            .drop("bucket")
        )
    path = f"{folder}/{entity.file_name(HISTORY)}"
    export_csv(df, path, df.columns)
    return read_export(responses.sparkSession, path, df.schema)


@scratch_scope()
def write_drops(
    responses: DataFrame,
    folder: str,
    calendar: DropCalendar = CALENDAR,
    entities: Sequence[Entity] = ENTITIES,
) -> DataFrame:
    """Write one drop per entity and calendar bucket, overwriting existing drops, and return the manifest.

    The responses are read and parsed once. A day with no rows gets a header-only file, so consumers can distinguish an
    empty day from a missing drop.
    """
    spark = responses.sparkSession
    flattened = materialize(flatten_entities(responses, entities), "flattened")
    counts = run_concurrently(
        spark,
        *(
            partial(_write_entity, flattened, entity, folder, calendar)
            for entity in entities
        ),
    )
    manifest = [
        (entity.name, bucket, row_count_by_file.get(entity.file_name(bucket), 0))
        for entity, row_count_by_file in zip(entities, counts)
        for bucket in calendar.buckets
    ]
    return create_local_df(
        spark, manifest, "entity string, bucket string, row_count bigint"
    )


def _write_entity(
    flattened: DataFrame, entity: Entity, folder: str, calendar: DropCalendar
) -> dict[str, int]:
    """Write all drops for an entity in one pass and return the row counts by file name."""
    spark = flattened.sparkSession
    target = Folder(spark, f"{folder}/{entity.name}")
    df = with_bucket(
        flattened.filter(f"{entity.name} IS NOT NULL").select(f"{entity.name}.*"),
        entity,
        calendar,
    )
    output_df = df.withColumn(
        "file_name", format_string(entity.file_name("%s"), "bucket")
    )
    # Rebalancing coalesces each small daily partition into one file and splits the large history partition into many.
    rebalanced_df = output_df.hint("rebalance", "file_name")
    write_csv = partial(
        export_csv,
        rebalanced_df,
        target.path,
        list(entity.columns),
        split_by=["file_name"],
    )
    _, counts = run_concurrently(
        spark, write_csv, output_df.groupBy("file_name").count().collect
    )

    expected_partitions = {
        f"file_name={entity.file_name(bucket)}" for bucket in calendar.buckets
    }
    for empty_partition in expected_partitions - set(
        map(basename, target.glob("file_name=*"))
    ):
        target.create_text(
            f"{empty_partition}/part-00000.csv", ",".join(entity.columns) + "\n"
        )
    return dict(counts)
