"""Streaming versions of the extract, load and merge jobs.

All jobs except the extraction expect file drops in date order. A micro-batch may contain any number
of drops and is processed in a single pass, with the same result as applying them sequentially.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, regexp_extract
from pyspark.sql.streaming import StreamingQuery

from forgelake.extract.drops import with_bucket
from forgelake.extract.responses import flatten
from forgelake.ingest.records import (
    STRICT,
    Leniency,
    bad_records,
    check_entity,
    good_records,
)
from forgelake.operators.incremental import (
    append_new,
    is_after_watermark,
    get_watermark,
    with_delivery_watermarks,
)
from forgelake.operators.versions import first_delivery_rows, last_delivery_rows
from forgelake.schemas import PULL_REQUESTS, Entity
from forgelake.session import cached
from forgelake.sources.csv_drops import drop_glob, landing_day, read_drops
from forgelake.sources.csv_export import WRITE_OPTIONS, to_csv_fields, read_typed_csv
from forgelake.sources.files import escape_glob
from forgelake.sources.inputs import file_stream
from forgelake.sources.tables import BatchId, StoredTable
from forgelake.streaming.runner import StreamRunConfig
from forgelake.timeline import CALENDAR, DropCalendar
from forgelake.warehouse.cleaning import clean_pull_requests
from forgelake.warehouse.maintenance import update_repository_history

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def extract_to_csv(
    responses: DataFrame,
    entity: Entity,
    output_dir: str,
    run: StreamRunConfig,
    calendar: DropCalendar = CALENDAR,
) -> StreamingQuery:
    """Flatten incoming API responses and append them as CSV to ``output_dir/bucket=<history or day>``."""
    bucketed_df = with_bucket(flatten(responses, entity), entity, calendar)
    csv_df = to_csv_fields(bucketed_df, [*entity.columns, "bucket"])
    return (
        run.writer(csv_df)
        .format("csv")
        .options(**WRITE_OPTIONS)
        .partitionBy("bucket")
        .start(output_dir)
    )


def read_extracted(spark: SparkSession, entity: Entity, path: str) -> DataFrame:
    """Read all committed batches of :func:`extract_to_csv` as string columns, including ``bucket``."""
    bucket = regexp_extract("_metadata.file_path", r"bucket=([^/]+)/[^/]+$", 1).alias(
        "bucket"
    )
    return read_typed_csv(spark, path, dict.fromkeys(entity.columns, "string")).select(
        bucket, *entity.columns
    )


def append_csv_drops(
    spark: SparkSession,
    input_dir: str,
    entity: Entity,
    table: StoredTable,
    quarantine_table: StoredTable,
    run: StreamRunConfig,
    leniency: Leniency = STRICT,
) -> StreamingQuery:
    """Load each new CSV file once, appending records whose key is not already in the table or an earlier drop.

    The stream carries only file paths, so that each file can be parsed with its own header.
    """
    if table.exists() and not run.is_resumed(spark):
        raise ValueError(
            f"{table.path} was not loaded by this stream, which would add the same drops again"
        )
    reader = (
        file_stream(spark, _BINARY_FILE_SCHEMA)
        .format("binaryFile")
        .option("recursiveFileLookup", True)
    )
    files_df = reader.load(
        f"{escape_glob(str(input_dir))}/{drop_glob(entity.file_name('*'))}"
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        drops = read_drops(spark, [row.path for row in batch_df.collect()])
        with cached(check_entity(drops, entity, leniency)) as checked_df:
            quarantine_table.append(bad_records(checked_df), batch_id)
            valid_df = good_records(checked_df).select(*entity.columns, "file_date")
            append_new(
                table, first_delivery_rows(valid_df, entity.keys), entity.keys, batch_id
            )

    return run.for_each_batch(
        files_df.select("path", landing_day("path").alias("file_date")), process_batch
    )


def upsert_drops(
    rows: DataFrame, entity: Entity, table: StoredTable, run: StreamRunConfig
) -> StreamingQuery:
    """Upsert each drop into ``table`` on the entity's keys."""

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        table.upsert(last_delivery_rows(batch_df, entity.keys), entity.keys, batch_id)

    return run.for_each_batch(rows, process_batch)


def merge_pull_request_drops(
    rows: DataFrame, table: StoredTable, run: StreamRunConfig
) -> StreamingQuery:
    """Clean each drop and upsert the pull requests created after the high-water mark of all earlier data."""
    keys = PULL_REQUESTS.keys
    cursor = PULL_REQUESTS.cursor

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        watermark = greatest(col("mark"), get_watermark(table, cursor))
        incremental_df = (
            with_delivery_watermarks(batch_df, cursor)
            .filter(is_after_watermark(cursor, watermark))
            .select(*batch_df.columns)
        )
        table.upsert(
            last_delivery_rows(incremental_df, keys).drop("file_date"), keys, batch_id
        )

    return run.for_each_batch(
        clean_pull_requests(rows, keep=["file_date"]), process_batch
    )


def track_repository_history(
    snapshots: DataFrame, table: StoredTable, run: StreamRunConfig
) -> StreamingQuery:
    """Update the SCD Type 2 history as snapshots arrive. A replayed snapshot is never newer, so it is a no-op."""
    dated_snapshots_df = snapshots.withColumn("file_date", col("snapshot_date"))
    return run.for_each_batch(
        dated_snapshots_df,
        lambda batch_df, _: update_repository_history(
            table, batch_df.drop("file_date")
        ),
    )
