"""Read the Parquet tables in a data folder, each stored as a file or folder named ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from forgelake.schemas import TABLES, to_ddl
from forgelake.session import SKEW_SETTINGS, set_defaults
from forgelake.sources.files import Folder, escape_glob, parquet_sql
from forgelake.timeline import RUN_DATES

# Typical Parquet row group size, and the minimum amount of compressed text that justifies a separate task.
ROW_GROUP_BYTES = 128 << 20
LEAST_TASK_BYTES = 512 << 10


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    set_defaults(spark, SKEW_SETTINGS)
    return spark.read.schema(to_ddl(TABLES[name])).parquet(
        escape_glob(f"{data_dir}/{name}.parquet")
    )


def table_sql(spark: SparkSession, data_dir: str, name: str) -> str:
    """Build a SQL query that reads one table and can run in any Spark session."""
    columns = ", ".join(
        f"CAST(`{column}` AS {data_type}) AS `{column}`"
        for column, data_type in TABLES[name].items()
    )
    return f"SELECT {columns} FROM {parquet_sql(Folder(spark, data_dir).path, [f'{name}.parquet'])}"


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table whose text is far more expensive to parse than to shuffle.

    A scan assigns each row group to one task, so a table that may have too few row groups to use even half of
    the cores is repartitioned first. Larger tables are parsed without a shuffle.
    """
    df = read_table(spark, data_dir, name)
    table_folder = Folder(spark, f"{data_dir}/{name}.parquet")
    size_bytes = table_folder.size()
    estimated_row_groups = max(
        table_folder.count("[^_]*"), size_bytes // ROW_GROUP_BYTES, 1
    )
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // LEAST_TASK_BYTES
    )
    return (
        df.repartition(num_partitions)
        if num_partitions > 2 * estimated_row_groups
        else df
    )


def file_stream(spark: SparkSession, schema: str) -> DataStreamReader:
    """Create a file stream reader that, unlike Spark's default, also accepts files modified over a week ago."""
    set_defaults(spark, SKEW_SETTINGS)
    return spark.readStream.schema(schema).option("maxFileAge", "36500d")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table as a file stream, oldest file first, with its declared schema."""
    if not Folder(spark, data_dir).count(f"{name}.parquet"):
        raise FileNotFoundError(f"{data_dir} has no table {name}")
    reader = file_stream(spark, to_ddl(TABLES[name]))
    path = f"{data_dir}/{name}.parquet"
    if Folder(spark, path).is_file():
        # The file stream source rejects a single file path, but accepts a glob pattern that matches it.
        return reader.parquet(f"{escape_glob(str(data_dir))}/{{{name}.parquet}}")
    return reader.option("basePath", path).parquet(escape_glob(path))


def get_cumulative_batches(
    rows: DataFrame, drop_date: str = "file_date", run_dates: Sequence[date] = RUN_DATES
) -> list[DataFrame]:
    """Return one batch per run with all rows delivered up to its date. The last batch contains every row."""
    return [
        *(rows.filter(col(drop_date) <= run_date) for run_date in run_dates[:-1]),
        rows,
    ]


def get_incremental_batches(
    rows: DataFrame, drop_date: str = "file_date", run_dates: Sequence[date] = RUN_DATES
) -> list[DataFrame]:
    """Return one batch per run with the rows delivered since the previous run. The last batch has no end date."""
    first_batch, *later_batches = get_cumulative_batches(rows, drop_date, run_dates)
    return [
        first_batch,
        *(
            batch.filter(col(drop_date) > prev_run_date)
            for batch, prev_run_date in zip(later_batches, run_dates)
        ),
    ]
