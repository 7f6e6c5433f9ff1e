"""Write and read CSV exports in the same dialect as the input drops."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json
from pyspark.sql.types import ArrayType, StructType

from forgelake.schemas import to_ddl
from forgelake.sources.files import Folder, escape_glob

_DIALECT = {"header": "true", "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}
WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_READ_OPTIONS = {**_DIALECT, "multiLine": "true", "mode": "FAILFAST"}


def to_csv_fields(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in order, with missing columns as null, arrays as JSON and booleans as ``True``/``False``."""
    dtypes = dict(rows.dtypes)

    def build_field_expr(name: str) -> str:
        if name not in dtypes:
            return "string(NULL)"
        if dtypes[name].startswith("array"):
            return f"to_json(`{name}`)"
        if dtypes[name] == "boolean":
            return f"CASE `{name}` WHEN true THEN 'True' WHEN false THEN 'False' END"
        return f"`{name}`"

    return rows.selectExpr(
        *(f"{build_field_expr(name)} AS `{name}`" for name in columns)
    )


def export_csv(
    rows: DataFrame, path: str, columns: Sequence[str], split_by: Sequence[str] = ()
) -> None:
    """Write ``rows`` as a folder of CSV part files, each with a header, overwriting any previous export.

    Raises ``FileExistsError`` if ``path`` contains anything else, so a wrong path cannot cause data loss.
    """
    target = Folder(rows.sparkSession, path)
    export_patterns = ",".join(
        ["part-*", "_SUCCESS", "_temporary", *(f"{name}=*" for name in split_by)]
    )
    if target.is_file() or target.count("*") > target.count(f"{{{export_patterns}}}"):
        raise FileExistsError(
            f"{path} is not an earlier export, so it will not be replaced"
        )
    writer = (
        to_csv_fields(rows, [*columns, *split_by])
        .write.options(**WRITE_OPTIONS)
        .partitionBy(*split_by)
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "static").csv(path)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export back into its original ``schema``, parsing array columns from JSON."""
    dtypes = {field.name: field.dataType.simpleString() for field in schema}
    array_cols = [
        field.name for field in schema if isinstance(field.dataType, ArrayType)
    ]
    csv_df = read_typed_csv(spark, path, dtypes | dict.fromkeys(array_cols, "string"))
    return csv_df.withColumns(
        {name: from_json(name, dtypes[name]) for name in array_cols}
    )


def read_typed_csv(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read a CSV export with the given column names and types, failing on malformed records."""
    return (
        spark.read.schema(to_ddl(columns))
        .options(**_READ_OPTIONS)
        .csv(escape_glob(path))
    )
