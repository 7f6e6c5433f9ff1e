"""Read CSV files in parallel, even when quoted fields span multiple lines.

Spark's ``multiLine`` mode reads each file in a single task, and one history file can hold a third of all data.
This module reads files as text lines, split by split. Only a line with an odd number of quotes (an "odd line") can
start or end a multiline record. Odd lines are rare, so a first pass collects them, and only they are paired and
shuffled. Every other line is a complete record unless it falls between such a pair.

A line that opens a quote is merged with the next odd line only if that line closes it properly, and not if the result
is malformed while one of its lines is a valid record. This keeps malformed records from corrupting adjacent ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    first,
    last,
    lit,
    posexplode,
    when,
    xxhash64,
)

from forgelake.functions.csv_text import FIELD, INSIDE_QUOTES, split_fields
from forgelake.operators.joins import bloom_filter_condition
from forgelake.session import set_defaults
from forgelake.sources.files import escape_glob
from forgelake.sources.scratch import materialize

# Broadcast split metadata (under 100 bytes per split) for up to this many splits, about 250 TB of text.
BROADCAST_SPLITS = 2_000_000

# Quotes at least this many lines apart are treated as two malformed records, so every record fits in a task.
LONGEST_RECORD_LINES = 100_000

_OPENS_QUOTE = rf'^(?:{FIELD},)*+"{INSIDE_QUOTES}\z'
_CLOSES_QUOTE = rf'^{INSIDE_QUOTES}"(?:,{FIELD})*+\r?\z'
_NUMBER_IN_FILE = """CASE WHEN line BETWEEN top AND bottom THEN line - top + lines_before
    ELSE raise_error('CSV files or the settings for splitting them changed while they were being read') END"""


def read_records(
    spark: SparkSession, paths: Sequence[str], labels: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Return the sources (``source``, the ``labels``, ``header_line``) and all records (``source``, ``record_text``).

    ``labels`` are derived from each file's ``path``. Files with the same labels and header share one source, so
    all part files of a drop produce a single source row. Blank lines are skipped.
    """
    lines_df = _read_lines(spark, paths)
    summaries_df = materialize(_summarize_splits(lines_df), "splits")
    num_splits, has_odd_lines = summaries_df.selectExpr(
        "count(*)", "any(size(odd_lines) > 0)"
    ).first()
    splits_df = _compute_split_context(summaries_df, labels)
    offsets_df = splits_df.select(
        "split", "top", "bottom", "lines_before", "file", "source"
    )
    joined_df = lines_df.join(
        broadcast(offsets_df) if num_splits <= BROADCAST_SPLITS else offsets_df,
        "split",
        "left",
    )
    records_df = joined_df.withColumn("number", expr(_NUMBER_IN_FILE)).filter(
        "number > 0 AND NOT odd"
    )
    if has_odd_lines:
        records_df = _assemble_records(
            records_df,
            materialize(
                _pair_quote_boundaries(summaries_df, splits_df), "quoted-spans"
            ),
        )
    record_text_df = records_df.filter(r"text NOT IN ('', '\r')").selectExpr(
        "source", f"{_strip_carriage_return('text')} AS record_text"
    )
    return splits_df.select("source", *labels, "header_line").distinct(), record_text_df


def _strip_carriage_return(line: str) -> str:
    return rf"if(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lines with a ``line`` ID that is sequential within each ``split`` and an ``odd`` quote count flag."""
    # Every pass must use the same split boundaries. By default they depend on the number of active executors.
    set_defaults(
        spark,
        {"spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)},
    )
    text_df = spark.read.text(
        [escape_glob(path) for path in paths], lineSep="\n", recursiveFileLookup=True
    )
    return text_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS offset",
        "xxhash64(_metadata.file_path, _metadata.file_block_start) AS split",
        "monotonically_increasing_id() AS line",
        "value AS text",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1 AS odd""",
    )


def _summarize_splits(lines_df: DataFrame) -> DataFrame:
    """Return each split's line ID range (``top``, ``bottom``), the file header if present, and its ``odd_lines``."""
    odd_line_expr = f"struct(line, text RLIKE r'{_OPENS_QUOTE}' AS opens, text RLIKE r'{_CLOSES_QUOTE}' AS closes, text)"
    return lines_df.groupBy("path", "offset", "split").agg(
        expr("min(line) AS top"),
        expr("max(line) AS bottom"),
        expr("min_by(if(offset = 0, text, NULL), line) AS header"),
        expr(f"sort_array(collect_list(if(odd, {odd_line_expr}, NULL))) AS odd_lines"),
    )


def _quote_phase_sql(line: str, index: str) -> str:
    """Build the SQL expression for an odd line's phase, the parity offset used to track quote state.

    A quote is open after an odd line if the last non-null phase plus the line's index among odd lines is odd.
    A line that can only open a quote, or cannot open one, sets the phase. A line that could either open or
    close one yields NULL, which toggles the state.
    """
    return f"if({line}.opens AND {line}.closes, NULL, int({line}.opens) + {index})"


def _compute_split_context(
    summaries_df: DataFrame, labels: Mapping[str, Column]
) -> DataFrame:
    """Add labels, file and source IDs, and the header, line counts and quote phase from the file's preceding splits."""
    phases_expr = f"array_compact(transform(odd_lines, (odd, index) -> {_quote_phase_sql('odd', 'index')}))"
    split_stats_df = summaries_df.selectExpr(
        "* EXCEPT (odd_lines)",
        "size(odd_lines) odd",
        f"try_element_at({phases_expr}, -1) phase",
    )
    file_window = Window.partitionBy("path").orderBy("offset")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    running_cols = {
        "header_line": first(expr(_strip_carriage_return("header"))).over(file_window),
        "lines_before": coalesce(
            F.sum(expr("bottom - top + 1")).over(preceding_window), lit(0)
        ),
        "odd_before": coalesce(F.sum("odd").over(preceding_window), lit(0)),
    }
    derived_cols = {
        "phase_before": last(expr("phase + odd_before"), ignorenulls=True).over(
            preceding_window
        ),
        "file": xxhash64("path"),
        "source": xxhash64(*labels, "header_line"),
    }
    return split_stats_df.withColumns({**running_cols, **labels}).withColumns(
        derived_cols
    )


def _pair_quote_boundaries(summaries_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Return one row per pair of opening and closing quote lines, and one per unmatched odd line."""
    odd_lines_df = summaries_df.select(
        "split", posexplode("odd_lines").alias("index", "this")
    ).join(splits_df, "split")
    odd_lines_df = odd_lines_df.withColumns(
        {"index": expr("odd_before + index"), "line": col("this.line")}
    )
    phase = last(expr(_quote_phase_sql("this", "index")), ignorenulls=True).over(
        Window.partitionBy("split").orderBy("index")
    )
    is_quote_open = (coalesce(phase, "phase_before", lit(1)) + col("index")) % 2 == 1
    span_id = when(is_quote_open, col("index")).otherwise(
        expr("if(this.closes, index - 1, -2 - index)")
    )
    return (
        odd_lines_df.withColumns({"span": span_id, "number": expr(_NUMBER_IN_FILE)})
        .filter("number > 0")
        .groupBy(
            "file",
            "span",
            "source",
            expr(f"size({split_fields('header_line')}) AS width"),
        )
        .agg(
            F.min("number").alias("first"),
            F.max("number").alias("last"),
            expr("collect_list(struct(number, this.text)) AS lines"),
        )
    )


def _assemble_records(even_lines_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Assemble all records (``source``, ``text``), using a Bloom filter to find any lines inside quoted spans."""
    within_line_limit = f"last - first < {LONGEST_RECORD_LINES}"
    inner_lines_df = spans_df.filter(
        f"last - first > 1 AND {within_line_limit}"
    ).selectExpr("file", "span", "explode(sequence(first + 1, last - 1)) AS number")
    single_line_df = even_lines_df.select("source", "text")
    if not inner_lines_df.isEmpty():
        is_candidate = bloom_filter_condition(inner_lines_df, ["file", "number"])
        candidates_df = even_lines_df.filter(is_candidate).select(
            "file", "number", "source", "text"
        )
        candidates_df = materialize(
            candidates_df.join(inner_lines_df, ["file", "number"], "left"),
            "inner-lines",
        )
        false_positives_df = candidates_df.filter("span IS NULL").select(
            "source", "text"
        )
        single_line_df = (
            even_lines_df.filter(~is_candidate)
            .select("source", "text")
            .union(false_positives_df)
        )
        span_lines_df = (
            candidates_df.dropna()
            .groupBy("file", "span")
            .agg(expr("collect_list(struct(number, text)) AS middle"))
        )
        spans_df = spans_df.join(span_lines_df, ["file", "span"], "left")
        spans_df = spans_df.withColumn(
            "lines", expr("lines || coalesce(middle, array())")
        )

    def matches_field_count(text_col: str) -> str:
        return f"exists(array({_strip_carriage_return(text_col)}), record -> size({split_fields('record')}) <=> width)"

    span_text_df = spans_df.selectExpr("*", "sort_array(lines).text AS texts")
    span_text_df = span_text_df.selectExpr("*", r"array_join(texts, '\n') AS whole")
    is_invalid_merge = f"NOT {matches_field_count('whole')} AND exists(texts, line -> {matches_field_count('line')})"
    records_expr = (
        f"if({within_line_limit} AND NOT ({is_invalid_merge}), array(whole), texts)"
    )
    return single_line_df.union(
        span_text_df.selectExpr("source", f"explode({records_expr})")
    )
