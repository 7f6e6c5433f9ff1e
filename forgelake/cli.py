"""Command-line interface: ``python -m forgelake <command>``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from forgelake.catalog import named_queries
from forgelake.extract.drops import write_drops, write_history
from forgelake.ingest.loader import LOAD_STRATEGIES, LoadMode, load_folder
from forgelake.ingest.records import Leniency
from forgelake.plans.build import (
    open_relations,
    publish_all,
    publish_views,
    raw_from_folder,
    raw_from_warehouse,
    transform,
)
from forgelake.plans.leaderboards import score_csv_folder
from forgelake.quality.suite import run_suite
from forgelake.schemas import ENTITIES
from forgelake.session import build_session
from forgelake.sources.inputs import read_for_parsing
from forgelake.sources.tables import StoredTable
from forgelake.streaming.loads import append_csv_drops
from forgelake.streaming.runner import StreamRunConfig
from forgelake.timeline import CALENDAR, DropCalendar
from forgelake.warehouse.store import LAYER_BY_TABLE, Warehouse

Command = Callable[[SparkSession, argparse.Namespace], int | None]

_APPEND_ENTITIES = {
    entity.name: entity
    for entity, mode in LOAD_STRATEGIES.items()
    if mode is LoadMode.APPEND
}

# Options that the query command forwards to the query, mapped to their labels in error messages.
_QUERY_OPTIONS = {"as_of": "as-of date", "output_dir": "folder to store in"}


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Flatten landed API responses into CSV drops."""
    responses = read_for_parsing(spark, args.data_dir, "api_responses")
    calendar = DropCalendar(args.history_end, args.history_days, args.daily_days)
    if args.history_only:
        for entity in ENTITIES:
            print(
                f"{entity.name}: {write_history(responses, entity, args.drop_folder, calendar).count()} rows"
            )
    else:
        write_drops(responses, args.drop_folder, calendar).show(
            len(ENTITIES) * len(calendar.buckets)
        )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a folder of CSV drops into the raw tables."""
    strategies = {
        entity: LoadMode.UPSERT if entity.name in args.upsert else mode
        for entity, mode in LOAD_STRATEGIES.items()
    }
    warehouse = Warehouse(spark, args.warehouse)
    reports = load_folder(
        warehouse,
        args.drop_folder,
        args.full_refresh,
        args.run_id,
        strategies,
        _build_leniency(args),
        args.keep_undeclared,
    )
    for report in reports:
        print(
            f"{report.table_name}: {report.mode}, {report.file_count} files, {report.row_count} rows stored"
        )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load one entity's CSV drops as a stream, reading only new files."""
    entity = _APPEND_ENTITIES[args.entity]
    warehouse = Warehouse(spark, args.warehouse)
    table = warehouse.table(entity.table)
    quarantine = warehouse.quarantine(entity.table)
    run_config = StreamRunConfig(
        f"{warehouse.root}/checkpoints/{entity.table}", args.every, args.drops_per_batch
    )
    stream = append_csv_drops(
        spark,
        args.drop_folder,
        entity,
        table,
        quarantine,
        run_config,
        leniency=_build_leniency(args),
    )
    stream.awaitTermination()


def _transform(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the cleaned layer, the history and the marts, and show the leaderboard."""
    warehouse = Warehouse(spark, args.warehouse)
    raw_tables = _read_raw_tables(warehouse, args)
    transform(
        warehouse,
        raw_tables,
        args.as_of,
        args.full_refresh,
        args.look_back,
        args.calendar_to_as_of,
    )
    publish_views(warehouse, args.as_of, args.raw)
    warehouse.table("scoring_repositories").read().show(truncate=False)


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a full load of a folder of CSV drops, then score and rank all its repositories."""
    scores = score_csv_folder(
        spark, args.drop_folder, args.warehouse, args.as_of, _build_leniency(args)
    )
    _write_or_show(scores.orderBy("repo_rank", "repo_id"), args)


def _test(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the data tests. The exit status is 1 if any fails."""
    warehouse = Warehouse(spark, args.warehouse)
    if not warehouse.table("scoring_repositories").exists():
        raise SystemExit(
            f"There is nothing to test in {args.warehouse} yet. Run transform first."
        )
    result = run_suite(
        open_relations(warehouse, _read_raw_tables(warehouse, args), args.as_of),
        warehouse.test_failures(),
    )
    result.report().show(len(result.failures), truncate=False)
    print("PASSED" if result.passed else "FAILED")
    return 0 if result.passed else 1


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL statement against the warehouse relations, quarantine_<raw table> and test_failures."""
    publish_all(Warehouse(spark, args.warehouse), args.as_of, args.raw)
    _write_or_show(spark.sql(args.statement), args)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact small writes, drop superseded rows, and list the folders that are no longer needed."""
    warehouse = Warehouse(spark, args.warehouse)
    tables = [
        *map(warehouse.table, LAYER_BY_TABLE),
        *(warehouse.quarantine(entity.table) for entity in ENTITIES),
    ]
    for table in filter(StoredTable.exists, tables):
        for path in table.compact().unused_folders():
            print(path)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a data folder."""
    query = named_queries()[args.name]
    options = {name: value for name in _QUERY_OPTIONS if (value := getattr(args, name))}
    for name in options:
        if name not in inspect.signature(query).parameters:
            raise SystemExit(f"{args.name} takes no {_QUERY_OPTIONS[name]}")
    _write_or_show(query(spark, args.data_dir, **options), args)


def _build_leniency(args: argparse.Namespace) -> Leniency:
    return Leniency(args.any_iso_time, args.other_names)


def _read_raw_tables(
    warehouse: Warehouse, args: argparse.Namespace
) -> dict[str, DataFrame]:
    return (
        raw_from_folder(warehouse.spark, args.raw)
        if args.raw
        else raw_from_warehouse(warehouse)
    )


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=60)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="forgelake", description="A Spark warehouse for code-hosting activity."
    )
    parser.add_argument("--master", help="the Spark master, if not set by spark-submit")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Command, *positional_args: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command_parser.set_defaults(run=handler)
        for argument in positional_args:
            command_parser.add_argument(argument)
        return command_parser

    extract = add_command("extract", _extract, "data_dir", "drop_folder")
    extract.add_argument(
        "--history-only", action="store_true", help="write only the four history files"
    )
    extract.add_argument(
        "--history-end", type=date.fromisoformat, default=CALENDAR.history_end
    )
    extract.add_argument("--history-days", type=int, default=CALENDAR.history_days)
    extract.add_argument("--daily-days", type=int, default=CALENDAR.daily_days)

    load = add_command("load", _load, "drop_folder", "warehouse")
    load.add_argument(
        "--run-id", help="give a restarted load the id of the stopped one"
    )
    load.add_argument(
        "--keep-undeclared",
        action="store_true",
        help="a full load also keeps unknown columns, as text",
    )
    load.add_argument(
        "--upsert", nargs="*", default=[], choices=[entity.name for entity in ENTITIES]
    )

    watch = add_command("watch", _watch, "drop_folder", "warehouse")
    watch.add_argument("entity", choices=list(_APPEND_ENTITIES))
    watch.add_argument(
        "--every", help="keep looking for files at this interval, such as '10 minutes'"
    )
    watch.add_argument(
        "--drops-per-batch", type=int, help="load a backlog this many drops at a time"
    )

    build = add_command("transform", _transform, "warehouse")
    build.add_argument(
        "--look-back",
        type=int,
        default=0,
        metavar="DAYS",
        help="also merge rows this many days late",
    )
    build.add_argument(
        "--calendar-to-as-of",
        action="store_true",
        help="extend the calendar past the last snapshot",
    )

    score = add_command("score", _score, "drop_folder", "warehouse")
    test = add_command("test", _test, "warehouse")
    sql = add_command("sql", _sql, "warehouse", "statement")
    add_command("compact", _compact, "warehouse")

    query = add_command("query", _query)
    query.epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {func.__doc__}" for name, func in named_queries().items()
    )
    query.add_argument(
        "name",
        choices=list(named_queries()),
        metavar="name",
        help="one of the queries below",
    )
    query.add_argument("data_dir")
    query.add_argument("--as-of", type=date.fromisoformat)
    query.add_argument(
        "--store",
        dest="output_dir",
        help="keep the query's tables here; a stream resumes from them",
    )

    for load_cmd in (load, watch, score):
        load_cmd.add_argument(
            "--any-iso-time",
            action="store_true",
            help="accept times with offsets and fractions",
        )
        load_cmd.add_argument(
            "--other-names",
            action="store_true",
            help="accept columns such as license_key or login",
        )
    for incremental_cmd in (load, build):
        incremental_cmd.add_argument(
            "--full-refresh", action="store_true", help="rebuild instead of adding"
        )
    for model_cmd in (build, test, sql):
        model_cmd.add_argument(
            "--raw", metavar="DATA_DIR", help="take the raw tables from a data folder"
        )
    for as_of_cmd in (build, score, test, sql):
        as_of_cmd.add_argument(
            "--as-of",
            type=date.fromisoformat,
            default=datetime.now(UTC).date(),
            help="today if unset",
        )
    for output_cmd in (score, sql, query):
        output_cmd.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        output_cmd.add_argument(
            "--rows", type=int, default=20, help="how many rows to show otherwise"
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("forgelake").setLevel(logging.INFO)
    return args.run(spark or build_session(args.master), args) or 0
