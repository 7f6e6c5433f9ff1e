"""Tests for the end-to-end jobs, data quality checks and CLI."""

import json
from datetime import date
from functools import partial

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from forgelake.cli import main
from forgelake.ingest.sql import LOAD_COMMITS_APPEND_NEW
from forgelake.plans.build import (
    build,
    open_relations,
    raw_from_folder,
    raw_from_warehouse,
    refresh,
)
from forgelake.plans.queries import api_to_leaderboard, refresh_warehouse_incremental
from forgelake.plans.sql import (
    API_TO_LEADERBOARD,
    REFRESH_WAREHOUSE_INCREMENTAL,
    RELATIONS,
)
from forgelake.quality.suite import find_violations, run_suite
from forgelake.schemas import ENTITIES
from forgelake.session import run_concurrently
from forgelake.sources.tables import StoredTable
from forgelake.timeline import AS_OF
from forgelake.warehouse.store import VIEWS, Warehouse
from tests.support import (
    Stopped,
    assert_matches_sql,
    to_multiset,
    values,
    write_data_folder,
)
from tests.test_queries_match_sql import QUERIES, get_reference_sql


@pytest.fixture(scope="module")
def sound_relations(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("sound")
    defaults = {
        "repo_full_name": "o/r",
        "file_date": "2026-02-10",
        "created_at": "2026-02-09",
        "user_login": "ada",
    }
    data_dir = write_data_folder(
        base_dir / "data",
        raw_repositories=[
            {"full_name": "o/r", "archived": False, "snapshot_date": "2026-02-10"}
        ],
        raw_commits=[{**defaults, "sha": "a", "author_date": "2026-02-09"}],
        raw_pull_requests=[{**defaults, "pr_number": 1}],
        raw_issues=[{**defaults, "issue_number": 2}],
    )
    return build(spark, data_dir, base_dir / "warehouse", AS_OF)


def test_interrupted_build_restarts_and_publishes_to_other_sessions(
    spark, awkward_dir, tmp_path, stop_once
):
    stop_once("scoring_repositories")
    with pytest.raises(Stopped):
        build(spark, awkward_dir, tmp_path, AS_OF)
    build(spark, awkward_dir, tmp_path, AS_OF)
    new_session = spark.newSession()
    checks = (
        partial(assert_matches_sql, new_session.table(name), awkward_dir, sql)
        for name, (_, _, sql) in RELATIONS.items()
    )
    run_concurrently(spark, *checks)


def test_refresh_is_restartable_and_idempotent(spark, awkward_dir, tmp_path, stop_once):
    stop_once("stg_pull_requests")
    with pytest.raises(Stopped):
        refresh_warehouse_incremental(spark, awkward_dir, tmp_path)
    refresh_warehouse_incremental(spark, awkward_dir, tmp_path)
    warehouse = Warehouse(spark, tmp_path)
    refresh(warehouse, raw_from_folder(spark, awkward_dir), AS_OF)
    assert_matches_sql(
        warehouse.table("fact_repo_activity").read(),
        awkward_dir,
        REFRESH_WAREHOUSE_INCREMENTAL,
    )
    assert_matches_sql(
        warehouse.table("raw_commits").read(), awkward_dir, LOAD_COMMITS_APPEND_NEW
    )
    assert_matches_sql(
        warehouse.table("snap_repositories").read(),
        awkward_dir,
        RELATIONS["snap_repositories"][2],
    )


@pytest.mark.parametrize(
    "name",
    [
        "load_commits_append_new",
        "load_issues_append_new",
        "load_pull_requests_upsert",
        "merge_commits_by_delivery",
        "extend_fact_incremental",
        "refresh_warehouse_incremental",
    ],
)
def test_incremental_run_matches_full_run(spark, sample_dir, tmp_path, name):
    for entity in ENTITIES:
        drop_date = pc.field(entity.drop_date)
        in_initial_load = (drop_date <= date(2026, 2, 4)) & (
            drop_date != date(2026, 1, 20)
        )
        rows = pq.read_table(f"{sample_dir}/{entity.table}.parquet").filter(
            in_initial_load
        )
        pq.write_table(rows, tmp_path / f"{entity.table}.parquet")
    QUERIES[name](spark, str(tmp_path), tmp_path / "output")
    assert_matches_sql(
        QUERIES[name](spark, sample_dir, tmp_path / "output"),
        sample_dir,
        get_reference_sql(name),
    )


def test_api_to_leaderboard_rerun_overwrites_all_outputs(
    spark, sample_dir, awkward_dir, tmp_path
):
    api_to_leaderboard(spark, sample_dir, tmp_path)
    assert_matches_sql(
        api_to_leaderboard(spark, awkward_dir, tmp_path),
        awkward_dir,
        API_TO_LEADERBOARD,
    )
    top_ten_sql = (
        f"SELECT * FROM ({API_TO_LEADERBOARD}) ORDER BY repo_rank, repo_id LIMIT 10"
    )
    assert_matches_sql(
        Warehouse(spark, tmp_path).table("scoring_repositories").read(),
        awkward_dir,
        top_ten_sql,
    )


def test_valid_warehouse_passes_all_quality_checks(sound_relations, table):
    result = run_suite(sound_relations, table)
    assert result.passed and len(result.failures) == 33


def test_quality_checks_scan_each_relation_about_once(sound_relations):
    plan = (
        find_violations(sound_relations)[1]
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert len(sound_relations) == 14 and plan.count("FileScan") <= 20


def test_quality_checks_detect_injected_violations(sound_relations, table):
    invalid_values = {
        "stg_commits": {"day_of_week": lit(7)},
        "stg_pull_requests": {
            "pr_state": lit("odd"),
            "closed_at": expr("created_at - INTERVAL 1 SECOND"),
        },
        "dim_repository": {"repo_id": lit("o/unscored")},
        "dim_date": {"day_of_week": lit(-1), "quarter": lit(5)},
        "fact_repo_activity": {
            "repo_id": lit("o/unknown"),
            "date_id": lit(19700101),
            "prs_merged": lit(9),
        },
        "scoring_repositories": {"score_global": lit(99.0), "repo_rank": lit(2)},
    }

    def inject_violations(name, df):
        nulls_df = df.withColumns(dict.fromkeys(df.columns, lit(None)))
        return (
            df.union(df)
            .union(nulls_df)
            .union(df.withColumns(invalid_values.get(name, {})))
        )

    result = run_suite(
        {name: inject_violations(name, df) for name, df in sound_relations.items()},
        table,
    )
    assert not result.passed
    # A boolean column cannot violate its accepted-values check.
    assert [name for name, count in result.failures.items() if not count] == [
        "accepted_values:dim_date.is_weekend"
    ]
    failing_rows = values(result.violations.filter("test_name = 'merge_rate'"), "row")
    assert [json.loads(row) for row in failing_rows] == [
        {"repo_id": "o/unknown", "opened": 1, "merged": 9}
    ]


def test_cli_builds_and_validates_warehouse_from_api_responses(
    spark, awkward_dir, tmp_path, capsys
):
    drops_dir, warehouse_dir, result_dir = (
        str(tmp_path / name) for name in ("drops", "warehouse", "result")
    )
    assert main(["extract", awkward_dir, drops_dir, "--history-only"], spark) == 0
    assert main(["load", drops_dir, warehouse_dir, "--any-iso-time"], spark) == 0
    assert "raw_commits: CREATE, 1 files" in capsys.readouterr().out
    assert (
        main(
            [
                "transform",
                warehouse_dir,
                "--as-of",
                "2026-03-01",
                "--calendar-to-as-of",
            ],
            spark,
        )
        == 0
    )
    assert values(spark.table("dim_date"), "date_id")[-1] == 20260301
    warehouse = Warehouse(spark, warehouse_dir)
    for name, df in open_relations(
        warehouse, raw_from_warehouse(warehouse), date(2026, 3, 1)
    ).items():
        if name in VIEWS:
            assert (spark.table(name).dtypes, to_multiset(spark.table(name))) == (
                df.dtypes,
                to_multiset(df),
            )
    assert main(["test", warehouse_dir], spark) == 1
    assert main(["compact", warehouse_dir], spark) == 0
    assert (
        main(
            [
                "sql",
                warehouse_dir,
                "SELECT DISTINCT reason FROM quarantine_raw_commits",
            ],
            spark,
        )
        == 0
    )
    assert "|  type|" in capsys.readouterr().out
    assert (
        main(
            [
                "sql",
                warehouse_dir,
                "SELECT * FROM scoring_repositories",
                "--output",
                result_dir,
            ],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(result_dir).count() == 10


def test_cli_runs_named_query(spark, awkward_dir, capsys):
    assert (
        main(
            ["query", "contributor_streaks", awkward_dir, "--as-of", "2026-01-12"],
            spark,
        )
        == 0
    )
    assert "longest_streak" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no as-of date"):
        main(["query", "bus_factor", awkward_dir, "--as-of", "2026-01-12"], spark)


def test_cli_query_writes_tables_to_store_path(spark, awkward_dir, tmp_path):
    assert (
        main(
            ["query", "forecast_weekly_commits", awkward_dir, "--store", str(tmp_path)],
            spark,
        )
        == 0
    )
    metrics = dict(StoredTable(spark, tmp_path / "quality").read().collect())
    assert (
        metrics["judged"]
        == StoredTable(spark, tmp_path / "predictions").read().count()
        > 0
    )


def test_cli_watch_appends_only_new_drops_and_rejects_batch_loaded_table(
    spark, tmp_path
):
    drops_dir, stream_dir, batch_dir = (
        tmp_path / name for name in ("drops", "watched", "loaded")
    )
    drops_dir.mkdir()
    for day, shas in (("2026-01-01", "a\n"), ("2026-01-02", "a\nb\n")):
        (drops_dir / f"raw_commits_{day}.csv").write_text(f"sha\n{shas}")
        assert main(["watch", str(drops_dir), str(stream_dir), "commits"], spark) == 0
    assert values(Warehouse(spark, stream_dir).table("raw_commits").read(), "sha") == [
        "a",
        "b",
    ]

    main(["load", str(drops_dir), str(batch_dir)], spark)
    with pytest.raises(ValueError, match="not loaded by this stream"):
        main(["watch", str(drops_dir), str(batch_dir), "commits"], spark)


def test_cli_scores_directory_without_activity_files(spark, tmp_path, capsys):
    (tmp_path / "raw_repositories_history.csv").write_text(
        "full_name,archived\no/kept,False\no/gone,True\n"
    )
    assert main(["score", str(tmp_path), str(tmp_path / "warehouse")], spark) == 0
    stdout = capsys.readouterr().out
    assert "o/kept" in stdout and "o/gone" not in stdout
