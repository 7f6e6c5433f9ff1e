"""Tests for stored tables, incremental load strategies and scratch storage."""

from collections import Counter
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from forgelake.ingest.loader import LoadMode, load_drops
from forgelake.operators.history import merge_scd2_history
from forgelake.operators.incremental import (
    LookBack,
    append_new,
    upsert_greatest,
    merge_incremental,
    upsert_changes,
)
from forgelake.schemas import COMMITS
from forgelake.session import create_local_df, run_concurrently
from forgelake.sources.scratch import (
    LoopState,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from forgelake.sources.tables import StoredTable
from tests.support import Stopped, to_multiset, values


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_local_df(
        spark, pairs, "key bigint, value bigint"
    ).coalesce(1)


def test_table_does_not_exist_until_written(table, rows):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.replace(rows()).read().dtypes == [
        ("key", "bigint"),
        ("value", "bigint"),
    ]


def test_failed_write_preserves_existing_rows(table, rows):
    table.replace(rows((1, 1)))
    with pytest.raises(PySparkException):
        table.replace(table.read().withColumn("value", col("value") / 0))
    assert to_multiset(table.read()) == Counter([(1, 1)])


@pytest.mark.parametrize("after_publishing", [False, True])
def test_retried_upsert_is_idempotent(table, rows, stop_once, after_publishing):
    table.replace(rows((1, 1), (3, 1)))
    batch_df = rows((1, 2), (None, 2))
    stop_once("table", after_publishing)
    with pytest.raises(Stopped):
        table.upsert(batch_df, ["key"], "second")
    table.upsert(batch_df, ["key"], "second")
    assert to_multiset(table.read()) == Counter([(1, 2), (3, 1), (None, 2)])


@pytest.mark.parametrize("most_broadcast", [-1, "10m"])
def test_upsert_does_not_rewrite_existing_files(table, rows, set_conf, most_broadcast):
    set_conf("spark.sql.autoBroadcastJoinThreshold", most_broadcast)
    existing_files = set(
        table.replace(rows((1, 1), (None, 1)))
        .append(rows((2, 1), (3, 1)))
        .read()
        .inputFiles()
    )
    table.upsert(rows((2, 2), (2, 3), (None, 2)), ["key"])
    expected = Counter([(1, 1), (None, 1), (2, 2), (2, 3), (3, 1), (None, 2)])
    assert (
        to_multiset(table.read())
        == to_multiset(table.spark.newSession().sql(table.sql()))
        == expected
    )
    assert existing_files < set(table.read().inputFiles())
    assert to_multiset(table.compact().read(with_superseded=True)) == expected


def test_table_is_rewritten_when_superseded_rows_exceed_threshold(
    table, rows, monkeypatch
):
    monkeypatch.setattr("forgelake.sources.tables.TOLERATED_LIST_BYTES", 0)
    table.replace(rows((1, 1), (2, 1))).upsert(rows((1, 2)), ["key"])
    assert to_multiset(table.read(with_superseded=True)) == Counter([(1, 2), (2, 1)])


def test_upserts_can_use_different_key_columns(table, rows):
    table.replace(rows((1, 1), (2, 5))).upsert(rows((1, 2)), ["key"]).upsert(
        rows((3, 5)), ["value"]
    )
    assert to_multiset(table.read()) == Counter([(1, 2), (3, 5)])


def test_append_skips_replayed_batches(table, rows):
    batch_ids = [
        "first run",
        {"stream": [7, 1]},
        {"stream": [7, 2]},
        {f"run {n}": [] for n in range(2000)},
    ]
    for key, batch_id in enumerate(batch_ids):
        table.append(rows((key, 0)), batch_id)
    for batch_id in (*batch_ids, "run 0", {"stream": [3, 9]}):
        table.append(rows((9, 9)), batch_id)
    assert values(table.read(), "key") == [0, 1, 2, 3]


def test_replace_cleans_up_old_versions_from_current_run_only(table, rows, monkeypatch):
    table.replace(rows((0, 0)))
    monkeypatch.setattr("forgelake.sources.files._claimed", set())
    (earlier_run_folder,) = table.replace(rows((1, 0))).unused_folders()
    for key in range(2, 6):
        previous_df = table.read()
        table.replace(rows((key, 0)))
    assert values(previous_df, "key") == [4]
    assert (
        len(table.unused_folders()) == 2
        and earlier_run_folder in table.unused_folders()
    )


def test_concurrent_write_conflict_fails_later_commit(table, rows, monkeypatch):
    table.replace(rows((1, 1)))
    other_writer = StoredTable(table.spark, table.path)
    original_save = table._save
    monkeypatch.setattr(
        table,
        "_save",
        lambda df: other_writer.append(rows((2, 2))) and original_save(df),
    )
    with pytest.raises(FileExistsError):
        table.append(rows((3, 3)))
    assert values(table.read(), "key") == [1, 2]


def test_reads_have_snapshot_isolation(table, rows):
    snapshot_df = table.replace(rows((1, 1))).read()
    table.upsert(rows((1, 2)), ["key"])
    assert to_multiset(snapshot_df) == Counter([(1, 1)])


def test_append_matches_columns_by_name_and_rejects_schema_mismatch(table, rows):
    table.replace(rows((1, 10))).append(rows((2, 20)).select("value", "key"))
    assert to_multiset(table.read()) == Counter([(1, 10), (2, 20)])
    with pytest.raises(ValueError):
        table.append(rows((3, 30)).drop("value"))


def test_compaction_preserves_rows_and_reports_unused_folders(table, rows):
    for key in range(3):
        table.append(rows((key, 0)))
    original_folders = {Path(path).parent.name for path in table.read().inputFiles()}
    assert len(table.compact().read().inputFiles()) == 1
    assert values(table.read(), "key") == [0, 1, 2]
    assert {Path(path).name for path in table.unused_folders()} == original_folders


def test_compaction_skips_large_files(table, rows):
    (large_file,) = (
        table.append(rows(*((key, key) for key in range(5000)))).read().inputFiles()
    )
    table.append(rows((-1, 0))).append(rows((-2, 0))).append(rows()).compact(
        small_bytes=5000
    )
    assert (
        large_file in table.read().inputFiles() and len(table.read().inputFiles()) == 2
    )
    assert values(table.read(), "key") == list(range(-2, 5000))


def test_table_path_supports_spaces_and_glob_characters(spark, tmp_path, rows):
    table = StoredTable(spark, tmp_path / "my [first] table")
    table.replace(rows((1, 1), (2, 1))).upsert(rows((1, 2)), ["key"])
    assert (
        to_multiset(table.read())
        == to_multiset(spark.sql(table.sql()))
        == Counter([(1, 2), (2, 1)])
    )


def test_append_new_skips_existing_keys_and_keeps_duplicates_within_batch(table, rows):
    append_new(table, rows((1, 1)), ["key"])
    append_new(table, rows((1, 2), (2, 2), (2, 2), (None, 2)), ["key"])
    assert to_multiset(table.read()) == Counter([(1, 1), (2, 2), (2, 2), (None, 2)])
    append_new(table, rows((2, 3), (None, 2)), ["key"])
    assert values(table.read(), "key") == [None, None, 1, 2, 2]


@pytest.mark.parametrize("most_broadcast", [-1, "10m"])
def test_upsert_changes_matches_full_upsert(table, rows, set_conf, most_broadcast):
    set_conf("spark.sql.autoBroadcastJoinThreshold", most_broadcast)
    unchanged = [(1, 1), (1, 1), (1, 2), (2, None)]
    target_only = [(3, 1), (None, 1)]
    outdated = [(4, 1), (4, 1), (5, 1), (6, 1), (6, 2), (7, None), (8, 1)]
    changes = [
        (4, 1),
        (5, 1),
        (5, 1),
        (6, 1),
        (7, 1),
        (8, 1),
        (8, 2),
        (9, 1),
        (None, 1),
    ]
    upsert_changes(table, rows(*unchanged, *target_only, *outdated), ["key"], "first")
    for _ in range(2):
        upsert_changes(table, rows(*unchanged, *changes), ["key"], "second")
    assert to_multiset(table.read()) == Counter([*unchanged, *target_only, *changes])
    assert to_multiset(table.read(with_superseded=True)) == Counter(
        [*unchanged, *target_only, *outdated, *changes]
    )


def test_incremental_merge_loads_only_rows_above_high_watermark(table, rows):
    merge_incremental(table, rows(), ["key"], "value")
    merge_incremental(table, rows((1, 10), (2, None)), ["key"], "value")
    source_df = rows((3, 9), (4, 10), (5, None), (2, 11))
    for _ in range(2):
        merge_incremental(table, source_df, ["key"], "value")
        assert to_multiset(table.read()) == Counter([(1, 10), (2, 11)])
    merge_incremental(table, source_df, ["key"], "value", full_refresh=True)
    assert to_multiset(table.read()) == to_multiset(source_df)


def test_lookback_window_is_not_skewed_by_future_timestamps(spark, table):
    def make_events_df(*timestamps):
        records = [
            (timestamp, datetime.fromisoformat(timestamp)) for timestamp in timestamps
        ]
        return create_local_df(spark, records, "key string, at timestamp_ntz")

    table.replace(make_events_df("2026-02-09", "2028-06-10"))
    source_df = make_events_df("2025-12-01", "2026-01-20", "2026-02-09", "2026-02-10")
    merge_incremental(
        table, source_df, ["key"], "at", look_back=LookBack(30, date(2026, 2, 10))
    )
    assert values(table.read(), "key") == [
        "2026-01-20",
        "2026-02-09",
        "2026-02-10",
        "2028-06-10",
    ]


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        (LoadMode.APPEND, ["a1", "b2", "b3", "c2", "d4"]),
        (LoadMode.UPSERT, ["a2", "b2", "b3", "c4", "d4"]),
    ],
)
def test_late_arriving_drop_is_backfilled_into_its_batch(spark, table, mode, expected):
    names = ["a1", "a2", "b2", "c2", "b3", "c4", "d4"]
    records = [(name[0], name, date(2026, 1, int(name[1]))) for name in names]
    source_df = create_local_df(
        spark, records, "sha string, name string, file_date date"
    )
    for days in ([1], [3], [4], [1], [2, 3], [4]):
        load_drops(
            table, source_df, COMMITS, mode, [date(2026, 1, day) for day in days]
        )
    assert values(table.read(), "name") == expected


def test_upsert_greatest_keeps_max_row_regardless_of_arrival_order(table, rows):
    for batch_df in (
        rows((1, 5), (2, None), (None, 9)),
        rows((1, 3), (2, 1)),
        rows((1, 5), (2, None)),
    ):
        upsert_greatest(table, batch_df, ["key"], ["value"])
    assert to_multiset(table.read()) == Counter([(1, 5), (2, 1)])


@pytest.mark.parametrize(
    "runs",
    [[[1, 2, 3, 4, 5]], [[1], [2], [3], [4], [5]], [[1, 2], [1, 2, 3, 4, 5], [3]]],
)
def test_scd2_history_is_independent_of_snapshot_batching(spark, table, runs):
    snapshots = [
        ("a", 10, 1, "first"),
        ("a", 10, 2, "same time"),
        ("a", 30, 3, "newer"),
        ("a", 20, 4, "stale"),
    ]
    snapshots += [("a", None, 5, "undated"), ("gone", 5, 1, "only")]
    snapshots_df = create_local_df(
        spark, snapshots, "name string, updated int, taken int, note string"
    )
    for days in runs:
        merge_scd2_history(
            table,
            snapshots_df.filter(col("taken").isin(days)),
            "name",
            "updated",
            "taken",
        )
    assert to_multiset(
        table.read().select("name", "note", "valid_from", "valid_to")
    ) == Counter(
        [("a", "first", 10, 30), ("a", "newer", 30, None), ("gone", "only", 5, None)]
    )
    assert len(set(values(table.read(), "version_id"))) == 3


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    (output_file,) = materialize(rows((1, 1)), "example").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in output_file


def test_scratch_scope_removes_only_folders_created_inside_it(spark):
    unscoped_dir = create_scratch_folder(spark, "outside")
    with scratch_scope():
        (scoped_dir,) = run_concurrently(
            spark, lambda: create_scratch_folder(spark, "inside")
        )
    assert [
        Path(path.removeprefix("file:")).exists() for path in (unscoped_dir, scoped_dir)
    ] == [True, False]


def test_loop_state_retains_only_latest_checkpoint(rows):
    state = LoopState("example")
    first_df = state.advance(rows((1, 1)))
    (first_file,) = first_df.inputFiles()
    assert to_multiset(
        state.advance(first_df.selectExpr("key + 1 AS key", "value"))
    ) == Counter([(2, 1)])
    assert not Path(first_file.removeprefix("file://")).exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark, "example")
