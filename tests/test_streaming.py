"""Test that each stream produces the expected table across multiple micro-batches and mid-batch failures."""

import os
from datetime import date
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from forgelake.schemas import COMMITS, ISSUES
from forgelake.sources.inputs import stream_table
from forgelake.streaming import queries, sql
from forgelake.streaming.loads import (
    append_csv_drops,
    merge_pull_request_drops,
    upsert_drops,
)
from forgelake.streaming.runner import StreamRunConfig
from forgelake.streaming.transitions import log_transitions
from tests.support import make_arrow_table, assert_matches_sql, to_multiset, values

SCORED_TABLES = ["raw_repositories", "raw_commits", "raw_pull_requests"]


def in_date_order(data_dir, name):
    rows = pq.read_table(f"{data_dir}/{name}.parquet")
    day = pc.field("snapshot_date" if name == "raw_repositories" else "file_date")
    lower, upper = date(2026, 1, 1), date(2026, 1, 31)
    return [
        rows.filter(day <= lower),
        rows.filter((day > lower) & (day <= upper)),
        rows.filter(day > upper),
    ]


def in_any_order(data_dir, name):
    rows = pq.read_table(f"{data_dir}/{name}.parquet")
    return [rows.take(list(range(offset, len(rows), 3))) for offset in range(3)]


def write_to_inbox(inbox, name, rows):
    table_dir = Path(inbox, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"part-{len(os.listdir(table_dir))}.parquet")


@pytest.mark.parametrize(
    ("name", "tables", "arrival", "stop_at", "after_publishing"),
    [
        ("stream_upsert_issues", ["raw_issues"], in_date_order, "result", True),
        (
            "stream_merge_pull_requests",
            ["raw_pull_requests"],
            in_date_order,
            "result",
            True,
        ),
        (
            "stream_pull_request_transitions",
            ["raw_pull_requests"],
            in_date_order,
            "result",
            True,
        ),
        (
            "stream_snapshot_repositories",
            ["raw_repositories"],
            in_date_order,
            "result",
            True,
        ),
        ("stream_daily_activity", ["raw_commits"], in_any_order, "result", False),
        ("stream_commit_sessions", ["raw_commits"], in_any_order, "result", False),
        ("stream_commit_sessions", ["raw_commits"], in_any_order, "result", True),
        ("stream_leaderboard", SCORED_TABLES, in_any_order, "activity", False),
    ],
)
def test_stream_resumes_after_failure(
    spark,
    awkward_dir,
    tmp_path,
    stop_once,
    name,
    tables,
    arrival,
    stop_at,
    after_publishing,
):
    query = getattr(queries, name)
    inbox = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "output")

    def ingest_batch(batch_index):
        for table_name in tables:
            write_to_inbox(
                inbox, table_name, arrival(awkward_dir, table_name)[batch_index]
            )
        return query(spark, inbox, output_dir)

    ingest_batch(0)
    stop_once(stop_at, after_publishing)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        ingest_batch(1)
    assert_matches_sql(ingest_batch(2), awkward_dir, getattr(sql, name.upper()))


def test_extraction_appends_each_response_once(spark, awkward_dir, tmp_path):
    for responses in in_any_order(awkward_dir, "api_responses"):
        write_to_inbox(tmp_path, "api_responses", responses)
        commits_df = queries.stream_extract_commits(
            spark, str(tmp_path), str(tmp_path / "output")
        )
    assert_matches_sql(commits_df, awkward_dir, sql.STREAM_EXTRACT_COMMITS)


def test_running_stream_processes_files_as_they_arrive(
    spark, awkward_dir, tmp_path, table
):
    first_batch, *later_batches = in_date_order(awkward_dir, "raw_issues")
    write_to_inbox(tmp_path, "raw_issues", first_batch)
    source_df = stream_table(spark, tmp_path, "raw_issues")
    query = upsert_drops(
        source_df,
        ISSUES,
        table,
        StreamRunConfig(tmp_path / "checkpoint", every="100 milliseconds"),
    )
    try:
        for batch_index, batch in enumerate(later_batches):
            pq.write_table(batch, tmp_path / "arriving")
            (tmp_path / "arriving").rename(
                tmp_path / "raw_issues.parquet" / f"later-{batch_index}.parquet"
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(table.read(), awkward_dir, sql.STREAM_UPSERT_ISSUES)


@pytest.mark.parametrize(
    ("name", "start", "expected"),
    [
        pytest.param(
            "raw_pull_requests",
            merge_pull_request_drops,
            sql.STREAM_MERGE_PULL_REQUESTS,
            id="merge",
        ),
        pytest.param(
            "raw_pull_requests",
            log_transitions,
            sql.STREAM_PULL_REQUEST_TRANSITIONS,
            id="transitions",
        ),
        pytest.param(
            "raw_issues",
            lambda df, *args: upsert_drops(df, ISSUES, *args),
            sql.STREAM_UPSERT_ISSUES,
            id="upsert",
        ),
    ],
)
def test_batch_size_limit_never_splits_a_drop(
    spark, awkward_dir, tmp_path, table, stop_once, name, start, expected
):
    for interleaved_rows in in_any_order(awkward_dir, name):
        write_to_inbox(tmp_path, name, interleaved_rows)
    num_drops = len(
        pq.read_table(f"{awkward_dir}/{name}.parquet")["file_date"].unique()
    )
    run_config = StreamRunConfig(
        tmp_path / "checkpoint", drops_per_batch=num_drops // 3 + 1
    )
    stop_once("table", after_publishing=True)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        start(stream_table(spark, tmp_path, name), table, run_config).awaitTermination()
    start(stream_table(spark, tmp_path, name), table, run_config).awaitTermination()
    assert_matches_sql(table.read(), awkward_dir, expected)


def test_late_history_file_does_not_duplicate_keys(spark, tmp_path):
    out = queries.StreamFolder(spark, str(tmp_path / "output"))
    for suffix, shas in (("2026-01-01", "a\nb\n"), ("history", "a\nc\n")):
        (tmp_path / COMMITS.file_name(suffix)).write_text(f"sha\n{shas}")
        append_csv_drops(
            spark, tmp_path, COMMITS, out.result, out.table("bad"), out.run
        ).awaitTermination()
    assert values(out.result.read(), "sha") == ["a", "b", "c"]


def test_late_commit_merges_adjacent_sessions(spark, tmp_path):
    def ingest_and_get_sessions(*times):
        defaults = {"repo_full_name": "o/r", "author_login": "ada"}
        rows = [
            {**defaults, "sha": time, "author_date": f"2026-01-05 {time}"}
            for time in times
        ]
        write_to_inbox(tmp_path, "raw_commits", make_arrow_table("raw_commits", rows))
        sessions_df = queries.stream_commit_sessions(
            spark, str(tmp_path), str(tmp_path / "output")
        )
        return sorted(
            (f"{s.session_start:%H:%M}", f"{s.session_end:%H:%M}", s.commits)
            for s in sessions_df.collect()
        )

    separate_sessions = [
        ("10:00", "10:00", 1),
        ("11:00", "11:00", 1),
        ("11:30", "11:30", 1),
    ]
    assert ingest_and_get_sessions("10:00", "11:00", "11:30:01") == separate_sessions
    assert ingest_and_get_sessions("10:30", "10:00") == [
        ("10:00", "11:00", 3),
        ("11:30", "11:30", 1),
    ]


def test_leaderboard_includes_activity_for_late_arriving_repositories(
    spark, awkward_dir, tmp_path
):
    inbox = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "output")
    write_to_inbox(inbox, "raw_repositories", make_arrow_table("raw_repositories", []))
    for name in ("raw_commits", "raw_pull_requests"):
        write_to_inbox(inbox, name, pq.read_table(f"{awkward_dir}/{name}.parquet"))
    assert queries.stream_leaderboard(spark, inbox, output_dir).isEmpty()
    write_to_inbox(
        inbox,
        "raw_repositories",
        pq.read_table(f"{awkward_dir}/raw_repositories.parquet"),
    )
    assert_matches_sql(
        queries.stream_leaderboard(spark, inbox, output_dir),
        awkward_dir,
        sql.STREAM_LEADERBOARD,
    )


def test_csv_files_are_loaded_exactly_once(spark, tmp_path, stop_once):
    inbox = tmp_path / "in box"
    out = queries.StreamFolder(spark, str(tmp_path / "output"))
    inbox.mkdir()

    def run_stream():
        run_config = StreamRunConfig(out.run.checkpoint, drops_per_batch=1)
        append_csv_drops(
            spark, inbox, COMMITS, out.result, out.table("bad"), run_config
        ).awaitTermination()

    # All records, including the malformed one, are synthetic test data.
    (inbox / "raw_commits_history.csv").write_text("sha,message\na,first\n")
    run_stream()
    parts_dir = inbox / "raw_commits_2026-01-01.csv"
    parts_dir.mkdir()
    (parts_dir / "part-0").write_text(
        'MESSAGE,SHA\nagain,a\n"two\nlines",b\nkeyless,\ntoo,many,fields\n'
    )
    (parts_dir / "part-1").write_text("MESSAGE,SHA\nsame drop,b\n")
    stop_once("result", after_publishing=True)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        run_stream()
    (inbox / "raw_commits_2026-01-02.csv").write_text("sha,message\nb,later\nc,new\n")
    (inbox / "raw_commits_2026-01-02.csv.bak").write_text("sha,message\nd,stray\n")
    run_stream()
    assert to_multiset(out.result.read().select("sha", "message")) == to_multiset(
        [
            ("a", "first"),
            ("b", "two\nlines"),
            ("b", "same drop"),
            (None, "keyless"),
            ("c", "new"),
        ]
    )
    assert values(out.table("bad").read(), "record_text") == ["too,many,fields"]


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    for number in (0, 1):
        write_to_inbox(
            tmp_path,
            "raw_issues",
            make_arrow_table(
                "raw_issues", [{"repo_full_name": "o/r", "issue_number": number}]
            ),
        )
        if number:
            os.utime(tmp_path / "raw_issues.parquet" / "part-1.parquet", (1e9, 1e9))
        issues_df = queries.stream_upsert_issues(
            spark, str(tmp_path), str(tmp_path / "output")
        )
    assert values(issues_df, "issue_number") == [0, 1]


def test_stream_table_fails_fast_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table raw_issues"):
        stream_table(spark, tmp_path, "raw_issues")


def test_stream_preserves_drop_date_partition_column(spark, awkward_dir, tmp_path):
    for batch in in_date_order(awkward_dir, "raw_issues"):
        pq.write_to_dataset(
            batch, tmp_path / "raw_issues.parquet", partition_cols=["file_date"]
        )
        issues_df = queries.stream_upsert_issues(
            spark, str(tmp_path), str(tmp_path / "output")
        )
    assert_matches_sql(issues_df, awkward_dir, sql.STREAM_UPSERT_ISSUES)
