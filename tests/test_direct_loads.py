"""Tests for loads with inferred columns, cleaning without CSV staging, and lookback merges. All rows are synthetic."""

import json
from datetime import date, datetime

from forgelake.extract.cleaned import clean_responses
from forgelake.operators.incremental import LookBack
from forgelake.schemas import COMMITS, REPOSITORIES
from forgelake.timeline import AS_OF
from forgelake.warehouse.maintenance import merge_recent_commits
from forgelake.warehouse.store import Warehouse
from tests.support import to_multiset, make_df, values


def test_quarantines_invalid_timestamps_before_selecting_latest_record(spark, tmp_path):
    def make_response(endpoint, day, body):
        request = {
            "repo_full_name": "a/b",
            "endpoint": endpoint,
            "fetched_at": f"2026-01-0{day}",
        }
        return {**request, "http_status": 200, "body": json.dumps(body)}

    raw_dates = {
        "shifted": "1999-12-31T23:30:00-02:00",
        "undated": "",
        "invalid": "2025-11-31T00:00:00Z",
    }
    responses_df = make_df(
        spark,
        "api_responses",
        make_response(
            "repositories", 1, {"full_name": "a/b", "pushed_at": "2026-01-01T10:00:00"}
        ),
        make_response("repositories", 2, {"full_name": "a/b", "pushed_at": "n/a"}),
        make_response(
            "commits",
            1,
            [
                {"sha": sha, "commit": {"author": {"date": ts}}}
                for sha, ts in raw_dates.items()
            ],
        ),
    )
    warehouse = Warehouse(spark, tmp_path)
    cleaned_by_entity = clean_responses(responses_df, warehouse, AS_OF)
    assert values(cleaned_by_entity[REPOSITORIES], "pushed_at") == [
        datetime(2026, 1, 1, 10)
    ]
    assert values(cleaned_by_entity[COMMITS], "author_date") == [
        None,
        datetime(2000, 1, 1, 1, 30),
    ]
    quarantined_df = (
        warehouse.quarantine("api_commits").read().select("author_date", "bad_column")
    )
    assert to_multiset(quarantined_df) == {(raw_dates["invalid"], "author_date"): 1}


def commits(spark, *rows):
    return make_df(
        spark, "raw_commits", *({"sha": sha, "author_date": ts} for sha, ts in rows)
    )


def test_future_timestamp_does_not_advance_watermark_past_end_of_run_day(spark, table):
    initial_rows = [("future", "2028-06-10")]
    merge_recent_commits(
        table, commits(spark, *initial_rows), LookBack(7, date(2026, 1, 31))
    )
    new_rows = [
        ("on the edge", "2026-02-04"),
        ("inside", "2026-02-04 00:00:01"),
        ("undated", None),
    ]
    merge_recent_commits(
        table, commits(spark, *initial_rows, *new_rows), LookBack(7, AS_OF)
    )
    assert values(table.read(), "commit_sha") == ["future", "inside"]


def test_lookback_rerun_is_noop_until_source_has_new_rows(spark, table):
    initial_rows = [("a", "2026-02-09"), ("a", None)]
    for batch in (initial_rows, initial_rows):
        merge_recent_commits(table, commits(spark, *batch), LookBack(7, AS_OF))
    assert values(table.read(), "commit_sha") == ["a", "a"]
    merge_recent_commits(
        table, commits(spark, *initial_rows, ("late", "2026-02-05")), LookBack(7, AS_OF)
    )
    assert values(table.read(), "commit_sha") == ["a", "late"]


def test_lookback_merge_does_not_rewrite_unchanged_commits(spark, table):
    initial_rows = [
        ("same", "2026-01-30"),
        ("same", "2026-01-30"),
        ("dated later", None),
    ]
    merge_recent_commits(
        table, commits(spark, *initial_rows), LookBack(7, date(2026, 1, 31))
    )
    new_rows = [("dated later", "2026-01-29"), ("new", "2026-02-09")]
    merge_recent_commits(
        table, commits(spark, *initial_rows, *new_rows), LookBack(7, AS_OF)
    )
    assert values(table.read(), "commit_sha") == ["dated later", "new", "same", "same"]
    stored_shas = values(table.read(with_superseded=True), "commit_sha")
    assert stored_shas == ["dated later", "dated later", "new", "same", "same"]
