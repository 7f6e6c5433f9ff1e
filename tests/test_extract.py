"""Tests for flattening and routing API responses. All responses are synthetic."""

import csv
import json
from collections import Counter
from datetime import date, datetime

from forgelake.extract.audit import find_incomplete_listings, find_failed_requests
from forgelake.extract.drops import with_bucket, write_drops
from forgelake.extract.responses import flatten, flatten_entities
from forgelake.schemas import COMMITS, ENTITIES, ISSUES, REPOSITORIES
from forgelake.sources.inputs import read_table
from forgelake.timeline import DropCalendar
from forgelake.warehouse.cleaning import clean_commits
from tests.support import to_multiset, get_executed_plan, make_df

SHORT_CALENDAR = DropCalendar(date(2026, 1, 10), history_days=2, daily_days=2)


def response(endpoint, body, status=200):
    text = body if isinstance(body, str) else json.dumps(body)
    request = {
        "repo_full_name": "o/r",
        "endpoint": endpoint,
        "page_no": 1,
        "fetched_at": "2026-01-10 12:00",
    }
    return {**request, "http_status": status, "body": text}


def make_commits_response(*timestamps):
    return response(
        "commits",
        [
            {"sha": str(n), "commit": {"author": {"date": ts}}}
            for n, ts in enumerate(timestamps)
        ],
    )


def test_defaults_apply_to_missing_keys_but_not_explicit_nulls(spark):
    missing_keys = {"name": "absent", "license": None}
    explicit_nulls = {
        "name": "null",
        "size": None,
        "archived": None,
        "topics": None,
        "license": {"spdx_id": None},
    }
    responses = (
        response("repositories", document)
        for document in (missing_keys, explicit_nulls)
    )
    df = flatten(make_df(spark, "api_responses", *responses), REPOSITORIES)
    assert sorted(
        df.select("name", "size", "archived", "topics", "license_name").collect()
    ) == [
        ("absent", 0, False, [], "Unknown"),
        ("null", None, None, None, None),
    ]


def test_truncates_message_by_code_points_and_replaces_only_line_feeds(spark):
    page = [{"commit": {"message": "a\r\nb" + "🚀" * 400}}]
    (row,) = flatten(
        make_df(spark, "api_responses", response("commits", page)), COMMITS
    ).collect()
    assert (row.message, row.author_login) == ("a\r b" + "🚀" * 296, "unknown")


def test_pull_request_flag_requires_top_level_key(spark):
    page = [
        {"number": 1, "pull_request": None},
        {"number": 2, "linked": {"pull_request": {}}, "title": '"pull_request"'},
    ]
    df = flatten(make_df(spark, "api_responses", response("issues", page)), ISSUES)
    assert dict(df.select("issue_number", "is_pull_request").collect()) == {
        1: True,
        2: False,
    }


def test_malformed_element_does_not_invalidate_page(spark):
    page = '[7, null, {"number": "many", "title": "odd"}, {"number": 1, "number": 2, "title": "twice"}]'
    df = flatten(make_df(spark, "api_responses", response("issues", page)), ISSUES)
    assert to_multiset(df.select("issue_number", "title")) == Counter(
        [(None, None), (None, None), (None, "odd"), (2, "twice")]
    )


def test_assigns_buckets_by_local_date(spark):
    timestamps = [
        "2026-01-07",
        "2026-01-08",
        "2026-01-10T23:30:00-08:00",
        "2026-01-11T00:10:00+09:00",
        "2026-01-13",
    ]
    timestamps += [None, "?"]
    commits_df = flatten(
        make_df(spark, "api_responses", make_commits_response(*timestamps)), COMMITS
    )
    df = with_bucket(commits_df, COMMITS, SHORT_CALENDAR)
    assert dict(df.select("sha", "bucket").collect()) == {
        **dict.fromkeys("1256", "history"),
        "3": "2026-01-11",
    }


def test_writes_every_bucket_and_overwrites_on_rerun(spark, tmp_path):
    for day in ("2026-01-12", "2026-01-11"):
        responses_df = make_df(spark, "api_responses", make_commits_response(day, day))
        manifest_df = write_drops(responses_df, tmp_path, SHORT_CALENDAR, [COMMITS])
    expected_counts = {"history": 0, "2026-01-11": 2, "2026-01-12": 0}
    assert dict(manifest_df.select("bucket", "row_count").collect()) == expected_counts
    for bucket, count in expected_counts.items():
        (part_file,) = tmp_path.glob(
            f"commits/file_name=raw_commits_{bucket}.csv/part-*"
        )
        header, *records = csv.reader(part_file.read_text().splitlines())
        assert (header, len(records)) == (list(COMMITS.columns), count)


def test_audit_distinguishes_recovered_from_unrecovered_requests(spark):
    attempts = [
        response("commits", "", 502),
        response("commits", "", 502),
        response("commits", []),
    ]
    attempts += [
        response("issues", "[{"),
        response("issues", {}),
        response("repositories", {}),
    ]
    audit_df = find_failed_requests(make_df(spark, "api_responses", *attempts))
    assert to_multiset(
        audit_df.select(
            "endpoint", "responses", "http_errors", "broken_bodies", "recovered"
        )
    ) == Counter([("commits", 2, 1, 0, True), ("issues", 2, 0, 2, False)])


def test_missing_page_or_full_last_page_marks_listing_incomplete(spark):
    pages = {
        "commits": {1: [{}, {}], 3: [{}]},
        "issues": {1: [{}, {}]},
        "pull_requests": {1: [{}, {}], 2: []},
    }
    rows = [
        {**response(name, body), "page_no": n}
        for name, listing in pages.items()
        for n, body in listing.items()
    ]
    incomplete_df = find_incomplete_listings(
        make_df(spark, "api_responses", *rows), page_size=2
    )
    assert to_multiset(
        incomplete_df.select("endpoint", "last_page", "missing_pages", "ends_full")
    ) == Counter([("commits", 3, 1, False), ("issues", 1, 0, True)])


def test_cleans_flattened_rows_without_csv_round_trip(spark):
    commits_df = flatten(
        make_df(
            spark,
            "api_responses",
            make_commits_response("2026-01-05T01:30:00+09:00", "soon"),
        ),
        COMMITS,
    )
    cleaned_df = clean_commits(commits_df).select(
        "commit_sha", "author_date", "day_of_week", "hour_of_day"
    )
    assert sorted(cleaned_df.collect()) == [
        ("0", datetime(2026, 1, 4, 16, 30), 0, 16),
        ("1", None, None, None),
    ]


def test_all_entities_are_flattened_in_one_scan(spark, awkward_dir):
    responses_df = read_table(spark, awkward_dir, "api_responses")
    flattened_df = flatten_entities(responses_df, ENTITIES)
    assert get_executed_plan(flattened_df).count("FileScan") == 1
    assert to_multiset(
        flattened_df.filter("commits IS NOT NULL").select("commits.*")
    ) == to_multiset(flatten(responses_df, COMMITS))
