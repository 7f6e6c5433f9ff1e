"""Tests for the cleaned layer and the star schema, using hand-computed expected values."""

from collections import Counter
from datetime import date

from forgelake.operators.incremental import LookBack
from forgelake.scoring.metrics import repository_metrics
from forgelake.warehouse import cleaning, marts
from forgelake.warehouse.maintenance import merge_commits
from tests.support import to_multiset, make_df, values

AS_OF = date(2026, 2, 10)


def commits(spark, *rows):
    raw_df = make_df(
        spark,
        "raw_commits",
        *({"repo_full_name": "o/r", "sha": "a", **row} for row in rows),
    )
    return cleaning.clean_commits(raw_df)


def pull_requests(spark, *rows):
    raw_df = make_df(
        spark,
        "raw_pull_requests",
        *({"repo_full_name": "o/r", "pr_number": 1, **row} for row in rows),
    )
    return cleaning.clean_pull_requests(raw_df)


def test_latest_snapshot_determines_whether_repository_is_active(spark):
    archived_flags = {
        "revived": (True, False),
        "archived": (False, True),
        "unclear": (False, None),
    }
    rows = [
        {
            "full_name": name,
            "snapshot_date": day,
            "archived": flag,
            "created_at": "2026-02-08 23:59",
        }
        for name, flags in archived_flags.items()
        for day, flag in zip(("2026-01-01", "2026-01-02"), flags)
    ]
    cleaned_df = cleaning.clean_repositories(
        cleaning.get_active_repositories(make_df(spark, "raw_repositories", *rows)),
        AS_OF,
    )
    assert cleaned_df.select(
        "repo_id", "description", "language", "repo_age_days"
    ).collect() == [("revived", "No description", "Unknown", 2)]


def test_column_fallback_applies_to_missing_columns_not_null_values(spark):
    raw_df = make_df(spark, "raw_repositories", {"archived": False}).selectExpr(
        "*", "'free' AS LICENSE_KEY"
    )
    assert values(cleaning.clean_repositories(raw_df, AS_OF), "license_name") == [None]
    legacy_df = cleaning.clean_repositories(
        raw_df.drop("license_name", "has_wiki"), AS_OF
    )
    assert legacy_df.select("license_name", "has_wiki").collect() == [("free", None)]


def test_derived_repo_full_name_requires_owner_and_repo_name(spark):
    raw_df = make_df(spark, "raw_pull_requests", {"pr_number": 1}).drop(
        "repo_full_name", "user_login"
    )
    parts_df = raw_df.selectExpr(
        "*", "'o' AS owner_login", "'r' AS repo_name", "'ada' AS login"
    )
    assert cleaning.clean_pull_requests(parts_df).select(
        "user_login", "repo_full_name"
    ).collect() == [("ada", "o/r")]
    assert values(
        cleaning.clean_pull_requests(parts_df.drop("owner_login")), "repo_full_name"
    ) == [None]


def test_pull_request_state_is_derived_from_timestamps(spark):
    cleaned_df = pull_requests(
        spark,
        {
            "created_at": "2026-01-05 10:59",
            "merged_at": "2026-01-05 11:01",
            "closed_at": "2026-01-05 15:00",
        },
        {
            "created_at": "2026-01-05 10:01",
            "closed_at": "2026-01-05 10:59",
            "state": "open",
        },
        {"merged_at": "2026-01-05 11:01", "state": "closed"},
        {"pr_number": None},
    )
    assert to_multiset(
        cleaned_df.select("pr_state", "is_merged", "time_to_close_hours")
    ) == Counter([("closed", True, 1), ("closed", False, 0), ("open", True, None)])


def test_clean_issues_filters_out_pull_requests(spark):
    rows = (
        {"issue_number": n, "is_pull_request": flag}
        for n, flag in enumerate(["Y", "True", "no", None])
    )
    assert values(
        cleaning.clean_issues(make_df(spark, "raw_issues", *rows)), "issue_number"
    ) == [2, 3]


def test_date_dimension_as_of_leap_day(spark):
    rows = marts.build_date_dimension(spark, date(2024, 2, 29)).collect()
    assert [row.full_date.toordinal() for row in rows] == list(
        range(date(2019, 2, 28).toordinal(), date(2024, 3, 1).toordinal())
    )
    assert (
        20210101,
        date(2021, 1, 1),
        2021,
        1,
        53,
        5,
        "Friday",
        "January",
        False,
        1,
    ) in rows


def test_contributor_placeholder_filter_is_case_sensitive(spark):
    commits_df = commits(
        spark, *({"author_login": login} for login in (None, "Unknown", "unknown"))
    )
    assert values(
        marts.build_contributor_dimension(commits_df, pull_requests(spark)), "login"
    ) == ["unknown"]
    assert marts.build_contributor_dimension(
        commits_df, pull_requests(spark), ["Unknown", "unknown"]
    ).isEmpty()


def test_activity_with_null_dates_yields_one_row_with_zero_counts(spark):
    fact_df = marts.daily_activity(
        commits(spark, {}, {}), pull_requests(spark, {"merged_at": "2026-01-05"})
    )
    assert fact_df.collect() == [("o/r", None, None, 0, 0, 0, 0, None)]


def test_recent_metrics_count_author_days_and_average_daily_means(spark):
    days = ("2026-01-10", "2026-01-11", "2027-01-01")
    commits_df = commits(
        spark, *({"author_login": "ada", "author_date": day} for day in days)
    )
    pull_requests_df = pull_requests(
        spark,
        {"created_at": "2026-02-01 00:00", "merged_at": "2026-02-01 02:00"},
        *[{"created_at": "2026-02-02 00:00", "closed_at": "2026-02-02 10:00"}] * 3,
    )
    raw_df = make_df(
        spark,
        "raw_repositories",
        *({"full_name": name, "archived": False} for name in ("o/r", "o/idle")),
    )
    dimension_df = marts.build_repository_dimension(
        cleaning.clean_repositories(raw_df, AS_OF)
    )
    metrics_df = repository_metrics(
        dimension_df, marts.daily_activity(commits_df, pull_requests_df), AS_OF
    )
    assert to_multiset(
        metrics_df.select(
            "repo_id", "recent_contributors", "avg_pr_close_hours", "pr_merge_ratio"
        )
    ) == Counter([("o/r", 2, 6.0, 0.25), ("o/idle", 0, None, 0.0)])


def test_merge_with_lookback_loads_late_arriving_commit_once(spark, table):
    author_dates = {
        "stored": "2026-01-10",
        "late": "2026-01-08",
        "too late": "2026-01-07",
    }
    raw_df = make_df(
        spark,
        "raw_commits",
        *({"sha": sha, "author_date": day} for sha, day in author_dates.items()),
    )
    for source_df in (raw_df.filter("sha = 'stored'"), raw_df, raw_df):
        merge_commits(table, source_df, look_back=LookBack(3, AS_OF))
    assert values(table.read(), "commit_sha") == ["late", "stored"]
