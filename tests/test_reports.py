"""Test reports against hand-calculated results to catch bugs that the reference SQL might share."""

import math
from datetime import date, datetime

import pytest

from forgelake.reports import activity, people, repositories, tickets
from forgelake.session import create_local_df
from forgelake.warehouse.cleaning import clean_commits, person_activities
from forgelake.warehouse.maintenance import build_repository_history
from tests.support import make_df

AS_OF = date(2026, 2, 10)


def raw_commits(spark, *commits):
    """Build a DataFrame with one commit per (author, timestamp) pair, all in the same repository."""
    rows = (
        {
            "repo_full_name": "o/r",
            "sha": str(n),
            "author_login": login,
            "author_date": timestamp,
        }
        for n, (login, timestamp) in enumerate(commits)
    )
    return make_df(spark, "raw_commits", *rows)


def raw_pull_requests(spark, *rows):
    numbered_rows = (
        {"repo_full_name": "o/r", "pr_number": n, **row} for n, row in enumerate(rows)
    )
    return make_df(spark, "raw_pull_requests", *numbered_rows)


def test_bus_factor_is_reached_at_exactly_half_of_commits(spark):
    authors = (
        ["bo"] * 3
        + ["ada"] * 3
        + ["cy"] * 3
        + ["di", "ed", "flo"]
        + ["helper[bot]"] * 20
    )
    commits_df = clean_commits(
        raw_commits(spark, *((login, None) for login in authors))
    )
    assert people.author_concentration(commits_df).collect() == [
        ("o/r", 6, 12, "ada", 0.25, 2)
    ]


def test_longest_streak_breaks_ties_by_earliest_start(spark):
    days = [
        "2025-12-31",
        "2026-01-01",
        "2026-01-01 23:59",
        "2026-02-09",
        "2026-02-10",
        "2026-02-11",
        None,
    ]
    activities_df = person_activities(
        raw_commits(spark, *(("ada", day) for day in days)), raw_pull_requests(spark)
    )
    assert people.activity_streaks(activities_df, AS_OF).collect() == [
        ("ada", 4, 2, date(2025, 12, 31), 2)
    ]


def test_commit_joins_to_repository_version_valid_at_author_date(spark):
    changes = [("2026-01-01", "2020-05-01", 1), ("2026-01-02", "2026-01-02 12:00", 2)]
    snapshots = (
        {
            "full_name": "o/r",
            "snapshot_date": day,
            "updated_at": timestamp,
            "stargazers_count": stars,
        }
        for day, timestamp, stars in changes
    )
    timestamps = [
        "1970-01-01",
        "2020-05-01",
        "2026-01-02 11:59:59",
        "2026-01-02 12:00",
        "2040-01-01",
    ]
    commits_df = clean_commits(
        raw_commits(spark, *(("ada", timestamp) for timestamp in timestamps))
    )
    history_df = build_repository_history(
        make_df(spark, "raw_repositories", *snapshots)
    )
    joined_df = repositories.commits_with_version(commits_df, history_df).orderBy(
        "author_date"
    )
    assert [row.stargazers_count for row in joined_df.collect()] == [None, 1, 1, 2, 2]


def test_cycle_time_percentiles_use_nearest_rank(spark):
    close_times = [datetime(2026, 1, 5, hour) for hour in (1, 2, 2, 9)] + [
        datetime(2026, 1, 4),
        None,
    ]
    prs_df = raw_pull_requests(
        spark, *({"created_at": "2026-01-05", "closed_at": ts} for ts in close_times)
    )
    assert tickets.cycle_times(prs_df).collect() == [
        ("o/r", date(2026, 1, 1), 6, 0, 5, 1, 3.5, 2, 9)
    ]


def test_survival_curve_censors_open_pull_requests_at_as_of_date(spark):
    prs_df = raw_pull_requests(
        spark,
        {"created_at": "2026-02-01", "merged_at": "2026-02-01 09:00"},
        {"created_at": "2026-02-09", "closed_at": "2026-02-12"},
        {"created_at": "2026-02-01", "closed_at": "2026-02-04"},
        {"created_at": "2026-02-01"},
        {"created_at": "2026-02-01", "closed_at": "2026-01-01"},
        {},
    )
    languages_df = create_local_df(
        spark, [("o/r", "Alpha")], "repo_id string, language string"
    )
    curve_df = tickets.survival_by_language(prs_df, languages_df, AS_OF).drop(
        "language"
    )
    assert sorted(curve_df.collect()) == [
        (0, 4, 1, 0.75),
        (1, 3, 0, 0.75),
        (3, 2, 1, 0.375),
        (9, 1, 0, 0.375),
    ]


def test_author_with_commit_on_earlier_day_is_not_newcomer(spark):
    prs_df = raw_pull_requests(
        spark,
        {
            "user_login": "ada",
            "created_at": "2026-01-05",
            "merged_at": "2026-01-05 02:00",
        },
        {
            "user_login": "bo",
            "created_at": "2026-01-05 10:00",
            "closed_at": "2026-01-05 18:00",
        },
        {"user_login": "helper[bot]", "created_at": "2026-01-05"},
    )
    commits_df = raw_commits(spark, ("ada", "2026-01-04"), ("bo", "2026-01-05 09:00"))
    outcomes_df = tickets.newcomer_outcomes(
        prs_df, person_activities(commits_df, prs_df)
    )
    assert sorted(outcomes_df.collect()) == [
        ("o/r", False, 1, 1, 1.0, 2.0),
        ("o/r", True, 1, 1, 0.0, 8.0),
    ]


def test_spike_detection_uses_preceding_four_weeks_as_baseline(spark):
    counts = {
        "1970-01-01": 1,
        "2026-01-01": 28,
        "2026-01-29": 20,
        "2026-03-01": 4,
        "2026-03-02": 20,
    }
    commits_df = clean_commits(
        raw_commits(
            spark,
            *(("ada", day) for day, count in counts.items() for _ in range(count))
        )
    )
    (spike,) = activity.detect_spikes(commits_df).collect()
    assert spike[:3] == ("o/r", date(2026, 3, 2), 20)
    assert spike.deviations == pytest.approx(
        (20 - 1 / 7) / math.sqrt(16 / 28 - 1 / 49 + 1)
    )
