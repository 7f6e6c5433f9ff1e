"""Query tests on a small synthetic dataset, with expected results computed by hand, independently of the SQL."""

from datetime import date, datetime

import pytest

from forgelake.catalog import named_queries
from tests.support import write_data_folder


def table(columns, *rows):
    """Convert row tuples to dicts. Input rows omit trailing nulls and the year of dates and timestamps."""

    def add_year(column, value):
        return f"2026-{value}" if value and column.endswith(("_date", "_at")) else value

    return [
        {column: add_year(column, value) for column, value in zip(columns.split(), row)}
        for row in rows
    ]


TABLES = {
    "raw_repositories": table(
        "full_name snapshot_date archived stargazers_count forks_count language topics description",
        ("o/a", "01-11", False, 10, 1, "Go", '["cli", "go"]'),
        ("o/a", "02-03", False, 12, 1, "Go", '["cli", "go"]'),
        ("o/a", "02-10", False, 20, 4, "Rust", '["cli", "rust", "cli"]'),
        ("o/b", "02-03", False, 7, None, "Rust", '["rust", "cli"]'),
        ("o/b", "02-08", False, 5, None, "Rust", '["rust", "cli"]'),
        ("p/c", "02-09", False, 1),
        ("p/c", "02-10", True, 1),
        ("q/d", "02-10", False, None, None, None, '["cli"]', " "),
    ),
    "raw_commits": table(
        "repo_full_name sha author_login author_date file_date message",
        ("o/a", "s1", "ada", "02-07 10:00", "02-07", "fix #1 and #2"),
        ("o/a", "s1", "ada", "02-07 10:00", "02-08", "fix #1 and #2"),
        ("o/b", "s1", "ada", "02-07 10:00", "02-08", "fix #1 and #2"),
        ("o/a", "s2", "ci[bot]", "02-09 23:30", "02-09"),
        ("o/a", "s3", "Ada", "01-28 09:00", "02-10", "see #9"),
        ("o/a", None, "bo", "02-10 08:00", "02-10"),
    ),
    "raw_pull_requests": table(
        "repo_full_name pr_number user_login created_at file_date state labels closed_at merged_at",
        ("o/a", 1, "ada", "02-08 10:59", "02-08", "open", '["area: cli"]'),
        (
            "o/a",
            1,
            "ada",
            "02-08 10:59",
            "02-10",
            "MERGED",
            '["area: cli"]',
            "02-09 11:01",
            "02-09 11:01",
        ),
        ("o/b", 1, "ada", "02-09 12:00", "02-09", "open"),
    ),
    "raw_issues": table(
        "repo_full_name issue_number is_pull_request created_at file_date state labels closed_at",
        ("o/a", 1, "t", "02-08 10:58", "02-08", "open"),
        ("o/a", 2, "False", "01-01 00:30", "01-01", "open", '["type: defect"]'),
        (
            "o/a",
            3,
            "False",
            "02-01 10:00",
            "02-03",
            "closed ",
            '["type: defect", "type: defect"]',
            "02-03 09:00",
        ),
        ("o/b", 2, "False", "02-09 00:00", "02-09", None, '["type: de'),
        ("o/b", 7, "yes", "02-10 00:00", "02-10"),
    ),
}

# Expected rows for each query, as pipe-delimited values with a dash for null.
EXPECTED = {
    "drop_statistics": [
        "02-07|1|0|1|0",
        "02-08|2|0|0|1",
        "02-09|1|0|1|0",
        "02-10|2|1|1|0",
    ],
    "late_commits_missed": ["s3|02-10|02-09 23:30|01-28 09:00|1"],
    "stale_pull_requests": ["o/a|1|02-08|02-10|02-09 11:01|02-09 11:01"],
    "reconcile_pull_request_feeds": ["o/a|1|0|0", "o/b|0|1|1"],
    "table_stats": ["raw_commits|6|02-10 08:00|0|02-10|0"],
    "column_completeness": [
        "raw_repositories|description|8|7|1",
        "raw_commits|sha|6|1|0",
    ],
    "delivery_lag": ["raw_commits|0|2|0.667", "raw_commits|13|1|1"],
    "name_variants": ["login|Ada|ada|1"],
    "snapshot_gaps": [
        "o/a|01-12|02-02|22|False",
        "o/a|02-04|02-09|6|False",
        "o/b|02-04|02-07|4|False",
        "o/b|02-09|02-10|2|True",
    ],
    "check_unique_keys": [
        "repository|o/a|3",
        "repository|o/b|2",
        "repository|p/c|2",
        "commit|s1|3",
        "pr_number|1|3",
        "pull_request|o/a#1|2",
        "issue_number|2|2",
    ],
    "check_accepted_states": [
        "raw_pull_requests|MERGED|1|1|02-10",
        "raw_issues|closed |1|1|02-03",
    ],
    "repository_growth": ["o/a|20|8|10|3|1", "o/b|5|-2|-|-|2", "p/c|1|-|-|-|-"],
    "repository_change_log": [
        "o/a|02-10|language|02-03|Go|Rust",
        "p/c|02-10|archived|02-09|false|true",
    ],
    "owner_portfolio": ["o|2|25|4|o/a|3|3", "q|1|0|0|q/d|0|0"],
    "topic_pairs": ["cli|rust|2|25|1"],
    "activity_rollup": [
        "month|Rust|2026|1|1|1|0|0|0|0",
        "month|Rust|2026|2|2|4|3|3|1|0.333",
        "year|Rust|2026|-|2|5|3|3|1|0.333",
        "language|Rust|-|-|2|5|3|3|1|0.333",
        "total|-|-|-|2|5|3|3|1|0.333",
    ],
    "rolling_activity": [
        "o/a|02-10|0|0|3|4|2|3",
        "o/b|02-10|0|0|1|1|1|1",
        "q/d|02-10|0|0|0|0|0|0",
    ],
    "commit_punch_card": [
        "o/a|6|10|1|1|0.333",
        "o/a|1|23|1|1|0.333",
        "o/a|3|9|1|1|0.333",
        "o/b|6|10|1|1|1",
    ],
    "robot_commit_share": ["o/a|4|3|1|0|0.25", "o/b|1|1|0|0|0"],
    "issue_responsiveness": ["o/a|2|1|0.5|47|1|40", "o/b|1|0|0|-|0|1"],
    "issue_backlog_daily": [
        "o/a|01-01|1|0|1",
        "o/a|02-01|1|0|2",
        "o/a|02-03|0|1|1",
        "o/b|02-09|1|0|1",
    ],
    "label_usage": ["pull_request|area: cli|1|1|1|25", "issue|type: defect|2|1|1|47"],
    "commit_issue_links": [
        "o/a|s1|1|pull_request|02-08 10:58",
        "o/a|s1|2|issue|01-01 00:30",
        "o/b|s1|1|pull_request|02-09 12:00",
        "o/b|s1|2|issue|02-09 00:00",
        "o/a|s3|9|missing|-",
    ],
    "contributor_retention": [
        "01-26|0|1|1|1",
        "02-02|0|1|1|1",
        "02-02|1|1|1|1",
        "02-09|0|1|1|1",
    ],
    "fork_families": ["o/a|o/a|2|3|1", "o/b|o/a|2|1|1"],
    "merge_commits_by_delivery": [
        "o/a|s1|02-08",
        "o/b|s1|02-08",
        "o/a|s2|02-09",
        "o/a|s3|02-10",
    ],
    "extend_fact_incremental": [
        "o/a|01-28|20260128|1|1|0|0|-",
        "o/a|02-07|20260207|2|1|0|0|-",
        "o/a|02-08|20260208|0|0|2|1|25",
        "o/a|02-09|20260209|1|1|0|0|-",
        "o/b|02-07|20260207|1|1|0|0|-",
        "o/b|02-09|20260209|0|0|1|0|-",
    ],
}

# Row filter and column projection for queries whose expected rows cover only part of the result.
RESULT_SELECTIONS = {
    "drop_statistics": (
        "table_name = 'raw_commits'",
        "drop_date row_count null_key_rows new_keys known_keys",
    ),
    "table_stats": ("table_name = 'raw_commits'", "*"),
    "column_completeness": ("column_name IN ('description', 'sha')", "*"),
    "delivery_lag": ("table_name = 'raw_commits'", "*"),
    "rolling_activity": ("activity_date = '2026-02-10'", "*"),
    "merge_commits_by_delivery": ("true", "repo_id commit_sha file_date"),
}


def shown(value):
    formats = {date: "%m-%d", datetime: "%m-%d %H:%M", float: ".3g"}
    return "-" if value is None else format(value, formats.get(type(value), ""))


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("example"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, example_dir, name):
    condition, columns = RESULT_SELECTIONS.get(name, ("true", "*"))
    rows = (
        named_queries()[name](spark, example_dir)
        .filter(condition)
        .select(*columns.split())
        .collect()
    )
    assert sorted("|".join(map(shown, row)) for row in rows) == sorted(EXPECTED[name])
