import json
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import array_size, col, lit, size, struct

from forgelake.functions import dates, json_text, text
from forgelake.session import create_local_df


def evaluate(spark, expression, inputs):
    df = create_local_df(spark, [(value,) for value in inputs], "x string")
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize(
    ("start", "end", "hours"),
    [
        ("2026-01-05 10:59", "2026-01-05 11:01", 1),
        ("2026-01-05 10:01", "2026-01-05 10:59", 0),
        ("2026-01-05 00:01", "2026-01-04 23:59", -1),
        ("1969-12-31 23:30", "1970-01-01 00:30", 1),
        ("2026-03-08 01:30", "2026-03-08 03:30", 2),
        ("2026-01-05 10:00", None, None),
    ],
)
def test_hours_between_counts_hour_boundaries(spark, start, end, hours):
    hours_expr = dates.hours_between(
        lit(start).cast("timestamp_ntz"), col("x").cast("timestamp_ntz")
    )
    assert evaluate(spark, hours_expr, [end]) == [hours]


def test_date_parts(spark):
    date_col = col("x").cast("date")
    date_parts = struct(
        dates.day_of_week(date_col),
        dates.date_key(date_col),
        dates.week_start(date_col),
    )
    assert evaluate(spark, date_parts, ["2026-01-04", "2026-01-10"]) == [
        (0, 20260104, date(2025, 12, 29)),
        (6, 20260110, date(2026, 1, 5)),
    ]


def test_iso_timestamp_parsing_matches_stdlib(spark):
    texts = [
        "2026-01-05T08:30:00Z",
        "2025-12-31T23:30:00-08:00",
        "2026-01-01T00:20:00+0900",
        "2026-01-05",
        "20260105",
    ]
    texts += [
        "2026-01-05 08:30",
        "2026-01-05T08",
        "20260105T083015Z",
        "2026-03-08T02:30:00.25",
        "2026-01-05T08:30+01",
    ]
    texts += [
        "",
        "n/a",
        "2026",
        "2026-1-5",
        "2025-11-31T10:00:00Z",
        "2026-01-05T25:00:00Z",
        " 2026-01-05",
        "2026-0105",
    ]

    def parse_with_stdlib(value):
        try:
            parsed = datetime.fromisoformat(value)
        except ValueError:
            return None, None
        return parsed.date(), (
            parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed
        )

    date_and_timestamp = struct(
        dates.parse_local_date(col("x")), dates.parse_utc_timestamp(col("x"))
    )
    assert evaluate(spark, date_and_timestamp, texts) == [
        parse_with_stdlib(value) for value in texts
    ]


def test_is_truthy_does_not_trim_whitespace(spark):
    flags = ["True", "t", "1", "YES", "Y", "no", " true", "", None]
    assert evaluate(spark, text.is_truthy("x"), flags) == [True] * 5 + [False] * 4


def test_is_human_login_excludes_placeholders_and_bots(spark):
    logins = ["ada", "UNKNOWN", "[bot]ada", "unknown", "Unknown", "helper[bot]", None]
    assert evaluate(spark, text.is_human_login("x"), logins) == [True] * 3 + [False] * 4


def test_splits_repo_id_into_owner_and_name(spark):
    owner_and_name = struct(text.parse_repo_owner("x"), text.parse_repo_name("x"))
    assert evaluate(spark, owner_and_name, ["a/b", "a", "a/b/c"]) == [
        ("a", "b"),
        ("a", ""),
        ("a", "b"),
    ]


def test_entire_json_document_must_be_valid(spark):
    # The malformed documents are synthetic.
    malformed = [
        None,
        "",
        "null",
        "[1",
        "[] x",
        "[],[]",
        "[]]",
        "['a']",
        "[NaN]",
        "[1,]",
        '{"a": 1} {}',
        '{"a": 1}}',
    ]
    assert (
        evaluate(spark, json_text.array_elements(col("x")), [*malformed, "{}"])
        == [None] * 13
    )
    assert (
        evaluate(spark, json_text.object_text(col("x")), [*malformed, "[]", '"{}"'])
        == [None] * 14
    )
    assert evaluate(
        spark,
        size(json_text.array_elements(col("x"))),
        [" [ ]\n", '[{"a": 1, "a": 2}, 3]'],
    ) == [0, 2]


def test_parse_objects_accepts_same_pages_as_stdlib(spark):
    # Fuzz the parser with random mutations of a synthetic page.
    page = '[{"n": 1, "user": {"login": "ada"}, "tags": [{"a": "b"}], "x": [true, null]}, {"n": "odd"}, {"user": null}]'
    rng = random.Random(7)

    def mutate_page():
        start = rng.randrange(len(page))
        return (
            page[:start]
            + rng.choice(["", *'[]{},:"\\ x1'])
            + page[start + rng.choice([0, 1, 1, 9]) :]
        )

    def count_elements(document):
        try:
            return len(json.loads(document))
        except ValueError:
            return None

    pages = [mutate_page() for _ in range(3000)]
    parsed = json_text.parse_objects(
        col("x"), "n bigint, user struct<login: variant>, tags array<struct<a: string>>"
    )
    assert evaluate(spark, array_size(parsed), pages) == [
        count_elements(document) for document in pages
    ]


def test_extracts_distinct_strings_from_json_arrays(spark):
    arrays = [
        '["b", "\\u00e9", "b"]',
        '["a", 1, null, ["c"]]',
        '["cut", "off',
        '["a",]',
        '["a" "b"]',
        None,
    ]
    assert evaluate(spark, json_text.distinct_strings(col("x")), arrays) == [
        ["b", "é"],
        ["a"],
        [],
        [],
        [],
        [],
    ]
