"""Tests for reading and loading CSV files on disk. All records, including corrupt ones, are synthetic."""

import csv
import random
from collections import Counter
from datetime import date, datetime

import pytest

from forgelake.ingest.loader import LoadMode, load_folder, scan_csv
from forgelake.schemas import COMMITS, ISSUES, PULL_REQUESTS
from forgelake.session import create_local_df
from forgelake.sources import csv_lines
from forgelake.sources.csv_export import export_csv, read_export
from forgelake.warehouse.store import Warehouse
from tests.support import Stopped, to_multiset, values

FIELD_FRAGMENTS = [
    "a",
    ",",
    '"',
    "\n",
    "\r\n",
    "\\",
    " ",
    "é🚀",
    "1,2,3\n4,5,6\n",
    "x" * 40 + "\n" + "y" * 300 + "\nz",
]


def generate_random_rows(seed, count):
    rng = random.Random(seed)
    return [
        (
            str(n),
            *(
                "".join(rng.choices(FIELD_FRAGMENTS, k=rng.randrange(4))) or None
                for _ in "ab"
            ),
        )
        for n in range(count)
    ]


@pytest.mark.parametrize(
    ("split_bytes", "line_end"), [(97, "\n"), (701, "\r\n"), (1 << 20, "\n")]
)
def test_parses_records_across_split_boundaries(
    spark, tmp_path, set_conf, split_bytes, line_end
):
    set_conf("spark.sql.files.maxPartitionBytes", split_bytes)
    rows_by_file = {
        "one.csv": generate_random_rows(1, 50),
        "two.csv": generate_random_rows(2, 20),
    }
    for name, rows in rows_by_file.items():
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as file:
            csv.writer(file, lineterminator=line_end).writerows(
                [("n", "a", "b"), *rows]
            )
    scanned_df = scan_csv(spark, tmp_path, "*.csv", dict.fromkeys("nab", "string"))
    assert to_multiset(scanned_df) == Counter(
        (name, *row) for name, rows in rows_by_file.items() for row in rows
    )


def test_falls_back_to_shuffle_when_splits_exceed_broadcast_limit(
    spark, tmp_path, set_conf, monkeypatch
):
    monkeypatch.setattr(csv_lines, "BROADCAST_SPLITS", 0)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.files.maxPartitionBytes", 500)
    rows = generate_random_rows(3, 40)
    with open(tmp_path / "one.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([("n", "a", "b"), *rows])
    assert to_multiset(
        scan_csv(spark, tmp_path, "*.csv", dict.fromkeys("nab", "string")).drop(
            "file_name"
        )
    ) == Counter(rows)


@pytest.mark.parametrize("split_bytes", [1500, 1 << 20])
def test_loads_valid_records_between_two_malformed_records(
    spark, tmp_path, set_conf, split_bytes
):
    set_conf("spark.sql.files.maxPartitionBytes", split_bytes)
    lines = [
        "sha,author_login,message",
        '0,x,"cut off',
        *(f"{n},x,fine" for n in range(1, 1001)),
        '1001,5 inch",y',
    ]
    (tmp_path / "raw_commits_history.csv").write_text(
        "\n".join([*lines, "1002,x,last"])
    )
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    (report,) = load_folder(warehouse, tmp_path, strategies={COMMITS: LoadMode.APPEND})
    assert report.row_count == 1001
    assert values(warehouse.quarantine("raw_commits").read(), "record_text") == [
        lines[1],
        lines[-1],
    ]


def test_full_load_can_keep_undeclared_columns(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    for bucket, text in (
        ("history", "sha,Verified,reason\na,yes,x\n"),
        ("2026-01-01", "verified,sha,new\nno,b,y\n"),
    ):
        (tmp_path / COMMITS.file_name(bucket)).write_text(text)
        load_folder(warehouse, tmp_path, keep_undeclared=True)
    loaded_df = warehouse.table("raw_commits").read()
    assert loaded_df.columns == [*COMMITS.columns, "file_date", "verified"]
    assert to_multiset(loaded_df.select("sha", "verified")) == Counter(
        [("a", "yes"), ("b", "no")]
    )


def test_aligns_headers_by_name_and_infers_types(spark, tmp_path):
    (tmp_path / "one.csv").write_text("﻿a,b\n1,True\n", encoding="utf-8")
    (tmp_path / "two.csv").write_text('B,"A",it\'s\nfalse,2.5,2026-01-05T08:30:00Z\n')
    (tmp_path / "none.csv").write_text("a,d\n")
    scanned_df = scan_csv(spark, tmp_path, "*.csv")
    assert scanned_df.dtypes[1:] == [
        ("a", "double"),
        ("b", "boolean"),
        ("d", "string"),
        ("it's", "timestamp_ntz"),
    ]
    assert to_multiset(scanned_df) == Counter(
        [
            ("one.csv", 1.0, True, None, None),
            ("two.csv", 2.5, False, None, datetime(2026, 1, 5, 8, 30)),
        ]
    )


def test_export_round_trips_and_overwrites_previous_export(spark, tmp_path):
    rows = [
        (*row, [row[1], ""], int(row[0]) % 2 == 0)
        for row in generate_random_rows(4, 60)
    ]
    df = create_local_df(
        spark, rows, "n string, a string, b string, tags array<string>, flag boolean"
    )
    for _ in range(2):
        export_csv(df, str(tmp_path / "out.csv"), df.columns)
    assert sorted(
        read_export(spark, str(tmp_path / "out.csv"), df.schema).collect()
    ) == sorted(rows)


@pytest.mark.parametrize("foreign", ["out.csv", "out.csv/raw_commits_2026-01-01.csv"])
def test_export_does_not_overwrite_unrelated_files(spark, tmp_path, foreign):
    (tmp_path / foreign).parent.mkdir(exist_ok=True)
    (tmp_path / foreign).write_text("kept")
    with pytest.raises(FileExistsError):
        export_csv(spark.range(1), str(tmp_path / "out.csv"), ["id"])
    assert (tmp_path / foreign).read_text() == "kept"


def test_export_writes_exactly_the_requested_columns(spark, tmp_path):
    df = create_local_df(
        spark, [('say "hi"', True, "extra")], "b string, a boolean, z string"
    )
    export_csv(df, str(tmp_path / "out.csv"), ["a", "missing", "b"])
    (part_file,) = tmp_path.glob("out.csv/part-*")
    assert part_file.read_text() == 'a,missing,b\nTrue,,"say ""hi"""\n'


def test_loader_selects_load_mode_and_quarantines_invalid_records(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    strategies = {
        COMMITS: LoadMode.APPEND,
        PULL_REQUESTS: LoadMode.UPSERT,
        ISSUES: LoadMode.APPEND,
    }

    def load(**options):
        return [
            report[1:]
            for report in load_folder(
                warehouse, tmp_path, strategies=strategies, **options
            )
        ]

    (tmp_path / "raw_commits_history.csv").write_text(
        "sha,author_date\na,\n,\nb,soon\nc\n"
    )
    (tmp_path / "raw_pull_requests_history.csv").write_text(
        "repo_full_name,pr_number,state\no/r,1,open\n"
    )
    assert load() == [("CREATE", 1, 2), ("CREATE", 1, 1), ("SKIP", 0, 0)]
    assert to_multiset(
        warehouse.quarantine("raw_commits").read().drop("file_name")
    ) == Counter([("b,soon", "type", "author_date"), ("c", "shape", None)])

    (tmp_path / "raw_commits_2026-01-01.csv").write_text("SHA\na\nd\n")
    (tmp_path / "raw_pull_requests_history.csv").write_text(
        "repo_full_name,pr_number,state\no/r,1,closed\n"
    )
    assert load() == [("APPEND", 2, 4), ("UPSERT", 1, 1), ("SKIP", 0, 0)]
    assert values(warehouse.table("raw_pull_requests").read(), "state") == ["closed"]
    assert load(full_refresh=True)[0] == ("FULL", 2, 4)
    assert values(warehouse.table("raw_commits").read(), "sha") == [None, "a", "a", "d"]


def test_interrupted_load_resumes_on_restart(spark, tmp_path, stop_once):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    (tmp_path / "raw_commits_history.csv").write_text("sha,message\n,keyless\n")
    (tmp_path / "raw_issues_history.csv").write_text("issue_number,title\n,keyless\n")
    stop_once("bronze/raw_issues")
    with pytest.raises(Stopped):
        load_folder(warehouse, tmp_path, run_id="first")
    assert not warehouse.table("raw_issues").exists()
    assert [
        report.row_count for report in load_folder(warehouse, tmp_path, run_id="first")
    ] == [0, 1, 0, 1]
