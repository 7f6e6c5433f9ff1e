"""Test publication of validated marts and the layered catalog across reruns, validation failures and sessions."""

from collections import Counter
from datetime import date

import pytest

from forgelake.operators.versions import flag_greatest
from forgelake.plans.build import raw_from_folder
from forgelake.plans.publication import attach_catalog, publish_catalog
from forgelake.plans.queries import publish_validated_marts
from forgelake.plans.validated import MartValidationError
from forgelake.warehouse import marts
from forgelake.warehouse.store import LAYER_BY_TABLE, LAYERS, VIEWS, Warehouse
from tests.support import to_multiset, values, write_data_folder

REPOSITORIES = [
    {
        "full_name": "a/live",
        "archived": False,
        "snapshot_date": "2026-01-01",
        "created_at": "2026-01-01",
    },
    {"full_name": "a/gone", "archived": True, "snapshot_date": "2026-01-01"},
]


def commit(sha, written="2026-01-02", repository="a/live", drop="2026-01-02"):
    return {
        "sha": sha,
        "author_date": written,
        "repo_full_name": repository,
        "file_date": drop,
    }


def pull_request(pr_number, **timestamps):
    return {
        "pr_number": pr_number,
        "repo_full_name": "a/live",
        "file_date": "2026-01-02",
        **timestamps,
    }


def test_each_raw_row_gets_first_matching_validation_outcome(spark, tmp_path):
    commits = [
        *[commit(None)] * 2,
        *[commit("repeated")] * 3,
        commit("moved"),
        commit("moved", repository="a/gone", drop="2026-01-03"),
        commit("undated", None),
        commit("too old", "2021-02-09 23:59:59"),
        commit("oldest", "2021-02-10"),
        commit("newest", "2026-02-10 23:59:59"),
    ]
    pull_requests = [
        pull_request(1, created_at="2026-01-02", merged_at="2026-01-01"),
        pull_request(2, created_at="2026-01-02", closed_at="2026-01-02"),
    ]
    tables = {
        "raw_repositories": REPOSITORIES,
        "raw_commits": commits,
        "raw_pull_requests": pull_requests,
    }
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    audit_df = publish_validated_marts(
        spark, write_data_folder(tmp_path / "data", **tables), warehouse.root
    )

    assert sum(values(audit_df, "row_count")) == len(commits) + len(pull_requests)
    assert to_multiset(
        warehouse.quarantine("refused_commits").read().select("sha", "outcome")
    ) == {
        (None, "null_key"): 2,
        ("repeated", "duplicate"): 2,
        ("moved", "duplicate"): 1,
        ("moved", "no_repository"): 1,
        ("undated", "no_date"): 1,
        ("too old", "no_date"): 1,
    }
    assert values(warehouse.quarantine("refused_pull_requests").read(), "outcome") == [
        "chronology"
    ]
    assert values(warehouse.table("stg_commits").read(), "commit_sha") == [
        "newest",
        "oldest",
        "repeated",
    ]
    assert values(warehouse.table("fact_repo_activity").read(), "prs_opened") == [
        0,
        0,
        1,
    ]


def test_marts_that_fail_validation_are_not_published(spark, tmp_path, monkeypatch):
    def publish(*shas):
        data_dir = write_data_folder(
            tmp_path / shas[0],
            raw_repositories=REPOSITORIES,
            raw_commits=map(commit, shas),
        )
        publish_validated_marts(spark, data_dir, warehouse.root)

    warehouse = Warehouse(spark, tmp_path / "warehouse")
    daily_activity = marts.daily_activity
    publish("old")

    def build_invalid_fact(commits_df, pull_requests_df):
        return daily_activity(
            commits_df.union(commits_df.replace("a/live", "a/gone")), pull_requests_df
        )

    monkeypatch.setattr(marts, "daily_activity", build_invalid_fact)
    with pytest.raises(
        MartValidationError,
        match="1 fact rows have no repository; commits_count adds up to 4, but 2",
    ):
        publish("new", "newer")
    assert values(spark.table("fact_repo_activity"), "commits_count") == [1]
    assert values(warehouse.table("stg_commits").read(), "commit_sha") == ["old"]
    assert warehouse.table("fact_repo_activity").unused_folders() == []


def test_flag_greatest_flags_one_duplicate_without_partition_skew(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    duplicates_df = spark.range(32_000, numPartitions=32).selectExpr(
        "int(id < 0) AS key", "int(id < 0) AS version"
    )
    flagged_df = flag_greatest(duplicates_df, ["key"], ["version"], "latest")
    rows = flagged_df.selectExpr("latest", "spark_partition_id() AS task").collect()
    assert Counter(row.latest for row in rows) == {True: 1, False: 31_999}
    assert max(Counter(row.task for row in rows).values()) < 32_000 / 3


def test_catalog_is_visible_across_sessions_and_removes_old_versions(spark, tmp_path):
    root = tmp_path / "the team's warehouse"
    prefix = "served_"
    warehouse = Warehouse(spark, root)
    for day in (1, 2, 3):
        data_dir = write_data_folder(
            tmp_path / str(day),
            raw_repositories=REPOSITORIES,
            raw_commits=[commit(f"c{day}")],
        )
        publish_catalog(
            warehouse, raw_from_folder(spark, data_dir), date(2026, 2, day), prefix
        )
    version_counts = {
        name: len(list(root.glob(f"{layer}/{name}/rows-*")))
        for name, layer in LAYER_BY_TABLE.items()
    }
    assert version_counts == {
        name: 0 if name in VIEWS else 2 for name in LAYER_BY_TABLE
    }

    new_session = spark.newSession()
    assert values(new_session.table("served_bronze.raw_commits"), "sha") == ["c3"]
    assert values(
        new_session.table("served_silver.stg_repositories"), "repo_age_days"
    ) == [33]
    assert values(new_session.table("served_gold.dim_date"), "date_id")[-1] == 20260203

    spark.sql(f"CREATE SCHEMA taken_gold LOCATION '{tmp_path / 'taken'}'")
    spark.sql("CREATE VIEW taken_gold.dim_date AS SELECT 1 AS own")
    with pytest.raises(ValueError, match="is taken"):
        attach_catalog(warehouse, "taken_")

    for layer in LAYERS:
        spark.sql(f"DROP SCHEMA {prefix}{layer} CASCADE")
    attach_catalog(Warehouse(spark.newSession(), root), prefix)
    assert values(spark.table("served_silver.stg_repositories"), "repo_age_days") == [
        33
    ]
