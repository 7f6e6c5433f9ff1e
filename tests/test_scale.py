"""Test scalability and fault tolerance by checking physical plans and recovery from executor loss."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from forgelake.catalog import named_queries
from forgelake.extract.sql import AUDIT_API_RESPONSES
from forgelake.network.sql import COLLABORATION_COMPONENTS, NETWORK_INFLUENCE
from forgelake.operators import joins
from forgelake.operators.incremental import (
    append_new,
    is_after_watermark,
    get_watermark,
)
from forgelake.operators.ranking import top_per_group
from forgelake.scoring.queries import base_metrics, leaderboard_by_language
from forgelake.scoring.sql import LEADERBOARD_BY_LANGUAGE
from forgelake.sources import inputs
from forgelake.streaming.sql import STREAM_COMMIT_SESSIONS
from forgelake.warehouse.models import Models
from tests.support import assert_matches_sql, to_multiset, get_executed_plan, values


@pytest.fixture
def skewed_rows(spark, set_conf):
    """Return a DataFrame with a third of its rows on one key, and lower size thresholds so Spark treats it as large."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.shuffle.partitions", 40)
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    return spark.range(0, 30_000, numPartitions=8).selectExpr(
        "nullif(if(id % 3 = 0, 0, id), 1) AS key", "sha2(string(id), 256) AS payload"
    )


@pytest.mark.parametrize(
    "join", [joins.lookup_join, joins.matching_rows, joins.unmatched_rows]
)
def test_join_to_aggregate_splits_skewed_partition(skewed_rows, join):
    joined_df = join(skewed_rows, skewed_rows.groupBy("key").count(), ["key"])
    assert "skew=true" in get_executed_plan(joined_df.groupBy("key", "payload").count())


def test_append_new_uses_one_join_and_prunes_existing_keys(
    skewed_rows, table, monkeypatch
):
    batch_df = skewed_rows.sparkSession.range(29_900, 30_100).selectExpr(
        "id AS key", "'new' AS payload"
    )
    table.replace(skewed_rows)
    candidate_keys = set(values(table.read_near(batch_df, ["key"]), "key"))
    assert (
        candidate_keys >= {key for key in range(29_900, 30_000) if key % 3}
        and len(candidate_keys) < 400
    )

    plans = []
    monkeypatch.setattr(
        table, "append", lambda df, _: plans.append(get_executed_plan(df))
    )
    append_new(table, batch_df, ["key"])
    assert len(re.findall(r"\w+Join", plans[0])) == 1


@pytest.fixture
def shuffled_rows(capsys):
    """Return a function that executes a DataFrame and counts the rows in its shuffle stages."""

    def count_shuffled_rows(df):
        df.collect()
        df.explain("formatted")
        row_counts = dict(
            re.findall(
                r"ShuffleQueryStage \((\d+)\), .*rowCount=([\d.E+]+)",
                capsys.readouterr().out,
            )
        )
        return sum(map(float, row_counts.values()))

    return count_shuffled_rows


@pytest.fixture
def shuffled_by_write(table, shuffled_rows, monkeypatch):
    """Return a list that records the shuffled row count for each directory ``table`` writes."""
    counts, original_save = [], table._save
    monkeypatch.setattr(
        table, "_save", lambda df: counts.append(shuffled_rows(df)) or original_save(df)
    )
    return counts


def test_upsert_shuffles_batch_keys_once(skewed_rows, table, shuffled_by_write):
    batch_df = skewed_rows.sparkSession.range(29_900, 39_900).selectExpr(
        "id AS key", "'new' AS payload"
    )
    table.replace(skewed_rows).upsert(batch_df.coalesce(1), ["key"])
    assert 10_000 < sum(shuffled_by_write) < 20_000


def test_read_after_upsert_shuffles_few_unchanged_rows(
    skewed_rows, table, shuffled_rows
):
    batch_df = skewed_rows.sparkSession.range(29_700, 30_100).selectExpr(
        "id AS key", "'new' AS payload"
    )
    current_df = table.replace(skewed_rows).upsert(batch_df, ["key"]).read()
    assert 0 < shuffled_rows(current_df) < 2000
    assert to_multiset(current_df) == to_multiset(
        skewed_rows.filter("key IS NULL OR key < 29700")
    ) + to_multiset(batch_df)


def test_compaction_does_not_shuffle_large_write(skewed_rows, table, shuffled_by_write):
    batch_df = skewed_rows.sparkSession.range(29_700, 30_100).selectExpr(
        "id AS key", "'new' AS payload"
    )
    table.replace(skewed_rows).upsert(batch_df, ["key"]).compact(small_bytes=100_000)
    assert 0 < shuffled_by_write[-1] < 3000
    assert to_multiset(table.read(with_superseded=True)) == to_multiset(
        skewed_rows.filter("key IS NULL OR key < 29700")
    ) + to_multiset(batch_df)


@pytest.mark.parametrize("year", [1999, 2026, 2040])
def test_point_in_time_join_compares_only_same_day_versions_in_any_year(spark, year):
    # A cross join of events and versions would require about ten billion comparisons.
    start = f"TIMESTAMP_NTZ '{year}-03-01'"
    bounds = (
        f"timestampadd(HOUR, id + {n}, {start}) AS {name}"
        for n, name in enumerate(["valid_from", "valid_to"])
    )
    versions_df = spark.range(40_000).selectExpr(
        "'o/r' AS key", "id AS version", *bounds
    )
    events_df = spark.range(-6, 240_000).selectExpr(
        "'o/r' AS key", "id", f"timestampadd(MINUTE, id * 10, {start}) AS at"
    )
    joined_df = joins.point_in_time_join(events_df, versions_df, "key", "at")
    counts_df = joined_df.selectExpr(
        "count(*)", "count(version)", "count_if(version = id div 6)"
    )
    assert counts_df.first() == (240_006, 240_000, 240_000)


def test_date_pruning_condition_limits_number_of_literals(spark):
    days_df = spark.range(5000).selectExpr(
        "date_add(DATE '2000-01-01', int(id * 2)) AS day"
    )
    condition = joins.date_pruning_condition(days_df, "day")
    assert days_df.filter(condition).count() == 5000 and len(str(condition)) < 20_000


def test_top_per_group_applies_limit_before_shuffle(skewed_rows):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(top_per_group(skewed_rows, ["key"], ["payload"], 3)),
    )


def test_aggregate_too_large_to_broadcast_is_shuffled(
    spark, sample_dir, set_conf, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 3)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    leaderboard_df = leaderboard_by_language(spark, sample_dir)
    assert "Broadcast" not in get_executed_plan(leaderboard_df)
    assert_matches_sql(leaderboard_df, sample_dir, LEADERBOARD_BY_LANGUAGE)


def test_daily_fact_uses_two_shuffles_and_no_join(spark, sample_dir):
    plan = get_executed_plan(Models(spark, sample_dir).fact_repo_activity)
    assert plan.count("Exchange hashpartitioning") == 2 and "Join" not in plan


def test_scoring_prunes_free_text_columns(spark, sample_dir):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]",
        get_executed_plan(base_metrics(spark, sample_dir)),
    )
    assert len(scans) == 3
    assert not re.search("message|title|description|labels|topics", " ".join(scans))


def test_scoring_pushes_down_commit_date_filter(spark, sample_dir, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", 1000)
    assert "GreaterThanOrEqual(author_date,2026-01-11" in get_executed_plan(
        base_metrics(spark, sample_dir)
    )


@pytest.mark.parametrize(
    ("row_group_bytes", "is_dealt_out"), [(1 << 30, True), (1, False)]
)
def test_repartitions_only_tables_with_few_row_groups(
    spark, sample_dir, monkeypatch, row_group_bytes, is_dealt_out
):
    monkeypatch.setattr(inputs, "LEAST_TASK_BYTES", 1)
    monkeypatch.setattr(inputs, "ROW_GROUP_BYTES", row_group_bytes)
    audit_df = named_queries()["audit_api_responses"](spark, sample_dir)
    assert ("RoundRobin" in get_executed_plan(audit_df)) == is_dealt_out
    assert_matches_sql(audit_df, sample_dir, AUDIT_API_RESPONSES)


def test_merge_watermark_filter_is_pushed_down(spark, sample_dir, table, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", 1000)
    commits_df = Models(spark, sample_dir).stg_commits
    newer_df = commits_df.filter(
        is_after_watermark(
            "author_date", get_watermark(table.replace(commits_df), "author_date")
        )
    )
    assert "GreaterThan(author_date" in get_executed_plan(newer_df)


@pytest.mark.parametrize(
    "name",
    [
        "audit_api_responses",
        "commits_at_repository_version",
        "rolling_activity",
        "pull_request_cycle_times",
        "bus_factor",
        "related_repositories",
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(spark, sample_dir, name):
    plan = get_executed_plan(named_queries()[name](spark, sample_dir))
    assert not re.search("Python|MapInArrow|Cartesian|NestedLoop|SinglePartition", plan)


def simulate_executor_loss(spark):
    """Discard all shuffle output and cached RDD blocks, as if every executor had been replaced."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(java_context.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    ("name", "sql"),
    [
        pytest.param(
            "collaboration_components", COLLABORATION_COMPONENTS, id="components"
        ),
        pytest.param("network_influence", NETWORK_INFLUENCE, id="influence"),
        pytest.param(
            "leaderboard_by_language", LEADERBOARD_BY_LANGUAGE, id="leaderboard"
        ),
        pytest.param("stream_commit_sessions", STREAM_COMMIT_SESSIONS, id="sessions"),
    ],
)
def test_job_recovers_from_executor_loss_before_each_write(
    spark, awkward_dir, monkeypatch, name, sql
):
    original_write = DataFrameWriter.parquet

    def write_after_executor_loss(writer, path):
        simulate_executor_loss(spark)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)
    result_df = named_queries()[name](spark, awkward_dir)
    result_df.collect()
    simulate_executor_loss(spark)
    assert_matches_sql(result_df, awkward_dir, sql)
