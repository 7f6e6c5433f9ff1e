from collections import Counter
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, desc_nulls_last, expr, lit, ntile, row_number

from forgelake.operators.ranking import (
    ntile_bucket,
    with_row_numbers,
    with_rank_of_value,
)
from forgelake.scoring import queries, scores, sql
from forgelake.scoring.backfill import backfill_scores
from forgelake.session import create_local_df
from forgelake.warehouse.models import Models
from tests.support import assert_matches_sql, to_multiset, values


@pytest.fixture
def three_repositories(spark):
    schema = """repo_id string, stargazers_count bigint, forks_count bigint, watchers_count bigint,
                recent_commits bigint, recent_contributors bigint, avg_pr_close_hours double, pr_merge_ratio double"""
    rows = [
        ("o/a", 300, 30, 30, 9, 5, 2.0, 0.9),
        ("o/b", 200, 20, 20, 4, 2, 10.0, 0.5),
        ("o/c", 100, 10, 10, 0, 0, None, 0.0),
    ]
    return create_local_df(spark, rows, schema)


@pytest.fixture
def many_slices(set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    set_conf("spark.sql.shuffle.partitions", 19)


def test_default_sort_order_ranks_inactive_repository_first(three_repositories):
    assert scores.leaderboard(three_repositories).collect() == [
        ("o/c", 30, 30, 30, 30, 30, 1),
        ("o/b", 20, 20, 10, 20, 17, 2),
        ("o/a", 10, 10, 20, 10, 13, 3),
    ]


def test_best_last_sort_order_ranks_most_active_repository_first(three_repositories):
    leaderboard_df = scores.leaderboard(three_repositories, scores.BEST_LAST, size=2)
    assert leaderboard_df.select("repo_id", "score_global").collect() == [
        ("o/a", 30),
        ("o/b", 20),
    ]


def test_ties_widen_score_range(three_repositories):
    assert all(
        row[1] == row[2] == row[3]
        for row in scores.compute_score_ranges(three_repositories).collect()
    )
    tied_df = scores.compute_score_ranges(
        three_repositories.withColumn("pr_merge_ratio", lit(0.0))
    )
    assert sorted(tied_df.collect()) == [
        ("o/a", 13, 13, 17),
        ("o/b", 17, 15, 19),
        ("o/c", 30, 26, 30),
    ]


def test_large_counts_are_ranked_without_precision_loss(three_repositories):
    df = three_repositories.withColumn(
        "stargazers_count", lit(2**63 - 1) - col("recent_contributors")
    )
    assert dict(
        scores.metric_buckets(df).select("repo_id", "rank_stars").collect()
    ) == {"o/c": 1, "o/b": 2, "o/a": 3}


def test_row_numbers_and_ntile_buckets_match_window_functions(spark, many_slices):
    groups_df = spark.range(1, 26).selectExpr(
        "id AS team", "explode(sequence(1, if(id = 25, 700, id))) AS member"
    )
    df = groups_df.withColumn("value", expr("nullif(pmod(hash(team, member), 9), 0)"))
    order_by = [desc_nulls_last("value"), col("member")]
    window = Window.partitionBy("team").orderBy(*order_by)
    ranked_df = with_row_numbers(df, order_by, ["team"])
    actual_df = ranked_df.select(
        "team",
        "member",
        "position",
        ntile_bucket(col("position"), col("group_size"), 10),
    )
    assert to_multiset(actual_df) == to_multiset(
        df.select("team", "member", row_number().over(window), ntile(10).over(window))
    )


def test_ties_share_rank_across_partitions(spark, many_slices):
    df = spark.range(600).selectExpr(
        "id", "CASE WHEN id < 100 THEN 7 WHEN id < 500 THEN 0 END AS gain"
    )
    ranked_df = with_rank_of_value(df, "gain", "id").select("gain", "rank")
    assert to_multiset(ranked_df) == Counter(
        {(7, 1): 100, (0, 101): 400, (None, None): 100}
    )


def test_scores_do_not_depend_on_partitioning_or_broadcasts(
    spark, sample_dir, many_slices, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_matches_sql(
        queries.rank_all_repositories(spark, sample_dir),
        sample_dir,
        sql.RANK_ALL_REPOSITORIES,
    )


def test_backfill_rerun_overwrites_only_requested_date(spark, awkward_dir, table):
    models = Models(spark, awkward_dir)
    activity_dfs = (models.raw_commits, models.raw_pull_requests)
    first_date = date(2026, 1, 6)
    second_date = date(2026, 1, 13)
    backfill_scores(
        table, models.raw_repositories, *activity_dfs, [first_date, second_date]
    )
    first_date_rows = to_multiset(table.read().filter(col("as_of") == first_date))
    original_files = set(table.read().inputFiles())
    assert set(values(table.read(), "as_of")) == {first_date, second_date}
    backfill_scores(
        table, models.raw_repositories.filter("false"), *activity_dfs, [second_date]
    )
    assert to_multiset(table.read()) == first_date_rows
    assert set(table.read().inputFiles()) >= original_files
