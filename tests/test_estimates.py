"""Tests that approximate queries match exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from forgelake.estimates import queries, sketches
from forgelake.scoring.scores import BUCKET_COLUMN_BY_METRIC
from forgelake.scoring.sql import BASE_METRICS
from forgelake.warehouse.models import Models
from forgelake.warehouse.sql import DIM_REPOSITORY, STG_COMMITS, STG_PULL_REQUESTS
from tests.support import to_multiset, run_sql


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_values(data_dir, sql):
    """Run the query and return each row's last column, keyed by the preceding columns."""
    rows = (tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist())
    return {row[:-1]: row[-1] for row in rows}


def test_distinct_authors(spark, data_dir):
    exact_counts = query_exact_values(
        data_dir,
        f"""SELECT period, repo_id, count(DISTINCT author_login) FROM ({STG_COMMITS})
            JOIN (VALUES ('week', '2026-02-04'), ('month', '2026-01-11'), ('all', '-infinity')) AS p (period, since)
              ON author_date >= since::TIMESTAMP
            WHERE author_login != 'Unknown' GROUP BY period, ROLLUP (repo_id)""",
    )
    estimates = {
        row[:2]: row.authors
        for row in queries.approx_active_contributors(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(exact_counts, rel=0.03, abs=1)


def test_author_estimates_ignore_duplicates_and_row_order(spark, large_dir):
    commits_df = Models(spark, large_dir).stg_commits
    baseline, with_duplicates = (
        to_multiset(
            sketches.estimate_authors_per_period(
                sketches.build_daily_author_sketches(df).repartition(num_partitions),
                {"all": None},
            )
        )
        for df, num_partitions in ((commits_df, 1), (commits_df.union(commits_df), 7))
    )
    assert baseline == with_duplicates


def test_close_time_quantiles(spark, data_dir):
    exact_hours = query_exact_values(
        data_dir,
        f"""SELECT language, list(time_to_close_hours ORDER BY time_to_close_hours)
            FROM ({STG_PULL_REQUESTS}) JOIN ({DIM_REPOSITORY}) ON repo_id = repo_full_name
            WHERE time_to_close_hours IS NOT NULL GROUP BY ROLLUP (language) HAVING count(*) > 0""",
    )
    rows = queries.approx_close_time_quantiles(spark, data_dir).collect()
    assert {row[:1]: row.value_count for row in rows} == {
        key: len(hours) for key, hours in exact_hours.items()
    }
    for row in rows:
        hours = exact_hours[row[:1]]
        for name, quantile in sketches.CLOSE_TIME_QUANTILES.items():
            assert row[name] in hours
            assert bisect_left(hours, row[name]) <= (quantile + 0.001) * len(hours)
            assert bisect_right(hours, row[name]) >= (quantile - 0.001) * len(hours)


def test_heavy_hitters(spark, data_dir):
    exact_counts = query_exact_values(
        data_dir,
        """SELECT *, count(*) FROM (
               SELECT unnest(['repository', 'author', 'committer']) AS dimension,
                      unnest([repo_full_name, ifnull(author_login, 'Unknown'), ifnull(committer_login, 'Unknown')]) AS k
               FROM raw_commits WHERE sha IS NOT NULL) GROUP BY ALL""",
    )
    total = sum(exact_counts.values()) / 3
    estimates = {
        row[:2]: row.estimated_rows
        for row in queries.approx_heavy_hitters(spark, data_dir).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.002 * total
    } <= set(estimates)
    assert all(
        exact_counts[key] >= 0.001 * total >= abs(exact_counts[key] - count)
        for key, count in estimates.items()
    )


def test_finds_frequent_value_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 500 = 0 THEN 'in' WHEN id % 1001 = 1 THEN 'out' ELSE string(id) END"
    df = spark.range(400_000).selectExpr(f"{value_expr} AS k")
    frequent_values = sketches.find_frequent_values(df, {"k": df.k}, 0.002).collect()
    assert [(row.key_value, row.estimated_rows) for row in frequent_values] == [
        ("in", pytest.approx(800, abs=200))
    ]


def test_approximate_deciles(spark, data_dir):
    rounded_expr = "round(avg_pr_close_hours, 6) AS avg_pr_close_hours"
    metrics = run_sql(
        data_dir, f"SELECT * REPLACE ({rounded_expr}) FROM ({BASE_METRICS})"
    )
    scores = {
        row.repo_id: row
        for row in queries.approx_repository_scores(spark, data_dir).collect()
    }
    repo_ids = metrics["repo_id"].to_pylist()
    assert sorted(scores) == sorted(repo_ids)
    for metric, bucket in BUCKET_COLUMN_BY_METRIC.items():
        values = [
            float("-inf") if value is None else value
            for value in metrics[metric].to_pylist()
        ]
        sorted_values, rank_tolerance = sorted(values), len(repo_ids) // 1000
        for repo_id, value in zip(repo_ids, values):
            rank = len(repo_ids) - bisect_right(sorted_values, value)
            lower, upper = (
                10 * (rank + error) // len(repo_ids) + 1
                for error in (-rank_tolerance, rank_tolerance)
            )
            assert lower <= scores[repo_id][bucket] <= upper
        assert len(
            {
                (value, scores[repo_id][bucket])
                for repo_id, value in zip(repo_ids, values)
            }
        ) == len(set(values))
    for row in scores.values():
        assert (
            row.score_global
            == sum(
                weight * bucket
                for weight, bucket in zip((4, 4, 4, 9, 9, 18, 12), row[1:])
            )
            / 6
        )
