"""Compute deciles, scores and ranks from repository metrics.

Repositories are sorted by each metric and split into ten equal buckets; higher buckets score more
points. ``LARGEST_FIRST``, the leaderboard's established sort order, therefore rewards *small* values:
low-activity repositories rank highest. ``BEST_LAST`` rewards popular, active and responsive ones instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bitwise_not,
    col,
    desc,
    expr,
    inline,
    lit,
    struct,
)

from forgelake.functions.numbers import zero_if_null
from forgelake.operators.joins import lookup_join
from forgelake.operators.ranking import (
    ntile_bucket,
    top_per_group,
    with_row_numbers,
    with_rank_of_score,
)
from forgelake.sources.scratch import materialize

BUCKETS = 10
LEADERBOARD_SIZE = 10

# The name of each metric's bucket column.
BUCKET_COLUMN_BY_METRIC = {
    "stargazers_count": "rank_stars",
    "forks_count": "rank_forks",
    "watchers_count": "rank_watchers",
    "recent_commits": "rank_commits",
    "recent_contributors": "rank_contributors",
    "avg_pr_close_hours": "rank_pr_speed",
    "pr_merge_ratio": "rank_pr_ratio",
}

# The four score components: the bucket columns each one averages, and its weight in percent.
COMPONENTS = {
    "score_popularity": (("rank_stars", "rank_forks", "rank_watchers"), 20),
    "score_activity": (("rank_commits", "rank_contributors"), 30),
    "score_responsiveness": (("rank_pr_speed",), 30),
    "score_community": (("rank_pr_ratio",), 20),
}

# Every score is a multiple of 1/6. Ranking on integer points keeps floating-point error from breaking ties.
POINTS_PER_UNIT = 6
POINTS_PER_BUCKET = {
    name: POINTS_PER_UNIT * weight_pct // (BUCKETS * len(columns))
    for columns, weight_pct in COMPONENTS.values()
    for name in columns
}

SCORE_COLUMNS = ("repo_id", *COMPONENTS, "score_global", "repo_rank")

# Sort key shared by all metrics: the metric index, a null-ordering flag, and an integer or double value.
_SORT_KEY_FIELDS = ("metric", "late", "whole", "real")


@dataclass(frozen=True)
class SortDirection:
    """Sort direction and null ordering for one metric, from bucket 1 to bucket 10."""

    descending: bool
    nulls_first: bool


LARGEST_FIRST = {
    metric: SortDirection(descending=True, nulls_first=False)
    for metric in BUCKET_COLUMN_BY_METRIC
}
BEST_LAST = {
    metric: SortDirection(descending=metric == "avg_pr_close_hours", nulls_first=True)
    for metric in BUCKET_COLUMN_BY_METRIC
}


def comparable_metric(metric: str) -> Column:
    """Return a metric for comparison. The average is rounded because its last digits depend on summation order."""
    return F.round(metric, 6) if metric == "avg_pr_close_hours" else col(metric)


def _sort_key(
    metric_index: int, metric: str, data_type: str, direction: SortDirection
) -> Column:
    """Build a ``_SORT_KEY_FIELDS`` struct whose ascending order matches ``direction``. Counts remain exact integers."""
    value = zero_if_null(comparable_metric(metric))
    is_count = data_type != "double"
    if direction.descending:
        value = bitwise_not(value) if is_count else -value
    int_value, double_value = (value, lit(0.0)) if is_count else (lit(0), value)
    sorts_last = col(metric).isNull() != direction.nulls_first
    fields = (lit(metric_index), sorts_last, int_value.cast("bigint"), double_value)
    return struct(*(field.alias(name) for field, name in zip(fields, _SORT_KEY_FIELDS)))


def _metric_positions(
    metrics_df: DataFrame,
    directions: Mapping[str, SortDirection],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Return the ``position`` for each repository and ``metric`` index, using one distributed sort for all metrics."""
    dtypes = dict(metrics_df.dtypes)
    sort_keys = array(
        *(
            _sort_key(i, metric, dtypes[metric], directions[metric])
            for i, metric in enumerate(BUCKET_COLUMN_BY_METRIC)
        )
    )
    unpivoted_df = metrics_df.select(*groups, "repo_id", inline(sort_keys))
    return with_row_numbers(
        unpivoted_df,
        order=[*_SORT_KEY_FIELDS[1:], "repo_id"],
        groups=[*groups, "metric"],
    )


def _bucket_at(position_col: str) -> Column:
    return ntile_bucket(col(position_col), col("group_size"), BUCKETS)


def metric_buckets(
    metrics_df: DataFrame,
    directions: Mapping[str, SortDirection] = LARGEST_FIRST,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Compute each repository's exact decile per metric within its group, breaking ties by ``repo_id``."""
    bucket_aggs = (
        expr(f"max(if(metric = {i}, bucket, NULL)) AS {name}")
        for i, name in enumerate(BUCKET_COLUMN_BY_METRIC.values())
    )
    bucketed_df = _metric_positions(metrics_df, directions, groups).withColumn(
        "bucket", _bucket_at("position")
    )
    return bucketed_df.groupBy(*groups, "repo_id").agg(*bucket_aggs)


def with_scores(buckets_df: DataFrame) -> DataFrame:
    """Add the four component scores and ``score_global``, each from 10 to 100, and the exact ``points``."""
    components = {
        name: sum(map(col, columns)) * 100.0 / (BUCKETS * len(columns))
        for name, (columns, _) in COMPONENTS.items()
    }
    points = sum(col(name) * weight for name, weight in POINTS_PER_BUCKET.items())
    return buckets_df.withColumns(
        {**components, "points": points, "score_global": points / POINTS_PER_UNIT}
    )


def rank_repositories(
    metrics_df: DataFrame,
    directions: Mapping[str, SortDirection] = LARGEST_FIRST,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Return each repository's buckets, scores and ``repo_rank`` within its group, plus the ``group_size``."""
    scores_df = with_scores(
        materialize(metric_buckets(metrics_df, directions, groups), "buckets")
    )
    return with_rank_of_score(scores_df, "points", groups).withColumnRenamed(
        "rank", "repo_rank"
    )


def leaderboard(
    metrics_df: DataFrame,
    directions: Mapping[str, SortDirection] = LARGEST_FIRST,
    size: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Return the top ``size`` repositories by score. Rank depends only on higher scores, so the rest need no ranking."""
    top_df = (
        with_scores(metric_buckets(metrics_df, directions))
        .orderBy(desc("points"), "repo_id")
        .limit(size)
    )
    sorted_df = top_df.agg(
        expr("sort_array(collect_list(struct(-points AS deficit, *))) AS board")
    )
    rank_expr = array_position("board.points", col("points"))
    ranked_df = sorted_df.select("board", inline("board")).withColumn(
        "repo_rank", rank_expr
    )
    return ranked_df.select(*SCORE_COLUMNS)


def rank_repositories_per_group(
    metrics_df: DataFrame, group_col: str, size: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Build one leaderboard per value of ``group_col``, scoring each group independently."""
    ranked_df = rank_repositories(metrics_df, groups=[group_col])
    return top_per_group(ranked_df, [group_col], ["repo_rank", "repo_id"], size).select(
        group_col, *SCORE_COLUMNS, "group_size"
    )


def compute_score_ranges(
    metrics_df: DataFrame, directions: Mapping[str, SortDirection] = LARGEST_FIRST
) -> DataFrame:
    """Return each repository's score and the lowest and highest scores possible under any tie-breaking order.

    Tied values can span buckets, in which case ``repo_id`` determines the bucket. A wide range means the score
    depends more on the repository's name than on its metrics.
    """
    positions_df = _metric_positions(metrics_df, directions)
    tie_bounds_df = positions_df.groupBy(*_SORT_KEY_FIELDS).agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    weight = lit(
        [POINTS_PER_BUCKET[name] for name in BUCKET_COLUMN_BY_METRIC.values()]
    )[col("metric")]
    position_cols = {
        "score_global": "position",
        "score_lowest": "first",
        "score_highest": "last",
    }
    score_aggs = (
        (F.sum(weight * _bucket_at(position_col)) / POINTS_PER_UNIT).alias(name)
        for name, position_col in position_cols.items()
    )
    return (
        lookup_join(positions_df, tie_bounds_df, _SORT_KEY_FIELDS)
        .groupBy("repo_id")
        .agg(*score_aggs)
    )
