"""Approximate distinct counts, quantiles, frequent values and deciles using Spark's mergeable sketches.

Each task partially aggregates its own rows, so only the sketches are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    struct,
    when,
    xxhash64,
)

from forgelake.functions.dates import to_utc_date
from forgelake.functions.text import MISSING_LOGIN
from forgelake.operators.joins import lookup_join
from forgelake.scoring.scores import (
    BUCKET_COLUMN_BY_METRIC,
    BUCKETS,
    comparable_metric,
    with_scores,
)
from forgelake.sources.scratch import materialize

# 2^14 registers give a standard error of 0.8% in at most 16 KB. Low-cardinality sketches are much smaller.
HLL_LOG_REGISTERS = 14

# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

CLOSE_TIME_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}

# Sketches are merged in parallel across this many salt buckets before a single task does the final merge.
MERGE_SALT_BUCKETS = 32


def build_daily_author_sketches(commits: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of the known authors per repository and day."""
    return (
        commits.filter(
            col("author_date").isNotNull() & (col("author_login") != MISSING_LOGIN)
        ).groupBy("repo_id", to_utc_date("author_date").alias("activity_date"))
        # Hash the login because the sketch ignores empty strings.
        .agg(
            hll_sketch_agg(xxhash64("author_login"), HLL_LOG_REGISTERS).alias("sketch")
        )
    )


def estimate_authors_per_period(
    sketches: DataFrame, period_starts: Mapping[str, date | None]
) -> DataFrame:
    """Estimate distinct authors since each start (all time if None), per repository and overall (null ``repo_id``)."""
    day = col("activity_date")
    periods = array(
        *(
            when(day >= start, name) if start else lit(name)
            for name, start in period_starts.items()
        )
    )
    repo_sketches = (
        sketches.withColumn("period", explode(array_compact(periods)))
        .groupBy("period", "repo_id")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )
    grouped_sketches = repo_sketches.groupingSets(
        [["period", "repo_id"], ["period"]], "period", "repo_id"
    )
    # A sketch's estimate depends on input order until it is unioned with another full sketch, so union it with itself.
    order_independent_sketch = hll_union(
        hll_union_agg("sketch"), hll_union_agg("sketch")
    )
    return grouped_sketches.agg(
        hll_sketch_estimate(order_independent_sketch).alias("authors")
    )


def close_time_quantiles(
    pull_requests: DataFrame, repositories: DataFrame
) -> DataFrame:
    """Estimate p50, p90 and p99 hours to close, per language and overall (null ``language``)."""
    close_times = pull_requests.selectExpr(
        "repo_full_name AS repo_id", "time_to_close_hours AS hours"
    ).dropna()
    quantiles = percentile_approx(
        "hours", list(CLOSE_TIME_QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_columns = (
        quantiles[i].alias(name) for i, name in enumerate(CLOSE_TIME_QUANTILES)
    )
    return (
        lookup_join(
            close_times,
            repositories.select("repo_id", "language"),
            ["repo_id"],
            "inner",
        )
        .rollup("language")
        .agg(count("*").alias("value_count"), *quantile_columns)
    )


def find_frequent_values(
    df: DataFrame, dimensions: Mapping[str, Column], min_share: float
) -> DataFrame:
    """Find heavy hitters per dimension: every value in at least ``min_share`` of the rows, and none below half that.

    A frequent-items sketch tracking k values has an error below 3.5 / k of the row count. It is sized for an error
    below a quarter of ``min_share``, and the cutoff is set midway between the two bounds. The per-task sketches are
    merged in two stages: first within hash buckets of the values, then per dimension.
    """
    top_k = int(2 / min_share) + 1
    max_tracked = int(16 / min_share) + 1
    pairs = array(
        *(
            struct(lit(name).alias("dimension"), key.alias("key"))
            for name, key in dimensions.items()
        )
    )
    return (
        df.select(inline(pairs))
        .groupBy("dimension", pmod(xxhash64("key"), lit(MERGE_SALT_BUCKETS)))
        .agg(
            count("*").alias("total"),
            expr(f"approx_top_k_accumulate(key, {max_tracked}) AS sketch"),
        )
        .groupBy("dimension")
        .agg(
            F.sum("total").alias("total"),
            expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        )
        .withColumn("top", expr(f"approx_top_k_estimate(sketch, {top_k})"))
        .selectExpr("dimension", "total", "inline(top) AS (key_value, estimated_rows)")
        .filter(col("estimated_rows") >= 0.75 * min_share * col("total"))
        .drop("total")
    )


def approximate_scores(metrics: DataFrame) -> DataFrame:
    """Compute buckets and scores from approximate decile boundaries, avoiding a sort. Tied values share a bucket."""
    metric_columns = (
        coalesce(comparable_metric(metric).cast("double"), lit(-inf)).alias(metric)
        for metric in BUCKET_COLUMN_BY_METRIC
    )
    numeric_df = materialize(metrics.select("repo_id", *metric_columns), "metrics")
    # Add an epsilon so that each boundary is the minimum value of the next decile.
    percentiles = [n / BUCKETS + 1e-9 for n in range(1, BUCKETS)]
    boundaries = numeric_df.agg(
        *(
            percentile_approx(metric, percentiles, QUANTILE_ACCURACY)
            for metric in BUCKET_COLUMN_BY_METRIC
        )
    ).first()
    bucket_columns = map(_assign_bucket, BUCKET_COLUMN_BY_METRIC, boundaries)
    return with_scores(numeric_df.select("repo_id", *bucket_columns)).select(
        "repo_id", *BUCKET_COLUMN_BY_METRIC.values(), "score_global"
    )


def _assign_bucket(metric: str, boundaries: Sequence[float] | None) -> Column:
    """Return the metric's bucket: 1 plus the number of boundaries greater than its value."""
    comparisons = (
        f"int({metric} < double('{boundary!r}'))" for boundary in boundaries or ()
    )
    return expr(" + ".join(["1L", *comparisons])).alias(BUCKET_COLUMN_BY_METRIC[metric])
