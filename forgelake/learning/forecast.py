"""Forecast each repository's commit count for the coming week using exponential smoothing.

The forecast is ``growth * level - offset``, clipped at zero. The level is an exponentially weighted average of
all past weeks, capped if the last week had little activity. The offset shifts the mean of a small count to its
median, which gives a lower absolute error. Hyperparameters are selected by backtesting on the most recent
weeks, using only the data delivered before each week began.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lit,
    when,
)

from forgelake.functions.dates import start_of_day
from forgelake.learning.outcome import PredictionResult
from forgelake.sources.scratch import materialize

VALIDATION_WEEKS = 2

# Shorter repository histories are zero-padded to this many weeks.
MIN_AGE_WEEKS = 8

# The level is capped at INACTIVITY_FACTOR * (last week's commits + 1).
INACTIVITY_FACTOR = 3

# Hyperparameter grid, and the defaults used when there is no history to backtest on.
DECAY_FACTORS = (0.4, 0.6, 0.8, 0.9)
GROWTH_FACTORS = (0.7, 0.8, 0.9, 1.0, 1.1, 1.2, 1.3, 1.4)
OFFSETS = (0.0, 0.3, 0.6, 0.9)
DEFAULT_PARAMS = (0.6, 1.0, 0.3)


def forecast_commits(commits_df: DataFrame, week_start: date) -> PredictionResult:
    """Return ``predicted_commits`` and ``actual_commits`` for the seven days from ``week_start``, given raw commits."""
    weekly_df = materialize(_weekly_counts(commits_df, week_start), "weekly-commits")
    decay, growth, offset = _grid_search(weekly_df)
    forecasts_df = weekly_df.withColumn(
        "predicted_commits",
        greatest(growth * expr(_smoothed_level_sql(decay)) - offset, lit(0.0)),
    )
    metrics_df = forecasts_df.selectExpr(
        "count(*) AS judged",
        "avg(abs(predicted_commits - actual_commits)) AS mean_error",
        "avg(abs(last_week - actual_commits)) AS mean_error_of_last_week",
    )
    return PredictionResult(
        forecasts_df.select("repo_id", "predicted_commits", "actual_commits"),
        metrics_df.first().asDict(),
    )


def _weekly_counts(commits_df: DataFrame, week_start: date) -> DataFrame:
    """Aggregate ``past`` weeks, ``last_week``, backtest ``trials`` and ``actual_commits`` per repository with history.

    Days and weeks are relative to ``week_start``. Each past week holds its ``commits``, zero-based ``lag`` and the ``age``
    in days of its first commit. Columns ending in ``_n`` hold the data available as of ``n`` weeks earlier.
    """
    day_offset = datediff("author_date", lit(week_start))
    as_of_lags = range(VALIDATION_WEEKS + 1)
    known_days = (
        when(col("file_date") < week_start - timedelta(weeks=n), day_offset)
        for n in as_of_lags
    )
    deduplicated_df = (
        commits_df.filter(
            col("sha").isNotNull()
            & (col("author_date") < start_of_day(week_start + timedelta(weeks=1)))
        )
        .groupBy(
            col("repo_full_name").alias("repo_id"),
            floor(day_offset / 7).alias("week"),
            "sha",
        )
        .agg(
            *(
                F.min(known_day).alias(f"day_{n}")
                for n, known_day in enumerate(known_days)
            )
        )
    )
    snapshot_exprs = (
        f"struct(-week - {n + 1} AS lag, count(day_{n}) AS commits, -min(day_{n}) - {7 * n} AS age) AS seen_{n}"
        for n in as_of_lags
    )
    weekly_df = deduplicated_df.groupBy("repo_id", "week").agg(
        count("*").alias("commits"), *map(expr, snapshot_exprs)
    )

    def build_history_exprs(n: int) -> list[str]:
        return [
            f"sort_array(collect_list(if(seen_{n}.lag >= 0 AND seen_{n}.commits > 0, seen_{n}, NULL))) AS past",
            f"sum(if(seen_{n}.lag = 0, seen_{n}.commits, 0)) AS last_week",
        ]

    def build_backtest_expr(n: int) -> str:
        return f"struct({', '.join(build_history_exprs(n))}, sum(if(week = -{n}, seen_0.commits, 0)) AS outcome)"

    backtests_expr = (
        f"array({', '.join(map(build_backtest_expr, as_of_lags[1:]))}) AS trials"
    )
    agg_exprs = [
        *build_history_exprs(0),
        backtests_expr,
        "sum(if(week = 0, commits, 0)) AS actual_commits",
    ]
    return (
        weekly_df.groupBy("repo_id").agg(*map(expr, agg_exprs)).filter("size(past) > 0")
    )


def _smoothed_level_sql(decay: float) -> str:
    """Build SQL for the level: the decay-weighted sum of ``past`` commits divided by the decay-weighted history length."""
    weighted_sum = f"aggregate(past, 0D, (total, week) -> total + week.commits * pow({decay}D, week.lag))"
    history_days = f"greatest(array_max(past.age), {7 * MIN_AGE_WEEKS})"
    oldest_weight = f"pow({decay}D, {history_days} div 7)"
    total_weight = f"(1 - {oldest_weight}) / {1 - decay}D + {oldest_weight} * ({history_days} % 7) / 7"
    return f"least({weighted_sum} / ({total_weight}), {INACTIVITY_FACTOR} * (last_week + 1))"


def _grid_search(weekly_df: DataFrame) -> tuple[float, float, float]:
    """Evaluate the grid in one pass and return the ``(decay, growth, offset)`` with the lowest total absolute error."""
    levels = ", ".join(
        f"struct({decay}D AS decay, {_smoothed_level_sql(decay)} AS level)"
        for decay in DECAY_FACTORS
    )
    param_cols = ["decay", "growth", "offset"]
    errors_df = (
        weekly_df.select(inline("trials"))
        .filter("size(past) > 0")
        .selectExpr("outcome", f"inline(array({levels}))")
        .withColumn("growth", explode(lit(list(GROWTH_FACTORS))))
        .withColumn("offset", explode(lit(list(OFFSETS))))
        .groupBy(*param_cols)
        .agg(
            expr(
                "round(sum(abs(greatest(growth * level - offset, 0) - outcome)), 3) AS error"
            )
        )
    )
    return tuple(
        errors_df.orderBy("error", *param_cols).select(*param_cols).first()
        or DEFAULT_PARAMS
    )
