"""What the scoring queries return, in plain DuckDB SQL over the input tables. The tests compare the two."""

from forgelake.warehouse.sql import DIM_REPOSITORY, FACT_REPO_ACTIVITY

_SCORE_COLUMNS = "repo_id, score_popularity, score_activity, score_responsiveness, score_community, score_global, repo_rank"

_METRIC_BY_RANK_COLUMN = {
    "rank_stars": "stargazers_count",
    "rank_forks": "forks_count",
    "rank_watchers": "watchers_count",
    "rank_commits": "recent_commits",
    "rank_contributors": "recent_contributors",
    "rank_pr_speed": "round(avg_pr_close_hours, 6)",
    "rank_pr_ratio": "pr_merge_ratio",
}


def _build_metrics_sql(as_of: str) -> str:
    recent = f"FILTER (activity_date >= DATE '{as_of}' - 30)"
    return f"""
    SELECT repo_id, stars_count AS stargazers_count, forks_count, watchers_count,
           ifnull(sum(commits_count) {recent}, 0)::BIGINT AS recent_commits,
           ifnull(sum(prs_merged) {recent}, 0)::BIGINT AS recent_merged_prs,
           ifnull(sum(unique_committers) {recent}, 0)::BIGINT AS recent_contributors,
           avg(avg_pr_close_hours) {recent} AS avg_pr_close_hours,
           ifnull(sum(prs_opened), 0)::BIGINT AS total_prs,
           ifnull(sum(prs_merged), 0)::BIGINT AS merged_prs,
           merged_prs / greatest(total_prs, 1) AS pr_merge_ratio,
           language
    FROM ({DIM_REPOSITORY}) LEFT JOIN ({FACT_REPO_ACTIVITY}) USING (repo_id)
    GROUP BY repo_id, stars_count, forks_count, watchers_count, language
    """


def _build_ranking_sql(
    as_of: str = "2026-02-10", within: str = "", best_last: bool = False
) -> str:
    def direction(bucket: str) -> str:
        if not best_last:
            return "DESC NULLS LAST"
        return "DESC NULLS FIRST" if bucket == "rank_pr_speed" else "ASC NULLS FIRST"

    buckets = ", ".join(
        f"ntile(10) OVER ({within} ORDER BY {metric} {direction(bucket)}, repo_id) AS {bucket}"
        for bucket, metric in _METRIC_BY_RANK_COLUMN.items()
    )
    return f"""
    SELECT * EXCLUDE (p, a, sixths), p * 100 / 30 AS score_popularity, a * 5e0 AS score_activity,
           rank_pr_speed * 1e1 AS score_responsiveness, rank_pr_ratio * 1e1 AS score_community,
           sixths / 6 AS score_global, rank() OVER ({within} ORDER BY sixths DESC) AS repo_rank
    FROM (SELECT *, rank_stars + rank_forks + rank_watchers AS p, rank_commits + rank_contributors AS a,
                 4 * p + 9 * a + 18 * rank_pr_speed + 12 * rank_pr_ratio AS sixths
          FROM (SELECT language, repo_id, {buckets} FROM ({_build_metrics_sql(as_of)})))
    """


def substitute_tables(query: str, **tables: str) -> str:
    """``query`` with the named tables replaced by the given queries."""
    given = ", ".join(f"given_{name} AS ({rows})" for name, rows in tables.items())
    replaced = ", ".join(f"{name} AS (FROM given_{name})" for name in tables)
    return f"WITH {given} SELECT * FROM (WITH {replaced} SELECT * FROM ({query}))"


def _build_scores_as_of_sql(as_of: str) -> str:
    return substitute_tables(
        f"SELECT DATE '{as_of}' AS as_of, repo_id, score_global, repo_rank FROM ({_build_ranking_sql(as_of)})",
        raw_repositories=f"FROM raw_repositories WHERE snapshot_date <= '{as_of}'",
        raw_commits=f"FROM raw_commits WHERE file_date <= '{as_of}'",
        raw_pull_requests=f"FROM raw_pull_requests WHERE file_date <= '{as_of}'",
    )


BASE_METRICS = f"SELECT * EXCLUDE (language) FROM ({_build_metrics_sql('2026-02-10')})"
RANK_ALL_REPOSITORIES = f"SELECT * EXCLUDE (language) FROM ({_build_ranking_sql()})"
ALL_SCORES = f"SELECT {_SCORE_COLUMNS} FROM ({_build_ranking_sql()})"
SCORING_REPOSITORIES = f"{ALL_SCORES} ORDER BY repo_rank, repo_id LIMIT 10"
RANK_REPOSITORIES_BEST_FIRST = (
    f"SELECT {_SCORE_COLUMNS} FROM ({_build_ranking_sql(best_last=True)})"
)

_METRIC_POINTS_SQL = " UNION ALL ".join(
    f"""SELECT repo_id, points, min(points) OVER ties AS fewest, max(points) OVER ties AS most
        FROM (SELECT *, {sixths} * ntile(10) OVER (ORDER BY {metric} DESC NULLS LAST, repo_id) AS points FROM metrics)
        WINDOW ties AS (PARTITION BY {metric})"""
    for metric, sixths in zip(_METRIC_BY_RANK_COLUMN.values(), (4, 4, 4, 9, 9, 18, 12))
)
SCORE_TIE_RANGES = f"""
WITH metrics AS ({BASE_METRICS})
SELECT repo_id, sum(points) / 6 AS score_global, sum(fewest) / 6 AS score_lowest, sum(most) / 6 AS score_highest
FROM ({_METRIC_POINTS_SQL}) GROUP BY repo_id
"""

LEADERBOARD_BY_LANGUAGE = f"""
SELECT language, {_SCORE_COLUMNS}, count(*) OVER (PARTITION BY language) AS language_repos
FROM ({_build_ranking_sql(within="PARTITION BY language")})
QUALIFY row_number() OVER (PARTITION BY language ORDER BY repo_rank, repo_id) <= 10
"""

_BACKFILL_DATES = (
    "2026-01-06",
    "2026-01-13",
    "2026-01-20",
    "2026-01-27",
    "2026-02-03",
    "2026-02-10",
)
LEADERBOARD_BACKFILL = f"""
WITH weekly AS ({" UNION ALL ".join(f"({_build_scores_as_of_sql(day)})" for day in _BACKFILL_DATES)})
SELECT this.*, earlier.repo_rank AS previous_rank
FROM weekly this LEFT JOIN weekly earlier ON earlier.repo_id = this.repo_id AND earlier.as_of = this.as_of - 7
"""
