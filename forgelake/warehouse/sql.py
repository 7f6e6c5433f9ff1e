"""Reference DuckDB SQL over the input tables, used by the tests to verify the warehouse query results."""

IS_PULL_REQUEST = (
    "coalesce(lower(is_pull_request) IN ('true', 't', '1', 'yes', 'y'), false)"
)

ACTIVE_REPOSITORIES = """
SELECT * FROM raw_repositories
QUALIFY row_number() OVER (PARTITION BY full_name ORDER BY snapshot_date DESC) = 1 AND NOT archived
"""

STG_REPOSITORIES = f"""
SELECT full_name AS repo_id, created_at, updated_at, pushed_at,
       stargazers_count, watchers_count, open_issues_count, forks_count, size,
       ifnull(description, 'No description') AS description, ifnull(language, 'Unknown') AS language,
       license_name, default_branch, has_wiki, has_pages,
       DATE '2026-02-10' - created_at::DATE AS repo_age_days, archived
FROM ({ACTIVE_REPOSITORIES})
"""

DELIVERED_COMMITS = """
SELECT sha AS commit_sha, repo_full_name AS repo_id, ifnull(author_login, 'Unknown') AS author_login,
       author_date, committer_date, dayofweek(author_date) AS day_of_week, hour(author_date) AS hour_of_day,
       message[:200] AS message, file_date
FROM raw_commits WHERE sha IS NOT NULL
"""
STG_COMMITS = f"SELECT * EXCLUDE (file_date) FROM ({DELIVERED_COMMITS})"

DELIVERED_PULL_REQUESTS = """
SELECT pr_number, created_at, merged_at, closed_at, if(closed_at IS NULL, 'open', 'closed') AS pr_state,
       merged_at IS NOT NULL AS is_merged, draft AS is_draft,
       datediff('hour', created_at, ifnull(merged_at, closed_at)) AS time_to_close_hours,
       user_login, repo_full_name, file_date
FROM raw_pull_requests WHERE pr_number IS NOT NULL
"""
STG_PULL_REQUESTS = f"SELECT * EXCLUDE (file_date) FROM ({DELIVERED_PULL_REQUESTS})"

STG_ISSUES = f"""
SELECT issue_number, title, state, created_at, updated_at, closed_at, false AS is_pull_request,
       datediff('hour', created_at, closed_at) AS time_to_close_hours
FROM (FROM raw_issues WHERE issue_number IS NOT NULL AND NOT {IS_PULL_REQUEST})
"""


def build_incremental_merge_sql(
    source_sql: str, keys: str, cursor: str, days_back: int | None = None
) -> str:
    """Build SQL that simulates three merges of the available rows past the high-water mark, with optional lookback."""
    ctes = [f"delivered AS ({source_sql})", "stored_0 AS (FROM delivered LIMIT 0)"]
    for run, cutoff_date in enumerate(["2025-12-31", "2026-01-31", "infinity"]):
        watermark = f"(SELECT max({cursor}) FROM stored_{run})"
        if days_back is not None:
            day_end = f"least(DATE '{cutoff_date}', DATE '2026-02-10') + INTERVAL 1 DAY"
            watermark = f"(if({watermark} > {day_end}, {day_end}, {watermark}) - INTERVAL {days_back} DAY)"
        ctes += [
            f"taken_{run} AS (FROM delivered WHERE file_date <= '{cutoff_date}' AND ({watermark} IS NULL OR {cursor} > {watermark}))",
            f"stored_{run + 1} AS (FROM stored_{run} ANTI JOIN taken_{run} USING ({keys}) UNION ALL FROM taken_{run})",
        ]
    return f"WITH {', '.join(ctes)} SELECT * EXCLUDE (file_date) FROM stored_3"


MERGE_COMMITS_INCREMENTAL = build_incremental_merge_sql(
    DELIVERED_COMMITS, "commit_sha", "author_date"
)
MERGE_COMMITS_LOOKBACK = build_incremental_merge_sql(
    DELIVERED_COMMITS, "commit_sha", "author_date", days_back=7
)
MERGE_PULL_REQUESTS_INCREMENTAL = build_incremental_merge_sql(
    DELIVERED_PULL_REQUESTS, "repo_full_name, pr_number", "created_at"
)

MERGE_COMMITS_BY_DELIVERY = f"""
SELECT * FROM ({DELIVERED_COMMITS})
QUALIFY 1 = row_number() OVER (
    PARTITION BY repo_id, commit_sha
    ORDER BY file_date DESC, author_date DESC, author_login DESC, committer_date DESC, message DESC)
"""

MERGE_PULL_REQUESTS_LATEST = """
SELECT * FROM raw_pull_requests WHERE pr_number IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY repo_full_name, pr_number
    ORDER BY file_date DESC, updated_at DESC, title DESC, state DESC, user_login DESC, created_at DESC,
             closed_at DESC, merged_at DESC, draft DESC, comments DESC, review_comments DESC, labels DESC)
"""

LATEST_ISSUES = f"""
SELECT * FROM raw_issues WHERE issue_number IS NOT NULL
QUALIFY NOT {IS_PULL_REQUEST} AND 1 = row_number() OVER (
    PARTITION BY repo_full_name, issue_number
    ORDER BY file_date DESC, updated_at DESC, title DESC, state DESC, user_login DESC, created_at DESC,
             closed_at DESC, comments DESC, labels DESC, is_pull_request DESC)
"""

SNAP_REPOSITORIES = """
WITH snapshots AS (SELECT DISTINCT * FROM raw_repositories WHERE updated_at IS NOT NULL)
SELECT *, md5(full_name || '|' || updated_at) AS version_id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY full_name ORDER BY updated_at) AS valid_to
FROM snapshots s
WHERE NOT EXISTS (
    FROM snapshots e
    WHERE e.full_name = s.full_name AND e.snapshot_date < s.snapshot_date AND e.updated_at >= s.updated_at)
"""

DIM_REPOSITORY = f"""
SELECT repo_id, ifnull(pieces[2], '') AS repo_name, pieces[1] AS owner_login, description, language, license_name,
       stargazers_count AS stars_count, forks_count, watchers_count, created_at, repo_age_days,
       default_branch, has_wiki, has_pages
FROM (SELECT *, split(repo_id, '/') AS pieces FROM ({STG_REPOSITORIES}))
"""

DIM_CONTRIBUTOR = """
SELECT who AS contributor_id, who AS login, min(done_at) AS first_contribution_at,
       count(DISTINCT repository) AS repos_contributed_to, count(*) AS total_activities
FROM (SELECT author_login, repo_full_name, author_date FROM raw_commits WHERE sha IS NOT NULL
      UNION ALL
      SELECT user_login, repo_full_name, created_at FROM raw_pull_requests WHERE pr_number IS NOT NULL
) AS work (who, repository, done_at)
WHERE who != 'Unknown' GROUP BY who
"""

DIM_DATE = """
WITH run AS (SELECT max(snapshot_date) AS today FROM raw_repositories),
days AS (SELECT unnest(range(today - INTERVAL 5 YEAR, today + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS d FROM run)
SELECT (year(d) * 10000 + month(d) * 100 + day(d))::INT AS date_id, d AS full_date, year(d) AS year,
       month(d) AS month, week(d) AS week_of_year, dayofweek(d) AS day_of_week, dayname(d) AS day_name,
       monthname(d) AS month_name, isodow(d) > 5 AS is_weekend, quarter(d) AS quarter
FROM days
"""


def build_daily_activity_sql(commits_sql: str, pull_requests_sql: str) -> str:
    """Build the daily fact SQL from the given queries for cleaned commits and pull requests."""
    return f"""
    SELECT repo_id, d AS activity_date, (year(d) * 10000 + month(d) * 100 + day(d))::INT AS date_id,
           count(d) FILTER (is_commit) AS commits_count,
           count(DISTINCT author_login) FILTER (d IS NOT NULL) AS unique_committers,
           count(d) FILTER (NOT is_commit) AS prs_opened,
           count(d) FILTER (is_merged) AS prs_merged,
           avg(time_to_close_hours) FILTER (d IS NOT NULL) AS avg_pr_close_hours
    FROM (SELECT *, author_date::DATE AS d, true AS is_commit FROM ({commits_sql})
          UNION ALL BY NAME
          SELECT *, repo_full_name AS repo_id, created_at::DATE AS d, false AS is_commit FROM ({pull_requests_sql}))
    GROUP BY repo_id, d
    """


FACT_REPO_ACTIVITY = build_daily_activity_sql(STG_COMMITS, STG_PULL_REQUESTS)
EXTEND_FACT_INCREMENTAL = (
    f"SELECT * FROM ({FACT_REPO_ACTIVITY}) WHERE activity_date IS NOT NULL"
)

PERSON_ACTIVITIES = """
SELECT * FROM (SELECT author_login, repo_full_name, author_date FROM raw_commits
               UNION ALL
               SELECT user_login, repo_full_name, created_at FROM raw_pull_requests
) AS work (login, repo_id, activity_at)
WHERE login NOT IN ('unknown', 'Unknown') AND NOT ends_with(login, '[bot]')
"""
