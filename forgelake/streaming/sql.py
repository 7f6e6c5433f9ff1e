"""DuckDB reference queries over the input tables. Tests compare them with the final output of the streaming jobs."""

from forgelake.extract.sql import BUCKETED_ROWS
from forgelake.scoring.sql import SCORING_REPOSITORIES
from forgelake.warehouse.sql import (
    DELIVERED_PULL_REQUESTS,
    SNAP_REPOSITORIES,
    STG_COMMITS,
)

STREAM_EXTRACT_COMMITS = BUCKETED_ROWS["commits"]
STREAM_SNAPSHOT_REPOSITORIES = (
    f"SELECT * EXCLUDE (version_id) FROM ({SNAP_REPOSITORIES})"
)
STREAM_LEADERBOARD = SCORING_REPOSITORIES

STREAM_MERGE_PULL_REQUESTS = f"""
SELECT * EXCLUDE (file_date, mark)
FROM (SELECT *, max(created_at) OVER (ORDER BY file_date GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
      FROM ({DELIVERED_PULL_REQUESTS}))
WHERE mark IS NULL OR created_at > mark
QUALIFY file_date = max(file_date) OVER (PARTITION BY repo_full_name, pr_number)
"""

STREAM_UPSERT_ISSUES = """
SELECT * FROM raw_issues
QUALIFY issue_number IS NULL OR file_date = max(file_date) OVER (PARTITION BY repo_full_name, issue_number)
"""

STREAM_DAILY_ACTIVITY = f"""
SELECT repo_id, d AS activity_date, (year(d) * 10000 + month(d) * 100 + day(d))::INT AS date_id,
       count(DISTINCT commit_sha) AS commits_count, count(DISTINCT author_login) AS unique_committers,
       max(author_date) AS last_commit_at
FROM (SELECT *, author_date::DATE AS d FROM ({STG_COMMITS})) WHERE d IS NOT NULL GROUP BY repo_id, d
"""

STREAM_PULL_REQUEST_TRANSITIONS = """
WITH states AS (
    SELECT repo_full_name, pr_number, file_date,
           CASE WHEN bool_or(merged_at IS NOT NULL) THEN 'merged' WHEN bool_or(closed_at IS NOT NULL) THEN 'closed'
                ELSE 'open' END AS new_status
    FROM raw_pull_requests WHERE pr_number IS NOT NULL GROUP BY ALL),
changes AS (
    SELECT *, lag(new_status) OVER (PARTITION BY repo_full_name, pr_number ORDER BY file_date) AS old_status
    FROM states QUALIFY old_status IS DISTINCT FROM new_status)
SELECT repo_full_name, pr_number, file_date, old_status, new_status,
       file_date - lag(file_date) OVER (PARTITION BY repo_full_name, pr_number ORDER BY file_date) AS days_in_old_status
FROM changes
"""

STREAM_COMMIT_SESSIONS = """
WITH paused AS (
    SELECT *, author_date - lag(author_date) OVER (PARTITION BY author_login ORDER BY author_date) AS pause
    FROM raw_commits
    WHERE sha IS NOT NULL AND author_date IS NOT NULL
      AND author_login NOT IN ('unknown', 'Unknown') AND NOT ends_with(author_login, '[bot]'))
SELECT author_login AS login, min(author_date) AS session_start, max(author_date) AS session_end,
       count(DISTINCT sha) AS commits, count(DISTINCT repo_full_name) AS repo_count
FROM (SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY author_login ORDER BY author_date) AS n
      FROM paused)
GROUP BY author_login, n
"""
