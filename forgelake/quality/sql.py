"""What the quality queries return, in plain DuckDB SQL over the input tables. The tests compare the two."""

from forgelake.plans.sql import RELATIONS
from forgelake.schemas import COMMITS, ENTITIES, ISSUES, PULL_REQUESTS
from forgelake.warehouse.sql import DIM_REPOSITORY, FACT_REPO_ACTIVITY, IS_PULL_REQUEST

_UNIQUE_KEYS = [
    ("raw_repositories", "full_name"),
    ("stg_repositories", "repo_id"),
    ("stg_commits", "commit_sha"),
    ("stg_pull_requests", "pr_number"),
    ("stg_issues", "issue_number"),
    ("dim_repository", "repo_id"),
    ("dim_date", "date_id"),
    ("dim_contributor", "contributor_id"),
]
_NOT_NULL_COLUMNS = [
    *_UNIQUE_KEYS,
    ("raw_commits", "sha"),
    ("raw_pull_requests", "pr_number"),
    ("raw_issues", "issue_number"),
    ("dim_contributor", "login"),
    ("fact_repo_activity", "repo_id"),
    ("fact_repo_activity", "date_id"),
]
_DOMAINS = [
    ("stg_commits", "day_of_week", "BETWEEN 0 AND 6"),
    ("stg_pull_requests", "pr_state", "IN ('open', 'closed')"),
    ("dim_date", "day_of_week", "BETWEEN 0 AND 6"),
    ("dim_date", "quarter", "BETWEEN 1 AND 4"),
    ("dim_date", "is_weekend", "IN (true, false)"),
]
_VIOLATIONS = {
    **{
        f"unique:{t}.{c}": f"SELECT {c} FROM {t} GROUP BY {c} HAVING count({c}) > 1"
        for t, c in _UNIQUE_KEYS
    },
    **{
        f"not_null:{t}.{c}": f"FROM {t} WHERE {c} IS NULL" for t, c in _NOT_NULL_COLUMNS
    },
    **{
        f"accepted_values:{t}.{c}": f"SELECT DISTINCT {c} FROM {t} WHERE {c} NOT {ok}"
        for t, c, ok in _DOMAINS
    },
    **{
        f"relationships:fact_repo_activity.{c}": f"FROM fact_repo_activity ANTI JOIN {t} USING ({c}) WHERE {c} NOTNULL"
        for t, c in [("dim_repository", "repo_id"), ("dim_date", "date_id")]
    },
    "chronology": "FROM stg_pull_requests WHERE least(closed_at, merged_at) < created_at",
    "merge_rate": "SELECT repo_id FROM fact_repo_activity GROUP BY ALL HAVING sum(prs_merged - prs_opened) > 0",
    "ranking": "FROM scoring_repositories QUALIFY repo_rank = 1 AND score_global < max(score_global) OVER ()",
    "completeness": "FROM dim_repository ANTI JOIN scoring_repositories USING (repo_id)",
}
_FAILURE_COUNTS = (
    f"SELECT '{name}' AS test_name, count(*) AS failures FROM ({rows})"
    for name, rows in _VIOLATIONS.items()
)

RUN_DATA_TESTS = f"""
WITH {", ".join(f"{name} AS ({rows})" for name, (_, _, rows) in RELATIONS.items())}
SELECT *, failures = 0 AS passed FROM ({" UNION ALL ".join(_FAILURE_COUNTS)})
"""

CHECK_UNIQUE_KEYS = f"""
WITH issues AS (FROM raw_issues WHERE NOT {IS_PULL_REQUEST})
SELECT *, count(*) AS row_count FROM (
    SELECT 'repository' AS check_name, full_name AS key_value FROM raw_repositories
    UNION ALL SELECT 'commit', sha FROM raw_commits
    UNION ALL SELECT 'pr_number', pr_number::VARCHAR FROM raw_pull_requests
    UNION ALL SELECT 'pull_request', repo_full_name || '#' || pr_number FROM raw_pull_requests
    UNION ALL SELECT 'issue_number', issue_number::VARCHAR FROM issues
    UNION ALL SELECT 'issue', repo_full_name || '#' || issue_number FROM issues)
GROUP BY ALL HAVING count(key_value) > 1
"""

CHECK_ACCEPTED_STATES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, state, count(*) AS row_count, count(DISTINCT repo_full_name) AS repo_count,
               min(file_date) AS first_file_date
        FROM {table} WHERE state NOT IN ('open', 'closed') GROUP BY state"""
    for table in ("raw_pull_requests", "raw_issues")
)

CHECK_FACT_RELATIONSHIPS = f"""
WITH fact AS (SELECT repo_id, activity_date FROM ({FACT_REPO_ACTIVITY}))
SELECT *, 'dim_repository' AS missing_parent FROM fact ANTI JOIN ({DIM_REPOSITORY}) USING (repo_id)
UNION ALL
SELECT *, 'dim_date' FROM fact WHERE activity_date NOT BETWEEN '2021-02-10' AND '2026-02-10'
"""

CHECK_CHRONOLOGY = """
SELECT repo_full_name AS repo_id, pr_number, created_at, closed_at, merged_at
FROM raw_pull_requests WHERE pr_number IS NOT NULL AND least(closed_at, merged_at) < created_at
"""

DROP_STATISTICS = """
WITH deliveries (table_name, drop_date, k, latest) AS (
    SELECT 'raw_repositories', snapshot_date, full_name, updated_at FROM raw_repositories
    UNION ALL SELECT 'raw_commits', file_date, sha, author_date FROM raw_commits
    UNION ALL SELECT 'raw_pull_requests', file_date, repo_full_name || '#' || pr_number, created_at
              FROM raw_pull_requests
    UNION ALL SELECT 'raw_issues', file_date, repo_full_name || '#' || issue_number, created_at FROM raw_issues)
SELECT table_name, drop_date, count(*) AS row_count, count(*) - count(k) AS null_key_rows,
       count(DISTINCT k) FILTER (first_seen = drop_date) AS new_keys,
       count(DISTINCT k) FILTER (first_seen < drop_date) AS known_keys,
       max(latest) AS max_cursor, max(max(latest)) OVER (PARTITION BY table_name ORDER BY drop_date) AS mark_after
FROM (SELECT *, min(drop_date) OVER (PARTITION BY table_name, k) AS first_seen FROM deliveries)
GROUP BY table_name, drop_date
"""

LATE_COMMITS_MISSED = """
WITH commits AS (FROM raw_commits WHERE sha IS NOT NULL),
marks AS (SELECT file_date, (SELECT max(author_date) FROM commits c WHERE c.file_date < d.file_date) AS drop_mark
          FROM (SELECT DISTINCT file_date FROM commits) d)
SELECT sha, min(file_date) AS first_file_date, arg_min_null(drop_mark, file_date) AS mark,
       max(author_date) AS author_date, count(*) AS deliveries
FROM (SELECT *, drop_mark IS NULL OR author_date > drop_mark AS taken FROM commits JOIN marks USING (file_date))
GROUP BY sha HAVING count(*) FILTER (taken) = 0
"""

STALE_PULL_REQUESTS = """
SELECT repo_full_name, pr_number, first_file_date, last_file_date,
       max(closed_at) FILTER (file_date = last_file_date) AS closed_at,
       max(merged_at) FILTER (file_date = last_file_date) AS merged_at
FROM (SELECT *, closed_at IS NOT NULL OR merged_at IS NOT NULL AS finished,
             min(file_date) OVER one AS first_file_date, max(file_date) OVER one AS last_file_date
      FROM raw_pull_requests WHERE pr_number IS NOT NULL WINDOW one AS (PARTITION BY repo_full_name, pr_number))
GROUP BY ALL
HAVING NOT bool_or(finished AND file_date = first_file_date) AND bool_or(finished AND file_date = last_file_date)
"""

RECONCILE_PULL_REQUEST_FEEDS = f"""
SELECT repo_full_name, count(*) FILTER (direct AND listed) AS in_both,
       count(*) FILTER (listed IS NULL) AS only_pull_request_feed, count(*) FILTER (direct IS NULL) AS only_issue_feed
FROM (SELECT DISTINCT repo_full_name, pr_number AS n, true AS direct FROM raw_pull_requests)
FULL JOIN (SELECT DISTINCT repo_full_name, issue_number AS n, true AS listed FROM raw_issues WHERE {IS_PULL_REQUEST})
USING (repo_full_name, n)
WHERE n IS NOT NULL GROUP BY ALL
"""

TABLE_STATS = " UNION ALL ".join(
    f"""SELECT '{entity.table}' AS table_name, count(*) AS row_count, max({entity.cursor}) AS max_cursor,
               count(*) FILTER ({entity.cursor} >= {entity.drop_date} + 1) AS future_rows,
               max({entity.drop_date}) AS last_drop, DATE '2026-02-10' - last_drop AS days_since_drop
        FROM {entity.table}"""
    for entity in ENTITIES
)

COLUMN_COMPLETENESS = " UNION ALL ".join(
    f"""SELECT '{entity.table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
               count(*) - count({name}) AS null_rows, count(*) FILTER ({name}::VARCHAR SIMILAR TO ' *') AS blank_rows
        FROM {entity.table}"""
    for entity in ENTITIES
    for name in entity.table_columns
)

_DELAYS = " UNION ALL ".join(
    f"""SELECT '{entity.table}' AS table_name, min(file_date) - min({entity.cursor})::DATE AS days_late
        FROM {entity.table} WHERE {entity.keys[-1]} IS NOT NULL
        GROUP BY {", ".join(entity.keys)} HAVING min(file_date) > '2025-12-31'"""
    for entity in (COMMITS, PULL_REQUESTS, ISSUES)
)
DELIVERY_LAG = f"""
SELECT DISTINCT *, count(*) OVER (PARTITION BY table_name, days_late) AS key_count,
       cume_dist() OVER (PARTITION BY table_name ORDER BY days_late) AS share_arrived
FROM ({_DELAYS}) WHERE days_late IS NOT NULL
"""

NAME_VARIANTS = """
WITH mentions (repository, login) AS (
    SELECT repo_full_name, author_login FROM raw_commits
    UNION ALL SELECT repo_full_name, user_login FROM raw_pull_requests
    UNION ALL SELECT repo_full_name, user_login FROM raw_issues
    UNION ALL SELECT full_name, NULL FROM raw_repositories)
SELECT name_kind, name,
       first(name) OVER (PARTITION BY name_kind, lower(trim(name, ' ')) ORDER BY count(*) DESC, name) AS usual_name,
       count(*) AS row_count
FROM (SELECT unnest(['repository', 'login']) AS name_kind, unnest([repository, login]) AS name FROM mentions)
GROUP BY name_kind, name QUALIFY name != usual_name
"""

SNAPSHOT_GAPS = """
WITH expected AS (
    SELECT full_name, unnest(generate_series(min(snapshot_date), DATE '2026-02-10', INTERVAL 1 DAY))::DATE AS d
    FROM raw_repositories GROUP BY full_name)
SELECT e.full_name, min(d) AS gap_start, max(d) AS gap_end, count(*) AS missing_days,
       max(d) = '2026-02-10' AS still_missing
FROM expected e ASOF JOIN raw_repositories r ON e.full_name = r.full_name AND d >= snapshot_date
WHERE d != snapshot_date GROUP BY e.full_name, snapshot_date
"""
