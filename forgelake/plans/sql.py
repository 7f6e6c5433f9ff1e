"""Reference DuckDB SQL over the input tables, used by the tests to verify the output of the end-to-end jobs."""

from forgelake.extract.sql import BUCKETED_ROWS, FLATTENED_ROWS, parse_local_date
from forgelake.ingest.sql import LOAD_COMMITS_APPEND_NEW, LOAD_PULL_REQUESTS_APPEND_NEW
from forgelake.schemas import (
    COMMITS,
    ENTITIES,
    ISSUES,
    PULL_REQUESTS,
    REPOSITORIES,
    Entity,
)
from forgelake.scoring.sql import ALL_SCORES, SCORING_REPOSITORIES, substitute_tables
from forgelake.warehouse import sql as warehouse

# The layer, kind and query of each published relation.
RELATIONS = {
    "stg_repositories": ("silver", "view", warehouse.STG_REPOSITORIES),
    "stg_issues": ("silver", "view", warehouse.STG_ISSUES),
    "stg_commits": ("silver", "table", warehouse.STG_COMMITS),
    "stg_pull_requests": ("silver", "table", warehouse.STG_PULL_REQUESTS),
    "snap_repositories": ("snapshots", "table", warehouse.SNAP_REPOSITORIES),
    "dim_repository": ("gold", "table", warehouse.DIM_REPOSITORY),
    "dim_contributor": ("gold", "table", warehouse.DIM_CONTRIBUTOR),
    "dim_date": ("gold", "table", warehouse.DIM_DATE),
    "fact_repo_activity": ("gold", "table", warehouse.FACT_REPO_ACTIVITY),
    "scoring_repositories": ("gold", "table", SCORING_REPOSITORIES),
}

BUILD_WAREHOUSE = " UNION ALL ".join(
    f"SELECT '{name}' AS relation_name, '{layer}' AS layer, '{kind}' AS kind, count(*) AS row_count FROM ({query})"
    for name, (layer, kind, query) in RELATIONS.items()
)

REFRESH_WAREHOUSE_INCREMENTAL = substitute_tables(
    warehouse.build_daily_activity_sql(
        warehouse.MERGE_COMMITS_INCREMENTAL, warehouse.MERGE_PULL_REQUESTS_INCREMENTAL
    ),
    raw_commits=LOAD_COMMITS_APPEND_NEW,
    raw_pull_requests=LOAD_PULL_REQUESTS_APPEND_NEW,
)


def latest_repositories_sql(query: str, date_col: str) -> str:
    """Build SQL that selects the latest row per repository from ``query``, excluding null names."""
    return f"""
    SELECT * FROM ({query}) WHERE full_name IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY full_name ORDER BY {date_col} DESC, updated_at DESC, stargazers_count DESC,
                                        forks_count DESC, watchers_count DESC, archived DESC)
    """


def _with_utc_times(entity: Entity, sources: dict[str, str]) -> str:
    def to_utc(col: str) -> str:
        has_offset = rf"regexp_matches({col}, ':\d\d(\.\d+)?[+-]')"
        return f"if({has_offset}, make_timestamp(epoch_us(try_cast({col} AS TIMESTAMPTZ))), try_cast({col} AS TIMESTAMP))"

    utc_exprs = ", ".join(f"{to_utc(col)} AS {col}" for col in entity.times)
    is_valid = " AND ".join(
        f"({col} IS NULL OR {parse_local_date(col)} IS NOT NULL)"
        for col in entity.times
    )
    return f"SELECT * REPLACE ({utc_exprs}), NULL AS file_date FROM (FROM ({sources[entity.name]}) WHERE {is_valid})"


API_TO_LEADERBOARD = substitute_tables(
    ALL_SCORES,
    raw_repositories=latest_repositories_sql(
        _with_utc_times(REPOSITORIES, BUCKETED_ROWS), "snapshot_date"
    ),
    raw_commits=_with_utc_times(COMMITS, BUCKETED_ROWS),
    raw_pull_requests=_with_utc_times(PULL_REQUESTS, BUCKETED_ROWS),
)

API_TO_CLEANED_LAYER = f"""
SELECT 'repositories' AS entity, full_name AS repo_id, NULL AS item_key, created_at AS started_at,
       pushed_at AS ended_at, NULL AS day_of_week, NULL AS hour_of_day, NULL AS time_to_close_hours
FROM ({_with_utc_times(REPOSITORIES, FLATTENED_ROWS)}) WHERE full_name IS NOT NULL
QUALIFY NOT archived AND 1 = row_number() OVER (
    PARTITION BY full_name ORDER BY fetched_at DESC, updated_at DESC, pushed_at DESC, created_at DESC, archived DESC)
UNION ALL
SELECT 'commits', repo_full_name, sha, author_date, committer_date, dayofweek(author_date), hour(author_date), NULL
FROM ({_with_utc_times(COMMITS, FLATTENED_ROWS)}) WHERE sha IS NOT NULL
UNION ALL
SELECT 'pull_requests', repo_full_name, pr_number::VARCHAR, created_at, closed_at, NULL, NULL,
       datediff('hour', created_at, ifnull(merged_at, closed_at))
FROM ({_with_utc_times(PULL_REQUESTS, FLATTENED_ROWS)}) WHERE pr_number IS NOT NULL
UNION ALL
SELECT 'issues', repo_full_name, issue_number::VARCHAR, created_at, closed_at, NULL, NULL,
       datediff('hour', created_at, closed_at)
FROM ({_with_utc_times(ISSUES, FLATTENED_ROWS)}) WHERE issue_number IS NOT NULL AND NOT is_pull_request
"""


def _outcome_counts(entity: Entity, order_by: str, ends_before_start: str) -> str:
    tiebreakers = ", ".join(f"{name} DESC" for name in entity.columns)
    return f"""
    SELECT '{entity.table}' AS table_name, repo_full_name AS repo_id, file_date, outcome, count(*) AS row_count
    FROM (SELECT *, CASE
              WHEN {entity.keys[-1]} IS NULL THEN 'null_key'
              WHEN row_number() OVER (PARTITION BY {", ".join(entity.keys)} ORDER BY {order_by}, {tiebreakers}) > 1
                  THEN 'duplicate'
              WHEN repo_full_name NOT IN (SELECT repo_id FROM ({warehouse.DIM_REPOSITORY})) THEN 'no_repository'
              WHEN ({entity.cursor}::DATE BETWEEN '2021-02-10' AND '2026-02-10') IS NOT TRUE THEN 'no_date'
              WHEN {ends_before_start} THEN 'chronology'
              ELSE 'accepted' END AS outcome
          FROM {entity.table})
    GROUP BY ALL
    """


PUBLISH_VALIDATED_MARTS = f"""
{_outcome_counts(COMMITS, "file_date DESC", "false")}
UNION ALL
{_outcome_counts(PULL_REQUESTS, "file_date DESC, updated_at DESC", "closed_at < created_at OR merged_at < created_at")}
"""


def _shift_as_of_date(query: str) -> str:
    """Replace the as-of date in ``query`` with the last publication date."""
    return query.replace("2026-02-10", "2026-02-14")


_LATER_CALENDAR = substitute_tables(
    warehouse.DIM_DATE, raw_repositories="SELECT DATE '2026-02-14' AS snapshot_date"
)
_PUBLISHED_RELATIONS = {
    **{
        entity.table: ("bronze", "table", f"FROM {entity.table}") for entity in ENTITIES
    },
    **{
        name: (layer, kind, _shift_as_of_date(query))
        for name, (layer, kind, query) in RELATIONS.items()
    },
    "dim_date": ("gold", "table", _LATER_CALENDAR),
}

PUBLISH_WAREHOUSE_CATALOG = " UNION ALL ".join(
    f"""SELECT '{name}' AS relation_name, column_name, '{layer}' AS layer, '{kind}' AS kind,
               figures[1] AS row_count, figures[1] - figures[2] AS null_count, figures[3] AS max_value
        FROM (SELECT [count(*), count(COLUMNS(*)), if(typeof(max(COLUMNS(*))) IN ('INTEGER', 'BIGINT'),
                                                      try_cast(max(COLUMNS(*))::VARCHAR AS BIGINT), NULL)]
              FROM ({query}))
        UNPIVOT (figures FOR column_name IN (COLUMNS(*)))"""
    for name, (layer, kind, query) in _PUBLISHED_RELATIONS.items()
)
