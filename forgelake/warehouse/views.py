"""Spark SQL definitions of the two staging views, since the catalog can only persist a view as SQL.

They return the same rows as the functions in :mod:`forgelake.warehouse.cleaning`, which the tests verify.
"""

from __future__ import annotations

from datetime import date

from forgelake.functions.text import TRUE_VALUES
from forgelake.schemas import REPOSITORIES
from forgelake.warehouse.cleaning import (
    DEFAULT_DESCRIPTION,
    DEFAULT_LANGUAGE,
    SNAPSHOT_DATE_EXPR,
    STATE_ORDER,
)


def build_repositories_view_sql(source_sql: str, as_of: date, from_files: bool) -> str:
    """Build SQL for the latest state of each unarchived repository. Set ``from_files`` for file-loaded sources."""
    tiebreakers = (
        name
        for name in REPOSITORIES.columns
        if name not in ("full_name", "snapshot_date", *STATE_ORDER)
    )
    order_columns = ", ".join(
        [
            SNAPSHOT_DATE_EXPR if from_files else "snapshot_date",
            *STATE_ORDER,
            *tiebreakers,
        ]
    )
    return f"""
        WITH states AS (SELECT full_name, max(struct({order_columns})) AS state FROM ({source_sql}) GROUP BY full_name)
        SELECT full_name AS repo_id, created_at, updated_at, pushed_at, stargazers_count, watchers_count,
               open_issues_count, forks_count, size, coalesce(description, '{DEFAULT_DESCRIPTION}') AS description,
               coalesce(language, '{DEFAULT_LANGUAGE}') AS language, license_name, default_branch, has_wiki, has_pages,
               bigint(datediff(DATE '{as_of}', created_at)) AS repo_age_days, archived
        FROM (SELECT full_name, state.* FROM states) WHERE full_name IS NOT NULL AND NOT archived"""


def build_issues_view_sql(source_sql: str) -> str:
    """Build SQL that selects issues with a non-null number from ``source_sql``, excluding pull requests."""
    return f"""
        SELECT issue_number, title, state, created_at, updated_at, closed_at, false AS is_pull_request,
               datediff(closed_at, created_at) * 24L + hour(closed_at) - hour(created_at) AS time_to_close_hours
        FROM ({source_sql})
        WHERE issue_number IS NOT NULL AND (lower(string(is_pull_request)) IN {TRUE_VALUES}) IS NOT TRUE"""
