"""Resolve column aliases across source schemas.

Resolution depends on which columns a source has, never on the values in a row: an empty field does not
fall back to the next alias. A source is either a whole DataFrame or a single input file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, lit, when

from forgelake.functions.text import make_repo_id
from forgelake.schemas import PULL_REQUESTS, REPOSITORIES

# Accepted source names for each column, in order of precedence.
LICENSE_COLUMN_ALIASES = ("license_name", "license_spdx_id", "license_key", "license")
LOGIN_COLUMN_ALIASES = ("user_login", "author_login", "login")
REPOSITORY_COLUMN_ALIASES = ("repo_full_name", "full_name")
OWNER_AND_NAME_COLUMNS = ("owner_login", "repo_name")

# Repository columns that older sources lack.
OPTIONAL_REPOSITORY_COLUMNS = {
    "default_branch": "string",
    "has_wiki": "boolean",
    "has_pages": "boolean",
}


def _resolve_first_available(
    rows: DataFrame, choices: Sequence[tuple[Sequence[str], Column]]
) -> Column:
    """Return the first choice whose columns exist, based on each row's ``header`` if present, else the schema."""
    available_columns = {name.lower() for name in rows.columns}
    resolved = lit(None)
    for required_columns, value in reversed(choices):
        if not available_columns.issuperset(required_columns):
            continue
        if "header" in available_columns:
            for name in required_columns:
                value = when(array_contains("header", name), value).otherwise(resolved)
        resolved = value
    return resolved.cast("string")


def _to_column_choices(names: Sequence[str]) -> list[tuple[Sequence[str], Column]]:
    return [([name], col(name)) for name in names]


def with_repository_columns(rows: DataFrame) -> DataFrame:
    """Resolve ``license_name``, record its ``license_source`` and add missing optional columns as null."""
    available_columns = {name.lower() for name in rows.columns}
    if "license_source" in available_columns:
        return rows
    missing_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in OPTIONAL_REPOSITORY_COLUMNS.items()
        if name not in available_columns
    }
    return rows.withColumns(
        {
            "license_source": _resolve_first_available(
                rows, [([name], lit(name)) for name in LICENSE_COLUMN_ALIASES]
            ),
            "license_name": _resolve_first_available(
                rows, _to_column_choices(LICENSE_COLUMN_ALIASES)
            ),
            **missing_columns,
        }
    )


def with_pull_request_columns(rows: DataFrame) -> DataFrame:
    """Resolve ``user_login`` and ``repo_full_name`` from their aliases."""
    repo_choices = [
        *_to_column_choices(REPOSITORY_COLUMN_ALIASES),
        (OWNER_AND_NAME_COLUMNS, make_repo_id(*OWNER_AND_NAME_COLUMNS)),
    ]
    return rows.withColumns(
        {
            "user_login": _resolve_first_available(
                rows, _to_column_choices(LOGIN_COLUMN_ALIASES)
            ),
            "repo_full_name": _resolve_first_available(rows, repo_choices),
        }
    )


# Maps each entity that has aliases to its candidate column names and resolver function.
COLUMN_ALIASES_BY_ENTITY = {
    REPOSITORIES: (LICENSE_COLUMN_ALIASES, with_repository_columns),
    PULL_REQUESTS: (
        (*LOGIN_COLUMN_ALIASES, *REPOSITORY_COLUMN_ALIASES, *OWNER_AND_NAME_COLUMNS),
        with_pull_request_columns,
    ),
}
