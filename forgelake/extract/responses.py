"""Flatten landed API responses into one row per repository, commit, pull request or issue.

Failed and malformed responses produce no rows. Timestamps remain unparsed strings and empty strings become null,
matching the downstream CSV files. The functions support both streaming and batch DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    inline,
    lit,
    replace,
    substring,
    to_date,
    transform,
    when,
)

from forgelake.functions.json_text import default_if_absent, parse_object, parse_objects
from forgelake.functions.text import UNLINKED_LOGIN
from forgelake.schemas import COMMITS, ISSUES, PULL_REQUESTS, REPOSITORIES, Entity

HTTP_OK = 200

# Maximum lengths of the string columns in the drops, and the placeholder for a missing license.
MAX_DESCRIPTION_LENGTH = 500
MAX_TITLE_LENGTH = 300
MAX_MESSAGE_LENGTH = 300
NO_LICENSE = "Unknown"

_COUNTERS = (
    "stargazers_count",
    "watchers_count",
    "forks_count",
    "open_issues_count",
    "size",
    "network_count",
    "subscribers_count",
)
_FLAGS = ("has_wiki", "has_pages", "archived", "disabled")

# Keys with a default are declared as variant, the only type that distinguishes a missing key from an explicit null.
_REPOSITORY_SCHEMA = f"""
    full_name string, name string, owner struct<login: string>, description string, language string,
    created_at string, updated_at string, pushed_at string, default_branch string,
    license struct<spdx_id: variant>, topics variant, {", ".join(f"{key} variant" for key in _COUNTERS + _FLAGS)}
"""
_COMMIT_SCHEMA = """
    sha string, author struct<login: variant>, committer struct<login: variant>,
    commit struct<message: string, author: struct<date: string>, committer: struct<date: string>>
"""
_TICKET_SCHEMA = """
    number bigint, title string, state string, user struct<login: variant>,
    created_at string, updated_at string, closed_at string, comments variant, labels array<struct<name: variant>>
"""
_PULL_REQUEST_SCHEMA = (
    f"{_TICKET_SCHEMA}, merged_at string, draft variant, review_comments variant"
)
_ISSUE_SCHEMA = f"{_TICKET_SCHEMA}, pull_request variant"


def flatten(responses: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per fetched repository, commit, pull request or issue, with the columns in CSV order."""
    return flatten_entities(responses, [entity]).select(f"{entity.name}.*")


def flatten_entities(
    responses: DataFrame, entities: Sequence[Entity], keep: Sequence[str] = ()
) -> DataFrame:
    """Flatten several entities in one pass into struct columns named after them. Each row populates one struct.

    ``keep`` lists the response columns to pass through: any of ``endpoint``, ``repo_full_name`` and ``fetched_at``.
    """
    entity_names = [entity.name for entity in entities]
    ok_responses = responses.filter(
        col("endpoint").isin(entity_names) & (col("http_status") == HTTP_OK)
    )
    body_columns = (
        when(col("endpoint") == name, col("body")).alias(name) for name in entity_names
    )
    df = ok_responses.select("endpoint", "repo_full_name", "fetched_at", *body_columns)
    for entity in entities:
        df = _explode_entity(df, entity)
    return df.select(*entity_names, *keep)


def _explode_entity(df: DataFrame, entity: Entity) -> DataFrame:
    """Parse the entity's JSON body column and explode it into one struct per object. Other responses pass through."""
    schema, derive_columns = _FLATTEN_SPECS[entity]
    body = col(entity.name)
    matches_endpoint = col("endpoint") == entity.name
    if entity is REPOSITORIES:
        objects = array_compact(array(parse_object(body, schema)))
    else:
        objects = parse_objects(body, schema)
    other_columns = df.drop(entity.name).columns
    exploded_df = df.select(
        *other_columns,
        inline(when(matches_endpoint, objects).otherwise(array(lit(None)))),
    )
    # Columns that are not derived come directly from the JSON key of the same name.
    derived_df = exploded_df.withColumns(derive_columns())
    dtypes = dict(derived_df.dtypes)
    columns = (
        f"nullif({name}, '') AS {name}" if dtypes[name] == "string" else name
        for name in entity.columns
    )
    return derived_df.select(
        *other_columns,
        when(matches_endpoint, expr(f"struct({', '.join(columns)})")).alias(
            entity.name
        ),
    )


def _login(account_column: str) -> Column:
    return default_if_absent(col(f"{account_column}.login"), "string", UNLINKED_LOGIN)


def _ticket_columns() -> dict[str, Column]:
    """Return the derived columns shared by pull requests and issues."""
    label_names = transform(
        "labels", lambda label: default_if_absent(label["name"], "string", "")
    )
    return {
        "title": substring("title", 1, MAX_TITLE_LENGTH),
        "user_login": _login("user"),
        "comments": default_if_absent(col("comments"), "bigint", 0),
        "labels": coalesce(label_names, array()),
    }


def _repository_columns() -> dict[str, Column]:
    """Return the derived repository columns. ``snapshot_date`` is the fetch date."""
    return {
        "owner_login": col("owner.login"),
        "description": substring("description", 1, MAX_DESCRIPTION_LENGTH),
        "license_name": default_if_absent(col("license.spdx_id"), "string", NO_LICENSE),
        "topics": default_if_absent(col("topics"), "array<string>", []),
        "snapshot_date": to_date("fetched_at"),
        **{name: default_if_absent(col(name), "bigint", 0) for name in _COUNTERS},
        **{name: default_if_absent(col(name), "boolean", False) for name in _FLAGS},
    }


def _commit_columns() -> dict[str, Column]:
    """Return the derived commit columns. Newlines in the message are replaced with spaces."""
    return {
        "author_login": _login("author"),
        "author_date": col("commit.author.date"),
        "committer_login": _login("committer"),
        "committer_date": col("commit.committer.date"),
        "message": replace(
            substring("commit.message", 1, MAX_MESSAGE_LENGTH), lit("\n"), lit(" ")
        ),
    }


def _pull_request_columns() -> dict[str, Column]:
    return {
        **_ticket_columns(),
        "pr_number": col("number"),
        "draft": default_if_absent(col("draft"), "boolean", False),
        "review_comments": default_if_absent(col("review_comments"), "bigint", 0),
    }


def _issue_columns() -> dict[str, Column]:
    """Return the derived issue columns. A ``pull_request`` key marks a pull request, even if its value is null."""
    return {
        **_ticket_columns(),
        "issue_number": col("number"),
        "is_pull_request": col("pull_request").isNotNull(),
    }


_FLATTEN_SPECS = {
    REPOSITORIES: (_REPOSITORY_SCHEMA, _repository_columns),
    COMMITS: (_COMMIT_SCHEMA, _commit_columns),
    PULL_REQUESTS: (_PULL_REQUEST_SCHEMA, _pull_request_columns),
    ISSUES: (_ISSUE_SCHEMA, _issue_columns),
}
