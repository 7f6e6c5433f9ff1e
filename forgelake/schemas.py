"""Raw schemas, keys and event-time columns of the four warehouse entities."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True, eq=False)
class Entity:
    """Schema and load metadata for one record type.

    ``name`` is also its API endpoint, ``columns`` are in file order, ``cursor`` is the watermark column
    for incremental loads, and ``drop_date`` names the column that holds the delivery date.
    """

    name: str
    columns: Mapping[str, str]
    keys: tuple[str, ...]
    cursor: str
    drop_date: str = "file_date"

    @property
    def table(self) -> str:
        return f"raw_{self.name}"

    @property
    def table_columns(self) -> dict[str, str]:
        return {**self.columns, self.drop_date: "date"}

    @property
    def times(self) -> list[str]:
        return [
            name
            for name, data_type in self.columns.items()
            if data_type == "timestamp_ntz"
        ]

    def file_name(self, bucket: str) -> str:
        return f"{self.table}_{bucket}.csv"


REPOSITORIES = Entity(
    name="repositories",
    columns={
        "full_name": "string",
        "name": "string",
        "owner_login": "string",
        "description": "string",
        "language": "string",
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
        "pushed_at": "timestamp_ntz",
        "stargazers_count": "bigint",
        "watchers_count": "bigint",
        "forks_count": "bigint",
        "open_issues_count": "bigint",
        "size": "bigint",
        "default_branch": "string",
        "has_wiki": "boolean",
        "has_pages": "boolean",
        "archived": "boolean",
        "disabled": "boolean",
        "license_name": "string",
        "topics": "string",
        "network_count": "bigint",
        "subscribers_count": "bigint",
        "snapshot_date": "date",
    },
    keys=("full_name",),
    cursor="updated_at",
    drop_date="snapshot_date",
)

COMMITS = Entity(
    name="commits",
    columns={
        "repo_full_name": "string",
        "sha": "string",
        "author_login": "string",
        "author_date": "timestamp_ntz",
        "committer_login": "string",
        "committer_date": "timestamp_ntz",
        "message": "string",
    },
    keys=("sha",),
    cursor="author_date",
)

PULL_REQUESTS = Entity(
    name="pull_requests",
    columns={
        "repo_full_name": "string",
        "pr_number": "bigint",
        "title": "string",
        "state": "string",
        "user_login": "string",
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
        "closed_at": "timestamp_ntz",
        "merged_at": "timestamp_ntz",
        "draft": "boolean",
        "comments": "bigint",
        "review_comments": "bigint",
        "labels": "string",
    },
    keys=("repo_full_name", "pr_number"),
    cursor="created_at",
)

ISSUES = Entity(
    name="issues",
    columns={
        "repo_full_name": "string",
        "issue_number": "bigint",
        "title": "string",
        "state": "string",
        "user_login": "string",
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
        "closed_at": "timestamp_ntz",
        "comments": "bigint",
        "labels": "string",
        "is_pull_request": "string",
    },
    keys=("repo_full_name", "issue_number"),
    cursor="created_at",
)

ENTITIES = (REPOSITORIES, COMMITS, PULL_REQUESTS, ISSUES)

# Schemas of all Parquet tables a data directory may contain, keyed by table name.
TABLES = {
    **{entity.table: entity.table_columns for entity in ENTITIES},
    "api_responses": {
        "repo_full_name": "string",
        "endpoint": "string",
        "page_no": "int",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "body": "string",
    },
    "csv_files": {"file_name": "string", "file_date": "date", "header_line": "string"},
    "csv_records": {"file_name": "string", "record_text": "string"},
}
