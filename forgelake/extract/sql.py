"""What the extraction queries return, in plain DuckDB SQL over the input tables. The tests compare the two."""

_BODY_JSON_TYPE = "try(json_type(body))"
_ISO_TIME = (
    r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?"
)


def parse_local_date(time: str) -> str:
    """The day that a valid ISO 8601 text names."""
    return f"if(regexp_full_match({time}, '{_ISO_TIME}'), try_cast({time}[:10] AS DATE), NULL)"


def _unnest_responses(endpoint: str) -> str:
    return f"""(
    SELECT repo_full_name, unnest(try(json_extract(body, '$[*]'))) AS doc
    FROM api_responses WHERE endpoint = '{endpoint}' AND http_status = 200 AND {_BODY_JSON_TYPE} = 'ARRAY')"""


def _text_field(path: str, width: str = "") -> str:
    return f"nullif((doc ->> '$.{path}')[:{width}], '')"


def _text_columns(*keys: str) -> str:
    return ", ".join(f"{_text_field(key)} AS {key}" for key in keys)


def _text_or_default(path: str, default: str) -> str:
    return f"if(json_exists(doc, '$.{path}'), {_text_field(path)}, '{default}')"


def _count_columns(*keys: str) -> str:
    return ", ".join(f"{_text_or_default(key, '0')}::BIGINT AS {key}" for key in keys)


def _flag_columns(*keys: str) -> str:
    return ", ".join(
        f"{_text_or_default(key, 'false')}::BOOLEAN AS {key}" for key in keys
    )


def _bucket_query(rows: str, day: str, first_day: str = "2025-10-01") -> str:
    return f"""
    SELECT if(d > '2025-12-31', d::VARCHAR, 'history') AS bucket, * EXCLUDE (d)
    FROM (SELECT *, {day} AS d FROM ({rows})) WHERE d IS NULL OR d BETWEEN '{first_day}' AND '2026-02-10'
    """


_LABELS = """ifnull(list_transform(json_extract(doc, '$.labels[*]'),
                                   lambda entry: if(json_exists(entry, '$.name'), entry ->> '$.name', '')), [])"""
_TICKET_COLUMNS = f"""{_text_field("title", "300")} AS title, {_text_columns("state")}, {_text_or_default("user.login", "unknown")} AS user_login,
              {_text_columns("created_at", "updated_at", "closed_at")}"""

_FETCHED_REPOSITORIES = f"""
SELECT {_text_columns("full_name", "name")}, {_text_field("owner.login")} AS owner_login,
       {_text_field("description", "500")} AS description, {_text_columns("language", "created_at", "updated_at", "pushed_at")},
       {_count_columns("stargazers_count", "watchers_count", "forks_count", "open_issues_count", "size")},
       {_text_columns("default_branch")}, {_flag_columns("has_wiki", "has_pages", "archived", "disabled")},
       {_text_or_default("license.spdx_id", "Unknown")} AS license_name,
       {_text_or_default("topics", "[]")}::JSON::VARCHAR[] AS topics,
       {_count_columns("network_count", "subscribers_count")}, fetched_at::DATE AS snapshot_date, fetched_at
FROM (SELECT try_cast(body AS JSON) AS doc, fetched_at FROM api_responses
      WHERE endpoint = 'repositories' AND http_status = 200 AND {_BODY_JSON_TYPE} = 'OBJECT')
"""
_REPOSITORIES = f"SELECT * EXCLUDE (fetched_at) FROM ({_FETCHED_REPOSITORIES})"
_COMMITS = f"""
SELECT nullif(repo_full_name, '') AS repo_full_name, {_text_columns("sha")},
       {_text_or_default("author.login", "unknown")} AS author_login, {_text_field("commit.author.date")} AS author_date,
       {_text_or_default("committer.login", "unknown")} AS committer_login, {_text_field("commit.committer.date")} AS committer_date,
       replace({_text_field("commit.message", "300")}, chr(10), ' ') AS message
FROM {_unnest_responses("commits")}
"""
_PULL_REQUESTS = f"""
SELECT nullif(repo_full_name, '') AS repo_full_name, {_text_field("number")}::BIGINT AS pr_number, {_TICKET_COLUMNS},
       {_text_columns("merged_at")}, {_flag_columns("draft")}, {_count_columns("comments", "review_comments")}, {_LABELS} AS labels
FROM {_unnest_responses("pull_requests")}
"""
_ISSUES = f"""
SELECT nullif(repo_full_name, '') AS repo_full_name, {_text_field("number")}::BIGINT AS issue_number, {_TICKET_COLUMNS},
       {_count_columns("comments")}, {_LABELS} AS labels, ifnull(json_exists(doc, '$.pull_request'), false) AS is_pull_request
FROM {_unnest_responses("issues")}
"""

FLATTENED_ROWS = {
    "repositories": _FETCHED_REPOSITORIES,
    "commits": _COMMITS,
    "pull_requests": _PULL_REQUESTS,
    "issues": _ISSUES,
}

BUCKETED_ROWS = {
    "repositories": _bucket_query(
        _REPOSITORIES, "snapshot_date", first_day="2025-12-31"
    ),
    "commits": _bucket_query(_COMMITS, parse_local_date("author_date")),
    "pull_requests": _bucket_query(_PULL_REQUESTS, parse_local_date("created_at")),
    "issues": _bucket_query(_ISSUES, parse_local_date("created_at")),
}


def _history_query(entity: str) -> str:
    return f"SELECT * EXCLUDE (bucket) FROM ({BUCKETED_ROWS[entity]}) WHERE bucket = 'history'"


EXTRACT_REPOSITORIES_HISTORY = (
    f"SELECT * EXCLUDE (snapshot_date) FROM ({_REPOSITORIES})"
)
EXTRACT_COMMITS_HISTORY = _history_query("commits")
EXTRACT_PULL_REQUESTS_HISTORY = _history_query("pull_requests")
EXTRACT_ISSUES_HISTORY = _history_query("issues")

_BUCKETS = "SELECT if(n = 0, 'history', (DATE '2025-12-31' + n::INT)::VARCHAR) AS bucket FROM range(42) AS days (n)"
EXTRACT_DAILY_FILES = " UNION ALL ".join(
    f"""SELECT '{entity}' AS entity, buckets.bucket, count(written.bucket) AS row_count
        FROM ({_BUCKETS}) buckets LEFT JOIN ({rows}) written ON written.bucket = buckets.bucket GROUP BY ALL"""
    for entity, rows in BUCKETED_ROWS.items()
)

AUDIT_API_RESPONSES = f"""
SELECT repo_full_name, endpoint, page_no, fetched_at::DATE AS fetch_date, count(*) AS responses,
       count(*) FILTER (http_status != 200) AS http_errors,
       count(*) FILTER (http_status = 200 AND NOT intact) AS broken_bodies,
       bool_or(http_status = 200 AND intact) AS recovered
FROM (SELECT DISTINCT *, {_BODY_JSON_TYPE} IS NOT DISTINCT FROM if(endpoint = 'repositories', 'OBJECT', 'ARRAY') AS intact
      FROM api_responses)
GROUP BY ALL HAVING http_errors + broken_bodies > 0
"""

INCOMPLETE_LISTINGS = f"""
SELECT repo_full_name, endpoint, fetch_date, last_page,
       last_page - count(DISTINCT page_no) FILTER (n IS NOT NULL) AS missing_pages,
       count(*) FILTER (page_no = last_page AND n >= 100) > 0 AS ends_full
FROM (SELECT *, fetched_at::DATE AS fetch_date,
             if(http_status = 200 AND {_BODY_JSON_TYPE} = 'ARRAY', try(json_array_length(body)), NULL) AS n,
             max(page_no) OVER (PARTITION BY repo_full_name, endpoint, fetch_date) AS last_page
      FROM api_responses WHERE endpoint != 'repositories' AND page_no > 0)
GROUP BY repo_full_name, endpoint, fetch_date, last_page HAVING missing_pages > 0 OR ends_full
"""
