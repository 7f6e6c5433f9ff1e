"""What the ingestion queries return, in plain DuckDB SQL over the input tables. The tests compare the two."""

from forgelake.schemas import ENTITIES, PULL_REQUESTS, REPOSITORIES, Entity

_CSV_FIELD_PATTERN = r'("([^"]|"")*"|[^",\r\n]*)'
_TYPE_CHECKS = {
    "boolean": "lower(v) IN ('true', 'false')",
    "bigint": r"regexp_full_match(v, '-?\d+') AND try_cast(v AS BIGINT) IS NOT NULL",
    "double": r"regexp_full_match(v, '-?\d+(\.\d+)?')",
    "date": r"regexp_full_match(v, '\d{4}-\d\d-\d\d') AND try_cast(v AS DATE) IS NOT NULL",
    "timestamp": r"""regexp_full_match(v, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
                     AND try_cast(v[:10] AS DATE) IS NOT NULL""",
}


def _fields(line: str) -> str:
    return f"""if(regexp_full_match({line}, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*'),
                  list_transform(regexp_extract_all({line} || ',', '{_CSV_FIELD_PATTERN},', 1),
                                 lambda f: nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')), NULL)"""


TABLE_FILES = rf"""
SELECT * FROM (
    SELECT file_name, file_date, {_fields("lower(header_line)")} AS header,
           regexp_extract(file_name, '^(raw_(repositories|commits|pull_requests|issues))_.*\.csv$', 1) AS table_name
    FROM csv_files)
WHERE table_name != ''
"""

_SPLIT_RECORDS = f"""
SELECT *, {_fields("record_text")} AS fields, len(fields) IS DISTINCT FROM len(header) AS misshapen
FROM csv_records JOIN ({TABLE_FILES}) USING (file_name)
"""

_CELLS = f"""
SELECT table_name, file_name, record_text, unnest(header) AS column_name, unnest(fields) AS v,
       generate_subscripts(header, 1) AS place
FROM ({_SPLIT_RECORDS}) WHERE NOT misshapen
"""

_DECLARED_COLUMN_TYPES = ", ".join(
    f"('{entity.table}', '{name}', '{kind.removesuffix('_ntz')}')"
    for entity in ENTITIES
    for name, kind in entity.columns.items()
)

_VALIDATED_RECORDS = f"""
SELECT *, CASE WHEN misshapen THEN 'shape' WHEN bad_column IS NOT NULL THEN 'type' END AS reason
FROM ({_SPLIT_RECORDS}) LEFT JOIN (
    SELECT file_name, record_text, arg_min(column_name, place) AS bad_column
    FROM ({_CELLS}) JOIN (VALUES {_DECLARED_COLUMN_TYPES}) AS declared (table_name, column_name, kind)
    USING (table_name, column_name)
    WHERE v IS NOT NULL AND NOT CASE kind {" ".join(f"WHEN '{kind}' THEN {fits}" for kind, fits in _TYPE_CHECKS.items())} END
    GROUP BY ALL
) USING (file_name, record_text)
"""


def valid_records_sql(entity: Entity, *further_text: str) -> str:
    """An entity's well-formed records with typed columns, beside their file's name, date and header."""
    columns = {**dict.fromkeys(further_text, "string"), **entity.columns}
    typed = ", ".join(
        f"try_cast(fields[list_position(header, '{name}')] AS {kind.removesuffix('_ntz')}) AS {name}"
        for name, kind in columns.items()
    )
    return f"""SELECT file_name, file_date, header, {typed} FROM ({_VALIDATED_RECORDS})
               WHERE reason IS NULL AND table_name = '{entity.table}'"""


def _first_present_column(*names: str, otherwise: str = "NULL") -> str:
    branches = " ".join(
        f"WHEN list_contains(header, '{name}') THEN {name}" for name in names
    )
    return f"CASE {branches} ELSE {otherwise} END"


QUARANTINE_CSV_RECORDS = f"""
SELECT file_name, record_text, reason, bad_column FROM ({_VALIDATED_RECORDS}) WHERE reason IS NOT NULL
"""

INFER_CSV_SCHEMA = f"""
WITH headers AS (
    SELECT table_name, column_name, count(DISTINCT file_name) AS file_count
    FROM (SELECT table_name, file_name, unnest(header) AS column_name FROM ({TABLE_FILES})) GROUP BY ALL),
tallies AS (
    SELECT table_name, column_name, count(*) AS n,
           [{", ".join(f"{{'kind': '{kind}', 'fit': count(*) FILTER ({fits})}}" for kind, fits in _TYPE_CHECKS.items())}]
               AS kinds
    FROM ({_CELLS}) WHERE v IS NOT NULL GROUP BY table_name, column_name)
SELECT table_name, column_name, file_count, ifnull(n, 0) AS value_count,
       ifnull(list_filter(kinds, lambda k: k.fit = n)[1].kind, 'string') AS inferred_type,
       ifnull(list_filter(kinds, lambda k: k.fit * 10 >= n * 9)[1].kind, 'string') AS likely_type,
       ifnull(n - list_filter(kinds, lambda k: k.fit * 10 >= n * 9)[1].fit, 0) AS misfit_count
FROM headers LEFT JOIN tallies USING (table_name, column_name)
"""

_KEY_COLUMN_CASES = " ".join(
    f"WHEN '{entity.table}' THEN '{entity.keys[-1]}'" for entity in ENTITIES
)
_KNOWN_COLUMNS = ", ".join(
    f"('{entity.table}', '{name}')"
    for entity in ENTITIES
    for name in entity.table_columns
)
INGEST_UNDECLARED_COLUMNS = f"""
WITH cells AS (
    SELECT table_name, file_name, fields[list_position(header, CASE table_name {_KEY_COLUMN_CASES} END)] AS written_key,
           unnest(header) AS column_name, unnest(fields) AS v
    FROM ({_VALIDATED_RECORDS}) WHERE reason IS NULL),
typed AS (
    SELECT *, CASE {" ".join(f"WHEN bool_and({fits}) OVER own THEN '{kind}'" for kind, fits in _TYPE_CHECKS.items())}
              ELSE 'string' END AS data_type
    FROM cells ANTI JOIN (VALUES {_KNOWN_COLUMNS}) AS known (table_name, column_name) USING (table_name, column_name)
    WHERE v IS NOT NULL WINDOW own AS (PARTITION BY table_name, column_name))
SELECT table_name, file_name,
       if(table_name IN ('raw_issues', 'raw_pull_requests'), try_cast(written_key AS BIGINT)::VARCHAR, written_key)
           AS record_key,
       column_name, data_type, if(data_type IN ('bigint', 'double'), try_cast(v AS DOUBLE), NULL) AS number_value,
       CASE WHEN data_type = 'boolean' THEN lower(v) WHEN number_value IS NULL THEN v END AS text_value
FROM typed
"""

_LICENSE_COLUMNS = ("license_name", "license_spdx_id", "license_key", "license")
RESOLVE_REPOSITORY_COLUMNS = f"""
SELECT file_name, full_name AS repo_id, updated_at, ifnull(language, 'Unknown') AS language,
       list_filter({list(_LICENSE_COLUMNS)}, lambda candidate: list_contains(header, candidate))[1] AS license_source,
       {_first_present_column(*_LICENSE_COLUMNS)} AS license_name, default_branch, has_wiki, has_pages
FROM ({valid_records_sql(REPOSITORIES, *_LICENSE_COLUMNS)}) WHERE NOT archived
"""

RESOLVE_PULL_REQUEST_COLUMNS = f"""
SELECT file_name, pr_number, created_at, merged_at, closed_at, if(closed_at IS NULL, 'open', 'closed') AS pr_state,
       merged_at IS NOT NULL AS is_merged, draft AS is_draft,
       datediff('hour', created_at, ifnull(merged_at, closed_at)) AS time_to_close_hours,
       {_first_present_column("user_login", "author_login", "login")} AS user_login,
       {_first_present_column("repo_full_name", "full_name", otherwise="owner_login || '/' || repo_name")}
           AS repo_full_name
FROM ({valid_records_sql(PULL_REQUESTS, "author_login", "login", "full_name", "owner_login", "repo_name")})
WHERE pr_number IS NOT NULL
"""


def _one_batch_per_key(
    table: str, keys: str, nullable_key: str, first_or_last: str
) -> str:
    batch = "(file_date > '2025-12-31')::INT + (file_date > '2026-01-31')::INT"
    return f"""SELECT * FROM {table}
               QUALIFY {nullable_key} IS NULL OR {batch} = {first_or_last}({batch}) OVER (PARTITION BY {keys})"""


LOAD_COMMITS_APPEND_NEW = _one_batch_per_key("raw_commits", "sha", "sha", "min")
LOAD_ISSUES_APPEND_NEW = _one_batch_per_key(
    "raw_issues", "repo_full_name, issue_number", "issue_number", "min"
)
LOAD_PULL_REQUESTS_APPEND_NEW = _one_batch_per_key(
    "raw_pull_requests", "repo_full_name, pr_number", "pr_number", "min"
)
LOAD_PULL_REQUESTS_UPSERT = _one_batch_per_key(
    "raw_pull_requests", "repo_full_name, pr_number", "pr_number", "max"
)
