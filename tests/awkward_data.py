"""Generate a small dataset of edge cases: nulls, duplicates, ties, boundary timestamps and malformed text.

All names, logins, messages and corrupt records here are synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

from forgelake.schemas import (
    COMMITS,
    ENTITIES,
    ISSUES,
    PULL_REQUESTS,
    REPOSITORIES,
    Entity,
)

REPOSITORY_NAMES = [f"owner{n % 4}/repo{n}" for n in range(18)]
REPOSITORY_NAMES += ["Owner0/repo0", "noslash", "a/b/c", "é/🚀", "é/￮"]
LOGINS = [f"dev{n}" for n in range(40)] + [
    None,
    "",
    "unknown",
    "Unknown",
    "helper[bot]",
    "dev1 ",
    "DEV1",
    "noslash",
]
DROP_DATES = [date(2025, 12, 31), *(date(2026, 1, n) for n in (1, 6, 11, 12, 31))]
DROP_DATES += [date(2026, 2, n) for n in (1, 3, 10)]
EVENT_DAYS = [
    *DROP_DATES,
    *(
        date(2025, 9, 30),
        date(2025, 10, 1),
        date(2025, 11, 2),
        date(2025, 12, 11),
        date(2025, 12, 12),
    ),
    *(
        date(1969, 12, 31),
        date(2021, 2, 9),
        date(2021, 2, 10),
        date(2026, 1, 10),
        date(2026, 2, 8),
        date(2026, 2, 9),
    ),
]
TEXTS = [
    *(
        None,
        "",
        " ",
        "plain",
        "a,b",
        'say "hi"',
        '"',
        ',"',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf",
        "end\r",
        "\n",
    ),
    *(
        "fixes #1, #2 and #1",
        "#007#3x",
        "#" + "9" * 18,
        "#" + "9" * 19,
        "#٣",
        "🚀é\n" * 200,
    ),
]
LISTS = [
    None,
    "",
    "[]",
    '["x"]',
    '["x", "y", "x"]',
    '["z", "\\u00e9", "y"]',
    '["x", ',
    '["x"] tail',
    "['x']",
    '"x"',
]
LISTS += [
    '["x", 1, null, ["y"], ""]',
    '{"x": 1}',
    '["type: defect"]',
    '["type: docs", "y"]',
]
API_TIMES = [
    None,
    "",
    "n/a",
    "2025",
    "2025-11-31T10:00:00Z",
    "2025-12-01T25:00:00Z",
    "2025-12-31T23:30:00-08:00",
]
API_TIMES += [
    "2026-01-01T00:20:00+09:00",
    "2026-01-10T23:59:59.5-00:30",
    "2026-01-20",
    "2026-02-11T00:00:00Z",
]
MALFORMED_VALUES = ["n/a", " 1", "1.5", "+1", "9" * 19, "-0", "TRUE"]
MALFORMED_VALUES += ["2026-02-30", "2026-01-05T24:00:00Z", "2026-01-05 08:30:00"]
COLUMN_ALIASES = {
    "license_name": [
        ["license_spdx_id"],
        ["license", "license_key"],
        ["license_key", "license_name"],
    ],
    "user_login": [["login", "author_login"], ["login"]],
    "repo_full_name": [["full_name"], ["owner_login", "repo_name"], ["repo_name"]],
}


class EdgeCaseDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        snapshots = [
            {**self.row(REPOSITORIES, day), "full_name": name}
            for name in REPOSITORY_NAMES[1:]
            for day in self.random.sample(DROP_DATES, 5)
        ]
        files, records = self.csv_archive()
        tables = {
            "raw_repositories": snapshots,
            **{
                entity.table: [self.row(entity) for _ in range(300)]
                for entity in (COMMITS, PULL_REQUESTS, ISSUES)
            },
            "api_responses": [
                self.response(entity) for entity in ENTITIES for _ in range(60)
            ],
            "csv_records": records,
        }
        return {"csv_files": files} | {
            name: rows + self.random.sample(rows, 15) for name, rows in tables.items()
        }

    def pick(self, *options: object) -> object:
        return self.random.choice(options)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def time(self, file_date: date) -> datetime | None:
        event_date = (
            file_date
            if self.chance(0.5)
            else self.pick(*(day for day in EVENT_DAYS if day <= file_date))
        )
        if file_date == DROP_DATES[-1] and self.chance(0.1):
            event_date = self.pick(date(2026, 2, 11), date(2028, 3, 12))
        second = self.pick(0, 1800, 3599, 3600, 3601, 5400, 9000, 86399)
        return (
            None
            if self.chance(0.1)
            else datetime.combine(event_date, datetime.min.time())
            + timedelta(seconds=second)
        )

    def value(self, column: str, dtype: str, file_date: date) -> object:
        column_generators = {
            "sha": lambda: (
                None if self.chance(0.05) else f"{self.random.randrange(900):040x}"
            ),
            "state": lambda: self.pick(
                "open", "closed", "closed", "OPEN", "open ", "", None
            ),
            "language": lambda: self.pick(
                "Alpha", "Alpha", "Alpha", "alpha", "Unknown", "", None
            ),
            "archived": lambda: self.pick(*[False] * 10, True, None),
            "is_pull_request": lambda: self.pick(
                "False", "False", "no", " true", None, "True", "t", "1", "Y", "YES"
            ),
            "snapshot_date": lambda: file_date,
        }
        if column in column_generators:
            return column_generators[column]()
        if column.endswith("full_name"):
            return (
                REPOSITORY_NAMES[1]
                if self.chance(0.33)
                else self.pick(*REPOSITORY_NAMES)
            )
        if column.endswith("login"):
            return LOGINS[0] if self.chance(0.2) else self.pick(*LOGINS)
        if dtype == "timestamp_ntz":
            return (
                None
                if column in ("closed_at", "merged_at") and self.chance(0.4)
                else self.time(file_date)
            )
        if dtype == "string":
            return self.pick(*(LISTS if column in ("labels", "topics") else TEXTS))
        return (
            self.pick(None, 0, 1, 2, 3, 4, 7)
            if dtype == "bigint"
            else self.pick(True, False, None)
        )

    def row(self, entity: Entity, file_date: date | None = None) -> dict:
        file_date = file_date or self.pick(*DROP_DATES)
        return {"file_date": file_date} | {
            column: self.value(column, dtype, file_date)
            for column, dtype in entity.columns.items()
        }

    def document(self, entity: Entity) -> dict:
        row = {name: self.json_value(value) for name, value in self.row(entity).items()}

        def make_account(login: str | None) -> dict | None:
            return self.pick(
                {"login": login}, {"login": login}, {"login": login}, {}, None
            )

        row |= {
            "owner": make_account(row.get("owner_login")),
            "license": self.pick({"spdx_id": "Free-1.0"}, {"spdx_id": None}, {}, None),
            "topics": self.pick([], ["x", "é", "x"], None),
            "author": make_account(row.get("author_login")),
            "committer": make_account(row.get("committer_login")),
            "commit": {
                "message": row.get("message"),
                "author": {"date": row.get("author_date")},
                "committer": {"date": row.get("committer_date")},
            },
            "number": row.get("pr_number", row.get("issue_number")),
            "user": make_account(row.get("user_login")),
            "labels": self.pick(
                [], None, [{"name": 'a "b", c'}, {}, {"name": None}, {"name": "🚀"}]
            ),
            self.pick("pull_request", "linked"): self.pick(None, {"pull_request": {}}),
        }
        return {key: value for key, value in row.items() if self.chance(0.93)}

    def json_value(self, value: object) -> object:
        if isinstance(value, datetime):
            return (
                self.pick(*API_TIMES) if self.chance(0.15) else f"{value.isoformat()}Z"
            )
        return str(value) if isinstance(value, date) else value

    def response(self, entity: Entity) -> dict:
        page = [self.document(entity) for _ in range(self.pick(0, 1, 3, 5))]
        payload = self.document(entity) if entity is REPOSITORIES else page
        body = json.dumps(
            payload, indent=self.pick(None, 1), ensure_ascii=self.chance(0.5)
        )
        malformed_bodies = (
            None,
            "",
            "null",
            "<html>",
            "{}",
            "[]",
            body[:-1],
            body + "]",
            f"{body},{body}",
            f" {body}\n",
        )
        return {
            "repo_full_name": self.pick(*REPOSITORY_NAMES[:8]),
            "endpoint": entity.name,
            "page_no": 1,
            "fetched_at": f"{self.pick('2025-12-30', '2025-12-31', '2026-01-01', '2026-02-10', '2026-02-11')} 23:59",
            "http_status": self.pick(*[200] * 9, 502),
            "body": self.pick(*malformed_bodies) if self.chance(0.25) else body,
        }

    def header(self, entity: Entity) -> list[str]:
        names = []
        for column in entity.columns:
            if (
                column in COLUMN_ALIASES
                and entity in (REPOSITORIES, PULL_REQUESTS)
                and self.chance(0.5)
            ):
                names += self.pick(*COLUMN_ALIASES[column])
            elif self.chance(0.95):
                names.append(column)
        names += self.pick([], [], ["verified"], ["additions", "health"])
        return self.random.sample(names, len(names))

    def csv_field(self, column: str, dtype: str, file_date: date) -> str:
        value = (
            self.pick(*MALFORMED_VALUES)
            if self.chance(0.02)
            else self.value(column, dtype, file_date)
        )
        text = (
            ""
            if value is None
            else f"{value.isoformat()}Z" if isinstance(value, datetime) else str(value)
        )
        needs_quotes = any(character in text for character in ',"\r\n') or self.chance(
            0.05
        )
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def csv_record(self, entity: Entity, header: list[str], file_date: date) -> str:
        text = ",".join(
            self.csv_field(column, entity.columns.get(column, "bigint"), file_date)
            for column in header
        )
        malformed_records = (
            "",
            text + ",",
            text + '"',
            '"' + text,
            text + "\nx",
            text + "\r",
            text[: len(text) // 2],
        )
        return self.pick(*malformed_records) if self.chance(0.1) else text

    def csv_archive(self) -> tuple[list[dict], list[dict]]:
        files, records = [], []
        for entity in ENTITIES:
            file_dates = {entity.file_name(str(day)): day for day in DROP_DATES[1:]}
            file_dates[entity.file_name("history")] = DROP_DATES[
                2 if entity is ISSUES else 0
            ]
            file_dates |= dict.fromkeys(
                [f"{entity.table}.csv", f"{entity.file_name('old')}.bak"], DROP_DATES[0]
            )
            for name, file_date in file_dates.items():
                header = self.header(entity)
                header_line = self.pick(str, str.upper)(",".join(header))
                files.append(
                    {
                        "file_name": name,
                        "file_date": file_date,
                        "header_line": header_line,
                    }
                )
                for _ in range(self.pick(0, 8, 14, 20)):
                    records.append(
                        {
                            "file_name": name,
                            "record_text": self.csv_record(entity, header, file_date),
                        }
                    )
        return files, [
            *records,
            {"file_name": COMMITS.file_name("unlisted"), "record_text": "x"},
        ]
