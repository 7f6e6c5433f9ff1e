"""Data tests for a built warehouse. Each test returns its violating rows and passes if there are none."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from forgelake.operators.checks import (
    as_json,
    is_missing,
    is_unaccepted,
    violations_in_one_pass,
    with_orphan_flag,
)
from forgelake.operators.joins import unmatched_rows
from forgelake.session import create_local_df
from forgelake.sources.tables import StoredTable

logger = logging.getLogger(__name__)

ACCEPTED_STATES = ("open", "closed")

# Columns under test, in relation.column format.
UNIQUE_KEYS = (
    "raw_repositories.full_name",
    "stg_repositories.repo_id",
    "stg_commits.commit_sha",
    "stg_pull_requests.pr_number",
    "stg_issues.issue_number",
    "dim_repository.repo_id",
    "dim_date.date_id",
    "dim_contributor.contributor_id",
)
FOREIGN_KEYS = {
    "fact_repo_activity.repo_id": "dim_repository",
    "fact_repo_activity.date_id": "dim_date",
}
NOT_NULL = (
    *UNIQUE_KEYS,
    *FOREIGN_KEYS,
    "raw_commits.sha",
    "raw_pull_requests.pr_number",
    "raw_issues.issue_number",
    "dim_contributor.login",
)
ACCEPTED_VALUES = {
    "stg_commits.day_of_week": range(7),
    "stg_pull_requests.pr_state": ACCEPTED_STATES,
    "dim_date.day_of_week": range(7),
    "dim_date.quarter": range(1, 5),
    "dim_date.is_weekend": (True, False),
}

_FINISHED_BEFORE_CREATED = "closed_at < created_at OR merged_at < created_at"


def finished_before_created(pull_requests: DataFrame) -> DataFrame:
    """Return cleaned pull requests that were closed or merged before they were created."""
    return pull_requests.filter(_FINISHED_BEFORE_CREATED).selectExpr(
        "repo_full_name AS repo_id", "pr_number", "created_at", "closed_at", "merged_at"
    )


def more_merged_than_opened(activity: DataFrame) -> DataFrame:
    """Return repositories with more merged than opened pull requests in the daily fact table."""
    totals = activity.groupBy("repo_id").agg(
        F.sum("prs_opened").alias("opened"), F.sum("prs_merged").alias("merged")
    )
    return totals.filter("merged > opened")


def misranked_leaders(scores: DataFrame) -> DataFrame:
    """Return rows ranked first that do not have the highest score."""
    max_score = scores.agg(F.max("score_global")).scalar()
    return scores.filter((col("repo_rank") == 1) & (col("score_global") < max_score))


def unscored_repositories(repositories: DataFrame, scores: DataFrame) -> DataFrame:
    """Return repositories in the dimension table with no matching row in ``scores``."""
    return unmatched_rows(repositories.select("repo_id"), scores, ["repo_id"])


def find_violations(relations: Mapping[str, DataFrame]) -> tuple[list[str], DataFrame]:
    """Return all test names and a lazily evaluated DataFrame of violations (``test_name``, ``row``).

    Row-level and value-level tests on the same relation share a single pass over it.
    """
    row_tests = defaultdict(dict)
    value_tests = defaultdict(dict)
    flagged_dfs = dict(relations)
    for relation, column in map(_split_column_ref, NOT_NULL):
        row_tests[relation][f"not_null:{relation}.{column}"] = is_missing(column)
    for relation, column in map(_split_column_ref, UNIQUE_KEYS):
        value_tests[relation][f"unique:{relation}.{column}"] = (
            column,
            ~is_missing(column),
            2,
        )
    for (relation, column), accepted in zip(
        map(_split_column_ref, ACCEPTED_VALUES), ACCEPTED_VALUES.values()
    ):
        value_tests[relation][f"accepted_values:{relation}.{column}"] = (
            column,
            is_unaccepted(column, accepted),
            1,
        )
    for (relation, column), parent in zip(
        map(_split_column_ref, FOREIGN_KEYS), FOREIGN_KEYS.values()
    ):
        flagged_dfs[relation] = with_orphan_flag(
            flagged_dfs[relation], relations[parent], column, f"lacks_{parent}"
        )
        row_tests[relation][f"relationships:{relation}.{column}"] = col(
            f"lacks_{parent}"
        )
    row_tests["stg_pull_requests"]["chronology"] = expr(_FINISHED_BEFORE_CREATED)

    table_tests = {
        "merge_rate": more_merged_than_opened(relations["fact_repo_activity"]),
        "ranking": misranked_leaders(relations["scoring_repositories"]),
        "completeness": unscored_repositories(
            relations["dim_repository"], relations["scoring_repositories"]
        ),
    }
    violation_dfs = [
        df.select(lit(name), as_json("*")).toDF("test_name", "row")
        for name, df in table_tests.items()
    ]
    for name in {**row_tests, **value_tests}:
        violation_dfs.append(
            violations_in_one_pass(
                flagged_dfs[name],
                relations[name].columns,
                row_tests[name],
                value_tests[name],
            )
        )
    test_names = [
        name
        for tests in (*row_tests.values(), *value_tests.values(), table_tests)
        for name in tests
    ]
    return sorted(test_names), reduce(DataFrame.union, violation_dfs)


def _split_column_ref(target: str) -> list[str]:
    return target.split(".")


@dataclass(frozen=True)
class SuiteResult:
    """Result of a suite run: the number of ``failures`` per test and stored ``violations`` (test_name, row as JSON)."""

    failures: dict[str, int]
    violations: DataFrame

    @property
    def passed(self) -> bool:
        """Whether every test passed."""
        return not any(self.failures.values())

    def report(self) -> DataFrame:
        """Return one row per test with its failure count and pass/fail status."""
        rows = [(name, count, count == 0) for name, count in self.failures.items()]
        return create_local_df(
            self.violations.sparkSession,
            rows,
            "test_name string, failures bigint, passed boolean",
        )


def run_suite(
    relations: Mapping[str, DataFrame], violations_table: StoredTable
) -> SuiteResult:
    """Run all tests as one job, without stopping on failures, and write violating rows to ``violations_table``."""
    test_names, violations = find_violations(relations)
    stored_violations = violations_table.replace(violations).read()
    failure_counts = dict(stored_violations.groupBy("test_name").count().collect())
    logger.info("%d of %d data tests failed", len(failure_counts), len(test_names))
    return SuiteResult(
        {name: failure_counts.get(name, 0) for name in test_names}, stored_violations
    )
