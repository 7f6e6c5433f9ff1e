"""Write-audit-publish for marts built from activity that passes key, referential integrity and chronology checks."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when

from forgelake.functions.dates import to_utc_date
from forgelake.operators.joins import lookup_join, unmatched_rows
from forgelake.operators.versions import flag_greatest
from forgelake.plans.release import Release
from forgelake.schemas import COMMITS, PULL_REQUESTS, REPOSITORIES, Entity
from forgelake.session import run_concurrently
from forgelake.sources.scratch import materialize, scratch_scope
from forgelake.warehouse import cleaning, marts
from forgelake.warehouse.store import Warehouse

ACCEPTED = "accepted"

# Per entity, the cleaning function for accepted rows and the fact table measure that counts them.
_CLEANERS = {
    COMMITS: cleaning.clean_commits,
    PULL_REQUESTS: cleaning.clean_pull_requests,
}
_MEASURES = {COMMITS: "commits_count", PULL_REQUESTS: "prs_opened"}


class MartValidationError(Exception):
    """Raised when the staged marts fail validation. The published marts are left unchanged."""


@scratch_scope()
def publish_validated(
    warehouse: Warehouse, raw: Mapping[str, DataFrame], as_of: date
) -> DataFrame:
    """Rebuild the cleaned commits and pull requests and the five marts from the rows that :func:`with_outcome` accepts.

    Rejected rows overwrite the quarantine table ``refused_<entity>``, unchanged except for the added outcome. Tables
    are published only if :func:`find_fact_errors` reports no errors. Returns the stored audit table covering all raw
    rows, with a ``row_count`` per ``table_name``, ``repo_id``, ``file_date`` and ``outcome``.
    """
    spark = warehouse.spark
    release = Release(warehouse)
    active_repos = cleaning.get_active_repositories(raw[REPOSITORIES.table])
    release.add_parents(cleaning.clean_repositories(active_repos, as_of), as_of)

    def validate_and_route(entity: Entity) -> DataFrame:
        outcome_df = materialize(
            with_outcome(raw[entity.table], entity, release["dim_repository"], as_of),
            "judged",
        )
        is_accepted = col("outcome") == ACCEPTED
        run_concurrently(
            spark,
            lambda: warehouse.quarantine(f"refused_{entity.name}").replace(
                outcome_df.filter(~is_accepted)
            ),
            lambda: release.add(
                f"stg_{entity.name}", _CLEANERS[entity](outcome_df.filter(is_accepted))
            ),
        )
        return outcome_df.selectExpr(
            f"'{entity.table}' AS table_name",
            "repo_full_name AS repo_id",
            "file_date",
            "outcome",
        )

    commits, pull_requests = run_concurrently(
        spark, *(partial(validate_and_route, entity) for entity in _CLEANERS)
    )
    outcome_counts = (
        commits.union(pull_requests)
        .groupBy(*commits.columns)
        .agg(F.count("*").alias("row_count"))
    )
    staged_audit, _ = run_concurrently(
        spark,
        lambda: warehouse.table("row_outcomes", layer="audit").draft(outcome_counts),
        lambda: release.add_activity_marts(as_of),
    )
    errors = find_fact_errors(
        release["fact_repo_activity"],
        release["dim_repository"],
        release["dim_date"],
        staged_audit.rows,
    )
    if errors:
        staged_audit.discard()
        release.discard()
        raise MartValidationError("; ".join(errors))
    staged_audit.commit()
    run_concurrently(
        spark, *(partial(warehouse.publish, name) for name in release.commit())
    )
    return staged_audit.rows


def with_outcome(
    df: DataFrame, entity: Entity, dim_repository: DataFrame, as_of: date
) -> DataFrame:
    """Label each raw commit or pull request with the first validation ``outcome`` that applies.

    In order of precedence: ``null_key``, ``duplicate`` (not the latest delivery of its key), ``no_repository`` (not in
    ``dim_repository``), ``no_date`` (date is null or outside the date dimension ending on ``as_of``), ``chronology``
    (closed or merged before it was created) and ``accepted``. If the latest delivery is rejected, there is no
    fallback to an older one.
    """
    order_by = [
        name for name in cleaning.DELIVERY_ORDER if name in entity.table_columns
    ]
    repo_lookup = dim_repository.selectExpr(
        "repo_id AS repo_full_name", "true AS _has_repository"
    )
    flagged_df = lookup_join(
        flag_greatest(df, entity.keys, order_by, "_is_latest"),
        repo_lookup,
        ["repo_full_name"],
    )
    in_date_range = to_utc_date(entity.cursor).between(
        marts.calendar_start(as_of), as_of
    )
    ends_before_start = (
        least("closed_at", "merged_at") < col("created_at")
        if entity is PULL_REQUESTS
        else lit(False)
    )
    outcome = (
        when(col(entity.keys[-1]).isNull(), "null_key")
        .when(~col("_is_latest"), "duplicate")
        .when(col("_has_repository").isNull(), "no_repository")
        .when(~in_date_range.eqNullSafe(True), "no_date")
        .when(ends_before_start, "chronology")
        .otherwise(ACCEPTED)
    )
    return flagged_df.select(*df.columns, outcome.alias("outcome"))


def find_fact_errors(
    fact_df: DataFrame,
    dim_repository: DataFrame,
    dim_date: DataFrame,
    audit_df: DataFrame,
) -> list[str]:
    """Return errors for orphaned fact rows and totals that do not match the accepted row counts in ``audit_df``."""
    accepted_df = (
        audit_df.filter(col("outcome") == ACCEPTED)
        .groupBy("table_name")
        .sum("row_count")
    )
    repo_orphan_count, date_orphan_count, totals, accepted_counts = run_concurrently(
        fact_df.sparkSession,
        unmatched_rows(fact_df, dim_repository, ["repo_id"]).count,
        unmatched_rows(fact_df, dim_date, ["date_id"]).count,
        fact_df.agg(*(F.sum(name).alias(name) for name in _MEASURES.values())).first,
        accepted_df.collect,
    )
    orphan_counts = {"repository": repo_orphan_count, "date": date_orphan_count}
    errors = [
        f"{count} fact rows have no {dimension}"
        for dimension, count in orphan_counts.items()
        if count
    ]
    for entity, measure in _MEASURES.items():
        actual = totals[measure] or 0
        expected = dict(accepted_counts).get(entity.table, 0)
        if actual != expected:
            errors.append(
                f"{measure} adds up to {actual}, but {expected} rows were accepted"
            )
    return errors
