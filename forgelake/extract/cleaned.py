"""Load landed API responses directly into the cleaned layer, for feeds that do not need CSV drops."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from forgelake.extract.responses import flatten_entities
from forgelake.functions.csv_text import typed_value
from forgelake.functions.dates import parse_utc_timestamp
from forgelake.operators.versions import greatest_rows
from forgelake.schemas import COMMITS, ENTITIES, ISSUES, PULL_REQUESTS, Entity
from forgelake.session import cached, run_concurrently
from forgelake.sources.scratch import materialize, scratch_scope
from forgelake.warehouse import cleaning
from forgelake.warehouse.store import Warehouse

# Ordering columns used to select the latest record for each repository.
FETCH_ORDER = ("fetched_at", "updated_at", "pushed_at", "created_at", "archived")


@scratch_scope()
def clean_responses(
    responses: DataFrame, warehouse: Warehouse, as_of: date
) -> dict[Entity, DataFrame]:
    """Overwrite the four cleaned tables from the responses, with no date filter, and return the stored tables.

    Bodies are parsed once, and failed or malformed responses produce no rows. Rows with an invalid ISO 8601 timestamp
    are quarantined unchanged in ``api_<entity>``, where ``bad_column`` names the first invalid column. Duplicates are
    kept, except that repositories are deduplicated to their latest record. Issues retain their repository name.
    """
    flattened = materialize(
        flatten_entities(responses, ENTITIES, keep=["fetched_at"]), "flattened"
    )

    def publish_entity(entity: Entity) -> DataFrame:
        df = flattened.filter(col(entity.name).isNotNull()).select(
            f"{entity.name}.*", "fetched_at"
        )
        with cached(_with_utc_times(df, entity)) as parsed_df:
            invalid_df = parsed_df.filter("bad_column IS NOT NULL").select(
                *df.columns, "bad_column"
            )
            warehouse.quarantine(f"api_{entity.name}").replace(invalid_df)
            valid_df = parsed_df.filter("bad_column IS NULL").withColumns(
                {c: col(f"utc_{c}") for c in entity.times}
            )
            return warehouse.publish_table(
                f"stg_{entity.name}",
                _clean_entity(valid_df.select(*df.columns), entity, as_of),
            )

    return dict(
        zip(
            ENTITIES,
            run_concurrently(
                warehouse.spark,
                *(partial(publish_entity, entity) for entity in ENTITIES),
            ),
        )
    )


def _with_utc_times(df: DataFrame, entity: Entity) -> DataFrame:
    """Add ``utc_<column>`` for each timestamp column, and ``bad_column``. The expensive parser is only a fallback."""
    casts = {
        f"utc_{c}": coalesce(
            expr(typed_value(c, "timestamp_ntz")), parse_utc_timestamp(col(c))
        )
        for c in entity.times
    }
    parse_failures = (
        when(col(c).isNotNull() & col(f"utc_{c}").isNull(), c) for c in entity.times
    )
    return df.withColumns(casts).withColumn("bad_column", coalesce(*parse_failures))


def _clean_entity(df: DataFrame, entity: Entity, as_of: date) -> DataFrame:
    if entity is COMMITS:
        return cleaning.clean_commits(df)
    if entity is PULL_REQUESTS:
        return cleaning.clean_pull_requests(df)
    if entity is ISSUES:
        return cleaning.clean_issues(df, keep=["repo_full_name"])
    latest_df = greatest_rows(
        df.filter("full_name IS NOT NULL"), entity.keys, FETCH_ORDER
    )
    return cleaning.clean_repositories(latest_df, as_of)
