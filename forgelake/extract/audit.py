"""Completeness checks for an extract: failed requests and partially fetched paginated listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    max_by,
    sha2,
    to_date,
    when,
)

from forgelake.extract.responses import HTTP_OK
from forgelake.functions.evaluation import evaluate_once
from forgelake.functions.json_text import parse_object, parse_objects
from forgelake.schemas import REPOSITORIES

# Number of items on a full page of a paginated listing.
PAGE_SIZE = 100

# The schema matches no real key, so the parser validates a body without materializing its values.
_PLACEHOLDER_SCHEMA = "unread string"


def _object_count() -> Column:
    """Return the number of objects in a response, or null if the request failed or the body is malformed."""
    body = col("body")
    single_count = when(parse_object(body, _PLACEHOLDER_SCHEMA).isNotNull(), 1)
    array_count = array_size(parse_objects(body, _PLACEHOLDER_SCHEMA))
    count = when(col("endpoint") == REPOSITORIES.name, single_count).otherwise(
        array_count
    )
    return when(col("http_status") == HTTP_OK, count)


def find_failed_requests(responses: DataFrame) -> DataFrame:
    """Find each day's requests that returned an HTTP error or malformed body, and whether another attempt succeeded.

    Bodies are validated before the shuffle. Only their digest is shuffled, to deduplicate responses.
    """
    request_keys = ["repo_full_name", "endpoint", "page_no"]
    is_http_ok = col("http_status") == HTTP_OK
    is_valid = col("good")
    validated_df = responses.withColumns(
        {"good": _object_count().isNotNull(), "digest": sha2("body", 256)}
    )
    return (
        validated_df.select(
            *request_keys, "fetched_at", "http_status", "digest", "good"
        )
        .distinct()
        .groupBy(*request_keys, to_date("fetched_at").alias("fetch_date"))
        .agg(
            F.count("*").alias("responses"),
            count_if(~is_http_ok).alias("http_errors"),
            count_if(is_http_ok & ~is_valid).alias("broken_bodies"),
            bool_or(is_valid).alias("recovered"),
        )
        .filter("http_errors + broken_bodies > 0")
    )


def find_incomplete_listings(
    responses: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Find paginated listings that may be incomplete, per repository and day.

    ``missing_pages`` counts the pages up to the last one requested that have no valid response, whether they
    failed or were skipped. ``ends_full`` is true if the last page was full, meaning more pages may exist.
    """
    listing_keys = ["repo_full_name", "endpoint", "fetch_date"]
    pages = (
        responses.filter((col("endpoint") != REPOSITORIES.name) & (col("page_no") > 0))
        .withColumn("objects", evaluate_once(_object_count()))
        .withColumn("fetch_date", to_date("fetched_at"))
        .groupBy(*listing_keys, "page_no")
        .agg(F.max("objects").alias("objects"))
    )
    return (
        pages.groupBy(*listing_keys)
        .agg(
            F.max("page_no").alias("last_page"),
            (F.max("page_no") - F.count("objects")).alias("missing_pages"),
            coalesce(max_by("objects", "page_no") >= page_size, lit(False)).alias(
                "ends_full"
            ),
        )
        .filter("missing_pages > 0 OR ends_full")
    )
