"""Date functions for timezone-naive UTC timestamps. Results are independent of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    datediff,
    dayofmonth,
    dayofweek,
    expr,
    get,
    hour,
    lit,
    month,
    regexp_extract_all,
    regexp_replace,
    timestamp_add,
    to_date,
    transform,
    trunc,
    unix_micros,
    when,
    year,
)

# An ISO 8601 calendar date with an optional time and UTC offset, in extended or basic format.
_ISO_8601 = (
    r"^(?!0000)(?<year>\d{4})(?<dash>-?)(?<month>\d\d)\k<dash>(?<day>\d\d)"
    r"(?:[T ](?<hour>[01]\d|2[0-3])"
    r"(?::?(?<minute>[0-5]\d)(?::?(?<second>[0-5]\d)(?:[.,](?<fraction>\d+))?)?)?"
    r"(?<zone>Z|[+-](?:0\d|1[0-7])(?::?[0-5]\d)?)?)?\z"
)
_EXTENDED_FORM = (
    "${year}-${month}-${day}T${hour}:${minute}:${second}.${fraction}0${zone}"
)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return to_date(timestamp)


def start_of_day(day: date | Column) -> Column:
    """Return midnight on ``day``. Comparing a timestamp to this allows predicate pushdown; casting it to a date does not."""
    return lit(day).cast("timestamp_ntz")


def in_date_range(timestamp_col: str, start_date: date, end_date: date) -> Column:
    """Check whether a timestamp falls between the two dates, inclusive."""
    return (col(timestamp_col) >= start_of_day(start_date)) & (
        col(timestamp_col) < start_of_day(end_date + timedelta(days=1))
    )


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference in calendar days."""
    return datediff(end, start).cast("bigint")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of hour boundaries crossed: 10:59 to 11:01 is 1, 10:01 to 10:59 is 0."""
    return days_between(start, end) * 24 + hour(end) - hour(start)


def day_of_week(timestamp: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return (dayofweek(timestamp) - 1).cast("bigint")


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before the timestamp's date."""
    return trunc(to_utc_date(timestamp), "week")


def date_key(day: Column | str) -> Column:
    """Return the date as a YYYYMMDD integer."""
    return year(day) * 10000 + month(day) * 100 + dayofmonth(day)


def parse_local_date(text: Column) -> Column:
    """Parse the date from an ISO 8601 string, ignoring its UTC offset. Return null if invalid."""
    return when(
        text.rlike(_ISO_8601),
        regexp_replace(text, _ISO_8601, "${year}-${month}-${day}").try_cast("date"),
    )


def parse_utc_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string as a UTC timestamp, or null if invalid. Assume UTC if it has no offset."""

    def to_utc(iso_string: Column) -> Column:
        extended = regexp_replace(iso_string, _ISO_8601, _EXTENDED_FORM)
        padded = regexp_replace(extended, r"(?<=[T:])(?=[:.])", "00")
        instant = regexp_replace(padded, r"\.\d+\z", "$0Z").try_cast("timestamp")
        return timestamp_add(
            "MICROSECOND", unix_micros(instant), expr("TIMESTAMP_NTZ '1970-01-01'")
        )

    return get(transform(regexp_extract_all(text, lit(_ISO_8601), 0), to_utc), 0)
