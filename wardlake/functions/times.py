"""Date and timestamp helpers that work in UTC regardless of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    day,
    floor,
    lit,
    month,
    regexp_substr,
    timestamp_seconds,
    unix_seconds,
    when,
    year,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# Trial runs and previews default to a fixed run time so that their results are reproducible.
DEFAULT_RUN_TIME = datetime(2025, 1, 11, tzinfo=UTC)
EARLIER_RUN_TIME = datetime(2025, 1, 1, tzinfo=UTC)


def run_timestamp(run_time: datetime) -> Column:
    """Return the load timestamp shared by all rows of a run, truncated to whole seconds."""
    if run_time.tzinfo is None:
        raise ValueError("The run time needs a time zone.")
    return lit(run_time.replace(microsecond=0))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def parse_utc(text: Column) -> Column:
    """Parse exactly ``YYYY-MM-DD HH:MM:SS`` as a UTC timestamp. Return null for other formats and invalid dates."""
    is_well_formed = text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z")
    return when(is_well_formed, concat(text, lit("Z")).try_cast("timestamp"))


def parse_date_prefix(text: Column) -> Column:
    """Parse a leading ``YYYY-MM-DD`` date, ignoring any suffix. Return null if it is missing or invalid."""
    return regexp_substr(text, lit(r"\A(?!0000)\d{4}-\d\d-\d\d")).try_cast("date")


def age_in_years(birth_date: Column, as_of_date: Column) -> Column:
    """Return the age in whole years, or null before birth. A 29 February birthday is 1 March in non-leap years."""

    def to_yyyymmdd(date: Column) -> Column:
        return 10_000 * year(date) + 100 * month(date) + day(date)

    return when(
        birth_date <= as_of_date,
        floor((to_yyyymmdd(as_of_date) - to_yyyymmdd(birth_date)) / 10_000).cast("int"),
    )
