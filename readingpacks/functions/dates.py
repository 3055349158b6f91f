"""Publication date and timestamp parsing. Values are read as wall-clock time; any time zone suffix is ignored."""

from pyspark.sql import Column
from pyspark.sql.functions import make_dt_interval, minute, second, substring, when

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"


def extract_date_string(published_at: Column) -> Column:
    """Extract the date portion of the string without validating it."""
    return substring(published_at, 1, 10)


def published_day(published_at: Column) -> Column:
    """Parse the leading ``YYYY-MM-DD`` as a date. Return null if it is missing or invalid."""
    return when(
        published_at.rlike(_DATE_PATTERN),
        extract_date_string(published_at).try_cast("date"),
    )


def parse_published_timestamp(published_at: Column) -> Column:
    """Parse the leading timestamp with second precision. Return null if it is missing or invalid."""
    return when(
        published_at.rlike(_TIMESTAMP_PATTERN),
        substring(published_at, 1, 19).try_cast("timestamp_ntz"),
    )


def truncate_to_period(timestamp: Column, minutes: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``minutes``, which must divide an hour evenly.

    ``date_trunc`` would convert through the session time zone and shift timestamps that fall in a daylight-saving gap.
    """
    return timestamp - make_dt_interval(
        mins=minute(timestamp) % minutes, secs=second(timestamp)
    )
