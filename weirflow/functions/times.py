"""Timestamp parsing, time buckets and horizons. All helpers use UTC, regardless of the session time zone."""

from __future__ import annotations

from weirflow.functions.expressions import double
from weirflow.functions.numeric import floor_div

SECONDS_PER_DAY = 86_400

# Date, space or T separator, time, and optional fractional seconds. Year 0000 is not a valid calendar year.
_TIMESTAMP_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def parse_time(text: str) -> str:
    """Parse a timezone-naive timestamp string as UTC. Malformed or invalid timestamps yield null."""
    return f"try_cast(IF({text} RLIKE r'{_TIMESTAMP_PATTERN}', concat({text}, 'Z'), NULL) AS TIMESTAMP)"


def bucket_number(ts: str, seconds: str | int, origin: str | int = 0) -> str:
    """Return a timestamp's bucket index relative to ``origin``, which is given in epoch seconds."""
    return floor_div(f"(unix_seconds({ts}) - {origin})", seconds)


def bucket_time(bucket_index: str, seconds: str | int, origin: str | int = 0) -> str:
    """Convert a bucket index to the bucket's start timestamp."""
    return f"timestamp_seconds({bucket_index} * {seconds} + {origin})"


def bucket_start(ts: str, seconds: str | int) -> str:
    """Floor a timestamp to the start of its epoch-aligned bucket."""
    return bucket_time(bucket_number(ts, seconds), seconds)


def utc_date(ts: str) -> str:
    return f"date_from_unix_date(int({bucket_number(ts, SECONDS_PER_DAY)}))"


def format_utc(ts: str, pattern: str) -> str:
    """Format a timestamp in UTC using the given pattern."""
    return (
        f"to_csv(struct({ts}), map('timeZone', 'UTC', 'timestampFormat', '{pattern}'))"
    )


def hours_to_steps(hours: float, interval_min: float | str) -> int | str:
    """Convert a duration in hours to a number of time steps, rounding half to even.

    A numeric interval returns an integer. If the interval varies by series, pass it as a SQL expression to get
    a SQL expression back.
    """
    if isinstance(interval_min, str):
        return f"bigint(rint({double(hours * 60)} / {interval_min}))" if hours else 0
    return round(hours * 60 / interval_min)
