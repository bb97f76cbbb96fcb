"""UTC calendar arithmetic, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds, the resolution of a Spark timestamp.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_LOG_TIMESTAMP_PATTERN = (
    rf"^({_DATE_PATTERN}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(?:\.[0-9]+)?)Z?\z"
)
_FILE_TIMESTAMP_PATTERN = (
    r"^(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})T([0-9]{2})([0-9]{2})([0-9]{2})Z\z"
)


def floor_step_index(time: Column, step: int) -> Column:
    """Return the number of `step`-microsecond intervals from the Unix epoch to `time`, rounded down."""
    micros = F.unix_micros(time)
    return F.call_function("div", micros - F.pmod(micros, F.lit(step)), F.lit(step))


def ceil_step_index(time: Column, step: int) -> Column:
    """Return the number of `step`-microsecond intervals from the Unix epoch to `time`, rounded up."""
    micros = F.unix_micros(time)
    return F.call_function("div", micros + F.pmod(-micros, F.lit(step)), F.lit(step))


def step_to_timestamp(step_index: Column, step: int) -> Column:
    """Return the timestamp `step_index * step` microseconds after the Unix epoch."""
    return F.timestamp_micros(step_index.cast("long") * step)


def utc_date(time: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(floor_step_index(time, DAY).cast("int"))


def add_utc_months(time: Column, months: int) -> Column:
    """Add calendar months to a timestamp, preserving the UTC time of day and clamping to the end of the month."""
    epoch_day = F.unix_date(F.add_months(utc_date(time), months)).cast("long")
    return F.timestamp_micros(epoch_day * DAY + F.pmod(F.unix_micros(time), F.lit(DAY)))


def parse_date(text: Column) -> Column:
    """Parse a `yyyy-MM-dd` date, returning null if invalid."""
    return F.when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_log_time(text: Column) -> Column:
    """Parse `yyyy-MM-ddTHH:mm:ss` with optional fractional seconds and `Z` as UTC, returning null if invalid."""
    return F.concat(
        F.regexp_extract(text, _LOG_TIMESTAMP_PATTERN, 1), F.lit("Z")
    ).try_cast("timestamp")


def parse_stamp(text: Column) -> Column:
    """Read a file stamp such as `20250309T041500Z`, and anything else as null."""
    return F.when(
        text.rlike(_FILE_TIMESTAMP_PATTERN),
        F.regexp_replace(text, _FILE_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6Z").try_cast(
            "timestamp"
        ),
    )


def format_file_timestamp(timestamp: datetime | None = None) -> str:
    """Format a datetime as a UTC file timestamp. Defaults to the current time."""
    return (timestamp or datetime.now(UTC)).astimezone(UTC).strftime("%Y%m%dT%H%M%SZ")
