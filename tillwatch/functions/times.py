"""Date and time functions that don't depend on the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.numbers import floor_div

# A payment's step is measured in hours.
STEPS_PER_DAY = 24
DAYS_PER_WEEK = 7
MAX_PLAUSIBLE_STEP = 1_000_000

# UTC offset of Asia/Kolkata, the time zone of all reports, in seconds and as a string suffix.
IST_OFFSET_SECONDS = 19_800
IST_SUFFIX = "+05:30"

MICROS_PER_SECOND = 1_000_000


def utc_now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(UTC)


def has_plausible_step() -> Column:
    """Return whether a step is in the valid range for windows and sessions, which never expire."""
    return F.col("step").between(0, MAX_PLAUSIBLE_STEP)


def day_of_step() -> Column:
    """Return a payment's day index, relative to step 0."""
    return floor_div(F.col("step"), STEPS_PER_DAY)


def hour_of_step() -> Column:
    """Return a payment's hour of day, from 0 to 23."""
    return F.pmod(F.col("step"), F.lit(STEPS_PER_DAY))


def week_of_step() -> Column:
    """Return a payment's week index, relative to step 0."""
    return floor_div(F.col("step"), STEPS_PER_DAY * DAYS_PER_WEEK)


def ist_date(name: str) -> Column:
    """Return the date of a timestamp in Asia/Kolkata."""
    return _to_local_timestamp(name, IST_OFFSET_SECONDS).cast("date")


def utc_date(name: str) -> Column:
    """Return the date of a timestamp in UTC."""
    return _to_local_timestamp(name, 0).cast("date")


def format_ist_timestamp(name: str) -> Column:
    """Format a timestamp as ``2025-02-01 10:10:45.000000+05:30``."""
    micros = F.pmod(F.unix_micros(name), F.lit(MICROS_PER_SECOND))
    return F.concat(
        _to_local_timestamp(name, IST_OFFSET_SECONDS).cast("string"),
        F.lit("."),
        F.lpad(micros.cast("string"), 6, "0"),
        F.lit(IST_SUFFIX),
    )


def format_ist_path_stamp(name: str) -> Column:
    """Format a timestamp as ``20250201_101045`` in Asia/Kolkata, for use in paths."""
    return F.translate(
        _to_local_timestamp(name, IST_OFFSET_SECONDS).cast("string"), " -:", "_"
    )


def _to_local_timestamp(name: str, offset_seconds: int) -> Column:
    """Convert a timestamp to ``TIMESTAMP_NTZ`` at the given UTC offset, truncated to seconds.

    ``date_format`` would use the session time zone and shift any time that falls in one of its
    daylight saving gaps.
    """
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", F.unix_seconds(name) + offset_seconds, epoch)
