"""Date and time expressions. Wall-clock times are ``timestamp_ntz`` values in UTC; instants are ``timestamp``."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_format,
    expr,
    find_in_set,
    floor,
    lit,
    lpad,
    make_dt_interval,
    replace,
    substring,
    timestamp_add,
    timestamp_seconds,
    translate,
    trunc,
    try_make_timestamp_ntz,
    unix_micros,
    weekday,
    when,
)

DEFAULT_UTC_OFFSET_HOURS = 5
FIRST_DAYTIME_HOUR = 8
LAST_DAYTIME_HOUR = 21
LOAD_LAG_DAYS = 2

MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# The API's timestamp format, e.g. "09 Feb 2024, 18:05".
TIMESTAMP_PATTERN = r"\A[0-9]{1,2} [A-Za-z]{3} (?!0000)[0-9]{4},? [0-9]{2}:[0-9]{2}\z"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_YEAR_ONE = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_SECONDS_BEFORE_EPOCH = (date(1970, 1, 1) - date.min).days * 86_400
_LETTERS = "abcdefghijklmnopqrstuvwxyz"


def parse_time(text: Column) -> Column:
    """Parse an API timestamp string as ``timestamp_ntz``, returning null for other formats and invalid dates."""
    padded = lpad(replace(text, lit(",")), len("09 Feb 2024 18:05"), "0")
    day, year, hour, minute = (
        substring(padded, start, length).try_cast("int")
        for start, length in ((1, 2), (8, 4), (13, 2), (16, 2))
    )
    month_name = translate(substring(padded, 4, 3), _LETTERS.upper(), _LETTERS)
    month = find_in_set(month_name, lit(",".join(MONTHS)))
    return when(
        text.rlike(TIMESTAMP_PATTERN),
        try_make_timestamp_ntz(year, month, day, hour, minute, lit(0)),
    )


def timestamp_literal(value: datetime) -> Column:
    """Convert a timezone-aware datetime to a literal. Naive values are rejected as they depend on the host's zone."""
    if value.tzinfo is None:
        raise ValueError(f"the clock reading {value} has no time zone")
    return lit(value)


def utc_wall_time(ts: Column) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(ts), expr(_EPOCH))


def utc_instant(ts_ntz: Column) -> Column:
    """Convert a UTC ``timestamp_ntz``, or a date at midnight, to a ``timestamp``."""
    return timestamp_seconds(
        (ts_ntz.cast("timestamp_ntz") - expr(_EPOCH)).cast("decimal(18, 6)")
    )


def epoch_seconds(ts_ntz: Column) -> Column:
    """Convert a UTC ``timestamp_ntz``, or a date at midnight, to Unix seconds, rounded down."""
    # The cast truncates towards zero. Counting from year 1 keeps the interval non-negative, so it acts as a floor.
    return (ts_ntz.cast("timestamp_ntz") - expr(_YEAR_ONE)).cast(
        "bigint"
    ) - _SECONDS_BEFORE_EPOCH


def time_bucket(ts_ntz: Column, minutes: int) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket that contains the timestamp."""
    return floor(epoch_seconds(ts_ntz) / (minutes * 60))


def local_time(
    ts_ntz: Column, offset_hours: Column | int = DEFAULT_UTC_OFFSET_HOURS
) -> Column:
    """Shift a ``timestamp_ntz`` by a fixed UTC offset, ignoring time zone rules. A null offset uses the default."""
    hours = coalesce(lit(offset_hours), lit(DEFAULT_UTC_OFFSET_HOURS))
    return ts_ntz + make_dt_interval(hours=hours)


def is_daytime(local_hour: Column) -> Column:
    """Check whether a local hour falls between 08:00 and 21:59."""
    return local_hour.between(FIRST_DAYTIME_HOUR, LAST_DAYTIME_HOUR)


def to_local_date(ts_ntz: Column) -> Column:
    """Cast a ``timestamp_ntz`` to a date."""
    return ts_ntz.cast("date")


def week_start(ts_ntz: Column) -> Column:
    """Return the Monday on or before the timestamp."""
    return trunc(to_local_date(ts_ntz), "week")


def month_start(ts_ntz: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(to_local_date(ts_ntz), "month")


def weekday_name(ts_ntz: Column) -> Column:
    """Return the English weekday name, right-padded with spaces to the length of the longest name."""
    width = max(map(len, WEEKDAYS))
    return lit([name.ljust(width) for name in WEEKDAYS])[weekday(to_local_date(ts_ntz))]


def day_stamp(day: Column, century: bool = False) -> Column:
    """Format a date for file names as ``yyMMdd``, or ``yyyyMMdd`` if ``century`` is set."""
    return date_format(to_local_date(day), "yyyyMMdd" if century else "yyMMdd")


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Convert a naive datetime, or a date at midnight, to a ``timestamp_ntz`` literal usable in scan filters."""
    return lit(value.isoformat()).cast("timestamp_ntz")
