"""UTC date and time expressions, independent of the session and system time zones."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Supported ISO 8601 formats. Spark's built-in cast accepts many more, such as "2024" or "T10:00".
_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIME = (
    rf"\A{_DATE}(?:[T ]{_HOUR_MINUTE}:[0-5]\d(?:\.\d++)?(?:Z|[+-]{_HOUR_MINUTE})?)?\z"
)
_DATE_LENGTH = len("yyyy-MM-dd")
_OFFSET_LENGTH = len("+HH:mm")

TimestampLike = Column | datetime | str


def as_timestamp(value: TimestampLike) -> Column:
    """Return a timestamp column from a column, datetime or ISO string. Naive values are UTC."""
    if isinstance(value, Column):
        return value
    dt = datetime.fromisoformat(value) if isinstance(value, str) else value
    return F.lit(dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc))


def parse_time(text: Column) -> Column:
    """Parse an ISO 8601 string as a timestamp truncated to microseconds; null if invalid.

    Accepts a date, optionally followed by ``T`` or a space, ``HH:mm:ss``, fractional seconds and a
    time zone. The time zone defaults to UTC and the time to midnight.
    """
    length = F.length(text)
    sign = F.substring(text, -_OFFSET_LENGTH, 1)
    hours, minutes = (
        F.substring(text, start, 2).try_cast("long") for start in (-5, -2)
    )
    offset = (
        F.when(sign == "-", -1).otherwise(1)
        * (hours * 60 + minutes)
        * MICROS_PER_MINUTE
    )

    def to_micros(time_text: Column, suffix: str) -> Column:
        return F.unix_micros(F.concat(time_text, F.lit(suffix)).try_cast("timestamp"))

    return F.timestamp_micros(
        F.when(~text.rlike(_ISO_TIME), None)
        .when(text.endswith("Z"), to_micros(text, ""))
        .when(length == _DATE_LENGTH, to_micros(text, "T00:00:00Z"))
        .when(
            sign.isin("+", "-"),
            to_micros(F.left(text, length - _OFFSET_LENGTH), "Z") - offset,
        )
        .otherwise(to_micros(text, "Z"))
    )


def _floor_divide(value: Column, divisor: int) -> Column:
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def elapsed_days(start: Column, end: Column) -> Column:
    """Count 24-hour periods from ``start`` to ``end``, rounding down: minus one hour gives -1."""
    return _floor_divide(F.unix_micros(end) - F.unix_micros(start), MICROS_PER_DAY)


def calendar_days(start: Column, end: Column) -> Column:
    """Return the number of UTC calendar days from ``start`` to ``end``."""
    return F.datediff(utc_date(end), utc_date(start)).cast("long")


def utc_date(ts: Column) -> Column:
    """Return the date in UTC."""
    return F.date_from_unix_date(
        _floor_divide(F.unix_micros(ts), MICROS_PER_DAY).cast("int")
    )


def utc_hour(ts: Column) -> Column:
    """Return the hour of the day in UTC, from 0 to 23."""
    return (F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)) / MICROS_PER_HOUR).cast(
        "int"
    )


def utc_weekday_name(ts: Column) -> Column:
    """Return the full English weekday name in UTC."""
    return F.get(F.lit(list(WEEKDAYS)), F.weekday(utc_date(ts)))


def format_utc_month(ts: Column) -> Column:
    """Format the UTC month as ``yyyy-MM``."""
    return F.substring_index(utc_date(ts).cast("string"), "-", 2)


def hour_start(ts: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(
        _floor_divide(F.unix_micros(ts), MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def next_month_start(ts: Column) -> Column:
    """Return the timestamp at the start of the next UTC month."""
    first_day = F.unix_date(F.last_day(utc_date(ts))) + 1
    return F.timestamp_micros(first_day.cast("long") * MICROS_PER_DAY)
