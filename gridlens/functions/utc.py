"""UTC date and time expressions that are independent of the session time zone."""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridlens.functions.numbers import as_column

DAY_SECONDS = 86_400
HOUR_SECONDS = 3_600
HOUR_MICROS = 3_600_000_000

# The wet season runs from June to November.
FIRST_WET_MONTH = 6
LAST_WET_MONTH = 11

YEAR_PATTERN = r"\A\d{4}\z"
PERIOD_PATTERN = r"\A\d{4}(-\d\d(-\d\d)?)?\z"
NAIVE_TIMESTAMP_PATTERN = r"\A\s*[\d-]+([ T][\d:.]*)?\s*\z"
OFFSET_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def slot(instant: Column | str, interval_seconds: int) -> Column:
    """Return the time bucket index: the number of whole intervals since the Unix epoch."""
    return F.floor(F.unix_seconds(instant) / interval_seconds)


def day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(slot(instant, DAY_SECONDS).cast("int"))


def year(instant: Column | str) -> Column:
    """Return the UTC year of a timestamp."""
    return F.year(day(instant))


def month(instant: Column | str) -> Column:
    """Return the UTC month of a timestamp, from 1 to 12."""
    return F.month(day(instant))


def month_start(instant: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(day(instant), "month")


def hour(instant: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(slot(instant, HOUR_SECONDS), F.lit(24)).cast("int")


def hour_start(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(slot(instant, HOUR_SECONDS) * HOUR_SECONDS)


def start_of_day(calendar_day: Column) -> Column:
    """Return the timestamp of midnight UTC on a date."""
    return F.timestamp_seconds(F.unix_date(calendar_day).cast("bigint") * DAY_SECONDS)


def start_of_year(calendar_year: Column | str) -> Column:
    """Return the timestamp of midnight UTC on January 1 of a year."""
    return start_of_day(F.make_date(calendar_year, F.lit(1), F.lit(1)))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional hours, negative if ``end`` precedes ``start``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / HOUR_MICROS


def is_wet_month(calendar_month: Column | str) -> Column:
    """Return whether a month number falls in the wet season."""
    return as_column(calendar_month).between(FIRST_WET_MONTH, LAST_WET_MONTH)


def is_wet_season(instant: Column | str) -> Column:
    """Return whether a timestamp falls in the wet season."""
    return is_wet_month(month(instant))


def parse_year(text: Column) -> Column:
    """Parse a four-digit year, returning null for any other input."""
    return F.when(text.rlike(YEAR_PATTERN), text.try_cast("int"))


def parse_period(text: Column) -> Column:
    """Parse ``yyyy``, ``yyyy-MM`` or ``yyyy-MM-dd`` to its start timestamp, or null if invalid."""
    return F.when(text.rlike(PERIOD_PATTERN), start_of_day(text.try_cast("date")))


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with an offset or ``Z``, returning null for any other input."""
    # Seconds are optional in ISO 8601, but Spark requires them before an offset.
    has_seconds = F.substring(text, 17, 1) == ":"
    normalized = F.when(has_seconds, text).otherwise(
        F.overlay(text, F.lit(":00"), 17, 0)
    )
    return F.when(
        text.rlike(OFFSET_TIMESTAMP_PATTERN), normalized.try_cast("timestamp")
    )


def parse_utc_timestamp(value: Column) -> Column:
    """Parse a date, naive timestamp or timestamp string, assuming UTC unless it has an offset."""
    text = value.cast("string")
    utc_text = F.concat(text.try_cast("timestamp_ntz").cast("string"), F.lit("Z"))
    return (
        F.when(text.rlike(NAIVE_TIMESTAMP_PATTERN), utc_text)
        .otherwise(text)
        .try_cast("timestamp")
    )


def to_utc_datetime(value: str | date | datetime) -> datetime:
    """Convert a value to a UTC datetime, treating dates as midnight and naive times as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    elif not isinstance(value, datetime):
        value = datetime.combine(value, time.min)
    return (
        value.astimezone(timezone.utc)
        if value.tzinfo
        else value.replace(tzinfo=timezone.utc)
    )


def timestamp_literal(value: str | date | datetime) -> Column:
    """Return ``to_utc_datetime(value)`` as a literal column."""
    return F.lit(to_utc_datetime(value))
