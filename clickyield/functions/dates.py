"""Calendar and clock values. None of them depends on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_HOUR = 12
SATURDAY = 5

_TIME_PATTERN = r"\A([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\z"


def month_period(date: Column) -> Column:
    """Year and month as `yyyy-MM`."""
    return F.date_format(date, "yyyy-MM")


def day_of_week(date: Column) -> Column:
    """Monday is 0 and Sunday is 6."""
    return F.weekday(date)


def is_weekend(date: Column) -> Column:
    """Saturday or Sunday; false for a missing date."""
    return date.isNotNull() & (day_of_week(date) >= SATURDAY)


def parse_hour(time: Column) -> Column:
    """The hour of an `H:M:S` text with one or two digits per part, otherwise null."""
    return F.nullif(F.regexp_extract(time, _TIME_PATTERN, 1), F.lit("")).cast("int")


def parse_hour_or_default(time: Column) -> Column:
    """The stated hour; a missing or malformed time counts as noon."""
    return F.coalesce(parse_hour(time), F.lit(DEFAULT_HOUR))


def utc_date(instant: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86_400).cast("int"))


def utc_hour(instant: Column) -> Column:
    return (F.pmod(F.unix_seconds(instant), F.lit(86_400)) / 3_600).cast("int")
