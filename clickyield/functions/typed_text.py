"""Strict parsing of strings into typed values.

Spark's casts accept whitespace, partial dates and type suffixes. These parsers require the entire
string to match the expected format, and return null otherwise.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Strings that represent null in CSV exports.
NULL_TOKENS = ("", "NA", "N/A", "null", "NULL", "NaN", "nan", "None")

_DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def replace_null_tokens(text: Column) -> Column:
    return F.when(~text.isin(*NULL_TOKENS), text)


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in `yyyy-MM-dd` format."""
    return F.when(_is_full_match(text, _DAY), text.try_cast("date"))


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a valid `yyyy-MM-dd HH:mm:ss` timestamp as UTC."""
    timestamp = F.concat(text, F.lit("Z")).try_cast("timestamp")
    return F.when(_is_full_match(text, f"{_DAY} {_TIME_OF_DAY}"), timestamp)


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer."""
    return F.when(_is_full_match(text, _INTEGER), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a number of any length as a double. Sign, decimal point and exponent are optional."""
    return F.when(_is_full_match(text, _DECIMAL), text.try_cast("double"))


_PARSERS = {
    "string": lambda text: text,
    "date": parse_date,
    "timestamp": parse_utc_timestamp,
    "bigint": parse_integer,
    "double": parse_decimal,
}


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse the text as `data_type`, returning null if it is invalid for that type."""
    return _PARSERS[data_type.simpleString()](text)
