"""Strict parsers for booking timestamps and rider ids. Malformed input yields null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    nanvl,
    regexp_extract,
    regexp_replace,
    repeat,
    trim,
    when,
)

from slotcast.functions.evaluation import as_column, let

DECIMAL_NUMERAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

_BOOKING_TIME = r"\A(?!0000)[0-9]{4}-[01][0-9]-[0-3][0-9] (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
_PLAIN_ID = r"\A[0-9]{1,18}\z"
_NUMERAL_PARTS = r"([+-]?)([0-9]*)\.?([0-9]*)[eE]?(.*)"
_BIGINT_DIGITS = 19


def parse_booking_time(text: Column | str) -> Column:
    """Parse a valid timestamp in the exact format ``yyyy-MM-dd HH:mm:ss`` as TIMESTAMP_NTZ."""
    text = as_column(text)
    return when(text.rlike(_BOOKING_TIME), text.try_cast("timestamp_ntz"))


def parse_rider_id(text: Column | str) -> Column:
    """Parse a rider id from a numeric string that is exactly representable as a BIGINT, ignoring surrounding spaces.

    ``012``, ``+12``, ``12.0`` and ``1.2e1`` all parse to 12, while ``12.5`` and ``1,200`` yield null.
    """
    text = as_column(text)
    return when(text.rlike(_PLAIN_ID), text.try_cast("long")).when(
        text.rlike(rf"\A *+{DECIMAL_NUMERAL} *+\z"),
        let(trim(text), _parse_exact_integer),
    )


def nan_to_null(column: Column | str) -> Column:
    """Replace NaN with null."""
    return nanvl(as_column(column), lit(None))


def _parse_exact_integer(text: Column) -> Column:
    """Parse an integer by shifting the decimal point in the string, as double and decimal casts round long inputs."""
    sign, integer_part, fractional_part, exponent = (
        regexp_extract(text, _NUMERAL_PARTS, group) for group in (1, 2, 3, 4)
    )
    trimmed_digits = regexp_replace(
        concat(integer_part, fractional_part), r"(?<!0)0++\z", ""
    )
    significant_digits = regexp_replace(trimmed_digits, r"\A0+", "")
    exponent_value = (
        when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("long")
    )
    trailing_zeros = exponent_value + length(integer_part) - length(trimmed_digits)
    return when(significant_digits == "", lit(0).cast("long")).when(
        trailing_zeros.between(0, _BIGINT_DIGITS),
        concat(
            sign, significant_digits, repeat(lit("0"), trailing_zeros.cast("int"))
        ).try_cast("long"),
    )
