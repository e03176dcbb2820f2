"""Safe string casts that return null for invalid input.

``try_cast`` alone is not enough: it rejects ``4.0`` as an integer, accepts ``22f`` as a number and
allows year 0. Values are therefore matched against a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FractionalType,
    IntegerType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from chargelake.functions.text import first_match

_INTEGER_PATTERN = r"([+-]?\d++)(?:\.\d*+)?"
_NUMBER_PATTERN = (
    r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?|(?i:[+-]?inf(?:inity)?|nan)"
)
_DATE_PATTERN = r"(?!0000)\d{4}(?:-\d{1,2}(?:-\d{1,2}(?s:[T ].*)?)?)?"
_ZONED_TIME_PATTERN = r"\d:\d\d(?:\.\d*+)?+\s*+[^\d\s:]"


def try_cast_text(text: Column, target_type: DataType) -> Column:
    """Cast a string to ``target_type``, ignoring surrounding whitespace; return null if invalid.

    Integers truncate the fractional part; numbers reject decimal commas and units; booleans are
    t/true/y/yes/1 and f/false/n/no/0, case-insensitive; dates are yyyy[-m[-d]], ignoring any time;
    timestamps with a time zone are converted to UTC.
    """
    type_name = target_type.simpleString()
    match target_type:
        case IntegralType():
            return first_match(text, _full_match_pattern(_INTEGER_PATTERN)).try_cast(
                type_name
            )
        case FractionalType():
            return F.when(
                text.rlike(_full_match_pattern(_NUMBER_PATTERN)),
                text.try_cast(type_name),
            )
        case DateType():
            return F.when(
                text.rlike(_full_match_pattern(_DATE_PATTERN)), text.try_cast(type_name)
            )
        case TimestampNTZType():
            micros = F.unix_micros(text.try_cast("timestamp_ltz"))
            utc_ts = F.timestamp_add(
                "microsecond", micros, F.lit("1970-01-01").cast(type_name)
            )
            return F.when(text.rlike(_ZONED_TIME_PATTERN), utc_ts).otherwise(
                text.try_cast(type_name)
            )
    return text.try_cast(type_name)


def convert(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast a value from ``source_type`` to ``target_type``, returning null if the cast fails."""
    if source_type == target_type:
        return value
    return (
        try_cast_text(value, target_type)
        if isinstance(source_type, StringType)
        else value.try_cast(target_type)
    )


def to_double(text: Column) -> Column:
    """Trim a string and cast it to double. NaN and Infinity are accepted."""
    return try_cast_text(text, DoubleType())


def to_int(text: Column) -> Column:
    """Trim a string and cast it to a 32-bit integer, truncating any fractional part."""
    return try_cast_text(text, IntegerType())


def to_boolean(text: Column) -> Column:
    """Trim a string and cast it to boolean."""
    return try_cast_text(text, BooleanType())


def _full_match_pattern(pattern: str) -> str:
    return rf"^\s*+(?:{pattern})\s*+\z"
