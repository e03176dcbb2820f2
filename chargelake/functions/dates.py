"""Date parsing helpers, independent of the session time zone and time parser policy."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Publishers use the years 0000 to 0009 as placeholders for missing dates.
PLACEHOLDER_DATE_PATTERN = "^000[0-9]"

_LEADING_DATE_PATTERN = r"(?s)^\s*0*([1-9]\d{0,3})-0*(\d{1,2})-0*(\d{1,2})(?!\d).*"
_STRICT_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_DAY_FIRST_DATE_PATTERN = r"^(\d\d)/(\d\d)/(?!0000)(\d{4})\z"


def is_placeholder_date(text: Column) -> Column:
    """Return whether the untrimmed string starts with a placeholder year (0000 to 0009)."""
    return text.startswith("000") & text.rlike(PLACEHOLDER_DATE_PATTERN)


def is_missing_date(text: Column) -> Column:
    """Return whether a date string is null, empty or a placeholder."""
    return text.isNull() | (text == "") | is_placeholder_date(text)


def lenient_date(text: Column) -> Column:
    """Parse a leading year-month-day date, returning null if it is missing or invalid.

    Allows leading whitespace, unpadded numbers and trailing text. The year (1 to 9999)
    is parsed literally: ``21-03-01`` is in year 21.
    """
    # The cast requires a year of four to seven digits, which prepending three zeros guarantees.
    return F.coalesce(
        strict_date(text),
        _parse_date_with_pattern(text, _LEADING_DATE_PATTERN, "000$1-$2-$3"),
    )


def strict_date(text: Column) -> Column:
    """Parse a date, returning null unless the entire string is a valid ``yyyy-MM-dd``."""
    return F.when(text.rlike(_STRICT_DATE_PATTERN), text.try_cast("date"))


def day_first_date(text: Column) -> Column:
    """Parse a date, returning null unless the entire string is a valid ``dd/MM/yyyy``."""
    return _parse_date_with_pattern(text, _DAY_FIRST_DATE_PATTERN, "$3-$2-$1")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in exact fractional seconds for two TIMESTAMP_NTZ columns."""
    return (end - start).cast("decimal(20, 6)")


def hour_start(timestamp: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ column to the hour."""
    parts = [extract(timestamp) for extract in (F.year, F.month, F.dayofmonth, F.hour)]
    return F.make_timestamp_ntz(*parts, F.lit(0), F.lit(0))


def _parse_date_with_pattern(text: Column, pattern: str, replacement: str) -> Column:
    return F.when(
        text.rlike(pattern),
        F.regexp_replace(text, pattern, replacement).try_cast("date"),
    )
