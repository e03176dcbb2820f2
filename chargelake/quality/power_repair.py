"""Normalise power values to kW, handling watts, unit suffixes and decimal commas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelake.functions.casts import to_double
from chargelake.register.listings import MAX_KW, valid_kw
from chargelake.register.schemas import POWER

_NUMBER_AND_UNIT = r"(?i)^ *+(\d++(?:[.,]\d++)?) *+(kw|w|) *+\z"


def parse_power_values(national: DataFrame) -> DataFrame:
    """Return the row count, parsed ``kw`` and parse status (``reading``) per distinct power string.

    The status is ``plain`` for a valid number, ``watts`` or ``rewritten`` for repaired values that
    reports would otherwise drop, and ``missing`` or ``unusable`` when ``kw`` is null. A number
    without a unit that is too large for kW is assumed to be in watts.
    """
    raw_power = F.col(POWER)
    digits, unit = (
        F.regexp_extract(raw_power, _NUMBER_AND_UNIT, group) for group in (1, 2)
    )
    number = to_double(F.translate(digits, ",", "."))
    is_watts = unit.isin("w", "W") | ((unit == "") & (number > MAX_KW))
    plain_kw = valid_kw(to_double(raw_power))
    repaired_kw = valid_kw(F.when(is_watts, number / 1000).otherwise(number))
    parse_status = (
        F.when(raw_power.isNull() | (F.trim(raw_power) == ""), "missing")
        .when(plain_kw.isNotNull(), "plain")
        .when(repaired_kw.isNull(), "unusable")
        .when(is_watts, "watts")
        .otherwise("rewritten")
    )
    value_counts = national.groupBy(POWER).agg(F.count("*").alias("row_count"))
    return value_counts.withColumns(
        {"kw": F.coalesce(plain_kw, repaired_kw), "reading": parse_status}
    )
