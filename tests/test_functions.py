"""Tests for column expressions on valid and malformed strings, with ANSI mode on and off."""

import csv
import io
import math
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from chargelake.functions import casts, dates, geo, text
from chargelake.operators.frames import create_literal_df
from chargelake.session import session_settings
from tests.compare import assert_same_rows


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    """Yield a helper that asserts a column function's outputs; null maps to null by default."""

    def assert_outputs(column_fn, expected: dict) -> None:
        expected = {None: None} | expected
        df = create_literal_df(spark, [(value,) for value in expected], "value string")
        assert_same_rows(
            df.select("value", column_fn(F.col("value"))), expected.items()
        )

    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_outputs


def test_lenient_date_parses_date_prefix(check):
    variants = [
        "2020-01-05",
        "2020-1-5",
        " \t2020-01-05",
        "2020-01-05x\ny",
        "2020-01-05T10:00:00",
    ]
    invalid = [
        "2020-02-30",
        "2020-13-01",
        "0000-01-01",
        "12020-01-05",
        "2020-01-051",
        "05/01/2020",
    ]
    early = {
        "21-03-01": date(21, 3, 1),
        "1-1-1": date(1, 1, 1),
        "1582-10-10": date(1582, 10, 10),
    }
    check(
        dates.lenient_date,
        dict.fromkeys(variants, date(2020, 1, 5))
        | dict.fromkeys([*invalid, "", "2020"])
        | early,
    )


def test_strict_date_requires_zero_padded_full_match(check):
    invalid = [
        "2020-1-5",
        " 2020-01-05",
        "2020-01-05\n",
        "20-01-05",
        "0000-01-01",
        "2021-02-29",
    ]
    check(dates.strict_date, {"0002-01-01": date(2, 1, 1)} | dict.fromkeys(invalid))


def test_day_first_date(check):
    invalid = ["5/1/2020", "31/02/2020", "05/01/0000", "05/01/2020 ", "2020-01-05"]
    check(
        dates.day_first_date, {"05/01/2020": date(2020, 1, 5)} | dict.fromkeys(invalid)
    )


def test_placeholder_dates_start_with_three_zeros_and_a_digit(check):
    placeholders = dict.fromkeys(["0001-01-01", "0000-00-00", "00000"], True)
    non_placeholders = dict.fromkeys(
        [" 0001-01-01", "0022-06-15", "000", "x\n0001"], False
    )
    check(dates.is_placeholder_date, placeholders | non_placeholders)


def test_to_int_truncates_decimals_and_returns_null_on_overflow(check):
    valid = {"4": 4, " +4 ": 4, "4.0": 4, "-3.9": -3, "2147483647.9": 2147483647}
    check(casts.to_int, valid | dict.fromkeys(["2147483648", "deux", "", "4,0", "4 4"]))


def test_to_double_returns_null_for_decimal_commas_and_units(check):
    valid = {
        " 22 ": 22.0,
        "-.5": -0.5,
        "1e2": 100.0,
        "NaN": math.nan,
        "-Infinity": -math.inf,
    }
    check(
        casts.to_double,
        valid | dict.fromkeys(["7,4", "22 kW", "22f", "0x1p3", ".", ""]),
    )


def test_to_boolean(check):
    true_cases = dict.fromkeys(["t ", "TRUE", "Y", "yes", "1"], True)
    false_cases = dict.fromkeys([" f", "False", "n", "NO", "0"], False)
    check(
        casts.to_boolean,
        true_cases | false_cases | dict.fromkeys(["oui", "2", "tr", ""]),
    )


def test_date_cast_accepts_partial_dates_and_ignores_time(check):
    valid = {
        "2024": date(2024, 1, 1),
        " 2024-7 ": date(2024, 7, 1),
        "2024-7-6T8": date(2024, 7, 6),
    }
    invalid = ["06/07/2024", "2024-07-06x", "2024-02-30", "0000-00-00", "24-07-06"]
    check(
        lambda col: casts.try_cast_text(col, DateType()), valid | dict.fromkeys(invalid)
    )


def test_invalid_coordinates_are_nulled_independently(check):
    valid = dict.fromkeys(
        ["[2.35, 48.85]", "2.35,48.85", "[2.35 ,48.85, 1]"], [2.35, 48.85]
    )
    invalid = dict.fromkeys([None, "", "[]", "[a, b]", "[2.35;48.85]"], [None, None])
    edge_cases = {
        "[2.35]": [2.35, None],
        "[,1]": [None, 1.0],
        "[2,35, 48,85]": [2.0, 35.0],
    }
    check(
        lambda col: F.array(*geo.parse_coordinates(col)), valid | invalid | edge_cases
    )


def test_name_key_ignores_case_accents_unicode_form_and_punctuation(check):
    spellings = ["Saint-Évry", "SAINT EVRY ", "saint-Évry"]
    edge_cases = {"Œil 2": "œil2", "--": "", "ﬁ": "ﬁ", "한": "\u1112\u1161\u11ab"}
    check(text.name_key, dict.fromkeys(spellings, "saintevry") | edge_cases)


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    rows = [(datetime(2025, 3, 30, 2, 30), datetime(2025, 3, 30, 1, 29, 59, 500_000))]
    start, end = F.col("start"), F.col("end")
    df = create_literal_df(spark, rows, "start timestamp_ntz, end timestamp_ntz")
    result_df = df.select(dates.hour_start(start), dates.seconds_between(start, end))
    assert tuple(result_df.first()) == (datetime(2025, 3, 30, 2), -3600.5)


def test_point_and_bounding_box_distances_match_great_circle_distance(spark):
    schema = "a struct<lon: double, lat: double>, b struct<lon: double, lat: double>"
    df = spark.createDataFrame(
        [((0.0, 0.0), (90.0, 45.0)), ((2.0, 48.0), None)], schema
    )
    a, b = F.col("a"), F.col("b")
    distances_df = df.select(
        geo.distance_km(a, b),
        geo.min_box_distance_km(geo.point_bounding_box(a), geo.point_bounding_box(b)),
    )
    quarter_circle_km = math.pi / 2 * geo.EARTH_RADIUS_KM
    assert_same_rows(
        distances_df, [(quarter_circle_km, quarter_circle_km), (None, None)]
    )
