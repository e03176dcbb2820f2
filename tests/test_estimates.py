"""Tests for approximate aggregation accuracy and audit sampling guarantees."""

from collections import Counter

import pytest

from chargelake.operators.frames import create_literal_df
from chargelake.operators.profiling import find_frequent_values
from chargelake.operators.sampling import sample_per_group
from chargelake.quality.queries import (
    approx_frequent_values,
    audit_sample_per_publisher,
)
from chargelake.register.sql import LISTINGS
from chargelake.reports import cities
from chargelake.reports.queries import approx_distinct_by_city, approx_power_quantiles
from chargelake.reports.sql import CITY_RANKING_DISTINCT
from tests import made_up
from tests.compare import assert_same_rows, collect_tuples, run_sql


def test_approx_distinct_counts_are_within_tolerance(spark, any_data):
    exact = {
        city: counts
        for city, *counts in collect_tuples(run_sql(any_data, CITY_RANKING_DISTINCT))
    }
    approx_rows = approx_distinct_by_city(spark, any_data).collect()
    assert len(approx_rows) == len(exact)
    for city, row_count, *estimates in approx_rows:
        assert row_count == exact[city][0]
        assert estimates == pytest.approx(exact[city][1:3], rel=0.05, abs=2)


def test_approx_distinct_counts_are_within_tolerance_at_high_cardinality(spark):
    listings_df = spark.range(600_000).selectExpr(
        "'Paris' AS consolidated_commune",
        "'P' || id AS id_pdc_itinerance",
        "'S' || (id DIV 6) AS id_station_itinerance",
    )
    estimates = cities.estimate_distinct_points(listings_df).first()[2:]
    assert estimates == pytest.approx((600_000, 100_000), rel=0.05)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, any_data):
    statement = f"SELECT nom_operateur, list(kw) FROM {LISTINGS} WHERE kw IS NOT NULL GROUP BY 1"
    powers_by_operator = dict(collect_tuples(run_sql(any_data, statement)))
    approx_rows = approx_power_quantiles(spark, any_data).collect()
    assert len(approx_rows) == len(powers_by_operator)
    for operator, value_count, *estimates in approx_rows:
        powers = powers_by_operator[operator]
        assert value_count == len(powers) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates):
            assert estimate in powers
            assert (
                sum(power < estimate for power in powers) / value_count
                <= quantile + 0.005
            )
            assert (
                sum(power <= estimate for power in powers) / value_count
                >= quantile - 0.005
            )


def assert_frequent_values(result_df, rows: list[dict]) -> None:
    exact = Counter(
        item for row in rows for item in row.items() if isinstance(item[1], str)
    )
    actual = {(column, value): count for column, value, count in result_df.collect()}
    assert {
        item for item, count in exact.items() if count >= 0.01 * len(rows)
    } <= actual.keys()
    for item, count in actual.items():
        assert exact[item] >= 0.005 * len(rows) >= abs(count - exact[item])


def test_finds_frequent_values_in_national_file(spark, any_data):
    rows = made_up.read_rows(any_data, "stations")
    assert_frequent_values(approx_frequent_values(spark, any_data), rows)


def test_finds_frequent_values_in_long_tailed_data_across_partitions(spark):
    df = spark.range(0, 200_000, 1, 40).selectExpr(
        "CASE WHEN id < 2000 THEN 'in one partition' WHEN id % 97 = 0 THEN ''"
        " WHEN id % 211 = 0 THEN 'too rare' ELSE STRING(id) END AS mixed",
        "STRING(id % 100) AS even",
    )
    assert_frequent_values(find_frequent_values(df, 0.01), df.toArrow().to_pylist())


def test_audit_sample_is_stratified_by_publisher(spark, any_data):
    sample_df = audit_sample_per_publisher(spark, any_data)
    columns = ["publisher_id", *sample_df.columns[4:]]
    sampled_rows = sample_df.collect()
    rows = made_up.read_rows(any_data, "stations")

    def to_multiset(listings: list) -> Counter:
        return Counter(tuple(row[name] for name in columns) for row in listings)

    assert to_multiset(sampled_rows) <= to_multiset(rows)
    group_sizes = Counter(row["publisher_id"] for row in rows)
    expected = [
        (publisher, draw_no + 1, size, size / min(size, 20))
        for publisher, size in group_sizes.items()
        for draw_no in range(min(size, 20))
    ]
    assert_same_rows(sample_df.select(sample_df.columns[:4]), expected)


def test_sample_depends_on_seed_but_not_row_order(spark):
    rows = [(i % 3, str(i % 40)) for i in range(300)] + [(None, None)] * 2

    def collect_sample(input_rows: list, seed: int) -> Counter:
        df = create_literal_df(spark, input_rows, "g int, value string")
        return Counter(sample_per_group(df, "g", 5, seed).collect())

    assert (
        collect_sample(rows, 1)
        == collect_sample(rows[::-1], 1)
        != collect_sample(rows, 2)
    )


def test_sampling_is_uniform_with_duplicate_rows(spark):
    df = spark.range(90_000).selectExpr(
        "id DIV 30 AS g", "IF(id % 30 < 10, -1, id) AS value"
    )
    sample_df = sample_per_group(df, "g", 6, seed=0)
    assert sample_df.filter("value = -1").count() / (3_000 * 6) == pytest.approx(
        1 / 3, abs=0.015
    )
