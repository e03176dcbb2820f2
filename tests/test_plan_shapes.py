"""Tests for the physical plan properties that keep jobs efficient on large tables."""

import re

import pytest

from chargelake.operators import sampling
from chargelake.queries import get_all_queries
from chargelake.session import session_settings
from chargelake.sources.partitioned import read_date_range
from tests.compare import get_physical_plan

# Maximum (table scans, shuffles) allowed for each single-plan query.
PLAN_BUDGETS = {
    "clean_date_columns": (1, 0),
    "split_coordinates": (1, 0),
    "merge_sources": (2, 0),
    "repair_swapped_coordinates": (2, 0),
    "read_national_files": (1, 0),
    "check_file_headers": (1, 0),
    "infer_column_types": (1, 1),
    "audit_bad_dates": (2, 2),
    "partition_date_outcomes": (1, 1),
    "publisher_quality_scorecard": (1, 2),
    "paris_overlap_reconciliation": (2, 1),
    "latest_listing_per_point": (1, 1),
    "edition_diff": (2, 1),
    "city_ranking": (2, 2),
    "operator_share_by_city": (2, 2),
    "approx_distinct_by_city": (2, 1),
    "forecast_city_commissioning": (2, 1),
    "check_commune_codes": (2, 3),
}


def extract_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("name", PLAN_BUDGETS)
def test_queries_stay_within_scan_and_shuffle_budgets(
    spark, small_data, monkeypatch, name
):
    # Simulate large tables by disabling small-table repartitioning and auto-broadcast.
    monkeypatch.setattr("chargelake.sources.tables.ROW_GROUP_BYTES", 1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(get_all_queries()[name](spark, small_data))
    operators, (max_scans, max_shuffles) = (
        extract_plan_operators(plan),
        PLAN_BUDGETS[name],
    )
    assert 0 < operators.count("Scan") <= max_scans
    assert operators.count("Exchange") <= max_shuffles
    assert not re.search("Python|Cartesian|Broadcast", " ".join(operators))


def test_small_file_table_is_parsed_with_default_parallelism(spark, small_data):
    parsed_df = get_all_queries()["read_national_files"](spark, small_data)
    assert parsed_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_city_ranking_prunes_unused_columns(spark, small_data):
    plan = get_physical_plan(get_all_queries()["city_ranking"](spark, small_data))
    national, paris = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert (national, paris) == (
        "code_insee_commune:string,consolidated_commune:string",
        "",
    )


def test_feed_filter_is_pushed_down_to_scan(spark, small_data):
    plan = get_physical_plan(get_all_queries()["read_paris_files"](spark, small_data))
    assert re.search(r"PushedFilters: .*EqualTo\(feed,paris\)", plan)


def test_sampling_does_not_shuffle_full_rows(spark, small_data, monkeypatch):
    plans = []
    monkeypatch.setattr(
        sampling, "stored", lambda df, _: plans.append(get_physical_plan(df)) or df
    )
    get_all_queries()["audit_sample_per_publisher"](spark, small_data)
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plans[0])
    assert shuffle_inputs and not any(
        "coordonneesxy" in columns for columns in shuffle_inputs
    )
