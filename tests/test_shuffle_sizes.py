"""Tests that highly selective jobs shuffle little data, even without broadcast joins."""

import re

import pytest
from pyspark.sql import functions as F

from chargelake.operators.frames import create_literal_df
from chargelake.operators.sampling import sample_per_group
from chargelake.quality.consistency import COMPARED_COLUMNS, listing_conflicts
from chargelake.register.schemas import CITY, OPERATOR, POINT_ID, STATION_ID
from chargelake.session import session_settings
from chargelake.sources import scratch
from tests import made_up
from tests.compare import assert_same_rows, get_physical_plan
from tests.test_hot_keys import CLUSTER_LIKE_SETTINGS

BYTES_PER_UNIT = {"B": 1, "KiB": 2**10, "MiB": 2**20}
JOIN_SETTINGS = {
    "broadcast": {},
    "filtered": CLUSTER_LIKE_SETTINGS,
    "filter_full": CLUSTER_LIKE_SETTINGS
    | {"spark.sql.optimizer.runtime.bloomFilter.maxNumBits": "1"},
}


@pytest.fixture
def executed_plans(spark, monkeypatch):
    """Return a helper that runs a job with cluster-like settings.

    The helper returns the final physical plans of the job's materialized steps and its result.
    """
    plans, original_write = [], scratch.written

    def execute(df):
        df.toArrow()
        plans.append(get_physical_plan(df))
        return df

    def capture_plans(job) -> str:
        monkeypatch.setattr(
            scratch, "written", lambda df, path: original_write(execute(df), path)
        )
        with session_settings(spark, CLUSTER_LIKE_SETTINGS):
            execute(job())
        return "\n".join(plans)

    return capture_plans


@pytest.fixture(params=JOIN_SETTINGS)
def any_join(spark, request):
    with session_settings(spark, JOIN_SETTINGS[request.param]):
        yield


def sum_shuffle_bytes(plans: str) -> float:
    sizes = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=([\d.]+) (\w+)", plans
    )
    assert sizes
    return sum(float(size) * BYTES_PER_UNIT[unit] for size, unit in sizes)


def test_sampling_shuffles_small_fraction_of_input(spark, executed_plans):
    df = spark.range(10_000).selectExpr("id % 10 AS g", "lpad(id, 1000, 'x') AS text")
    df = scratch.stored(df, "rows")
    plans = executed_plans(lambda: sample_per_group(df, "g", 20, seed=0))
    assert sum_shuffle_bytes(plans) < 0.25 * 10_000 * 1000


def test_sampling_heavily_duplicated_row_triggers_skew_join(spark, executed_plans):
    # Use wide rows because duplicates compress well and Spark detects skew by compressed size.
    ids_df = spark.range(0, 90_000, 1, 8).selectExpr("IF(id % 3 = 0, 0, id) AS n")
    df = scratch.stored(
        ids_df.selectExpr("n % 100 AS g", "lpad(n, 1000, 'x') AS text"), "rows"
    )
    assert "skew=true" in executed_plans(lambda: sample_per_group(df, "g", 5, seed=0))


def test_sample_with_nulls_and_duplicates_is_deterministic_across_join_strategies(
    spark, any_join
):
    rows = [(None, None)] * 4 + [(None, ""), (1, None), (2, "a"), (2, "a")]
    rows += [(3, str(i % 25)) for i in range(60)]
    df = create_literal_df(spark, rows, "g int, text string")
    expected = [(None, None, draw_no, 5, 5 / 3) for draw_no in (1, 2, 3)]
    expected += [(1, None, 1, 1, 1.0), (2, "a", 1, 2, 1.0), (2, "a", 2, 2, 1.0)]
    expected += [(3, "5", 1, 60, 20.0), (3, "11", 2, 60, 20.0), (3, "8", 3, 60, 20.0)]
    original_conf = spark.conf.getAll
    assert_same_rows(sample_per_group(df, "g", 3, seed=7), expected)
    assert sample_per_group(df.limit(0), "g", 3, seed=7).isEmpty()
    assert spark.conf.getAll == original_conf


def test_conflicts_shuffle_little_data_for_unique_or_missing_point_ids(
    spark, executed_plans
):
    point_id = F.expr(
        "CASE WHEN id < 100 THEN 'P' || id DIV 2 WHEN id % 2 = 0 THEN 'P' || id END"
    )
    string_cols = dict.fromkeys(COMPARED_COLUMNS, F.expr("lpad(id, 250, 'x')"))
    columns = {POINT_ID: F.coalesce(point_id, F.lit("Non concerné")), **string_cols}
    listings_df = scratch.stored(spark.range(10_000).withColumns(columns), "listings")
    plans = executed_plans(lambda: listing_conflicts(listings_df))
    assert sum_shuffle_bytes(plans) < 0.25 * 10_000 * 1000


def test_conflicts_ignore_nulls_blanks_and_duplicates_across_join_strategies(
    spark, any_join
):
    # Synthetic data with deliberately blank or misspelled IDs and names.
    rows = [
        (point_id, *[text] * 4)
        for point_id in (None, "", "Non concerné")
        for text in "ab"
    ]
    rows += [("once", "s", "o", "1", "c"), ("blank", None, "", " ", None)]
    rows += [("blank", "s", "o", "1", "c"), ("nulls", None, None, None, None)] * 2
    rows += [
        ("case", "s", "Volt ", "1", "Evry"),
        ("case", "S", " VOLT", "1", "Évry"),
    ] * 2
    rows += [
        ("many", station_id, "o", None, "c")
        for station_id in ("b", "a", "C", "B", None)
    ]
    rows += [("many", "a", "p", "1", "")]
    columns = [POINT_ID, *COMPARED_COLUMNS]
    listings_df = made_up.make_dataframe(
        spark, "stations", [dict(zip(columns, row)) for row in rows]
    )
    expected = [
        ("case", CITY, 2, "evry", "évry"),
        ("many", STATION_ID, 3, "a", "c"),
        ("many", OPERATOR, 2, "o", "p"),
    ]
    conflicts_df = listing_conflicts(listings_df)
    assert_same_rows(conflicts_df, expected)
    assert "Broadcast" not in get_physical_plan(conflicts_df)
    assert listing_conflicts(listings_df.filter(F.col(POINT_ID) == "once")).isEmpty()
    assert listing_conflicts(listings_df.limit(0)).isEmpty()
