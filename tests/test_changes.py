"""Tests for chunked history processing and incremental loads into persisted tables."""

import pytest

from chargelake.changes import current, history, sql
from chargelake.changes.city_counts import CityCounts
from chargelake.register.schemas import CITY
from chargelake.sources.keyed_table import KeyedTable
from chargelake.sources.tables import load_table
from chargelake.sources.versions import VersionedDataset
from tests.compare import assert_matches_sql

REFRESHED_COUNTS_SQL = f"""
SELECT consolidated_commune, points_after AS count FROM ({sql.REFRESH_CITY_RANKING})
WHERE points_after > 0
"""


@pytest.fixture
def national(spark, awkward_data):
    return load_table(spark, awkward_data, "stations")


@pytest.fixture
def changes(spark, awkward_data):
    return load_table(spark, awkward_data, "station_changes")


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (history.point_versions, sql.POINT_HISTORY),
        (history.arrival_quality, sql.LATE_CHANGES_BY_PUBLISHER),
    ],
    ids=["versions", "arrivals"],
)
def test_chunking_hot_key_history_does_not_change_results(
    spark, medium_data, job, statement
):
    result_df = job(
        load_table(spark, medium_data, "station_changes"), rows_per_piece=16
    )
    assert_matches_sql(result_df, medium_data, statement)


def test_merge_is_idempotent_and_order_independent(
    spark, awkward_data, national, changes, tmp_path
):
    point_table = current.get_point_table(spark, str(tmp_path))
    states_df = current.changes_to_states(changes)
    deletes_df = states_df.filter("is_deleted")
    upserts_df = states_df.filter("NOT is_deleted")
    for batch_df in (
        deletes_df,
        upserts_df,
        current.listings_to_states(national),
        upserts_df,
    ):
        point_table.merge(batch_df)
    assert_matches_sql(
        current.filter_active_points(point_table.read()),
        awkward_data,
        sql.UPSERT_STATION_CHANGES,
    )


def stop(*_):
    raise ConnectionError


def test_city_counts_recover_from_failed_merge_and_retry_idempotently(
    spark, awkward_data, national, changes, tmp_path, monkeypatch
):
    counts = CityCounts(spark, str(tmp_path))
    states_df = current.changes_to_states(changes, [CITY])
    counts.apply(current.listings_to_states(national, [CITY]))
    initial_counts = sorted(counts.read().collect())
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(KeyedTable, "merge", stop)
        counts.apply(states_df)
    assert sorted(counts.read().collect()) == initial_counts

    for _ in range(2):
        counts.apply(states_df)
        assert_matches_sql(counts.read(), awkward_data, REFRESHED_COUNTS_SQL)


def test_city_counts_reflect_points_merged_before_failure(
    spark, awkward_data, national, changes, tmp_path, monkeypatch
):
    counts = CityCounts(spark, str(tmp_path))
    states_df = current.changes_to_states(changes, [CITY])
    counts.apply(current.listings_to_states(national, [CITY]))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(VersionedDataset, "add", stop)
        counts.apply(states_df.filter("is_deleted"))
    counts.apply(states_df.filter("NOT is_deleted"))
    assert_matches_sql(counts.read(), awkward_data, REFRESHED_COUNTS_SQL)
