"""Tests for streaming jobs across multiple micro-batches, restarts and batch replay."""

import re
import shutil
from dataclasses import replace
from datetime import date, datetime
from functools import partial

import pytest

from chargelake.deliveries.records import build_landing_records
from chargelake.register.schemas import (
    CHANGES,
    DELIVERIES,
    EDITION_DATE,
    NATIONAL,
    PARIS,
)
from chargelake.sources.tables import load_table, stream_table
from chargelake.streaming import landing, live_tables, sql
from chargelake.streaming.target import StreamTarget
from tests import made_up
from tests.compare import assert_same_rows, collect_tuples, run_sql


def run_with_restarts(spark, base_dir, start_stream, tables: list[str]):
    """Write each edge-case table as three files, restarting the job after the first file.

    The final run resumes from a checkpoint without its last commit, simulating a crash between
    writing a batch and committing it.
    """
    data_dir = base_dir / "data"
    rows_by_table = made_up.make_edge_case_tables()
    target = StreamTarget(str(base_dir / "output"), str(base_dir / "checkpoint"))

    def run_stream(run_target: StreamTarget):
        return start_stream(
            *[stream_table(spark, str(data_dir), table, 1) for table in tables],
            run_target
        ).result()

    for file_indices in ([0], [1, 2]):
        for table in tables:
            for file_index in file_indices:
                made_up.append_rows(
                    data_dir, table, rows_by_table[table][file_index::3]
                )
        run_stream(target)

    def ignore_last_commit(directory: str, _: list[str]) -> list[str]:
        return ["2", ".2.crc"] if directory.endswith("commits") else []

    assert (base_dir / "checkpoint" / "commits" / "2").exists()
    shutil.copytree(target.checkpoint, base_dir / "crashed", ignore=ignore_last_commit)
    return run_stream(replace(target, checkpoint=str(base_dir / "crashed")))


@pytest.mark.parametrize(
    ("start", "tables", "statement"),
    [
        (landing.land_changes, [CHANGES], sql.STREAM_LAND_CHANGES),
        (landing.merge_streams, [NATIONAL, PARIS], sql.STREAM_SILVER_MERGE),
        (live_tables.keep_city_ranking, [NATIONAL, PARIS], sql.STREAM_CITY_RANKING),
        (live_tables.keep_current_points, [CHANGES], sql.STREAM_CURRENT_POINTS),
        (live_tables.keep_hourly_date_audit, [CHANGES], sql.STREAM_HOURLY_DATE_AUDIT),
    ],
    ids=["changes", "silver", "ranking", "points", "audit"],
)
def test_restarts_do_not_lose_or_duplicate_rows(
    spark, awkward_data, tmp_path, start, tables, statement
):
    expected = run_sql(awkward_data, statement)
    result_df = run_with_restarts(spark, tmp_path, start, tables)
    assert_same_rows(result_df.select(expected.column_names), collect_tuples(expected))


def test_ingest_writes_each_record_exactly_once_to_its_feed_partition(
    spark, awkward_data, tmp_path
):
    start_stream = partial(landing.ingest_files, run_date=EDITION_DATE)
    landed_df = run_with_restarts(spark, tmp_path, start_stream, [DELIVERIES])
    expected_df = build_landing_records(load_table(spark, awkward_data, DELIVERIES))
    assert_same_rows(landed_df.select(expected_df.columns), collect_tuples(expected_df))
    assert (tmp_path / "output/feed=paris/year=2020/month=1/day=5").is_dir()


def test_stream_with_trigger_interval_processes_new_files(spark, tmp_path):
    data_dir = made_up.write_data_folder(tmp_path / "data", paris_stations=[{}])
    output_dir = str(tmp_path / "output")
    checkpoint_dir = str(tmp_path / "checkpoint")
    target = StreamTarget(output_dir, checkpoint_dir, interval="100 milliseconds")
    sources = [stream_table(spark, data_dir, table) for table in (NATIONAL, PARIS)]
    stream = live_tables.keep_city_ranking(*sources, target)
    try:
        stream.query.processAllAvailable()
        assert collect_tuples(stream.read()) == [("Paris", 1, 1)]
        made_up.append_rows(
            tmp_path / "data", NATIONAL, [{"consolidated_commune": "Lyon"}] * 2
        )
        stream.query.processAllAvailable()
        assert_same_rows(stream.read(), [("Lyon", 2, 1), ("Paris", 1, 2)])
    finally:
        stream.query.stop()


@pytest.mark.parametrize("spacing", [1, 10**12])
def test_file_count_per_day_is_bounded_regardless_of_id_spacing(
    spark, tmp_path, spacing
):
    rows = [
        {"change_id": n * spacing, "date_mise_en_service": "2025-01-01"}
        for n in range(200)
    ]
    data_dir = made_up.write_data_folder(tmp_path / "data", station_changes=rows)
    target = StreamTarget(str(tmp_path / "output"), str(tmp_path / "checkpoint"))
    stream = landing.land_changes(
        stream_table(spark, data_dir, CHANGES), target, writers_per_day=2
    )
    assert stream.result().count() == 200
    assert len(list(tmp_path.glob("output/*/*/*/*.parquet"))) <= 2


def test_partition_columns_are_derived_after_last_shuffle(spark, tmp_path, capsys):
    data_dir = made_up.write_data_folder(
        tmp_path / "data", station_changes=[{"change_id": 1}]
    )
    changes_df = stream_table(spark, data_dir, CHANGES)
    stream = landing.land_changes(changes_df, StreamTarget.in_scratch(spark))
    stream.result()
    stream.query.explain()
    _, plan_up_to_last_shuffle = capsys.readouterr().out.split("Exchange", 1)
    assert "partition_date#" in plan_up_to_last_shuffle
    assert not re.search(r"\b(year|month|day)#", plan_up_to_last_shuffle)


def test_deduplicates_change_ids_across_dates_including_null_ids(spark, tmp_path):
    data_dir = tmp_path / "data"
    target = StreamTarget.in_scratch(spark)

    def ingest_changes(*changes: tuple):
        common_fields = {"received_at": datetime(2025, 6, 18, 23, 30)}
        rows = [
            {"change_id": change_id, "date_mise_en_service": day, **common_fields}
            for change_id, day in changes
        ]
        made_up.append_rows(data_dir, CHANGES, rows)
        landed_df = landing.land_changes(
            stream_table(spark, str(data_dir), CHANGES), target
        ).result()
        return landed_df.select("change_id", "partition_date", "year", "month", "day")

    assert ingest_changes().isEmpty()
    # The invalid dates are synthetic test values.
    ingest_changes(
        (1, "2020-1-5x"), (1, "2020-1-5x"), (2, "soon"), (3, "0001-01-01"), (None, None)
    )
    expected = [(1, date(2020, 1, 5), 2020, 1, 5), (2, None, None, None, None)]
    expected += [(change_id, date(2025, 6, 18), 2025, 6, 18) for change_id in (3, None)]
    assert_same_rows(ingest_changes((1, "2021-02-03"), (None, "2021-02-03")), expected)
