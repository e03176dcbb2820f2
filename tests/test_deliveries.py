"""Tests for the file delivery queries, using Python's CSV reader as the reference."""

import csv
import io
import json
import re
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter

from chargelake.deliveries import queries, records
from chargelake.deliveries.loading import FileLoader
from chargelake.sources.quarantine import write_with_quarantine
from chargelake.sources.tables import load_table
from chargelake.streaming.queries import stream_ingest_files
from tests import made_up
from tests.compare import assert_same_rows


def parse_file(file: dict) -> tuple[list[str], list[list[str]]]:
    """Parse a file's CSV text into its header and data records."""
    buffer = io.StringIO((file["csv_text"] or "").removeprefix("﻿"), newline="")
    rows = filter(
        None, csv.reader(buffer, delimiter=";" if file["feed"] == "paris" else ",")
    )
    return next(rows, []), list(rows)


def iter_records_as_dicts(files: list[dict]):
    for file in files:
        header, data = parse_file(file)
        for record in data:
            yield file, {
                name.lower(): field or None for name, field in zip(header, record)
            }


def whole_number(text: str | None, bits: int = 32) -> int | None:
    bound = 2 ** (bits - 1)
    is_valid = re.fullmatch(r"[+-]?[0-9]+", text or "") and -bound <= int(text) < bound
    return int(text) if is_valid else None


def number(text: str | None) -> float | None:
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


def truth(text: str | None) -> bool | None:
    return {"true": True, "false": False}.get((text or "").lower())


@pytest.fixture
def files(any_data) -> list[dict]:
    return made_up.read_rows(any_data, "station_files")


@pytest.mark.parametrize(
    ("query", "feed"),
    [(queries.read_national_files, "national"), (queries.read_paris_files, "paris")],
)
def test_columns_are_resolved_from_each_file_header(
    spark, any_data, files, query, feed
):
    result_df = query(spark, any_data)
    parsers = {"nbre_pdc": whole_number, "puissance_nominale": number, "gratuit": truth}

    def parse_field(fields: dict, name: str):
        return parsers[name](fields.get(name)) if name in parsers else fields.get(name)

    expected = [
        (
            file["file_id"],
            *[parse_field(fields, name) for name in result_df.columns[1:]],
        )
        for file, fields in iter_records_as_dicts(files)
        if file["feed"] == feed
    ]
    assert_same_rows(result_df, expected)


def test_ragged_records_are_quarantined(spark, any_data, files):
    expected = [
        (file["file_id"], record_no, len(header), len(record))
        for file in files
        for header, data in [parse_file(file)]
        for record_no, record in enumerate(data, start=1)
        if len(record) != len(header)
    ]
    assert_same_rows(queries.quarantine_ragged_records(spark, any_data), expected)


def test_quarantine_split_preserves_record_count_and_raw_text(
    spark, awkward_data, tmp_path
):
    df = records.build_landing_records(load_table(spark, awkward_data, "station_files"))
    valid_df, quarantined_df = write_with_quarantine(
        df, records.is_ragged(), str(tmp_path / "out")
    )
    total = len(
        list(iter_records_as_dicts(made_up.read_rows(awkward_data, "station_files")))
    )
    assert valid_df.count() + quarantined_df.count() == total
    assert "x,1,surplus" in {row.record_text for row in quarantined_df.collect()}
    assert '2020-1-5,"[1, 2]",007' in {row.record_text for row in valid_df.collect()}


def test_headers_are_checked_for_required_columns(spark, any_data, files):
    def validate_header(file: dict) -> tuple:
        header, _ = parse_file(file)
        required = ["date_mise_en_service", "coordonneesXY"]
        if file["feed"] != "paris":
            required += ["code_insee_commune", "consolidated_commune"]
        missing = [
            name for name in required if name.lower() not in map(str.lower, header)
        ]
        case_mismatches = [name for name in required if name not in header + missing]
        errors = ",".join(missing), ",".join(case_mismatches)
        return file["file_id"], len(header), *errors, not any(errors)

    assert_same_rows(
        queries.check_file_headers(spark, any_data), map(validate_header, files)
    )


def test_header_layouts_are_order_and_case_sensitive(spark, any_data, files):
    files_by_layout = defaultdict(list)
    for file in files:
        files_by_layout[file["feed"], tuple(parse_file(file)[0])].append(file)
    expected = {
        layout: [
            len(group),
            len({file["publisher_id"] for file in group}),
            min(times),
            max(times),
        ]
        for layout, group in files_by_layout.items()
        for times in [[file["received_at"] for file in group]]
    }
    actual = {
        (feed, tuple(json.loads(header or "[]"))): stats
        for feed, header, *stats in queries.track_header_layouts(
            spark, any_data
        ).collect()
    }
    assert actual == expected


def test_infers_narrowest_compatible_type(spark, any_data, files):
    parsers = {
        "int": whole_number,
        "bigint": lambda text: whole_number(text, 64),
        "double": number,
        "boolean": truth,
    }
    expected = []
    for file in files:
        header, data = parse_file(file)
        for index, name in enumerate(header):
            values = [
                record[index]
                for record in data
                if index < len(record) and record[index]
            ]
            matches = [
                dtype
                for dtype, parse in parsers.items()
                if None not in map(parse, values)
            ]
            dtype = matches[0] if values and matches else "string"
            loses_zeros = dtype in ("int", "bigint") and any(
                re.match(r"0\d", v) for v in values
            )
            expected.append(
                (file["file_id"], index + 1, name, dtype, len(values), loses_zeros)
            )
    assert_same_rows(queries.infer_column_types(spark, any_data), expected)


def test_ledger_marks_files_as_loaded_resent_or_empty(spark, any_data, files):
    first_id_by_content, expected = {}, []
    for file in sorted(files, key=lambda file: (file["received_at"], file["file_id"])):
        file_id = file["file_id"]
        run_no = 1 if file["received_at"] < datetime(2025, 7, 1) else 2
        original_id = first_id_by_content.setdefault(
            (file["feed"], file["csv_text"]), file_id
        )
        if not file["csv_text"]:
            expected.append((file_id, "empty", None, run_no, 0))
        elif original_id != file_id:
            expected.append((file_id, "resent", original_id, run_no, 0))
        else:
            expected.append((file_id, "loaded", None, run_no, len(parse_file(file)[1])))
    assert_same_rows(queries.load_new_files_once(spark, any_data), expected)


def test_streaming_ingest_partitions_by_feed_and_date(spark, any_data, files):
    def get_partition_date(text: str | None) -> date | None:
        if text is None:
            return date(2025, 6, 17)
        try:
            return date(*map(int, re.match(r"\s*(\d+)-(\d+)-(\d+)", text).groups()))
        except (AttributeError, ValueError):
            return None

    counts = Counter(
        (file["feed"], get_partition_date(fields.get("date_mise_en_service")))
        for file, fields in iter_records_as_dicts(files)
    )
    assert_same_rows(
        stream_ingest_files(spark, any_data), [(*key, n) for key, n in counts.items()]
    )


def deliveries(spark, *files: tuple[int, int, str]):
    rows = [
        dict(
            file_id=file_id,
            feed="national",
            received_at=datetime(2025, 7, day),
            csv_text=text,
        )
        for file_id, day, text in files
    ]
    return made_up.make_dataframe(spark, "station_files", rows)


def test_load_is_idempotent_with_backdated_duplicate(spark, tmp_path):
    loader = FileLoader(spark, str(tmp_path))
    text = "nom_station\na\nb\n"
    loader.load(deliveries(spark, (7, 5, text)))
    for _ in range(2):
        loader.load(deliveries(spark, (7, 5, text), (3, 1, text)))
    ledger_df = loader.ledger().select("file_id", "status", "copy_of", "run_no")
    assert_same_rows(ledger_df, [(7, "loaded", None, 1), (3, "resent", 7, 2)])
    assert_same_rows(loader.records().select("nom_station"), [("a",), ("b",)])


def test_retry_after_failed_ledger_write_creates_no_duplicates(
    spark, tmp_path, monkeypatch
):
    loader = FileLoader(spark, str(tmp_path))
    df = deliveries(spark, (1, 1, "nom_station\na\n"))
    original_parquet = DataFrameWriter.parquet

    def fail_on_ledger(writer, path):
        if path.endswith("/ledger"):
            raise ConnectionError
        original_parquet(writer, path)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(DataFrameWriter, "parquet", fail_on_ledger)
        loader.load(df)
    assert loader.ledger().isEmpty()
    loader.load(df)
    assert_same_rows(loader.records().select("file_id", "nom_station"), [(1, "a")])
