"""Tests for WARC archive round trips, file contents and commit semantics."""

import gzip
import hashlib
import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from chargelake.errors import ConfigurationError, MissingInputError
from chargelake.llm import warc
from chargelake.llm.warc import ArchiveLayout, read_archive, write_archive
from chargelake.llm.warc_records import CaptureKey
from chargelake.operators.frames import create_literal_df
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.made_up import generate_text, with_colliding_columns

SMALL_LAYOUT = ArchiveLayout(shard_bytes=60_000, file_bytes=8_000)
# Synthetic pages. A third share the same URL, and every tenth page has the same payload.
PAGES = [
    (
        n,
        f"https://site.example/{n * 37 % 101 if n % 3 else 'hot'}",
        generate_text(n * (n % 10 > 0), 200),
    )
    for n in range(200)
]


def pages(spark, rows=PAGES):
    return create_literal_df(spark, rows, "page_id long, url string, html string")


def read_folder_contents(folder: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes()
        for path in sorted(folder.iterdir())
        if path.is_file()
    }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("warc") / "archive"
    write_archive(pages(spark), str(archive_dir), layout=SMALL_LAYOUT)
    return archive_dir


def test_output_is_byte_identical_regardless_of_input_order(spark, archive, tmp_path):
    write_archive(
        pages(spark, PAGES[::-1]).repartition(5),
        str(tmp_path / "again"),
        layout=SMALL_LAYOUT,
    )
    assert read_folder_contents(tmp_path / "again") == read_folder_contents(archive)


def test_files_match_manifest_and_roll_over_by_size(spark, archive):
    files = read_folder_contents(archive)
    manifest_df = warc.read_manifest(spark, str(archive))
    expected = [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    assert_same_rows(manifest_df.select("file", "bytes", "sha256"), expected)
    assert 7_000 < max(map(len, files.values())) <= SMALL_LAYOUT.file_bytes
    shard_counts = collect_tuples(
        manifest_df.groupBy(manifest_df.file.substr(1, 11)).sum("records")
    )
    assert len(shard_counts) >= 5 and max(count for _, count in shard_counts) < 60


def test_records_are_sorted_and_revisits_reference_original_response(archive):
    text = gzip.decompress(b"".join(read_folder_contents(archive).values())).decode()
    record_keys = re.findall(r"WARC-Target-URI: (.*)\r\nWARC-Page-ID: (\d+)", text)
    assert [(url, int(page_id)) for url, page_id in record_keys] == sorted(
        (url, page_id) for page_id, url, _ in PAGES
    )
    (response_id,) = set(re.findall(r"WARC-Refers-To: (.*)\r", text))
    assert (
        f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: {response_id}\r\n" in text
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    large_html = "é" * 500
    small_html = "é" * 499 + "e"
    huge_html = generate_text(1, 200_000)
    injected_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [
        (1, None, None, "about:blank", None),
        (2, "", "", "about:blank", None),
        (
            3,
            "http://a.example/é \r\nX: 1",
            injected_header,
            "http://a.example/%C3%A9%20%0D%0AX:%201",
            None,
        ),
        *[(page_id, "u", small_html, "u", None) for page_id in (4, 5)],
        *[(page_id, "u", large_html, "u", 7) for page_id in (None, -6, 4, 4)],
        *[(7, "u", large_html, "u", None)] * 2,
        (8, "u" * 9_000, huge_html, "u" * 9_000, None),
    ]
    archive_dir = str(tmp_path / "with space")
    pages_df = pages(spark, [row[:3] for row in rows])
    write_archive(with_colliding_columns(pages_df), archive_dir, layout=SMALL_LAYOUT)
    expected = []
    for page_id, _, html, url, original_id in rows:
        payload = (html or "").encode()
        record_type = "revisit" if original_id else "response"
        metadata = (
            page_id,
            url,
            record_type,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            original_id,
        )
        expected.append((*metadata, None if original_id else payload))
    records_df = read_archive(spark, archive_dir)
    assert_same_rows(records_df.drop("record_id"), expected)
    assert records_df.select("record_id").distinct().count() == len(rows)


def test_empty_input_writes_empty_archive_that_cannot_be_overwritten(spark, tmp_path):
    archive_dir = str(tmp_path / "archive")
    assert write_archive(pages(spark, []), archive_dir).isEmpty()
    assert read_archive(spark, archive_dir).isEmpty()
    with pytest.raises(ConfigurationError, match="exists already"):
        write_archive(pages(spark), archive_dir)


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    def fail_after_first_record():
        yield CaptureKey(1, "u"), b"record"
        raise ConnectionError

    with pytest.raises(ConnectionError):
        list(warc._write_files(fail_after_first_record(), str(tmp_path), 0, 100))
    assert [name[0] for name in read_folder_contents(tmp_path)] == ["."]
    with pytest.raises(MissingInputError, match="committed"):
        read_archive(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda data: data.replace(b"hello", b"jello"), "damaged"),
        (lambda _: b"", "instead of 1"),
    ],
)
def test_reading_corrupt_file_raises(spark, tmp_path, damage, complaint):
    write_archive(pages(spark, [(1, "u", "hello")]), str(tmp_path / "archive"))
    (path,) = tmp_path.glob("archive/*.warc.gz")
    path.write_bytes(gzip.compress(damage(gzip.decompress(path.read_bytes()))))
    with pytest.raises(PySparkException, match=complaint):
        read_archive(spark, str(tmp_path / "archive")).collect()
