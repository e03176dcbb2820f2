"""Tests that delimited file parsing is independent of split and block boundaries.

The test files are synthetic, and many are deliberately malformed.
"""

import csv
import io
import math
import random
import re
from datetime import date, datetime
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql.types import StructType
from chargelake.operators.frames import create_literal_df
from chargelake.session import session_settings
from chargelake.sources import records

INTEGER_SCHEMA = StructType().add("n", "integer")
DIRTY_SCHEMA = (
    StructType().add("at", "timestamp_ntz").add("kw", "double").add("day", "date")
)
DIRTY_FILE = (
    "\ufeff\r\nnote,at,kw,day\r\n"
    'screen 7" wide,2025-06-16T10:54:10.123000+00:00,22f,0000-01-01\n'
    '"l1\r\nl2",2025-03-30T02:30:00Z,inf,2024-02-29\r\n'
    "\n"
    'x""y,2025-06-16T00:30:00+02:00,7.4,\r\n'
    '"x""y\n\n,""",2025-03-30 02:30:00,,"",surplus\n'
    '"a"b"c,16/06/2025 10:54\n'
    "é\rè￿,2025-02-30T00:00:00Z,1,2025-06-17"
)
DIRTY_ROWS = [
    ('screen 7" wide', datetime(2025, 6, 16, 10, 54, 10, 123000), None, None),
    ("l1\r\nl2", datetime(2025, 3, 30, 2, 30), math.inf, date(2024, 2, 29)),
    ('x""y', datetime(2025, 6, 15, 22, 30), 7.4, None),
    ('x"y\n\n,"', datetime(2025, 3, 30, 2, 30), None, None),
    ('"a"b"c', None, None, None),
    ("é\rè￿", None, 1.0, date(2025, 6, 17)),
]


def write_text_file(directory: Path, text: str, filename: str = "delivery.csv") -> str:
    (directory / filename).write_bytes(text.encode())
    return str(directory / filename)


def override_split_size(spark, split_bytes: int):
    return session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    )


def make_text_blocks_df(spark, files: dict[str, str], max_block_size: int):
    rng, rows = random.Random(max_block_size), []
    for name, text in files.items():
        offsets = [0]
        while offsets[-1] < len(text):
            offsets.append(offsets[-1] + rng.randint(0, max_block_size))
        rows += [
            (name, 7 * n - 50, text[a:b]) for n, (a, b) in enumerate(pairwise(offsets))
        ]
    return create_literal_df(
        spark, rng.sample(rows, len(rows)), "file string, start long, text string"
    )


@pytest.mark.parametrize("split_bytes", [100, 2**27])
def test_record_exceeding_max_size_raises(spark, tmp_path, split_bytes):
    path = write_text_file(tmp_path, 'n\n1\n"' + "long\n" * 100 + '"\n2\n')
    with override_split_size(spark, split_bytes), pytest.raises(
        Exception, match="over 400 bytes"
    ):
        lines_df = records.read_file_lines(spark, path)
        records.parse_records(lines_df, ",", max_record_bytes=400).data.collect()
