"""Detect record boundaries in delimited files that are read in parallel.

A task cannot know whether its file split starts inside a quoted field. The first pass therefore
parses each split speculatively from both quote states, keeping only the end state and the two
boundary fragments. Propagating those states through the file resolves each split's start state. The
second pass then parses each split's records locally, and only the boundary fragments are shuffled
for reassembly.

See Ge, Li, Eilebrecht, Chandramouli and Kossmann, "Speculative distributed CSV data parsing for big
data analytics", SIGMOD 2019.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chargelake.errors import MalformedFileError
from chargelake.functions import csv_text
from chargelake.operators.series import Series, earlier_max, earlier_sum
from chargelake.shipping import ship_package
from chargelake.sources.scratch import checkpoint, stored

MAX_RECORD_BYTES = 16 * 2**20

# These columns identify a line's split. The lines of a split are contiguous and in order.
_SPLIT_KEY = ["file", "start", "part"]
_SPLITS_OF_FILE = Series(_SPLIT_KEY[:1], _SPLIT_KEY[1:])
_SPLIT_BOUNDARY_TYPE = pa.struct(
    {
        "head": pa.binary(),
        "tail": pa.binary(),
        "has_head": pa.bool_(),
        "ends_open": pa.bool_(),
    }
)
_SPLIT_KEY_TYPES = dict(zip(_SPLIT_KEY, [pa.string(), pa.int64(), pa.int32()]))
_SPLIT_SUMMARY_SCHEMA = pa.schema(
    _SPLIT_KEY_TYPES | {"closed": _SPLIT_BOUNDARY_TYPE, "open": _SPLIT_BOUNDARY_TYPE}
)
_CANDIDATE_RECORDS_SCHEMA = pa.schema(
    _SPLIT_KEY_TYPES | {"closed": pa.binary(), "open": pa.binary()}
)
_RECORD_TOO_LONG_MESSAGE = " has a record of over {} bytes; is a quote left open?"
_OUTPUT_BATCH_BYTES = 4 * 2**20
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
_PARALLELISM_CONF = "spark.sql.leafNodeDefaultParallelism"


class Records(NamedTuple):
    """Header records (``text``) and data records (``text``, ``is_whole``)."""

    headers: DataFrame
    data: DataFrame


def read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a file or folder, with splits that stay the same across actions."""
    reader = _with_fixed_splits(spark).read
    lines = reader.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS start",
        "0 AS part",
        "make_valid_utf8(value) AS text",
    )
    # A union uses its left side's session, so everything but the scan runs in the caller's session.
    return spark.createDataFrame([], lines.schema).limit(0).union(lines)


def split_blocks_into_lines(
    blocks: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Split the ``text`` blocks of each ``file``, ordered by ``start``, into lines.

    Block boundaries may fall anywhere. Lines within a block are not shuffled. A line that spans
    blocks is reassembled into its own split, ordered before the block in which it ends.
    """
    text, lines = F.col("text"), F.col("lines")
    boundaries = blocks.withColumn("part", F.lit(0)).select(
        *_SPLIT_KEY,
        F.substring_index(text, "\n", 1).alias("head"),
        F.substring_index(text, "\n", -1).alias("tail"),
        text.contains("\n").alias("has_head"),
    )
    boundaries = _SPLITS_OF_FILE.split(checkpoint(boundaries))
    boundary_lines = _concat_fragments(
        _extract_fragments(boundaries, max_record_bytes, keep_unended=True)
    )
    without_bom = F.when(
        F.col("number") == 0, csv_text.without_byte_order_mark(text)
    ).otherwise(text)
    inner_lines = F.explode(F.slice(lines, 2, F.greatest(F.size(lines) - 2, F.lit(0))))
    blocks_with_lines = blocks.withColumns(
        {"part": F.lit(0), "lines": F.split(text, "\n")}
    )
    return blocks_with_lines.select(*_SPLIT_KEY, inner_lines.alias("text")).union(
        boundary_lines.select(
            "file", "start", F.when(F.col("is_whole"), -1).otherwise(1), without_bom
        )
    )


def parse_records(
    lines: DataFrame,
    delimiter: str,
    keep_unclosed: bool = False,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> Records:
    """Parse the output of ``read_file_lines`` or ``split_blocks_into_lines`` into records.

    The result is independent of split boundaries. A record ends at LF or CRLF outside quotes, and
    empty lines are skipped. A file that ends inside a quoted field raises an error, unless
    ``keep_unclosed`` is set, which returns the remainder as a record with ``is_whole`` false. A
    record longer than ``max_record_bytes`` always raises an error, before it is reassembled.
    """
    ship_package(lines.sparkSession)
    text = F.col("text")
    has_quote = F.col("text").contains('"')
    stays_in_quotes = csv_text.ends_in_open_field(F.concat(F.lit('"'), text), delimiter)
    flagged_lines = lines.select(
        *_SPLIT_KEY,
        text.cast("binary"),
        (has_quote & csv_text.ends_in_open_field(text, delimiter)).alias("opens"),
        (~has_quote | stays_in_quotes).alias("stays_open"),
    )
    splits = _SPLITS_OF_FILE.split(
        checkpoint(_summarize_splits(flagged_lines, max_record_bytes))
    )
    quoted_splits = stored(_find_splits_starting_in_quotes(splits), "open-splits")
    boundaries = splits.join(quoted_splits, _SPLIT_KEY, "left").withColumn(
        "edges", F.when(F.col("starts_open"), F.col("open")).otherwise(F.col("closed"))
    )
    fragments = _extract_fragments(
        boundaries.select("*", "edges.*"), max_record_bytes, keep_unclosed
    )
    boundary_records = _concat_fragments(fragments).withColumn(
        "text", _strip_line_ending(text)
    )
    inner_records = _parse_inner_records(flagged_lines, quoted_splits, max_record_bytes)
    inner_records = inner_records.select(
        _strip_line_ending(text.cast("string")), F.lit(True)
    )
    return Records(
        headers=boundary_records.where("number = 0").select("text"),
        data=boundary_records.where("number > 0")
        .select("text", "is_whole")
        .union(inner_records),
    )


def _with_fixed_splits(spark: SparkSession) -> SparkSession:
    """Create a session pinned to the current configuration and parallelism.

    Spark recomputes file splits for each action, using the settings of the session that opened the
    files. If the two passes used different splits, boundary records would be lost or duplicated.
    """
    pinned = spark.newSession()
    for key, value in spark.conf.getAll.items():
        is_storage_conf = not key.startswith("spark.")
        if is_storage_conf or spark.conf.isModifiable(key):
            pinned.conf.set(key, value)
    parallelism = (
        spark.conf.get(_PARALLELISM_CONF, None) or spark.sparkContext.defaultParallelism
    )
    pinned.conf.set(
        _MIN_PARTITIONS_CONF, spark.conf.get(_MIN_PARTITIONS_CONF, None) or parallelism
    )
    return pinned


class _SplitParser:
    """Parse a split from an assumed quote state. ``head`` runs up to the first record boundary."""

    def __init__(self, starts_in_quotes: bool, max_record_bytes: int) -> None:
        self._is_open = starts_in_quotes
        self._max_bytes = max_record_bytes
        self._head: bytes | None = None
        self._pending = bytearray()

    def feed(self, text: bytes, opens: bool, stays_open: bool) -> bytes | None:
        """Consume a line and return the record it completes, if any, unless that is the head."""
        if not self._is_open and text in (b"", b"\r"):
            return None
        if len(self._pending) <= self._max_bytes:
            self._pending += text + b"\n"
        self._is_open = stays_open if self._is_open else opens
        if self._is_open:
            return None
        record, self._pending = bytes(self._pending), bytearray()
        if self._head is None:
            self._head = record
            return None
        return record

    def edges(self) -> dict:
        """Return the head, incomplete tail and end state. Oversized fragments are left null."""
        fragments = {"head": self._head or b"", "tail": bytes(self._pending)}
        within_limit = {
            name: text
            for name, text in fragments.items()
            if len(text) <= self._max_bytes
        }
        return within_limit | {
            "has_head": self._head is not None,
            "ends_open": self._is_open,
        }


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Yield each split's key with the ``_SplitParser.feed`` arguments for each of its lines."""
    feed_cols = ["text", "opens", "stays_open"]

    def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        return zip(
            *(
                column.to_numpy(zero_copy_only=False).tolist()
                for column in batch.columns
            )
        )

    keyed_batches = (
        zip(
            iter_rows(batch.drop_columns(feed_cols)), iter_rows(batch.select(feed_cols))
        )
        for batch in batches
    )
    lines = chain.from_iterable(keyed_batches)
    return (
        (key, map(itemgetter(1), group)) for key, group in groupby(lines, itemgetter(0))
    )


def _summarize_splits(flagged_lines: DataFrame, max_record_bytes: int) -> DataFrame:
    """Return each split's boundaries for a start outside (``closed``) and in (``open``) quotes."""

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for key, lines in _group_by_split(batches):
            closed_parser = _SplitParser(False, max_record_bytes)
            open_parser = _SplitParser(True, max_record_bytes)
            for line in lines:
                closed_parser.feed(*line)
                open_parser.feed(*line)
            yield _to_record_batch(
                [(*key, closed_parser.edges(), open_parser.edges())],
                _SPLIT_SUMMARY_SCHEMA,
            )

    return flagged_lines.mapInArrow(
        summarize_batches, from_arrow_schema(_SPLIT_SUMMARY_SCHEMA)
    )


def _find_splits_starting_in_quotes(splits: DataFrame) -> DataFrame:
    """Return the splits that start inside a quoted field.

    A split either preserves the quote state, flips it, or resets it to a value independent of its
    start state. Each start state is therefore the last reset value with all later flips applied.
    """
    if_closed, if_open = (
        F.col(f"{name}.ends_open").cast("int") for name in ("closed", "open")
    )
    end_states = splits.withColumns({"if_closed": if_closed, "if_open": if_open})
    flip_count = earlier_sum(F.expr("int(if_closed > if_open)"))
    with_flips = _SPLITS_OF_FILE.with_running(end_states, flips=flip_count)
    reset = F.expr(
        "IF(if_closed = if_open, struct(start, part, if_open + flips AS sum), NULL)"
    )
    with_last_reset = _SPLITS_OF_FILE.with_running(
        with_flips, certain=earlier_max(reset)
    )
    starts_open = F.expr("(coalesce(certain.sum, 0) + flips) % 2 = 1")
    return with_last_reset.where(starts_open).select(
        *_SPLIT_KEY, F.lit(True).alias("starts_open")
    )


def _parse_inner_records(
    flagged_lines: DataFrame, quoted_splits: DataFrame, max_record_bytes: int
) -> DataFrame:
    """Parse the records between each split's head and tail.

    Both speculative parses run again. They converge quickly; until then, a join with the resolved
    start states selects the correct one.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, batch_bytes = [], 0
        for key, lines in _group_by_split(batches):
            closed_parser = _SplitParser(False, max_record_bytes)
            open_parser = _SplitParser(True, max_record_bytes)
            for line in lines:
                if_closed = closed_parser.feed(*line)
                if_open = open_parser.feed(*line)
                if if_closed or if_open:
                    buffer.append(
                        (
                            *key,
                            if_closed,
                            None if if_closed == if_open else if_open or b"",
                        )
                    )
                if (batch_bytes := batch_bytes + len(line[0])) > _OUTPUT_BATCH_BYTES:
                    yield _to_record_batch(buffer, _CANDIDATE_RECORDS_SCHEMA)
                    buffer, batch_bytes = [], 0
        yield _to_record_batch(buffer, _CANDIDATE_RECORDS_SCHEMA)

    candidates = flagged_lines.mapInArrow(
        parse_batches, from_arrow_schema(_CANDIDATE_RECORDS_SCHEMA)
    )
    text = F.coalesce(F.when(F.col("starts_open"), F.col("open")), F.col("closed"))
    size_error = F.raise_error(
        F.concat("file", F.lit(_RECORD_TOO_LONG_MESSAGE.format(max_record_bytes)))
    )
    validated_text = (
        F.when(F.length(text) > max_record_bytes, size_error)
        .otherwise(text)
        .alias("text")
    )
    return (
        candidates.join(quoted_splits, _SPLIT_KEY, "left")
        .where(F.length(text) > 0)
        .select(validated_text)
    )


def _extract_fragments(
    boundaries: DataFrame, max_bytes: int, keep_unended: bool
) -> DataFrame:
    """Return each head and tail fragment with the ``number`` of its record or line."""
    numbered = _SPLITS_OF_FILE.with_running(
        boundaries, ended=earlier_sum(F.expr("int(has_head)"))
    )
    unpivot = "stack(2, ended, head, true, ended + int(has_head), tail, false)"
    fragments = numbered.selectExpr(
        *_SPLIT_KEY, "has_head", f"{unpivot} AS (number, text, is_last)"
    )
    fragments = checkpoint(
        fragments.where("IF(is_last, has_head, NOT length(text) <=> 0)")
    )
    record_bytes = F.sum(F.coalesce(F.octet_length("text"), F.lit(max_bytes + 1)))
    checks = fragments.groupBy("file", "number").agg(
        (record_bytes > max_bytes).alias("is_long"), F.max("is_last").alias("is_whole")
    )
    if malformed := checks.where(
        F.col("is_long") | ~(F.col("is_whole") | keep_unended)
    ).first():
        if malformed.is_whole:
            raise MalformedFileError(
                malformed.file + _RECORD_TOO_LONG_MESSAGE.format(max_bytes)
            )
        raise MalformedFileError(f"{malformed.file} ends inside a quoted field")
    return fragments


def _concat_fragments(fragments: DataFrame) -> DataFrame:
    sorted_texts = F.sort_array(F.collect_list(F.struct(*_SPLIT_KEY[1:], "text")))[
        "text"
    ]
    return fragments.groupBy("file", "number").agg(
        F.max("start").alias("start"),
        F.array_join(sorted_texts.cast("array<string>"), "").alias("text"),
        F.max("is_last").alias("is_whole"),
    )


def _strip_line_ending(record: Column) -> Column:
    return F.left(
        record, F.length(record) - F.when(record.endswith("\r\n"), 2).otherwise(1)
    )


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))
