"""Sharded WARC archives with byte-for-byte reproducible output.

Records are range-partitioned and sorted by URL and id. Range boundaries are sampled by content hash
instead of by Spark's sampler, so shards do not depend on input order or partitioning. Payloads are
shuffled only once: revisits are identified from digests and added to the same shuffle as small
marker rows that sort immediately before their pages.

Each task writes to a temporary file and renames it on completion. Retries write identical bytes,
so it does not matter which attempt finishes last. The archive is valid only once Spark has
committed its manifest, and readers open only the files listed there.
"""

import gzip
import hashlib
import math
import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chargelake.errors import VerificationError
from chargelake.llm.rows import column, text_or_empty
from chargelake.llm.runtime import resolve_filesystem, working_tables
from chargelake.llm.warc_records import (
    CaptureKey,
    Record,
    build_compressed_record,
    read_records,
)
from chargelake.operators.frames import join_null_safe
from chargelake.shipping import ship_package
from chargelake.sources import storage

Item = TypeVar("Item")

MANIFEST_FOLDER = "manifest"

_MANIFEST_SCHEMA = pa.schema(
    [(name, pa.string()) for name in ("file", "sha256", "first_url", "last_url")]
    + [(name, pa.int64()) for name in ("records", "bytes")]
)
_RECORD_TYPES = dict.fromkeys(("page_id", "payload_bytes", "refers_to"), pa.int64())
_RECORD_TYPES["payload"] = pa.binary()
_RECORD_SCHEMA = pa.schema(
    [(name, _RECORD_TYPES.get(name, pa.string())) for name in Record._fields]
)
_SORT_KEY_URL_BYTES = 200
_HEADER_BYTES = 500
_SAMPLES_PER_SHARD = 16
_READ_BATCH_BYTES = 8 * 2**20


@dataclass(frozen=True)
class ArchiveLayout:
    """Target shard size in uncompressed bytes, and file size limit in compressed bytes.

    ``max_shards`` caps the number of range boundaries. Once it is reached, shards grow instead.
    """

    shard_bytes: int = 32 * 2**20
    file_bytes: int = 8 * 2**20
    max_shards: int = 20_000


def write_archive(
    pages_df: DataFrame,
    folder: str,
    capture_date: str = "1970-01-01T00:00:00Z",
    revisit_bytes: int = 1000,
    layout: ArchiveLayout = ArchiveLayout(),
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one record per row, dated ``capture_date``, to a new folder and return the manifest.

    Payloads of at least ``revisit_bytes`` are deduplicated: the page with the largest id becomes a
    response record and the others become revisit records. A file exceeds its size limit only if it
    consists of a single oversized record.

    Null HTML becomes an empty payload, and a null or empty URL is written as ``about:blank``. Null
    ids compare lowest. Duplicate rows get distinct record ids and the same record type. Other
    columns are ignored, and empty input produces an empty manifest.
    """
    spark = pages_df.sparkSession
    storage.require_not_exists(spark, folder)
    ship_package(spark)
    folder, payload = storage.qualify_path(spark, folder), text_or_empty(
        html_column
    ).cast("binary")
    page_id = column(id_column).cast("long")
    url = F.make_valid_utf8(text_or_empty(url_column))
    records_df = pages_df.select(
        _sort_key(url, page_id, payload).alias("order"),
        F.struct(page_id.alias("page_id"), url.alias("url")).alias("capture"),
        payload.alias("payload"),
    )

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            entries = _write_files(
                _iter_gzip_members(shard_rows, capture_date),
                folder,
                shard,
                layout.file_bytes,
            )
            yield pa.RecordBatch.from_pylist(list(entries), _MANIFEST_SCHEMA)

    with working_tables(spark) as materialize:
        digest = F.unhex(F.sha2("payload", 256))
        size = F.length("payload").cast("long")
        metadata_df = records_df.withColumns({"digest": digest, "size": size}).drop(
            "payload"
        )
        digests_df = materialize(metadata_df, "digests")
        with_markers_df = records_df.unionByName(
            _find_revisits(digests_df, revisit_bytes), allowMissingColumns=True
        )
        sorted_df = _range_partition_and_sort(
            with_markers_df, _sample_range_boundaries(digests_df, layout)
        )
        manifest_df = sorted_df.mapInArrow(
            write_shards, from_arrow_schema(_MANIFEST_SCHEMA)
        )
        manifest_df.write.json(storage.join_path(folder, MANIFEST_FOLDER))
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest, one row per archive file. Raise if the archive was never committed."""
    manifest_path = storage.join_path(folder, MANIFEST_FOLDER)
    storage.require_exists(
        spark,
        storage.join_path(manifest_path, storage.SUCCESS_MARKER),
        "committed archive",
    )
    return spark.read.json(
        manifest_path, from_arrow_schema(_MANIFEST_SCHEMA), mode="FAILFAST"
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive as one row per ``Record``. A corrupt or truncated file fails the read."""
    ship_package(spark)
    manifest_df, folder = read_manifest(spark, folder), storage.qualify_path(
        spark, folder
    )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            records = _read_file(
                storage.join_path(folder, entry["file"]), entry["records"]
            )
            sized_records = (
                (_HEADER_BYTES + record.payload_bytes, record) for record in records
            )
            for chunk in _group_by_size_limit(sized_records, _READ_BATCH_BYTES):
                yield pa.record_batch(
                    [list(values) for values in zip(*chunk)], schema=_RECORD_SCHEMA
                )

    partitioned_by_file_df = manifest_df.repartitionByRange(
        max(manifest_df.count(), 1), "file"
    )
    return partitioned_by_file_df.mapInArrow(
        read_files, from_arrow_schema(_RECORD_SCHEMA)
    )


def _sort_key(url: Column, page_id: Column, payload: Column) -> Column:
    """Build a bounded-length binary sort key from the URL prefix, id and content hash."""
    url_prefix = F.substring(url.cast("binary"), 1, _SORT_KEY_URL_BYTES)
    tiebreaker = F.format_string(" %016x %016x", page_id, F.xxhash64(url, payload))
    return F.concat(url_prefix, tiebreaker.cast("binary"))


def _find_revisits(digests_df: DataFrame, revisit_bytes: int) -> DataFrame:
    """Return a marker row per revisit, with its sort key and the ``original`` it refers to."""
    eligible_df = digests_df.where(F.col("size") >= revisit_bytes)
    originals_df = eligible_df.groupBy("digest").agg(
        F.max("capture").alias("original"), F.count("*") > 1
    )
    duplicated_df = originals_df.toDF("digest", "original", "copied").where("copied")
    pages_df = join_null_safe(eligible_df, duplicated_df, ["digest"])
    return pages_df.where("capture <> original").select("order", "original")


def _sample_range_boundaries(
    digests_df: DataFrame, layout: ArchiveLayout
) -> list[bytes]:
    """Pick sort keys that balance bytes across shards, using a size-weighted sample of pages."""
    weight = F.col("size") + _HEADER_BYTES
    total_bytes = digests_df.agg(F.sum(weight)).first()[0] or 0
    num_shards = min(math.ceil(total_bytes / layout.shard_bytes), layout.max_shards)
    if num_shards < 2:
        return []
    sample_size = num_shards * _SAMPLES_PER_SHARD
    priority = (F.xxhash64("order") / 2.0**64 + 0.5) / weight
    sample_df = digests_df.select(priority.alias("luck"), "order").where(
        F.col("luck") < sample_size / total_bytes
    )
    keys = sorted(
        bytes(row.order)
        for row in sample_df.orderBy(sample_df.columns).take(2 * sample_size)
    )
    return sorted(
        {
            keys[len(keys) * shard // num_shards]
            for shard in range(1, num_shards)
            if keys
        }
    )


def _range_partition_and_sort(df: DataFrame, boundaries: list[bytes]) -> DataFrame:
    boundaries_bc = df.sparkSession.sparkContext.broadcast(boundaries)

    @F.arrow_udf("int")
    def assign_shard(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(boundaries_bc.value, key) for key in keys.to_pylist()],
            pa.int32(),
        )

    sharded_df = df.withColumn("shard", assign_shard("order"))
    partitioned_df = sharded_df.repartitionById(len(boundaries) + 1, "shard")
    return partitioned_df.sortWithinPartitions("order", F.isnull("original"))


def _iter_gzip_members(
    rows: Iterable[dict], capture_date: str
) -> Iterator[tuple[CaptureKey, bytes]]:
    """Yield each page's capture key and compressed record.

    Rows must be sorted, with any revisit markers immediately before their page.
    """
    for _, page_rows in groupby(rows, itemgetter("order")):
        original, copy_index = None, 0
        for row in page_rows:
            if row["original"]:
                original = CaptureKey(**row["original"])
            else:
                capture = CaptureKey(**row["capture"], copy=copy_index)
                copy_index = copy_index + 1
                yield capture, build_compressed_record(
                    capture, row["payload"], capture_date, original
                )


def _group_by_size_limit(
    sized_items: Iterable[tuple[int, Item]], limit: int
) -> Iterator[Iterator[Item]]:
    """Group consecutive items, starting a new group when the total size would exceed ``limit``."""
    group_index = group_size = 0

    def assign_group(entry: tuple[int, Item]) -> int:
        nonlocal group_index, group_size
        if group_size + entry[0] > limit:
            group_index, group_size = group_index + 1, 0
        group_size += entry[0]
        return group_index

    return (
        map(itemgetter(1), group) for _, group in groupby(sized_items, assign_group)
    )


def _write_files(
    members: Iterable[tuple[CaptureKey, bytes]],
    folder: str,
    shard: int,
    max_file_bytes: int,
) -> Iterator[dict]:
    """Write one shard's files and yield a manifest entry for each."""
    fs, root = resolve_filesystem(folder)
    fs.create_dir(root)
    sized_members = ((len(member[1]), member) for member in members)
    for file_index, file_members in enumerate(
        _group_by_size_limit(sized_members, max_file_bytes)
    ):
        file_name = f"shard-{shard:05d}-{file_index:05d}.warc.gz"
        temp_path = storage.join_path(root, f".{file_name}.{uuid.uuid4().hex}")
        checksum = hashlib.sha256()
        entry = {"file": file_name}
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            for record_count, (capture, content) in enumerate(file_members, 1):
                stream.write(content)
                checksum.update(content)
                entry.setdefault("first_url", capture.url)
                entry.update(last_url=capture.url, records=record_count)
            entry.update(bytes=stream.tell(), sha256=checksum.hexdigest())
        fs.move(temp_path, storage.join_path(root, file_name))
        yield entry


def _read_file(path: str, expected_records: int) -> Iterator[Record]:
    fs, fs_path = resolve_filesystem(path)
    record_count = 0
    with fs.open_input_stream(fs_path, compression=None) as raw, gzip.open(
        raw
    ) as stream:
        for record_count, record in enumerate(read_records(stream), 1):
            yield record
    if record_count != expected_records:
        raise VerificationError(
            f"{path} holds {record_count} records instead of {expected_records}"
        )
