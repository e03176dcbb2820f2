"""Exact substring deduplication: remove long repeated byte strings using sharded suffix arrays.

1. Split texts into fragments so that identical windows have the same anchor. Only fragment
   locations and hashes are shuffled. A fragment with a unique anchor cannot contain a repeat.
2. Deduplicate identical fragments, however many documents contain them; all their windows repeat.
3. Partition the rest into shards by anchor, and suffix-sort each shard by external induced sorting.
   A window repeats if its suffix shares a window-length prefix with an adjacent suffix.
4. Merge the repeated spans and remove them from their documents.

A skewed anchor, with too many distinct fragments for one shard, is exploded into individual windows
that are grouped by content. Outside the suffix arrays, equality is determined by two 64-bit hashes.
"""

import math
from collections.abc import Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelake.errors import ConfigurationError
from chargelake.llm.anchors import split_into_fragments
from chargelake.llm.arrays import (
    byte_slices,
    byte_view,
    lengths_to_offsets,
    is_run_start,
)
from chargelake.llm.external import PagedArray, PriorityQueue, SpillSpace
from chargelake.llm.induced_sorting import iter_sorted_suffixes, with_previous
from chargelake.llm.rows import (
    content_key,
    document_key,
    hint_shuffle_hash,
    text_or_empty,
    join_results,
)
from chargelake.llm.runtime import Store, working_tables
from chargelake.operators.frames import join_null_safe, with_group_totals
from chargelake.shipping import ship_package
from chargelake.sources.scratch import new_scratch_path, stored

# In a shard's text, 0 is the end sentinel and 1 is the separator after each fragment.
_SEPARATOR, _FIRST_BYTE = 1, 2
_MIN_SHARD_BYTES = 2**18
_POSITION_DTYPE = np.dtype([("key", np.int64)])


@dataclass(frozen=True)
class ShardSettings:
    """Target shard size, maximum size per anchor, and per-task page memory, all in bytes."""

    usual_bytes: int = 4 * 2**20
    anchor_bytes: int = 16 * 2**20
    memory_bytes: int = 96 * 2**20


def remove_repeated_substrings(
    docs: DataFrame,
    window: int = 400,
    whole_characters: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
    shards: ShardSettings = ShardSettings(),
) -> DataFrame:
    """Add ``removed_spans`` (``start`` and ``end``) and ``kept_bytes`` for each UTF-8 text.

    A byte is removed if it lies in a substring of ``window`` bytes that also occurs elsewhere,
    including same-document and overlapping occurrences. Repeats are detected on the original input
    and never cross document boundaries. All occurrences are removed, and spans are maximal. With
    ``whole_characters``, spans are extended to character boundaries so the output is valid UTF-8.

    Null text is treated as empty, and text shorter than the window is unchanged. Long texts are
    distributed across all shards. Duplicate rows count as repeats of each other, and ids may be
    null or non-unique. All rows and other columns are preserved; existing columns named like an
    output column are overwritten. Empty input produces empty output. Pages that exceed a task's
    memory spill to the shared checkpoint directory.
    """
    if window < 1:
        raise ConfigurationError(f"a window needs at least 1 byte, not {window}")
    ship_package(docs.sparkSession)
    key = document_key(id_column, text_column)
    text = text_or_empty(text_column)
    with working_tables(docs.sparkSession) as store:
        texts = docs.select(key.alias("key"), text.alias("text"))
        spans = _find_repeated_spans(texts, window, shards, store)
        spans_by_doc = spans.groupBy("key").agg(
            F.collect_set(F.struct("start", "size")).alias("spans")
        )
        spans_by_doc = stored(spans_by_doc, "repeats")

    @F.arrow_udf(
        "removed_spans array<struct<start: long, end: long>>, kept_bytes binary"
    )
    def remove_spans_udf(values: pa.Array, span_lists: pa.Array) -> pa.Array:
        return _remove_spans(values, span_lists, whole_characters)

    def build_columns(repeats: Column) -> dict[str, Column]:
        result = remove_spans_udf(text, repeats["spans"])
        return {name: result[name] for name in ("removed_spans", "kept_bytes")}

    return join_results(docs, key, spans_by_doc, build_columns)


def find_repeated_windows(
    fragments: Iterable[pa.Array], window: int, space: SpillSpace
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the fragment indices, starts and sizes of the runs of repeated windows in a shard."""
    text = PagedArray(space, np.uint16)
    sizes = [np.empty(0, np.int64)]
    for batch in fragments:
        data, offsets = byte_view(batch)
        text.extend(np.insert(data + np.uint16(_FIRST_BYTE), offsets[1:], _SEPARATOR))
        sizes.append(np.diff(offsets) + 1)
    text.end_with(0)
    fragment_offsets = lengths_to_offsets(np.concatenate(sizes))
    position_queue = PriorityQueue(space)
    for block, previous in with_previous(iter_sorted_suffixes(text, space, window)):
        is_repeat = block["common"] >= window
        matches = [
            block["position"][is_repeat],
            previous["position"][is_repeat & is_run_start(is_repeat)],
        ]
        position_queue.push_sorted(
            np.sort(np.concatenate(matches)).astype(np.int64).view(_POSITION_DTYPE)
        )
    for block in position_queue.drain():
        fragment_idx = np.searchsorted(fragment_offsets, block["key"], "right") - 1
        in_bounds = block["key"] + window < fragment_offsets[fragment_idx + 1]
        positions = block["key"][in_bounds]
        fragment_idx = fragment_idx[in_bounds]
        runs = np.flatnonzero(is_run_start(positions - np.arange(len(positions))))
        starts = positions[runs] - fragment_offsets[fragment_idx[runs]]
        yield fragment_idx[runs], starts, np.diff(
            runs, append=len(positions)
        ) + window - 1


def _find_repeated_spans(
    texts: DataFrame, window: int, shards: ShardSettings, store: Store
) -> DataFrame:
    """Return spans (``key``, ``start``, ``size``) that together cover all repeated windows."""
    locations = store(_locate_fragments(texts, window), "fragments")
    shared_anchors = hint_shuffle_hash(
        locations.groupBy("anchor").count().filter("count > 1").drop("count")
    )
    locations = store(
        join_null_safe(locations, shared_anchors, ["anchor"]), "shared-fragments"
    )
    first = F.min(F.struct("key", "start", "size")).alias("first")
    distinct = locations.groupBy("anchor", "digest").agg(
        first, (F.count("*") > 1).alias("copied")
    )
    distinct = store(
        distinct.select("anchor", "digest", "copied", "first.*"), "distinct-fragments"
    )
    duplicates = locations.join(
        distinct.filter("copied"), ["anchor", "digest"], "left_semi"
    )

    anchor_flags = {
        "settled": F.every("copied"),
        "crowded": F.sum("size") > shards.anchor_bytes,
    }
    unresolved = with_group_totals(distinct, "anchor", **anchor_flags).filter(
        "NOT settled"
    )
    unresolved = store(unresolved.drop("digest", "settled"), "unsettled-fragments")
    bytes_by_skew = dict(unresolved.groupBy("crowded").sum("size").collect())
    fragments = store(_with_fragment_bytes(unresolved, texts), "fragment-bytes")
    spans = _sort_shards(
        fragments.filter("NOT crowded"), bytes_by_skew.get(False, 0), window, shards
    )
    if True in bytes_by_skew:
        spans = spans.unionByName(
            _aggregate_skewed_windows(fragments.filter("crowded"), window)
        )
    return spans.unionByName(duplicates.select(spans.columns))


def _locate_fragments(texts: DataFrame, window: int) -> DataFrame:
    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_idx, *fields = split_into_fragments(*byte_view(batch["text"]), window)
            yield pa.record_batch([batch["key"].take(text_idx), *fields], schema.names)

    schema = texts.selectExpr(
        "key", "0L start", "0L size", "0L anchor", "0L digest"
    ).schema
    return texts.mapInArrow(split_texts, schema)


def _with_fragment_bytes(locations: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the ``bytes`` of each fragment, reading each text once for all of its fragments."""
    fields = [name for name in locations.columns if name != "key"]
    locations_by_doc = locations.groupBy("key").agg(
        F.collect_list(F.struct(*fields)).alias("places")
    )

    def extract_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = byte_view(batch["text"])
            text_idx, starts, ends = _absolute_spans(batch["places"], offsets)
            contents = pa.array(
                [data[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()
            )
            metadata = pc.list_flatten(batch["places"]).flatten()
            yield pa.record_batch(
                [batch["key"].take(text_idx), *metadata, contents], schema.names
            )

    schema = locations.select("key", *fields, F.lit(b"").alias("bytes")).schema
    return join_null_safe(
        texts, hint_shuffle_hash(locations_by_doc), ["key"]
    ).mapInArrow(extract_bytes, schema)


def _sort_shards(
    fragments: DataFrame, total_bytes: int, window: int, shards: ShardSettings
) -> DataFrame:
    spark = fragments.sparkSession
    parallelism = min(
        spark.sparkContext.defaultParallelism, 1 + total_bytes // _MIN_SHARD_BYTES
    )
    num_shards = max(math.ceil(total_bytes / shards.usual_bytes), parallelism)
    spill_dir = new_scratch_path(spark, "suffix-pages")

    def sort_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        metadata_batches: list[pa.RecordBatch] = []

        def iter_fragments() -> Iterator[pa.Array]:
            for batch in batches:
                # take() copies the rows, so the batch's buffers can be released.
                metadata_batches.append(
                    batch.select(["key", "start", "copied"]).take(np.arange(len(batch)))
                )
                yield batch["bytes"]

        with closing(SpillSpace(spill_dir, shards.memory_bytes)) as space:
            for fragment_idx, starts, sizes in find_repeated_windows(
                iter_fragments(), window, space
            ):
                metadata = pa.Table.from_batches(metadata_batches).take(fragment_idx)
                columns = [
                    metadata["key"],
                    metadata["start"].to_numpy() + starts,
                    sizes,
                ]
                new_spans = pa.table(columns, schema.names).filter(
                    pc.invert(metadata["copied"])
                )
                yield from new_spans.to_batches()

    schema = fragments.select("key", "start", "size").schema
    return fragments.repartition(num_shards, "anchor").mapInArrow(sort_shard, schema)


def _aggregate_skewed_windows(fragments: DataFrame, window: int) -> DataFrame:
    """Find the repeated windows of skewed anchors, grouping by content to avoid anchor skew."""
    shifted = fragments.withColumn(
        "shift", F.expr(f"explode(sequence(0, size - {window}))")
    )
    windows = shifted.select(
        content_key(F.expr(f"substring(bytes, shift + 1, {window})")).alias("content"),
        "key",
        F.expr("start + shift").alias("start"),
        F.lit(window).cast("long").alias("size"),
    )
    repeated = windows.groupBy("content").count().filter("count > 1").drop("count")
    return join_null_safe(windows, repeated, ["content"]).drop("content")


def _absolute_spans(
    span_lists: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's text index and its start and end offsets in the concatenated bytes."""
    counts = pc.fill_null(pc.list_value_length(span_lists), 0).to_numpy()
    spans = pc.list_flatten(span_lists)
    text_idx = np.repeat(np.arange(len(counts)), counts)
    starts = offsets[text_idx] + spans.field("start").to_numpy()
    return text_idx, starts, starts + spans.field("size").to_numpy()


def _remove_spans(
    values: pa.Array, span_lists: pa.Array, whole_characters: bool
) -> pa.Array:
    data, offsets = byte_view(values)
    text_idx, starts, ends = _absolute_spans(span_lists, offsets)
    for _ in range(3 * whole_characters):
        starts -= (starts > offsets[text_idx]) & _is_continuation_byte(data, starts)
        ends += (ends < offsets[text_idx + 1]) & _is_continuation_byte(data, ends)
    order = np.argsort(starts)
    text_idx = text_idx[order]
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    is_new_span = is_run_start(text_idx) | (starts > np.roll(ends, 1))
    text_idx = text_idx[is_new_span]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]

    span_offsets = np.searchsorted(text_idx, np.arange(len(values) + 1))
    bounds = [starts - offsets[text_idx], ends - offsets[text_idx]]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    splits = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    kept_data, _ = byte_view(
        byte_slices(data, splits).take(np.arange(0, len(splits) - 1, 2))
    )
    kept_bytes = byte_slices(
        kept_data, offsets - lengths_to_offsets(ends - starts)[span_offsets]
    ).cast(pa.binary())
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(span_offsets, spans), kept_bytes],
        ["removed_spans", "kept_bytes"],
    )


def _is_continuation_byte(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return data.take(positions, mode="clip") & 0xC0 == 0x80
