"""SimHash near-duplicate detection, using the bit counts of fingerprint segments to find pairs.

Each fingerprint maps to a grid point whose coordinates are the set-bit counts of its segments.
Flipping a bit changes one count by one, so the Manhattan distance between two points is at most the
Hamming distance between their fingerprints. A range join on the grid therefore finds every matching
pair. The candidate pairs are then verified.

Points within distance ``d`` differ on at most ``d`` axes. To distribute the join, the axes are
grouped, and each choice of ``d`` free groups partitions the grid into slabs: sets of cells that
agree on all other axes. Nearby points share a slab in at least one partitioning, and within a slab
each cell is compared only with its neighbours.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelake.errors import ConfigurationError
from chargelake.llm.arrays import union_components
from chargelake.llm.rows import document_key, text_or_empty, unique_column_name
from chargelake.llm.runtime import working_tables
from chargelake.operators.components import connected_components
from chargelake.operators.frames import with_group_totals
from chargelake.shipping import ship_package
from chargelake.sources.scratch import stored

SEED = 42
BUCKET_POINTS = 32_768

_BITS = 64
_FIXED_GROUPS = 4
_HASHES_PER_BATCH = 2**15


@dataclass(frozen=True)
class SimHashSettings:
    """Shingle size in words, maximum Hamming distance of a match, and segments per fingerprint."""

    shingle_words: int = 3
    max_distance: int = 2
    segments: int = 32

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 <= self.max_distance < self.segments <= _BITS
        ):
            raise ConfigurationError(f"unusable settings: {self}")

    def segment_masks(self) -> np.ndarray:
        """Return the bit mask of each segment."""
        bounds = [
            _BITS * segment // self.segments for segment in range(self.segments + 1)
        ]
        return np.array(
            [(1 << high) - (1 << low) for low, high in pairwise(bounds)], np.uint64
        )

    def free_axes(self) -> list[list[int]]:
        """Return the axes that vary within a slab, for each partitioning of the grid."""
        num_groups = min(self.max_distance + _FIXED_GROUPS, self.segments)
        return [
            [axis for axis in range(self.segments) if axis % num_groups in free_groups]
            for free_groups in combinations(range(num_groups), self.max_distance)
        ]


def cluster_by_simhash(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the smallest id in its cluster).

    Clusters are connected components of near duplicates. Text is split on ASCII whitespace and A-Z
    is lowercased. A text with fewer words than the shingle size forms one shingle. Null or empty
    text has fingerprint 0 and is matched like any other. A bit set by exactly half of the shingles
    is 0. Long texts are not truncated.

    Returns one row per input row, including duplicates. Rows with a null id can connect a component
    but never supply its id. Other columns are ignored, and empty input produces empty output.
    """
    clustered = _assign_components(docs, settings, id_column, text_column)
    return clustered.select(
        F.col("key.id").alias(id_column),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one full row, with the smallest id, per ``cluster_by_simhash`` cluster."""
    key_column = unique_column_name(docs, "key")
    representatives = _assign_components(docs, settings, id_column, text_column).filter(
        "key = leader"
    )
    keyed = docs.withColumn(key_column, document_key(id_column, text_column))
    retained = keyed.join(
        representatives.select(F.col("key").alias(key_column)), key_column, "left_semi"
    )
    return retained.dropDuplicates([key_column]).drop(key_column)


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash fingerprint of UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    votes = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        votes += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view("<i8")[0])


def build_fingerprint_edges(
    points: DataFrame, settings: SimHashSettings, bucket_points: int = BUCKET_POINTS
) -> DataFrame:
    """Build edges ``(a, b)`` between distinct ``fingerprint`` values that connect all near matches.

    Each task self-joins a bucket of complete slabs and returns a spanning forest of its matches, so
    the number of edges does not grow quadratically with cluster size.
    """
    partitionings = settings.free_axes()
    num_buckets = max(math.ceil(points.count() / bucket_points), 1)
    masks = settings.segment_masks().view(np.int64)
    bit_counts = [
        f"bit_count(fingerprint & {mask}L) AS axis_{axis}"
        for axis, mask in enumerate(masks)
    ]
    slab_buckets = [
        _slab_bucket(settings.segments, free_axes, num_buckets)
        for free_axes in partitionings
    ]
    bucketed = points.selectExpr("fingerprint", *bit_counts).select(
        "fingerprint", F.posexplode(F.array(*slab_buckets)).alias("cut", "bucket")
    )

    def join_bucket(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        values = np.sort(table["fingerprint"].to_numpy())
        roots = np.arange(len(values))
        for left, right in _find_near_pairs(
            values.view(np.uint64), settings, partitionings[key[0].as_py()]
        ):
            union_components(roots, left, right)
        non_roots = np.flatnonzero(roots != np.arange(len(values)))
        return pa.table({"a": values[roots[non_roots]], "b": values[non_roots]})

    return bucketed.groupBy("cut", "bucket").applyInArrow(join_bucket, "a long, b long")


def _assign_components(
    docs: DataFrame, settings: SimHashSettings, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and cluster representative's key (``leader``)."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        encoded = (text.as_py() for text in texts.cast(pa.large_binary()))
        values = [compute_fingerprint(text, settings.shingle_words) for text in encoded]
        return pa.array(values, pa.int64())

    key = document_key(id_column, text_column)
    simhash = fingerprint(text_or_empty(text_column))
    with working_tables(docs.sparkSession) as store:
        fingerprints = stored(
            docs.select(key.alias("key"), simhash.alias("fingerprint")), "fingerprints"
        )
        min_key = F.min(F.struct(F.isnull("key.id").alias("nameless"), "key")).alias(
            "first"
        )
        points = fingerprints.groupBy("fingerprint").agg(
            min_key, F.count("*").alias("copies")
        )
        points = store(points, "points")
        components = connected_components(build_fingerprint_edges(points, settings))
        with_components = points.join(
            components.toDF("fingerprint", "component"), "fingerprint", "left"
        )
        clustered = with_components.filter(
            "component IS NOT NULL OR copies > 1"
        ).selectExpr(
            "fingerprint", "first", "coalesce(component, fingerprint) AS component"
        )
        with_min_key = with_group_totals(
            store(clustered, "groups"), "component", best=F.min("first")
        )
        representatives = stored(
            with_min_key.selectExpr("fingerprint", "best.key AS leader"), "leaders"
        )
    joined = fingerprints.join(representatives, "fingerprint", "left")
    return joined.withColumn("leader", F.coalesce("leader", "key"))


def _slab_bucket(num_axes: int, free_axes: Sequence[int], num_buckets: int) -> Column:
    fixed_axes = ", ".join(
        f"axis_{axis}" for axis in range(num_axes) if axis not in free_axes
    )
    return F.expr(f"pmod(xxhash64({fixed_axes}), {num_buckets})")


def _find_near_pairs(
    fingerprints: np.ndarray, settings: SimHashSettings, free_axes: list[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices of matching fingerprints in each slab, at most one pair per point per batch.

    A cell id is linear in the cell's coordinates, so each grid offset adds a constant to it.
    Ids wrap on overflow; a collision only adds candidate pairs to verify.
    """
    strides = np.random.default_rng(SEED).integers(
        2**64, size=settings.segments, dtype=np.uint64
    )
    slab_ids, local_ids = np.zeros((2, len(fingerprints)), np.uint64)
    for axis, mask in enumerate(settings.segment_masks()):
        acc = local_ids if axis in free_axes else slab_ids
        acc += np.bitwise_count(fingerprints & mask) * strides[axis]
    _, slab_idx, slab_sizes = np.unique(
        slab_ids, return_inverse=True, return_counts=True
    )
    points = np.flatnonzero(slab_sizes[slab_idx] > 1)
    cell_ids = slab_ids + local_ids
    points = points[np.argsort(cell_ids[points])]
    cells = cell_ids[points]
    bits = fingerprints[points]
    for offset in _neighbour_offsets(
        strides[free_axes].tolist(), settings.max_distance
    ):
        left = np.arange(len(cells))
        targets = cells + np.uint64(offset)
        right = np.searchsorted(cells, targets) if offset else left + 1
        while len(left):
            in_cell = (right < len(cells)) & (
                cells.take(right, mode="clip") == targets[left]
            )
            left, right = left[in_cell], right[in_cell]
            is_match = (
                np.bitwise_count(bits[left] ^ bits[right]) <= settings.max_distance
            )
            yield points[left[is_match]], points[right[is_match]]
            right = right + 1


def _neighbour_offsets(strides: list[int], radius: int) -> set[int]:
    """Return the offsets to all cells within a Manhattan radius, one per opposite pair."""
    steps, offsets = [0, *strides, *(-stride for stride in strides)], {0}
    for _ in range(radius):
        offsets = {offset + step for offset in offsets for step in steps}
    return {abs(offset) % 2**64 for offset in offsets}
