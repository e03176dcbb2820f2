"""Partition-based edit-distance join of lines, using only DataFrame and SQL functions.

If a line is split into ``max_edits + 1`` segments, any line within ``max_edits`` of it contains one
segment unchanged, shifted by at most the number of edits before or after it. Each line's segments
are indexed by line length, and each line probes the index with the few substrings that could be
segments of a near duplicate. Entries are bucketed by length, segment number and segment text.

See Li, Deng, Wang and Feng, "Pass-Join: a partition-based method for similarity joins", 2011.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargelake.llm.edit_distance import character_parity, within_edit_distance
from chargelake.llm.runtime import Store
from chargelake.operators.frames import join_null_safe

TILE_LINES = 2048

_SAMPLED_LINES = 256


def with_probes(lines: DataFrame, max_edits: int, min_length: int) -> DataFrame:
    """Return one row per ``line`` and probed index, with a column for each probed bucket.

    Lengths with the same four most significant bits are segmented identically and share an index,
    so most lines probe only one. ``at_home`` is true for exactly one row per line: the one for the
    index of its own length. A line shorter than ``min_length`` characters has only that row, with
    every bucket null.
    """
    length_deltas = range(-max_edits, max_edits + 1)
    nearby_classes = ", ".join(
        _length_class(f"greatest(chars + {delta}, {min_length})")
        for delta in length_deltas
    )
    classes = (
        f"IF(chars >= {min_length}, array_distinct(array({nearby_classes})), NULL)"
    )
    buckets = [
        f"IF(class IS NULL, NULL, {_probe_bucket(segment, shift, max_edits)}) AS probe_{i}"
        for i, (segment, shift) in enumerate(_probe_shifts(max_edits))
    ]
    # Use rows and columns instead of higher-order array functions to stay in whole-stage codegen.
    return (
        lines.selectExpr("*", "length(line) AS chars", "binary(line) AS bytes")
        .selectExpr("*", f"explode_outer({classes}) AS class")
        .withColumn("width", F.expr(f"int(class DIV {max_edits + 1})"))
        .withColumn(
            "at_home", F.expr(f"class IS NULL OR class = {_length_class('chars')}")
        )
        .selectExpr(*lines.columns, "at_home", *buckets)
    )


def explode_probes(
    probes: DataFrame, max_edits: int, columns: Sequence[str]
) -> DataFrame:
    """Unpivot probes into ``columns``, ``bucket`` and whether the line is ``indexed`` there."""
    entries = [
        f"probe_{i}, {'false' if shift else 'at_home'}"
        for i, (_, shift) in enumerate(_probe_shifts(max_edits))
    ]
    stack_expr = f"stack({len(entries)}, {', '.join(entries)}) AS (bucket, indexed)"
    return probes.filter("probe_0 IS NOT NULL").selectExpr(*columns, stack_expr)


def find_near_duplicate_lines(
    lines: DataFrame,
    max_edits: int,
    min_length: int,
    store: Store,
    tile_lines: int = TILE_LINES,
) -> DataFrame:
    """Return the ``place`` of each distinct ``line`` within ``max_edits`` of an earlier line.

    Lines are ordered by ``place``. A semi join stops at each line's first match, so pairs are never
    materialised. Buckets larger than ``tile_lines`` are split for as long as that saves
    comparisons, then salted into tiles of that size.
    """
    with_parity = lines.withColumn("parity", F.expr(character_parity("line")))
    entries = explode_probes(
        with_probes(with_parity, max_edits, min_length), max_edits, with_parity.columns
    )
    entries = new_entries = store(
        _with_bucket_sizes(entries).filter("probes > 1"), "segments"
    )
    while not (skewed := new_entries.filter(F.col("probes") > tile_lines)).isEmpty():
        split_entries = store(
            _with_bucket_sizes(_split_skewed_buckets(skewed, max_edits, store)),
            "segments",
        )
        to_split = store(_find_buckets_worth_splitting(split_entries), "buckets")
        new_entries = split_entries.filter("probes > 1").join(
            to_split.toDF("parent"), "parent", "left_semi"
        )
        new_entries = new_entries.select(entries.columns)
        entries = entries.join(to_split, "bucket", "left_anti").unionByName(new_entries)

    num_tiles = F.ceil(F.col("probes") / tile_lines)
    salt = F.pmod(F.xxhash64("place"), num_tiles)
    all_salts = F.explode(F.sequence(F.lit(0), num_tiles - 1))
    probe_side = entries.select("*", salt.alias("across"), all_salts.alias("down"))
    index_side = entries.filter("indexed").select(
        "*", all_salts.alias("across"), salt.alias("down")
    )
    join_condition = f"""
        own.bucket = other.bucket AND own.across = other.across AND own.down = other.down
        AND CASE WHEN bit_count(own.parity ^ other.parity) <= {2 * max_edits}
                 AND other.place < own.place
            THEN {within_edit_distance("own.line", "other.line", max_edits)} END"""
    duplicates = probe_side.alias("own").join(
        index_side.alias("other"), F.expr(join_condition), "left_semi"
    )
    return duplicates.select("place")


def _length_class(length: str) -> str:
    return f"({length} & shiftleft(-1, greatest(int(log2({length} + 0.5D)) - 3, 0)))"


def _probe_shifts(max_edits: int) -> list[tuple[int, int]]:
    """Return the ``(segment, shift)`` pairs to probe.

    For at least one unchanged segment, the number of edits on each side is at most the number of
    segments on that side, which bounds its shift.
    """
    max_shifts = enumerate(
        min(before, max_edits - before) for before in range(max_edits + 1)
    )
    return [
        (segment, shift)
        for segment, limit in max_shifts
        for shift in range(-limit, limit + 1)
    ]


def _probe_bucket(segment: int, shift: int, max_edits: int) -> str:
    """Build the SQL for a probe's bucket key from the length ``class`` and segment ``width``.

    The first half of the segments run contiguously from the start of the line, and the rest from
    its end.
    """
    after = max_edits - segment
    start = f"{segment} * width" if segment <= after else f"chars - {after + 1} * width"
    span = f"{start} + {shift + 1}, width"
    # Indexing by character scans from the line start, so slice bytes if all are single-byte.
    text = f"IF(chars = length(bytes), substring(bytes, {span}), binary(substring(line, {span})))"
    return f"xxhash64(class, {segment}, {text})"


def _with_bucket_sizes(entries: DataFrame) -> DataFrame:
    """Add per-bucket ``probes`` and indexed ``members`` counts; drop buckets with no members."""
    totals = [F.count("*").alias("probes"), F.count_if("indexed").alias("members")]
    sizes = entries.groupBy("bucket").agg(*totals).filter("members > 0")
    return join_null_safe(entries, sizes, ["bucket"])


def _split_skewed_buckets(skewed: DataFrame, max_edits: int, store: Store) -> DataFrame:
    """Rebucket skewed entries on new segments, recording the original bucket as ``parent``.

    Lines from the same template share all but one of their equal-width segments. Any
    non-overlapping segments are valid, so the new ones divide up the positions that vary. Lines are
    padded equally, which preserves edit distances, so that every segment fits within every line.
    """
    segments = store(_choose_balanced_segments(skewed, max_edits + 1), "cuts")
    text = (
        "substring(concat(line, space(last + 1)), first + shift + 1, last - first + 1)"
    )
    return (
        join_null_safe(skewed, segments, ["bucket"])
        .selectExpr("*", "inline(segments)")
        .selectExpr("*", "explode(sequence(-segment, segment)) AS shift")
        .selectExpr(
            "place",
            "line",
            "parity",
            "bucket AS parent",
            "members AS parent_members",
            "probes AS parent_probes",
            f"xxhash64(bucket, segment, {text}) AS bucket",
            "indexed AND shift = 0 AS indexed",
        )
    )


def _choose_balanced_segments(skewed: DataFrame, num_segments: int) -> DataFrame:
    """Choose ``num_segments`` position ranges of equal entropy for each bucket, where possible.

    Entropy is estimated from a sample of lines. It affects only join performance, not the result.
    """
    sample = skewed.filter(
        f"indexed AND pmod(xxhash64(place, bucket), members) < {_SAMPLED_LINES}"
    )
    characters = sample.selectExpr(
        "bucket", "length(line) AS length", "posexplode(split(line, '')) AS (at, ch)"
    )
    entropy = F.expr("sum(count) * log(sum(count)) - sum(count * log(count))").alias(
        "variety"
    )
    position_entropy = (
        characters.groupBy("bucket", "length", "at", "ch")
        .count()
        .groupBy("bucket", "length", "at")
        .agg(entropy)
        .filter("variety > 0")
    )
    by_bucket = Window.partitionBy("bucket")
    frames = (
        by_bucket.orderBy("at"),
        by_bucket.orderBy("at").rangeBetween(0, 0),
        by_bucket,
    )
    cumulative, current, total = (F.sum("variety").over(frame) for frame in frames)
    segment = ((cumulative - current / 2) / total * num_segments).cast("int")
    return (
        position_entropy.withColumn("segment", segment)
        .groupBy("bucket", "segment")
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
        .groupBy("bucket")
        .agg(F.collect_list(F.struct("segment", "first", "last")).alias("segments"))
        .filter(F.size("segments") == num_segments)
    )


def _find_buckets_worth_splitting(split_entries: DataFrame) -> DataFrame:
    """Return the parent buckets that need fewer than half as many comparisons once split."""
    cost_ratio = F.sum(F.expr("members / parent_members / parent_probes")).alias(
        "share"
    )
    return (
        split_entries.groupBy("parent")
        .agg(cost_ratio)
        .filter("share < 0.5")
        .selectExpr("parent AS bucket")
    )
