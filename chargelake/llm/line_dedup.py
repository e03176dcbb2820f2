"""Exact and near-duplicate line removal, without running Python on the executors.

Lines are shuffled as hashes of their content and segments. An aggregation deduplicates identical
lines to their first occurrence, and text is fetched for the edit distance join only for lines that
share a segment with another line.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelake.errors import ConfigurationError
from chargelake.llm.edit_distance import MAX_EDITS
from chargelake.llm.rows import (
    column,
    content_key,
    document_key,
    hint_shuffle_hash,
    text_or_empty,
    join_results,
)
from chargelake.llm.runtime import Store, working_tables
from chargelake.llm.segment_join import (
    TILE_LINES,
    explode_probes,
    find_near_duplicate_lines,
    with_probes,
)
from chargelake.operators.frames import join_null_safe
from chargelake.session import session_settings
from chargelake.sources.scratch import stored

_LINE_END = "\n"
# Line hash and location. Spark stores, shuffles and sorts flat columns much faster than structs.
_CONTENT = ["high", "low"]
_PLACE = ["id", "hash", "number"]
# Parquet would otherwise build a dictionary for each hash column, then fall back to plain encoding.
_NO_DICTIONARY_ENCODING = {"parquet.enable.dictionary": "false"}


def remove_repeated_lines(
    docs_df: DataFrame,
    max_edits: int = 2,
    min_length: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_lines: int = TILE_LINES,
) -> DataFrame:
    """Remove duplicate lines from each text, and add ``n_lines`` and zero-based ``removed_lines``.

    Lines are split on line feeds and ordered by document id, then line number. A line is removed
    if it equals an earlier line, or if both have at least ``min_length`` characters and are within
    ``max_edits`` of each other. Matching is against the input, so the earlier line may also be
    removed. Whitespace-only lines are always kept. Exact duplicates are detected by a 128-bit hash.

    A null text stays null and has zero lines; an empty text has one. Long texts and lines are not
    truncated. Null ids sort first, and texts with the same id are ordered by hash. Duplicate rows
    count as one document and get the same result. All rows are preserved, as are other columns
    unless a result column of the same name overwrites them. Empty input produces empty output.
    """
    if not 0 <= max_edits <= min(MAX_EDITS, min_length - 1):
        raise ConfigurationError(
            f"cannot allow {max_edits} edits in {min_length} characters"
        )
    key = document_key(id_column, text_column)
    lines = F.split(column(text_column), _LINE_END)
    texts_df = docs_df.select(
        key.alias("key"), text_or_empty(text_column).alias("text")
    )
    with working_tables(docs_df.sparkSession) as store:
        probes_df = with_probes(
            _explode_nonempty_lines(texts_df), max_edits, min_length
        ).drop("line")
        with session_settings(docs_df.sparkSession, _NO_DICTIONARY_ENCODING):
            probes_df = store(probes_df, "lines")
        exact_dups_df = store(
            _find_exact_duplicates(probes_df.filter("at_home"), store), "copied-lines"
        )
        candidates_df = _find_near_duplicate_candidates(
            explode_probes(probes_df, max_edits, [*_PLACE, "low"]), store
        )
        locations_df = join_null_safe(candidates_df, exact_dups_df, _PLACE, "left_anti")
        line_numbers_df = store(
            _group_line_numbers_by_text(locations_df), "suspect-places"
        )
        candidate_lines_df = store(
            _lookup_lines(texts_df.join(hint_shuffle_hash(line_numbers_df), "key")),
            "suspect-lines",
        )
        near_dups_df = find_near_duplicate_lines(
            candidate_lines_df, max_edits, min_length, store, tile_lines
        )
        removed_df = stored(
            _group_line_numbers_by_text(
                exact_dups_df.union(near_dups_df.select("place.*"))
            ),
            "removed-lines",
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        removed_line_numbers = F.coalesce(
            result["numbers"], F.array().cast("array<int>")
        )
        deduplicated_text = _drop_lines(lines, removed_line_numbers)
        return {
            text_column: F.when(result.isNull(), column(text_column)).otherwise(
                deduplicated_text
            ),
            "n_lines": F.coalesce(F.array_size(lines), F.lit(0)),
            "removed_lines": removed_line_numbers,
        }

    return join_results(docs_df, key, removed_df, build_output_columns)


def _explode_nonempty_lines(texts_df: DataFrame) -> DataFrame:
    lines_df = texts_df.select(
        "key", F.posexplode(F.split("text", _LINE_END)).alias("number", "line")
    )
    nonblank_df = lines_df.filter(
        (F.ascii("line") > ord(" ")) | F.col("line").rlike(r"\S")
    )
    hashed_df = nonblank_df.withColumn("content", content_key(F.col("line")))
    return hashed_df.select("key.*", "number", "content.*", "line")


def _find_exact_duplicates(lines_df: DataFrame, store: Store) -> DataFrame:
    """Return the location of each line that exactly duplicates an earlier one.

    Finding the first occurrence needs a sort but counting does not, so unique lines are filtered
    out first.
    """
    counts_df = lines_df.groupBy("low").count()
    dup_hashes_df = store(
        counts_df.filter("count > 1").select("low"), "repeated-hashes"
    )
    dups_df = lines_df.join(
        hint_shuffle_hash(dup_hashes_df), "low", "left_semi"
    ).select(*_CONTENT, *_PLACE)
    dups_df = store(dups_df, "repeated-lines")
    location = F.struct(*_PLACE)
    first_seen_df = hint_shuffle_hash(
        dups_df.groupBy(_CONTENT).agg(F.min(location).alias("first"))
    )
    return (
        join_null_safe(dups_df, first_seen_df, _CONTENT)
        .filter(location != F.col("first"))
        .select(_PLACE)
    )


def _find_near_duplicate_candidates(probes_df: DataFrame, store: Store) -> DataFrame:
    """Return the location of each line that shares an indexed bucket with a different line."""
    is_shared = F.expr("any(indexed) AND min(low) < max(low)").alias("is_shared")
    shared_buckets_df = store(
        probes_df.groupBy("bucket").agg(is_shared).filter("is_shared"), "buckets"
    )
    return probes_df.join(
        hint_shuffle_hash(shared_buckets_df), "bucket", "left_semi"
    ).select(_PLACE)


def _group_line_numbers_by_text(locations_df: DataFrame) -> DataFrame:
    line_numbers = F.sort_array(F.collect_set("number")).alias("numbers")
    return (
        locations_df.groupBy("id", "hash")
        .agg(line_numbers)
        .selectExpr("struct(id, hash) key", "numbers")
    )


def _lookup_lines(texts_df: DataFrame) -> DataFrame:
    """Return ``place`` and ``line`` for each entry in ``numbers``, splitting each text once."""
    selected_lines = _select_lines(
        F.split("text", _LINE_END), lambda _: F.col("numbers")
    )
    lines_df = texts_df.select(
        "key", F.inline(F.arrays_zip("numbers", selected_lines.alias("line")))
    )
    return lines_df.selectExpr(
        "struct(key.*, numbers AS number) AS place", "line"
    ).distinct()


def _drop_lines(lines: Column, line_numbers: Column) -> Column:
    remaining_lines = _select_lines(
        lines, lambda n: F.array_except(F.sequence(F.lit(0), n - 1), line_numbers)
    )
    return F.array_join(remaining_lines, _LINE_END)


def _select_lines(lines: Column, get_indices: Callable[[Column], Column]) -> Column:
    """Select the lines at ``get_indices(line_count)``, evaluating ``lines`` only once."""

    def select_by_index(all_lines: Column) -> Column:
        return F.transform(
            get_indices(F.size(all_lines)), lambda index: all_lines[index]
        )

    return F.flatten(F.transform(F.array(lines), select_by_index))
