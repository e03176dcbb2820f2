"""Helpers for building row keys and joining results onto DataFrames with arbitrary schemas."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelake.functions.text import quote_identifier


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots."""
    return F.col(quote_identifier(name))


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with an empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a key that sorts by id and uses a text hash to disambiguate duplicate or null ids."""
    return F.struct(
        column(id_column).alias("id"),
        F.xxhash64(text_or_empty(text_column)).alias("hash"),
    )


def content_key(*values: Column) -> Column:
    """Hash the values into a 128-bit key."""
    return F.struct(
        *[F.xxhash64(F.lit(half), *values).alias(half) for half in ("high", "low")]
    )


def is_finite_vector(vector: Column) -> Column:
    """Check that an array is non-null and contains only finite numbers."""
    all_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    return F.coalesce(all_finite, F.lit(False))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column_name.lower() for column_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Mark ``df`` as the build side of a shuffle hash join.

    Use this when the smaller side has unique keys but still grows with the corpus. It is hashed one
    partition at a time, which avoids both broadcasting it and sorting the larger side.
    """
    return df.hint("shuffle_hash")


def join_results(
    df: DataFrame,
    key: Column,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``results`` on ``key`` and add or replace the columns returned by ``build_columns``.

    ``build_columns`` receives the matching result row as a struct, which is null if there is no match.
    """
    left_key, right_key, result_column = (
        unique_column_name(df, name) for name in ("own_key", "other_key", "found")
    )
    values = F.struct(*[name for name in results.columns if name != "key"])
    lookup = hint_shuffle_hash(
        results.select(F.col("key").alias(right_key), values.alias(result_column))
    )
    joined = df.withColumn(left_key, key).join(
        lookup, F.col(left_key) == F.col(right_key), "left"
    )
    return joined.withColumns(build_columns(F.col(result_column))).drop(
        left_key, right_key, result_column
    )
