"""Deterministic deduplication to one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key, plus any ``aggregates``.

    Nulls sort lowest and strings compare by code point. The remaining columns break ties, so the
    result does not depend on input order. Using an aggregation instead of a window lets each task
    reduce a hot key to one row before the shuffle.
    """
    tie_breakers = [name for name in df.columns if name not in (*keys, *order_by)]
    max_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *tie_breakers)).alias("winner"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    columns = [name if name in keys else f"winner.{name}" for name in df.columns]
    return max_rows.selectExpr(*columns, *aggregates)
