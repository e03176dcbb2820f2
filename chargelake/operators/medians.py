"""Exact medians per group, without collecting a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelake.operators.series import ROWS_PER_PIECE, Series, earlier_sum, later_sum
from chargelake.sources.scratch import checkpoint


def exact_medians(
    value_counts: DataFrame,
    keys: Sequence[str],
    value_column: str,
    rows_per_chunk: int = ROWS_PER_PIECE,
    **aggregates: Column,
) -> DataFrame:
    """Compute the ``median`` of each group's non-null values, plus any ``aggregates``.

    ``value_counts`` has one row per group and distinct value, with its frequency in ``count``. For
    an even number of values the median is the mean of the middle two.
    """
    frequency = F.when(F.col(value_column).isNotNull(), F.col("count"))
    series = Series(keys, [value_column], rows_per_chunk)
    cumulative_counts = series.with_running(
        series.split(checkpoint(value_counts)),
        below=earlier_sum(frequency),
        above=later_sum(frequency),
    )
    is_middle = F.abs(F.col("below") - F.col("above")) <= frequency
    return cumulative_counts.groupBy(*keys).agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
        F.avg(F.when(is_middle, F.col(value_column))).alias("median"),
    )
