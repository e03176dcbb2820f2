"""Group counts, ranks and top-N queries that avoid sorting all groups in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargelake.operators.frames import join_null_safe, union_with_label


def count_by(df: DataFrame, key: str) -> DataFrame:
    """Return the row ``count`` for each value of ``key``, treating null as its own group."""
    return df.groupBy(key).count()


def combine_counts(key: str, **count_dfs: DataFrame) -> DataFrame:
    """Combine (``key``, ``count``) DataFrames into one column per input, with 0 for missing keys."""
    columns = [
        F.sum(F.when(F.col("side") == name, F.col("count")).otherwise(0)).alias(name)
        for name in count_dfs
    ]
    return union_with_label(count_dfs, "side").groupBy(key).agg(*columns)


def count_desc_order(key: str) -> list[Column]:
    """Return sort expressions for ``count`` descending, then ``key`` ascending with nulls last."""
    return [F.desc("count"), F.asc_nulls_last(key)]


def get_top_rows(df: DataFrame, limit: int, *order_by: Column) -> DataFrame:
    """Return the first ``limit`` rows in the given order, prepending a 1-based ``place`` column."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(row_number.alias("place"), "*")


def with_ranks(
    groups: DataFrame, within: Sequence[str] = (), **count_columns: str
) -> DataFrame:
    """Add a rank per ``rank_name=count_column``: 1 plus the number of groups with a greater count.

    Only distinct counts are ranked. Counts that sum to N take at most sqrt(2N) + 1 values, so the
    window holds under 1.5 million values for a trillion rows, regardless of the number of groups.
    ``groups`` is read more than once; checkpoint it if it is expensive to compute.
    """
    ranked = groups
    for rank_name, count_column in count_columns.items():
        keys = [*within, count_column]
        window = Window.partitionBy(*within).orderBy(F.desc(count_column))
        rank = F.sum("tied").over(window) - F.col("tied") + 1
        tie_counts = groups.groupBy(*keys).agg(F.count("*").alias("tied"))
        ranked = join_null_safe(
            ranked, tie_counts.select(*keys, rank.cast("int").alias(rank_name)), keys
        )
    return ranked


def weighted_mode(value: Column, frequency: Column) -> Column:
    """Aggregate value counts to the most frequent non-null value, choosing the smallest on a tie."""
    sort_key = F.struct((-frequency).alias("fewest"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), sort_key))["value"]
