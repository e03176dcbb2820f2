"""Helpers for creating, validating and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chargelake.errors import SchemaError
from chargelake.functions.text import quote_identifier


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise ``SchemaError`` if a column is missing; ``description`` names ``df`` in the message."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in present]
    if missing:
        raise SchemaError(f"{description} lacks the column(s) {', '.join(missing)}")


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as column metadata, with its rows embedded in the query plan."""
    struct = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct)


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames by name, prepending a ``label_column`` that identifies each row's source."""
    labelled_dfs = [
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join using null-safe equality on the join keys.

    Also use this to join a DataFrame to its own aggregate when the keys may be skewed. Adaptive
    query execution only splits a skewed join if both sides come directly from a shuffle, and a
    regular join would reuse the aggregate's partitioning instead.
    """
    right_keys = {key: f"right_{key}" for key in keys}
    conditions = [
        F.expr(f"{quote_identifier(key)} <=> {quote_identifier(right_key)}")
        for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def with_group_totals(df: DataFrame, key: str, **totals: Column) -> DataFrame:
    """Add group aggregates to each row, avoiding a window that would put a whole group in one task.

    ``df`` is read twice; checkpoint it if it is expensive to compute.
    """
    group_totals = df.groupBy(key).agg(
        *[total.alias(name) for name, total in totals.items()]
    )
    return join_null_safe(df, group_totals, [key])


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns ahead of a filter, evaluating each only once per row.

    Predicate pushdown would otherwise inline their expressions into every term of the filter.
    """
    values = F.struct(*[value.alias(name) for name, value in columns.items()])
    computed = df.withColumn("computed", values)
    return computed.select("*", F.inline(F.array("computed"))).drop("computed")


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return two 64-bit hashes that form a null-safe fingerprint of the given columns.

    The probability of any collision among a trillion distinct rows is below one in 10 ** 14.
    """
    quoted_columns = [quote_identifier(name) for name in columns]
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = ", ".join(
        [*quoted_columns, *[f"isnull({column})" for column in quoted_columns]]
    )
    return [F.expr(f"xxhash64({seed}, {hash_inputs})") for seed in (1, 2)]
