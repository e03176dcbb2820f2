"""Union two tables with different schemas, and report the resulting data loss.

The aligned schema contains the columns whose names match exactly in both tables, using the first
table's column order and the second table's types.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelake.errors import SchemaError
from chargelake.functions.casts import convert
from chargelake.functions.text import quote_identifier
from chargelake.operators.frames import create_literal_df
from chargelake.operators.ranking import weighted_mode


def shared_columns(first: DataFrame, second: DataFrame) -> list[str]:
    """Return the column names in both tables (case-sensitive), in the first table's order."""
    second_columns = set(second.columns)
    return [name for name in first.columns if name in second_columns]


def build_column_casts(first: DataFrame, second: DataFrame) -> dict[str, Column]:
    """Build a cast to the second table's type for each shared column whose types differ."""
    source_schema = first.schema
    target_schema = second.schema
    return {
        name: convert(
            F.col(quote_identifier(name)),
            source_schema[name].dataType,
            target_schema[name].dataType,
        )
        for name in shared_columns(first, second)
        if source_schema[name].dataType != target_schema[name].dataType
    }


def union_aligned(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union both tables on their shared columns. Values that fail to cast become null."""
    shared_names = [quote_identifier(name) for name in shared_columns(first, second)]
    if not shared_names:
        raise SchemaError(
            f"the tables share no column: {first.columns} and {second.columns}"
        )
    aligned_df = first.withColumns(build_column_casts(first, second))
    return aligned_df.selectExpr(*shared_names).unionByName(
        second.selectExpr(*shared_names)
    )


def summarize_cast_losses(first: DataFrame, second: DataFrame) -> DataFrame:
    """Report each cast column's non-null count, failed cast count and most common failing value."""
    casts = build_column_casts(first, second)
    target_types = dict(second.dtypes)
    # Seed a zero-count row per column so it appears in the report even if the table is empty.
    counts_df = create_literal_df(
        first.sparkSession,
        [(name, target_types[name], None, 0) for name in casts],
        "column_name string, target_type string, lost string, copies bigint",
    )
    if casts:
        cast_checks = [
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(quote_identifier(name)).isNotNull().alias("is_filled"),
                F.when(
                    cast_value.isNull(), F.col(quote_identifier(name)).cast("string")
                ).alias("lost"),
            )
            for name, cast_value in casts.items()
        ]
        observed_counts_df = (
            first.select(F.inline(F.array(*cast_checks)))
            .groupBy("column_name", "lost")
            .agg(F.count_if("is_filled").alias("copies"))
        )
        counts_df = counts_df.unionByName(observed_counts_df, allowMissingColumns=True)
    return counts_df.groupBy("column_name").agg(
        F.max("target_type").alias("target_type"),
        F.sum("copies").alias("value_count"),
        F.sum(F.nvl2("lost", "copies", F.lit(0))).alias("lost_count"),
        weighted_mode(F.col("lost"), F.col("copies")).alias("top_lost_value"),
    )


def summarize_schema_alignment(first: DataFrame, second: DataFrame) -> DataFrame:
    """Report the types, alignment status and dropped value count of each column in either table."""
    first_types = dict(first.dtypes)
    second_types = dict(second.dtypes)
    shared_names = shared_columns(first, second)

    def get_status(name: str) -> str:
        if name not in shared_names:
            return "dropped"
        return "kept" if first_types[name] == second_types[name] else "converted"

    spark = first.sparkSession
    all_names = list(first_types | second_types)
    status_df = create_literal_df(
        spark,
        [
            (name, first_types.get(name), second_types.get(name), get_status(name))
            for name in all_names
        ],
        "column_name string, first_type string, second_type string, fate string",
    )
    dropped_counts_df = create_literal_df(
        spark,
        [(name, 0) for name in shared_names],
        "column_name string, values_dropped bigint",
    )
    for df in (first, second):
        non_null_counts = [
            F.count(quote_identifier(name)).alias(name)
            for name in df.columns
            if name not in shared_names
        ]
        if non_null_counts:
            counts_df = df.agg(*non_null_counts).unpivot(
                [], None, "column_name", "values_dropped"
            )
            dropped_counts_df = dropped_counts_df.unionByName(counts_df)
    return status_df.join(dropped_counts_df, "column_name")
