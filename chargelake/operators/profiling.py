"""Column profiling. Each profile is computed in a single scan of the table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelake.functions.text import quote_identifier
from chargelake.operators.frames import create_literal_df

_SKETCH_GROUPS = 256


def profile(rows: DataFrame) -> DataFrame:
    """Return each column's position, type, row/null/empty/distinct counts and max string length.

    Distinct counts are exact. Grouping by column and value distributes a column's values across
    all tasks and pre-aggregates frequent values before the shuffle.
    """
    column_metadata = create_literal_df(
        rows.sparkSession,
        [
            (name, position, dtype)
            for position, (name, dtype) in enumerate(rows.dtypes, start=1)
        ],
        "column_name string, column_no int, data_type string",
    )
    casts_sql = ", ".join(
        _cast_to_string_sql(name, dtype) for name, dtype in rows.dtypes
    )
    unpivoted = rows.selectExpr(f"posexplode(array({casts_sql})) AS (place, value)")
    value, frequency = F.col("value"), F.col("count")
    counts = {
        "row_count": F.sum(frequency),
        "null_count": F.sum(F.when(value.isNull(), frequency)),
        "empty_count": F.sum(F.when(value == "", frequency)),
        "distinct_count": F.count(value),
    }
    column_stats = (
        unpivoted.groupBy("place", "value")
        .count()
        .groupBy((F.col("place") + 1).alias("column_no"))
        .agg(
            *[count.alias(name) for name, count in counts.items()],
            F.max(F.length(value)).alias("longest"),
        )
    )
    max_length = F.when(F.col("data_type") == "string", F.col("longest")).alias(
        "max_length"
    )
    return (
        column_metadata.join(column_stats, "column_no", "left")
        .fillna(0, list(counts))
        .select(*column_metadata.columns, *counts, max_length)
    )


def find_frequent_values(rows: DataFrame, min_share: float) -> DataFrame:
    """Find the values in each string column that occur in about ``min_share`` of the rows or more.

    Every value at or above the threshold is returned, and none below half of it. The count error
    is under a quarter of the threshold. Only fixed-size frequent-item sketches are shuffled, and
    they are merged in two stages so that no single task receives them all.
    """
    string_columns = [name for name, dtype in rows.dtypes if dtype == "string"]
    if not string_columns:
        schema = "column_name string, frequent_value string, approx_count bigint"
        return create_literal_df(rows.sparkSession, [], schema)
    # A sketch that tracks k items has an error of at most 2.7 / k times the row count.
    max_items_tracked = round(12 / min_share)
    top_k = round(2 / min_share) + 1
    sketches = [
        F.expr(
            f"approx_top_k_accumulate({quote_identifier(name)}, {max_items_tracked})"
        ).alias(name)
        for name in string_columns
    ]
    sketch_group = (F.spark_partition_id() % _SKETCH_GROUPS).alias("sketch_group")
    top_items = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    return (
        rows.select("*", sketch_group)
        .groupBy("sketch_group")
        .agg(F.count("*").alias("sketched_rows"), *sketches)
        .unpivot(
            "sketched_rows",
            [quote_identifier(name) for name in string_columns],
            "column_name",
            "sketch",
        )
        .groupBy("column_name")
        .agg(
            F.sum("sketched_rows").alias("row_count"), F.expr(top_items).alias("items")
        )
        .select("column_name", "row_count", F.inline("items"))
        .filter(
            F.col("item").isNotNull()
            & (F.col("count") >= 0.75 * min_share * F.col("row_count"))
        )
        .selectExpr("column_name", "item AS frequent_value", "count AS approx_count")
    )


def _cast_to_string_sql(name: str, dtype: str) -> str:
    # Adding zero normalises -0.0 to 0.0, so both cast to the same string.
    value = (
        f"{quote_identifier(name)} + 0"
        if dtype in ("float", "double")
        else quote_identifier(name)
    )
    return f"CAST({value} AS STRING)"
