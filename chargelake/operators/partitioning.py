"""Helpers for deriving and inspecting date partitions."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelake.functions.dates import lenient_date, strict_date
from chargelake.operators.frames import require_columns
from chargelake.operators.ranking import get_top_rows
from chargelake.sources.scratch import checkpoint

PARTITION_DATE = "partition_date"
DAY_PARTITION_COLUMNS = ("year", "month", "day")
MONTH_PARTITION_COLUMNS = ("year", "month")


def partition_date(
    value: Column, default_date: date | Column, strict: bool = False
) -> Column:
    """Parse ``value`` as a date, returning ``default_date`` if it is null and null if unparseable.

    Parsing is lenient by default; ``strict`` requires the exact format ``yyyy-MM-dd``.
    """
    parse_date = strict_date if strict else lenient_date
    return F.when(value.isNull(), F.lit(default_date)).otherwise(
        parse_date(value.cast("string"))
    )


def with_partition_columns(df: DataFrame, date_value: Column) -> DataFrame:
    """Set ``partition_date`` to ``date_value`` and derive ``year``, ``month`` and ``day`` from it."""
    date_parts = [
        extract(PARTITION_DATE) for extract in (F.year, F.month, F.dayofmonth)
    ]
    return df.withColumn(PARTITION_DATE, date_value).withColumns(
        dict(zip(DAY_PARTITION_COLUMNS, date_parts))
    )


def with_partition_date(
    df: DataFrame, date_column: str, default_date: date | Column, strict: bool = False
) -> DataFrame:
    """Add partition columns derived from ``date_column``; see ``partition_date``."""
    require_columns(df, [date_column], "the table to partition")
    return with_partition_columns(
        df, partition_date(F.col(date_column), default_date, strict)
    )


def get_latest_partitions(df: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` partition dates, ranked in ``place`` with nulls last."""
    partitions = df.select(*DAY_PARTITION_COLUMNS).distinct()
    partition_dates = partitions.select(
        F.make_date(*DAY_PARTITION_COLUMNS).alias(PARTITION_DATE),
        *DAY_PARTITION_COLUMNS
    )
    return get_top_rows(partition_dates, limit, F.desc_nulls_last(PARTITION_DATE))


def summarize_date_parsing(
    df: DataFrame, date_column: str, run_date: date
) -> DataFrame:
    """Report the row count, strict parse, partition date and outcome per distinct date string."""
    raw_date = F.col(date_column)
    parsed_dates = {
        "strict_date": strict_date(raw_date),
        PARTITION_DATE: partition_date(raw_date, run_date),
    }
    outcome = (
        F.when(raw_date.isNull(), "run_date")
        .when(F.col("strict_date").isNotNull(), "strict")
        .when(F.col(PARTITION_DATE).isNotNull(), "lenient")
        .otherwise("unparsed")
    )
    value_counts = df.groupBy(date_column).agg(F.count("*").alias("row_count"))
    return value_counts.withColumns(parsed_dates).withColumn("outcome", outcome)


def count_rows_per_day(df: DataFrame) -> DataFrame:
    """Count rows per ``partition_date`` eagerly, before the underlying files change."""
    counts = df.groupBy(*DAY_PARTITION_COLUMNS).count()
    return checkpoint(
        counts.select(
            F.make_date(*DAY_PARTITION_COLUMNS).alias(PARTITION_DATE), "count"
        )
    )
