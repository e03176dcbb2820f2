"""Queries that run a streaming job to completion over a data directory and return its output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake.operators.partitioning import PARTITION_DATE
from chargelake.register.schemas import (
    CHANGES,
    CITY,
    COMMUNE_CODE,
    DELIVERIES,
    EDITION_DATE,
    NATIONAL,
    PARIS,
    POINT_ID,
    POWER,
    SERVICE_DATE,
    SOURCE_TABLE,
)
from chargelake.sources.tables import stream_table
from chargelake.streaming import landing, live_tables
from chargelake.streaming.target import StreamTarget


def stream_ingest_files(
    spark: SparkSession, data_dir: str, run_date: date = EDITION_DATE
) -> DataFrame:
    """Parse and ingest delivered files as a stream, then count records per feed and day."""
    files = stream_table(spark, data_dir, DELIVERIES)
    target = StreamTarget.in_scratch(spark)
    bronze_df = landing.ingest_files(files, target, run_date).result()
    return bronze_df.groupBy("feed", PARTITION_DATE).agg(
        F.count("*").alias("row_count")
    )


def stream_land_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream changes into the bronze layer and return the cleaned, deduplicated rows."""
    changes = stream_table(spark, data_dir, CHANGES)
    bronze_df = landing.land_changes(changes, StreamTarget.in_scratch(spark)).result()
    return bronze_df.select(
        "change_id", POINT_ID, "change_kind", CITY, SERVICE_DATE, PARTITION_DATE
    )


def stream_silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both register streams, aligning types and splitting coordinates."""
    national, paris = (
        stream_table(spark, data_dir, name) for name in (NATIONAL, PARIS)
    )
    merged_df = landing.merge_streams(
        national, paris, StreamTarget.in_scratch(spark)
    ).result()
    return merged_df.select(
        SOURCE_TABLE, POINT_ID, COMMUNE_CODE, CITY, POWER, "lon", "lat"
    )


def stream_city_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city ranking, computed incrementally from both register streams."""
    national, paris = (
        stream_table(spark, data_dir, name) for name in (NATIONAL, PARIS)
    )
    return live_tables.keep_city_ranking(
        national, paris, StreamTarget.in_scratch(spark)
    ).result()


def stream_current_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each charge point's latest state, handling late, duplicate and out-of-order changes."""
    changes = stream_table(spark, data_dir, CHANGES)
    return live_tables.keep_current_points(
        changes, StreamTarget.in_scratch(spark)
    ).result()


def stream_hourly_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count placeholder dates, missing dates and late arrivals in the change stream per hour."""
    changes = stream_table(spark, data_dir, CHANGES)
    return live_tables.keep_hourly_date_audit(
        changes, StreamTarget.in_scratch(spark)
    ).result()
