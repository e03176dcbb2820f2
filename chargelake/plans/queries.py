"""Pipeline steps exposed as queries over a data directory. Output is written to scratch space."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from chargelake.operators.cleaning import (
    nullify_empty_strings,
    nullify_placeholder_dates,
)
from chargelake.operators.frames import union_with_label
from chargelake.operators.partitioning import (
    DAY_PARTITION_COLUMNS,
    MONTH_PARTITION_COLUMNS,
    PARTITION_DATE,
    get_latest_partitions,
    count_rows_per_day,
    with_partition_date,
)
from chargelake.operators.ranking import combine_counts
from chargelake.register.listings import with_coordinates
from chargelake.register.merge import (
    load_registers,
    merge_registers,
    merge_registers_by_point,
)
from chargelake.register.schemas import (
    CITY,
    COMMUNE_CODE,
    COORDINATES,
    EDITION_DATE,
    NATIONAL,
    PARIS,
    POINT_ID,
    SERVICE_DATE,
    SOURCE_TABLE,
)
from chargelake.sources.partitioned import read_date_range, read_folder
from chargelake.sources.scratch import new_scratch_path
from chargelake.sources.tables import load_table


def clean_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the national register and nullify placeholder dates in every date-named column."""
    return nullify_placeholder_dates(load_table(spark, data_dir, NATIONAL))


def merge_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both raw registers, replacing the national rows for Paris with the Paris register."""
    return merge_registers(*load_registers(spark, data_dir))


def merge_by_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both registers by point ID so that no Paris point is lost or counted in both sources."""
    return merge_registers_by_point(*load_registers(spark, data_dir))


def split_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse longitude and latitude from the national register's coordinate strings."""
    return with_coordinates(
        load_table(spark, data_dir, NATIONAL).select(POINT_ID, COORDINATES)
    )
