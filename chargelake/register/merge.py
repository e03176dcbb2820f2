"""Merge the two registers, replacing national rows for Paris with the Paris register's rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake.errors import SchemaError
from chargelake.operators.alignment import shared_columns, union_aligned
from chargelake.operators.cleaning import nullify_empty_strings
from chargelake.operators.frames import require_columns
from chargelake.register.listings import has_id
from chargelake.register.schemas import (
    CITY,
    COMMUNE_CODE,
    NATIONAL,
    PARIS,
    POINT_ID,
    SOURCE_TABLE,
)
from chargelake.sources.scratch import stored
from chargelake.sources.tables import load_table

# City name and commune code for Paris, which maintains its own register.
PARIS_NAME = "Paris"
PARIS_CODE = "75056"


def is_replaced_by_paris() -> Column:
    """Return whether a national row's commune code exactly matches the Paris code."""
    return F.col(COMMUNE_CODE).cast("string").eqNullSafe(PARIS_CODE)


def prepare_merge_inputs(
    national: DataFrame, paris: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Drop national rows with the Paris commune code and add the city name to the Paris rows."""
    return national.filter(~is_replaced_by_paris()), paris.withColumn(
        CITY, F.lit(PARIS_NAME)
    )


def merge_registers(national: DataFrame, paris: DataFrame) -> DataFrame:
    """Merge both registers, keeping their shared columns cast to the Paris register's types.

    Rows are not deduplicated, and national values that fail the cast become null.
    """
    if not shared_columns(national, paris):
        raise SchemaError(
            f"the registers share no column: {national.columns}, {paris.columns}"
        )
    require_columns(national, [COMMUNE_CODE], "the national register")
    return union_aligned(*prepare_merge_inputs(national, paris))


def merge_registers_by_point(national: DataFrame, paris: DataFrame) -> DataFrame:
    """Merge like ``merge_registers``, but replace national rows by matching on point ID.

    Matching on commune code drops Paris points missing from the Paris register and duplicates
    those with a district code. Here the code is only a fallback for rows without a point ID.
    """
    outside_paris, paris_rows = prepare_merge_inputs(national, paris)
    paris_point_ids = stored(paris.select(POINT_ID).distinct(), "city-points")
    national_only = national.filter(has_id(POINT_ID)).join(
        paris_point_ids, POINT_ID, "left_anti"
    )
    return union_aligned(
        outside_paris.filter(~has_id(POINT_ID)).unionByName(national_only), paris_rows
    )


def build_merged_listings(
    national: DataFrame, paris: DataFrame, *columns: str
) -> DataFrame:
    """Merge the registers for reporting, adding ``source_table`` and nullifying empty strings.

    If ``columns`` are given, only those are selected. Supports batch and streaming DataFrames.
    """
    national, paris = prepare_merge_inputs(national, paris)
    national = national.withColumn(SOURCE_TABLE, F.lit(NATIONAL)).selectExpr(
        *columns or "*"
    )
    return nullify_empty_strings(
        union_aligned(national, paris.withColumn(SOURCE_TABLE, F.lit(PARIS)))
    )


def load_registers(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the raw national and Paris registers from a data directory."""
    return load_table(spark, data_dir, NATIONAL), load_table(spark, data_dir, PARIS)


def load_listings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load both registers and merge them with ``build_merged_listings``."""
    return build_merged_listings(*load_registers(spark, data_dir), *columns)
