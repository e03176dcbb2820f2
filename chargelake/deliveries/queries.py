"""Queries over the delivered files in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake.deliveries import inspection, records
from chargelake.deliveries.loading import FileLoader
from chargelake.register.schemas import (
    ADDRESS,
    CITY,
    COMMUNE_CODE,
    COORDINATES,
    DELIVERIES,
    NATIONAL_BLOCKS,
    NATIONAL_DELIMITER,
    NATIONAL_SCHEMA,
    PARIS_SCHEMA,
    POINT_ID,
    POWER,
    SERVICE_DATE,
    STATION_NAME,
)
from chargelake.sources.quarantine import write_with_quarantine
from chargelake.sources.scratch import new_scratch_path
from chargelake.sources.tables import load_table, load_table_with_full_parallelism


def read_national_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all comma-separated national files into one table, regardless of column order."""
    files = _load_delivery_files(spark, data_dir)
    columns = [
        POINT_ID,
        STATION_NAME,
        COMMUNE_CODE,
        CITY,
        COORDINATES,
        SERVICE_DATE,
        "observations",
    ]
    return records.read_feed(files, records.NATIONAL_FEED, NATIONAL_SCHEMA, columns)


def read_paris_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all semicolon-separated Paris files, casting values to the Paris schema's types."""
    files = _load_delivery_files(spark, data_dir)
    columns = [
        "id_pdc_local",
        COMMUNE_CODE,
        ADDRESS,
        "nbre_pdc",
        POWER,
        "gratuit",
        SERVICE_DATE,
        COORDINATES,
        "observations",
    ]
    return records.read_feed(files, records.PARIS_FEED, PARIS_SCHEMA, columns)


def quarantine_ragged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write well-formed records and return those quarantined for too few or too many fields."""
    parsed = records.build_landing_records(_load_delivery_files(spark, data_dir))
    _, quarantined = write_with_quarantine(
        parsed, records.is_ragged(), new_scratch_path(spark, "records")
    )
    return quarantined.select("file_id", "record_no", "expected_fields", "found_fields")


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each file's header contains the required columns (case-sensitive)."""
    return inspection.check_headers(load_table(spark, data_dir, DELIVERIES))


def track_header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feed's header layouts and when they were in use, to detect schema drift."""
    return inspection.summarize_header_layouts(load_table(spark, data_dir, DELIVERIES))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types and flag columns that would lose leading zeros."""
    return inspection.infer_types(_load_delivery_files(spark, data_dir))


def load_new_files_once(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 7, 1)
) -> DataFrame:
    """Incrementally load files received before ``cutoff``, then all files; return the ledger."""
    files = load_table(spark, data_dir, DELIVERIES)
    loader = FileLoader(spark, new_scratch_path(spark, "deliveries"))
    loader.load(files.filter(F.col("received_at") < cutoff))
    loader.load(files)
    return loader.ledger().select(
        "file_id", "status", "copy_of", "run_no", "rows_loaded"
    )


def _load_delivery_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table_with_full_parallelism(spark, data_dir, DELIVERIES, "file_id")
