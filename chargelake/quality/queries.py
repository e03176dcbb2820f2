"""Data quality checks for the registers in a data directory."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chargelake.operators.alignment import (
    summarize_schema_alignment,
    summarize_cast_losses,
)
from chargelake.operators.cleaning import audit_dates
from chargelake.operators.frames import union_with_label
from chargelake.operators.partitioning import summarize_date_parsing
from chargelake.operators.profiling import find_frequent_values, profile
from chargelake.operators.sampling import sample_per_group
from chargelake.quality import consistency, power_repair, validation
from chargelake.register.merge import (
    load_listings,
    load_registers,
    prepare_merge_inputs,
)
from chargelake.register.schemas import (
    CITY,
    COMMUNES,
    COORDINATES,
    EDITION_DATE,
    NATIONAL,
    PARIS,
    POINT_ID,
    PUBLISHER,
    SERVICE_DATE,
    SOURCE_TABLE,
)
from chargelake.sources.scratch import new_scratch_path
from chargelake.sources.tables import load_table


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the row counts, data types and column completeness of both raw registers."""
    return _check_both_registers(spark, data_dir, profile)


def audit_bad_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count placeholders, empty strings and nulls in each raw column with a date-like name."""
    return _check_both_registers(spark, data_dir, audit_dates)


def approx_frequent_values(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find frequent values in national string columns to detect placeholders and hot keys."""
    return find_frequent_values(load_table(spark, data_dir, NATIONAL), min_share)


def partition_date_outcomes(
    spark: SparkSession, data_dir: str, run_date: date = EDITION_DATE
) -> DataFrame:
    """Report each raw service date's partition date, comparing strict and lenient parsing."""
    return summarize_date_parsing(
        load_table(spark, data_dir, NATIONAL), SERVICE_DATE, run_date
    )


def merge_column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns the merge keeps, casts or drops, with counts of dropped values."""
    alignment = summarize_schema_alignment(
        *prepare_merge_inputs(*load_registers(spark, data_dir))
    )
    return alignment.withColumnsRenamed(
        {"first_type": "national_type", "second_type": "paris_type"}
    )


def cast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report national values that become null when the merge casts them to the Paris schema."""
    return summarize_cast_losses(
        *prepare_merge_inputs(*load_registers(spark, data_dir))
    )


def repair_nominal_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse national power strings into kW, handling watts, unit suffixes and decimal commas."""
    return power_repair.parse_power_values(load_table(spark, data_dir, NATIONAL))


def paris_overlap_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which charge points the Paris merge rule replaces, drops or duplicates."""
    return consistency.reconcile_paris_overlap(*load_registers(spark, data_dir))


def validate_and_quarantine(
    spark: SparkSession, data_dir: str, run_date: date = EDITION_DATE
) -> DataFrame:
    """Validate and write the merged rows, returning quarantined rows with failure reasons."""
    listings = load_listings(spark, data_dir)
    path = new_scratch_path(spark, "validated")
    _, quarantined = validation.quarantine_invalid_rows(listings, path, run_date)
    return quarantined.select(
        SOURCE_TABLE, POINT_ID, CITY, SERVICE_DATE, COORDINATES, "faults"
    )


def publisher_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, invalid dates and invalid coordinates per publisher."""
    return validation.build_publisher_scorecard(load_table(spark, data_dir, NATIONAL))


def check_commune_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate national commune codes and city names against the official reference table."""
    national, communes = (
        load_table(spark, data_dir, name) for name in (NATIONAL, COMMUNES)
    )
    return consistency.validate_commune_codes(national, communes)


def declared_vs_listed_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations whose declared charge point count differs from the number listed."""
    return consistency.find_point_count_mismatches(
        load_table(spark, data_dir, NATIONAL)
    )


def conflicting_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns with conflicting values across listings of the same charge point."""
    return consistency.listing_conflicts(load_table(spark, data_dir, NATIONAL))


def audit_sample_per_publisher(
    spark: SparkSession, data_dir: str, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of each publisher's listings for manual review."""
    audit_columns = [POINT_ID, CITY, COORDINATES, SERVICE_DATE]
    listings = load_table(spark, data_dir, NATIONAL).select(PUBLISHER, *audit_columns)
    sampled = sample_per_group(listings, PUBLISHER, sample_size, seed)
    return sampled.selectExpr(
        PUBLISHER, "draw_no", "group_rows AS publisher_rows", "weight", *audit_columns
    )


def _check_both_registers(
    spark: SparkSession, data_dir: str, check: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    results = {
        name: check(load_table(spark, data_dir, name)) for name in (NATIONAL, PARIS)
    }
    return union_with_label(results, SOURCE_TABLE)
