"""Queries over the national register and its subsequent changes in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake.changes import current, history
from chargelake.changes.city_counts import CityCounts
from chargelake.operators.ranking import combine_counts, with_ranks
from chargelake.register.schemas import CHANGES, CITY, NATIONAL
from chargelake.sources.scratch import checkpoint, new_scratch_path
from chargelake.sources.tables import load_table


def latest_listing_per_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the national register to the latest listing per charge point."""
    return current.get_latest_listings(load_table(spark, data_dir, NATIONAL))


def upsert_station_changes(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 7, 1)
) -> DataFrame:
    """Upsert changes received before ``cutoff``, then the rest, and return the active points."""
    changes = load_table(spark, data_dir, CHANGES)
    is_before_cutoff = F.col("received_at") < cutoff
    point_table = current.get_point_table(spark, new_scratch_path(spark, "points"))
    point_table.merge(current.listings_to_states(load_table(spark, data_dir, NATIONAL)))
    for batch in (changes.filter(is_before_cutoff), changes.filter(~is_before_cutoff)):
        point_table.merge(current.changes_to_states(batch))
    return current.filter_active_points(point_table.read())


def edition_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points added, removed or modified by applying all changes to the national register."""
    national, changes = (
        load_table(spark, data_dir, name) for name in (NATIONAL, CHANGES)
    )
    return current.diff_editions(national, changes)


def refresh_city_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's point count and rank before and after applying changes incrementally."""
    counts = CityCounts(spark, new_scratch_path(spark, "city-counts"))
    counts.apply(
        current.listings_to_states(load_table(spark, data_dir, NATIONAL), [CITY])
    )
    counts_before = counts.read()
    counts.apply(
        current.changes_to_states(load_table(spark, data_dir, CHANGES), [CITY])
    )
    combined = combine_counts(
        CITY, points_before=counts_before, points_after=counts.read()
    )
    return with_ranks(
        checkpoint(combined), rank_before="points_before", rank_after="points_after"
    )


def point_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each charge point's operator, city and power."""
    return history.point_versions(load_table(spark, data_dir, CHANGES))


def late_changes_by_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late, duplicate and out-of-order changes per publisher."""
    return history.arrival_quality(load_table(spark, data_dir, CHANGES))
