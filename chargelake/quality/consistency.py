"""Consistency checks between listings, across registers and against the commune reference table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelake.functions.casts import to_int
from chargelake.functions.text import blank_to_null, fold_case, name_key
from chargelake.operators.prefilter import bloom_filter_settings
from chargelake.operators.ranking import count_by
from chargelake.register.listings import has_id, valid_id
from chargelake.register.merge import is_replaced_by_paris
from chargelake.register.schemas import (
    CITY,
    COMMUNE_CODE,
    OPERATOR,
    POINT_ID,
    STATION_ID,
)
from chargelake.session import session_settings
from chargelake.sources.scratch import stored

COMPARED_COLUMNS = (STATION_ID, OPERATOR, COMMUNE_CODE, CITY)

# String min/max uses sort-based aggregation, so avoid packing many dense files into one task.
_ONE_FILE_PER_TASK = {"spark.sql.files.openCostInBytes": "1g"}


def reconcile_paris_overlap(national: DataFrame, paris: DataFrame) -> DataFrame:
    """Return row counts by outcome and a status for each point affected by the Paris merge rule."""
    outcome = F.when(is_replaced_by_paris(), "dropped").otherwise("kept")
    combined = national.select(POINT_ID, outcome.alias("fate")).unionByName(
        paris.select(POINT_ID, F.lit("paris").alias("fate"))
    )
    outcomes = ("dropped", "kept", "paris")
    has_dropped_rows, has_kept_rows, has_paris_rows = (
        F.col(f"{name}_rows") > 0 for name in outcomes
    )
    status = (
        F.when(has_paris_rows & has_kept_rows, "doubled")
        .when(has_paris_rows & has_dropped_rows, "replaced")
        .when(has_paris_rows, "city_only")
        .when(has_kept_rows, "national_only")
        .otherwise("lost")
    )
    return (
        combined.filter(has_id(POINT_ID))
        .groupBy(POINT_ID)
        .agg(
            *[
                F.count_if(F.col("fate") == name).alias(f"{name}_rows")
                for name in outcomes
            ]
        )
        .filter(has_dropped_rows | has_paris_rows)
        .withColumn("status", status)
    )


def find_point_count_mismatches(national: DataFrame) -> DataFrame:
    """Return stations whose declared point count is missing or differs from the number listed."""
    listed_count = F.col("listed_points")
    counts_match = listed_count.eqNullSafe(
        F.col("declared_min")
    ) & listed_count.eqNullSafe(F.col("declared_max"))
    declared_count = to_int(F.col("nbre_pdc")).alias("declared")
    return (
        national.filter(has_id(STATION_ID))
        .select(STATION_ID, valid_id(POINT_ID).alias("point"), declared_count)
        .groupBy(STATION_ID)
        .agg(
            F.count_distinct("point").alias("listed_points"),
            F.min("declared").alias("declared_min"),
            F.max("declared").alias("declared_max"),
        )
        .filter(~counts_match)
    )


def listing_conflicts(national: DataFrame) -> DataFrame:
    """Summarise conflicting values per point and column, ignoring case and surrounding spaces.

    Most points are listed once, so a count over the ID column alone filters those out first. For
    the remaining points, distinct values are counted only in the columns that conflict.
    """
    listings_with_id = national.filter(has_id(POINT_ID))
    listing_counts = count_by(listings_with_id, POINT_ID)
    duplicate_ids = stored(
        listing_counts.filter("count > 1").select(POINT_ID), "relisted-points"
    )
    normalized_columns = [
        fold_case(F.col(name)).alias(name) for name in COMPARED_COLUMNS
    ]
    duplicate_listings = listings_with_id.join(
        duplicate_ids, POINT_ID, "left_semi"
    ).select(POINT_ID, *normalized_columns)
    # Spark propagates the ID predicate to ``duplicate_ids``, which the Bloom filter requires.
    with bloom_filter_settings(duplicate_ids):
        duplicate_listings = stored(duplicate_listings, "relisted-values")
    return (
        _find_conflicting_values(duplicate_listings)
        .unpivot(POINT_ID, None, "column_name", "value")
        .dropna(subset="value")
        .distinct()
        .groupBy(POINT_ID, "column_name")
        .agg(
            F.count("*").alias("value_count"),
            F.min("value").alias("least_value"),
            F.max("value").alias("greatest_value"),
        )
        .filter(F.col("value_count") > 1)
    )


def validate_commune_codes(national: DataFrame, communes: DataFrame) -> DataFrame:
    """Return the repaired code, official name and match status per distinct code and city name."""
    city = F.col(CITY)
    official_name = F.col("official_name")
    fixed_code = F.regexp_replace(F.trim(COMMUNE_CODE), r"^(\d{4})\z", "0$1")
    status = (
        F.when(F.col("fixed_code").isNull(), "no_code")
        .when(official_name.isNull(), "unknown_code")
        .when(blank_to_null(city).isNull(), "no_name")
        .when(city == official_name, "exact")
        .when(name_key(city) == name_key(official_name), "variant")
        .otherwise("mismatch")
    )
    commune_lookup = communes.select(COMMUNE_CODE, "nom_commune").toDF(
        "fixed_code", "official_name"
    )
    return (
        national.groupBy(COMMUNE_CODE, CITY)
        .agg(F.count("*").alias("row_count"))
        .withColumn("fixed_code", blank_to_null(fixed_code))
        .join(commune_lookup, "fixed_code", "left")
        .select(
            COMMUNE_CODE,
            CITY,
            "row_count",
            "fixed_code",
            official_name,
            status.alias("status"),
        )
    )


def _find_conflicting_values(listings: DataFrame) -> DataFrame:
    """Return the listings of points with conflicts, setting non-conflicting columns to null."""
    flag_names = {name: f"{name}_differs" for name in COMPARED_COLUMNS}
    conflict_flags = [
        (F.min(name) != F.max(name)).alias(flag) for name, flag in flag_names.items()
    ]
    conflicting_points = (
        listings.groupBy(POINT_ID)
        .agg(*conflict_flags)
        .filter(" OR ".join(flag_names.values()))
    )
    with session_settings(listings.sparkSession, _ONE_FILE_PER_TASK):
        conflicting_points = stored(conflicting_points, "disputed-points")
    conflicting_values = [
        F.when(F.col(flag), F.col(name)).alias(name)
        for name, flag in flag_names.items()
    ]
    # Avoid a broadcast, as this side grows with the table. One narrow row per point suits a hash join.
    return listings.join(conflicting_points.hint("shuffle_hash"), POINT_ID).select(
        POINT_ID, *conflicting_values
    )
