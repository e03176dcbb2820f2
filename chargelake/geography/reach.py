"""Distances between listings and commune centres."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelake.functions.geo import distance_km, is_finite
from chargelake.functions.text import blank_to_null
from chargelake.operators.frames import join_null_safe
from chargelake.operators.nearest import find_nearest_candidates, join_within_radius
from chargelake.register.listings import (
    COUNTRY_BOUNDS,
    FAST_KW,
    in_country,
    filter_valid_positions,
    with_coordinates,
    with_power,
)
from chargelake.register.schemas import (
    CITY,
    COMMUNE_CODE,
    POINT_ID,
    PUBLISHER,
    STATION_ID,
)
from chargelake.sources.scratch import checkpoint, checkpoint_with_aggregate

SEARCH_RADIUS_KM = 10.0


def fill_cities(national: DataFrame, communes: DataFrame) -> DataFrame:
    """Resolve missing cities by commune code, or else by the nearest commune within the radius."""
    commune = F.struct(COMMUNE_CODE, "nom_commune").alias("commune")
    commune_lookup = communes.select(
        COMMUNE_CODE, commune, _commune_centre().alias("origin")
    )
    needs_spatial_join = F.col("commune").isNull() & in_country()
    missing_city = checkpoint(
        with_coordinates(national.filter(blank_to_null(F.col(CITY)).isNull()))
        .join(commune_lookup, COMMUNE_CODE, "left")
        .select(
            POINT_ID,
            "commune",
            F.when(needs_spatial_join, F.struct("lon", "lat")).alias("position"),
        )
    )
    # Most rows do not need the spatial join, so split them off to avoid shuffling them.
    by_code = missing_city.filter("position IS NULL")
    unmatched = missing_city.filter("position IS NOT NULL").drop("commune")
    by_position = join_null_safe(
        unmatched,
        _find_nearest_communes(unmatched, commune_lookup),
        ["position"],
        "left",
    )

    found_by = (
        F.when(F.col("commune").isNull(), "none")
        .when(F.col("position").isNull(), "code")
        .otherwise("position")
    )
    return by_code.unionByName(by_position, allowMissingColumns=True).select(
        POINT_ID,
        found_by.alias("found_by"),
        F.col("commune")[COMMUNE_CODE].alias("filled_code"),
        F.col("commune")["nom_commune"].alias("filled_city"),
        "distance_km",
    )


def find_listings_far_from_commune(
    national: DataFrame, communes: DataFrame, threshold_km: float
) -> DataFrame:
    """Return listings with a valid position more than ``threshold_km`` from their commune centre.

    In these rows either the commune code or the position is wrong, although each is valid alone.
    """
    return (
        filter_valid_positions(national)
        .join(communes, COMMUNE_CODE)
        .withColumn(
            "distance_km", distance_km(_commune_centre(), F.struct("lon", "lat"))
        )
        .filter(F.col("distance_km") > threshold_km)
        .select(
            POINT_ID,
            PUBLISHER,
            COMMUNE_CODE,
            "nom_commune",
            "lon",
            "lat",
            "distance_km",
        )
    )


def compute_fast_charging_coverage(
    listings: DataFrame, communes: DataFrame
) -> DataFrame:
    """Find each commune's nearest fast station at any distance; count fast listings within 10 km."""
    fast_sites = checkpoint(
        filter_valid_positions(with_power(listings).filter(F.col("kw") >= FAST_KW))
        .groupBy(F.struct("lon", "lat").alias("position"))
        .agg(F.count("*").alias("fast_rows"), F.min(STATION_ID).alias(STATION_ID))
    )
    commune_centres = communes.select(COMMUNE_CODE, _commune_centre().alias("origin"))
    origins = commune_centres.select("origin").dropna().distinct()
    nearest = F.min(F.struct("distance_km", F.isnull(STATION_ID), STATION_ID)).alias(
        "nearest"
    )

    covered_origins = (
        join_within_radius(origins, fast_sites, SEARCH_RADIUS_KM, COUNTRY_BOUNDS)
        .groupBy("origin")
        .agg(nearest, F.sum("fast_rows").alias("in_reach"))
    )
    is_uncovered = F.col("origin").isNotNull() & F.col("in_reach").isNull()
    coverage, uncovered_count = checkpoint_with_aggregate(
        commune_centres.join(covered_origins, "origin", "left"),
        F.count_if(is_uncovered),
    )
    if uncovered_count:
        uncovered_origins = coverage.filter(is_uncovered).select("origin").distinct()
        fallback_matches = (
            find_nearest_candidates(uncovered_origins, fast_sites, COUNTRY_BOUNDS)
            .groupBy("origin")
            .agg(nearest)
        )
        coverage = coverage.join(
            fallback_matches.toDF("origin", "beyond_reach"), "origin", "left"
        )
        coverage = coverage.withColumn("nearest", F.coalesce("nearest", "beyond_reach"))
    return coverage.select(
        COMMUNE_CODE,
        f"nearest.{STATION_ID}",
        "nearest.distance_km",
        F.when(is_uncovered, 0).otherwise(F.col("in_reach")).alias("fast_rows_10km"),
    )


def _find_nearest_communes(listings: DataFrame, commune_lookup: DataFrame) -> DataFrame:
    """Return the nearest ``commune`` within the radius and its ``distance_km`` per ``position``."""
    centres = (
        commune_lookup.dropna(subset="origin")
        .groupBy("origin")
        .agg(F.min("commune").alias("commune"))
    )
    return (
        join_within_radius(
            centres,
            listings.select("position").distinct(),
            SEARCH_RADIUS_KM,
            COUNTRY_BOUNDS,
        )
        .groupBy("position")
        .agg(F.min(F.struct("distance_km", "commune")).alias("nearest"))
        .select("position", "nearest.*")
    )


def _commune_centre() -> Column:
    lon = F.col("centre_lon")
    lat = F.col("centre_lat")
    return F.when(
        is_finite(lon) & is_finite(lat), F.struct(lon.alias("lon"), lat.alias("lat"))
    )
