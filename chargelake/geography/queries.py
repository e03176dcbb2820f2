"""Geospatial queries over the register and commune tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from chargelake.geography import matching, positions, reach, sites
from chargelake.operators.clustering import k_means
from chargelake.register.listings import COUNTRY_BOUNDS, filter_valid_positions
from chargelake.register.merge import load_listings, load_registers
from chargelake.register.schemas import (
    COMMUNES,
    COORDINATES,
    NATIONAL,
    POINT_ID,
    POWER,
    STATION_ID,
)
from chargelake.sources.tables import load_table

# Length of a degree of longitude relative to a degree of latitude, at the country's mid-latitude.
LON_SCALE = 0.68


def repair_swapped_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct swapped (lat, lon) coordinates and flag positions outside the country."""
    return positions.with_repaired_position(
        load_listings(spark, data_dir, POINT_ID, COORDINATES)
    )


def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count charge points and stations on grids of 1, 16 and 256 cells per degree."""
    listings = load_listings(spark, data_dir, STATION_ID, COORDINATES)
    return positions.compute_grid_density(listings, zooms=(0, 4, 8))


def fill_missing_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in missing cities in national listings by commune code, falling back to position."""
    national, communes = (
        load_table(spark, data_dir, name) for name in (NATIONAL, COMMUNES)
    )
    return reach.fill_cities(national, communes)


def misplaced_listings(
    spark: SparkSession, data_dir: str, threshold_km: float = 25.0
) -> DataFrame:
    """Find national listings more than 25 km (by default) from their declared commune."""
    national, communes = (
        load_table(spark, data_dir, name) for name in (NATIONAL, COMMUNES)
    )
    return reach.find_listings_far_from_commune(national, communes, threshold_km)


def nearest_fast_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each commune's nearest fast station and count the fast listings within 10 km."""
    listings = load_listings(spark, data_dir, STATION_ID, COORDINATES, POWER)
    return reach.compute_fast_charging_coverage(
        listings, load_table(spark, data_dir, COMMUNES)
    )


def group_stations_into_sites(
    spark: SparkSession, data_dir: str, link_km: float = 0.025
) -> DataFrame:
    """Cluster stations into sites by transitively linking those within 25 metres (by default)."""
    return sites.cluster_stations_into_sites(
        load_listings(spark, data_dir, STATION_ID, COORDINATES), link_km
    )


def link_renamed_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track station id changes through shared charge points and resolve each to its current id."""
    return sites.build_station_lineages(load_table(spark, data_dir, NATIONAL))


def match_paris_stations_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each Paris station to a national station without using ids."""
    national, paris = load_registers(spark, data_dir)
    return matching.match_stations(paris, national)


def service_zones(spark: SparkSession, data_dir: str, num_zones: int = 32) -> DataFrame:
    """Cluster charge points into compact maintenance zones using k-means."""
    return k_means(
        filter_valid_positions(load_listings(spark, data_dir, COORDINATES)),
        num_zones,
        LON_SCALE,
        COUNTRY_BOUNDS,
    )
