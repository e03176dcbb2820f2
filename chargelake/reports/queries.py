"""Report queries over the merged listings in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chargelake.operators.ranking import count_by, count_desc_order
from chargelake.register.merge import load_listings
from chargelake.register.schemas import (
    CITY,
    COMMUNE_CODE,
    COMMUNES,
    EDITION_DATE,
    NATIONAL,
    OPERATOR,
    POINT_ID,
    POWER,
    SERVICE_DATE,
    SOURCE_TABLE,
    STATION_ID,
)
from chargelake.reports import cities, growth, market, territories
from chargelake.sources.tables import load_table


def city_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per city directly from the registers, sorted by descending count."""
    return count_by(load_listings(spark, data_dir, CITY), CITY).orderBy(
        *count_desc_order(CITY)
    )


def top_ten_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten cities with the most listed charge points and their share of the total."""
    return cities.get_top_cities(load_listings(spark, data_dir, CITY), 10)


def city_ranking_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by listing count, grouping spelling variants by normalized name."""
    return cities.rank_by_normalized_name(load_listings(spark, data_dir, CITY))


def city_ranking_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by distinct charge points and by raw row count, which includes duplicates."""
    listings = load_listings(spark, data_dir, CITY, POINT_ID, STATION_ID)
    return cities.rank_by_distinct_points(listings)


def approx_distinct_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct charge points and stations per city, avoiding costly exact counts."""
    listings = load_listings(spark, data_dir, CITY, POINT_ID, STATION_ID)
    return cities.estimate_distinct_points(listings)


def top_communes_per_department(
    spark: SparkSession, data_dir: str, max_rank: int = 3
) -> DataFrame:
    """Return each department's top ``max_rank`` communes by listing count, including ties."""
    listings = load_listings(spark, data_dir, SOURCE_TABLE, COMMUNE_CODE)
    return territories.get_top_communes(
        listings, load_table(spark, data_dir, COMMUNES), max_rank
    )


def territory_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report charge points per capita and unserved communes by department, region and country."""
    listings = load_listings(spark, data_dir, SOURCE_TABLE, COMMUNE_CODE)
    return territories.compute_coverage(listings, load_table(spark, data_dir, COMMUNES))


def operator_share_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each city's top operator and market concentration."""
    return market.compute_operator_shares(
        load_listings(spark, data_dir, CITY, OPERATOR)
    )


def power_mix_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each city's listed power and its mix of slow, medium and fast charge points."""
    return market.compute_power_mix(load_listings(spark, data_dir, CITY, POWER))


def approx_power_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate charging power quantiles per operator."""
    return market.estimate_power_quantiles(
        load_listings(spark, data_dir, OPERATOR, POWER)
    )


def energy_price_by_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each operator's prices per kWh, parsed from free-text tariffs."""
    return market.summarize_energy_prices(load_table(spark, data_dir, NATIONAL))


def monthly_commissioning(
    spark: SparkSession, data_dir: str, run_date: date = EDITION_DATE
) -> DataFrame:
    """Report monthly network growth up to the run date."""
    return growth.compute_monthly_growth(
        load_listings(spark, data_dir, SERVICE_DATE), run_date
    )


def city_rank_by_year(
    spark: SparkSession, data_dir: str, run_date: date = EDITION_DATE
) -> DataFrame:
    """Rank cities by cumulative listings for each year, with year-over-year rank changes."""
    return growth.rank_cities_by_year(
        load_listings(spark, data_dir, CITY, SERVICE_DATE), run_date
    )
