"""Parsing and validation of raw listing fields: IDs, coordinates, power and service date."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from chargelake.functions.casts import convert
from chargelake.functions.dates import lenient_date
from chargelake.functions.geo import Area, parse_coordinates
from chargelake.operators.frames import require_columns, with_columns_evaluated_once
from chargelake.register.schemas import COORDINATES, POWER, SERVICE_DATE

# Placeholders that publishers use for a missing charge point or station ID.
PLACEHOLDER_IDS = ("", "Non concerné")

COUNTRY_BOUNDS = Area(west=-5.0, east=10.0, south=41.0, north=52.0)
EARLIEST_SERVICE_DATE = date(2000, 1, 1)

MEDIUM_KW = 22.0
FAST_KW = 50.0
MAX_KW = 1000.0


def has_id(column: str) -> Column:
    """Return whether the point or station ID is neither null nor a placeholder."""
    return F.col(column).isNotNull() & ~F.col(column).isin(*PLACEHOLDER_IDS)


def valid_id(column: str) -> Column:
    """Return the point or station ID, or null if it is missing or a placeholder."""
    return F.when(has_id(column), F.col(column))


def with_coordinates(listings: DataFrame) -> DataFrame:
    """Add ``lon`` and ``lat`` parsed from the coordinate string, without checking bounds."""
    require_columns(listings, [COORDINATES], "the table of listings")
    lon, lat = parse_coordinates(F.col(COORDINATES))
    return listings.withColumns({"lon": lon, "lat": lat})


def in_country() -> Column:
    """Return whether ``lon`` and ``lat`` fall within the country's bounding box."""
    return COUNTRY_BOUNDS.contains(F.col("lon"), F.col("lat"))


def filter_valid_positions(listings: DataFrame) -> DataFrame:
    """Keep listings with valid coordinates, replacing the raw string with ``lon`` and ``lat``."""
    lon, lat = parse_coordinates(F.col(COORDINATES))
    return (
        with_columns_evaluated_once(listings, lon=lon, lat=lat)
        .filter(in_country())
        .drop(COORDINATES)
    )


def valid_kw(power_kw: Column) -> Column:
    """Return the power if it is above 0 and at most 1000 kW, otherwise null."""
    return F.when((power_kw > 0) & (power_kw <= MAX_KW), power_kw)


def with_power(listings: DataFrame) -> DataFrame:
    """Add the nominal power as a numeric ``kw`` column, with null for invalid values."""
    power = convert(F.col(POWER), listings.schema[POWER].dataType, DoubleType())
    return with_columns_evaluated_once(listings, kw=power).withColumn(
        "kw", valid_kw(F.col("kw"))
    )


def filter_in_service(
    listings: DataFrame, end_date: date, start_date: date = EARLIEST_SERVICE_DATE
) -> DataFrame:
    """Add ``service_date`` and keep listings commissioned within the inclusive date range."""
    parsed = with_columns_evaluated_once(
        listings, service_date=lenient_date(F.col(SERVICE_DATE))
    )
    return parsed.filter(F.col("service_date").between(start_date, end_date))
