"""Export stations as newline-delimited GeoJSON (RFC 7946) features for mapping tools."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake.exports.stations import get_station_names
from chargelake.register.listings import (
    has_id,
    in_country,
    valid_id,
    with_coordinates,
    with_power,
)
from chargelake.register.schemas import POINT_ID, STATION_ID, STATION_NAME
from chargelake.sources import storage
from chargelake.sources.scratch import checkpoint_with_aggregate

log = logging.getLogger(__name__)

_FEATURE_SCHEMA = f"""
    geometry struct<coordinates: array<double>>,
    properties struct<
        {STATION_ID}: string, {STATION_NAME}: string, point_ids: array<string>, max_power_kw: double
    >"""


def export_map(listings: DataFrame, path: str) -> int:
    """Overwrite ``path`` with station features; return the count skipped for no valid position.

    Each feature has the station's minimum valid (lon, lat) and its distinct point ids. Raises if
    ``path`` contains anything other than a previous export.
    """
    storage.require_safe_to_overwrite(listings.sparkSession, path, "part-")
    parsed = with_power(with_coordinates(listings.filter(has_id(STATION_ID))))
    stations = parsed.groupBy(STATION_ID).agg(
        F.min(F.when(in_country(), F.array("lon", "lat"))).alias("coordinates"),
        F.sort_array(F.collect_set(valid_id(POINT_ID))).alias("point_ids"),
        F.max("kw").alias("max_power_kw"),
    )
    stations, skipped_count = checkpoint_with_aggregate(
        stations, F.count_if(F.isnull("coordinates"))
    )
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Point").alias("type"), "coordinates").alias("geometry"),
        F.struct(STATION_ID, STATION_NAME, "point_ids", "max_power_kw").alias(
            "properties"
        ),
    )
    valid_stations = stations.dropna(subset="coordinates").join(
        get_station_names(listings), STATION_ID
    )
    json_lines = valid_stations.select(
        F.to_json(feature, {"ignoreNullFields": "false"})
    )
    json_lines.write.mode("overwrite").text(path)
    log.info(
        "%s: %d stations left out for lack of a valid position", path, skipped_count
    )
    return skipped_count


def read_map(spark: SparkSession, path: str) -> DataFrame:
    """Read a GeoJSON export into a DataFrame with one row per station."""
    storage.require_exists(spark, path, "station map")
    return spark.read.json(
        path, _FEATURE_SCHEMA, mode="FAILFAST", lineSep="\n"
    ).selectExpr(
        f"properties.{STATION_ID}",
        "geometry.coordinates[0] AS lon",
        "geometry.coordinates[1] AS lat",
        f"properties.{STATION_NAME}",
        "properties.point_ids",
        "properties.max_power_kw",
    )
