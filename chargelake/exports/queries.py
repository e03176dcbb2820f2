"""Queries that export a data directory's merged listings to scratch space and read them back."""

from pyspark.sql import DataFrame, SparkSession

from chargelake.exports.star import StarSchema
from chargelake.exports.station_map import export_map, read_map
from chargelake.register.merge import load_listings
from chargelake.register.schemas import COMMUNES, EDITION_DATE
from chargelake.sources.scratch import new_scratch_path
from chargelake.sources.tables import load_table


def export_station_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export geolocated stations and their charge points as GeoJSON features and read them back."""
    path = new_scratch_path(spark, "station-map")
    export_map(load_listings(spark, data_dir), path)
    return read_map(spark, path)
