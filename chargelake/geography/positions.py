"""Coordinate repair and grid density aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelake.functions.geo import is_finite
from chargelake.register.listings import (
    COUNTRY_BOUNDS,
    in_country,
    filter_valid_positions,
    valid_id,
    with_coordinates,
)
from chargelake.register.schemas import STATION_ID


def with_repaired_position(listings: DataFrame) -> DataFrame:
    """Add ``status`` (ok, swapped, outside or missing), ``lon`` and ``lat`` columns.

    Swapped (lat, lon) coordinates are corrected. Both are null if neither order is valid.
    """
    lon = F.col("lon")
    lat = F.col("lat")
    status = F.col("status")
    status_expr = (
        F.when(in_country(), "ok")
        .when(COUNTRY_BOUNDS.contains(lat, lon), "swapped")
        .when(is_finite(lon) & is_finite(lat), "outside")
        .otherwise("missing")
    )
    is_ok = status == "ok"
    is_swapped = status == "swapped"
    return (
        with_coordinates(listings)
        .withColumn("status", status_expr)
        .select(
            *listings.columns,
            status,
            F.when(is_ok, lon).when(is_swapped, lat).alias("lon"),
            F.when(is_ok, lat).when(is_swapped, lon).alias("lat"),
        )
    )


def compute_grid_density(listings: DataFrame, zooms: Sequence[int]) -> DataFrame:
    """Count listings and distinct stations per non-empty cell, at 2 ** zoom cells per degree.

    Listings are pre-aggregated by station and cell at the highest zoom, then rolled up.
    """
    max_zoom = max(zooms)
    station_cell_counts = (
        filter_valid_positions(listings)
        .groupBy(
            F.floor(F.col("lon") * 2**max_zoom).cast("int").alias("x"),
            F.floor(F.col("lat") * 2**max_zoom).cast("int").alias("y"),
            valid_id(STATION_ID).alias("station"),
        )
        .count()
    )
    cells = [
        F.struct(
            F.lit(2**zoom).alias("cells_per_degree"),
            F.shiftright("x", max_zoom - zoom).alias("cell_x"),
            F.shiftright("y", max_zoom - zoom).alias("cell_y"),
        )
        for zoom in zooms
    ]
    return (
        station_cell_counts.select("station", "count", F.inline(F.array(*cells)))
        .groupBy("cells_per_degree", "cell_x", "cell_y")
        .agg(
            F.sum("count").alias("row_count"),
            F.count_distinct("station").alias("station_count"),
        )
    )
