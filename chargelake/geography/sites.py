"""Group station ids that refer to the same place: co-located stations and station id changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelake.operators.components import with_component
from chargelake.operators.frames import with_group_totals
from chargelake.operators.proximity import with_single_linkage_cluster
from chargelake.register.listings import COUNTRY_BOUNDS, has_id, filter_valid_positions
from chargelake.register.schemas import LAST_MODIFIED, POINT_ID, STATION_ID
from chargelake.sources.scratch import checkpoint, stored


def cluster_stations_into_sites(listings: DataFrame, link_km: float) -> DataFrame:
    """Assign each station with a valid position to a site using single-linkage clustering.

    A station's position is its minimum valid (lon, lat). A site's id is its minimum station id.
    """
    stations = checkpoint(
        filter_valid_positions(listings.filter(has_id(STATION_ID)))
        .groupBy(STATION_ID)
        .agg(F.min(F.struct("lon", "lat")).alias("position"))
    )
    clustered = checkpoint(
        with_single_linkage_cluster(stations, link_km, COUNTRY_BOUNDS).drop("position")
    )
    return with_group_totals(
        clustered, "component", site_id=F.min(STATION_ID), site_stations=F.count("*")
    ).drop("component")


def build_station_lineages(national: DataFrame) -> DataFrame:
    """Group station ids into connected components by shared charge points and add the current id.

    The current id comes from the group's most recently modified listing; ties use the smallest id.
    """
    listings = national.filter(has_id(STATION_ID))
    # Link each station only to the minimum station id for its point, avoiding all-pairs edges.
    shared_points = stored(
        listings.filter(has_id(POINT_ID))
        .groupBy(POINT_ID)
        .agg(F.min(STATION_ID).alias("first"), F.max(STATION_ID).alias("last"))
        .filter(F.col("first") != F.col("last"))
        .drop("last"),
        "shared-points",
    )
    edges = (
        listings.join(shared_points, POINT_ID)
        .select(STATION_ID, "first")
        .toDF("a", "b")
    )

    stations = listings.groupBy(STATION_ID).agg(
        F.max(LAST_MODIFIED).alias(LAST_MODIFIED)
    )
    age = F.expr(f"TIMESTAMP_NTZ '1970-01-01 00:00:00' - {LAST_MODIFIED}")
    return with_group_totals(
        checkpoint(with_component(stations, STATION_ID, edges)),
        "component",
        group_id=F.min(STATION_ID),
        group_size=F.count("*"),
        current_id=F.min(F.struct(age.isNull(), age, STATION_ID))[STATION_ID],
    ).drop("component", LAST_MODIFIED)
