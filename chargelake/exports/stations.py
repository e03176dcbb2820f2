"""Station-level attributes aggregated from listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelake.operators.ranking import weighted_mode
from chargelake.register.listings import has_id
from chargelake.register.schemas import STATION_ID, STATION_NAME


def get_station_names(listings: DataFrame) -> DataFrame:
    """Return the most frequent name for each station id, or null if no listing has a name."""
    name_counts = (
        listings.filter(has_id(STATION_ID)).groupBy(STATION_ID, STATION_NAME).count()
    )
    most_frequent_name = weighted_mode(F.col(STATION_NAME), F.col("count"))
    return name_counts.groupBy(STATION_ID).agg(most_frequent_name.alias(STATION_NAME))
