"""City rankings. Names are matched exactly unless noted, and nulls form their own group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelake.functions.text import blank_to_null, name_key
from chargelake.operators.ranking import (
    weighted_mode,
    count_by,
    count_desc_order,
    get_top_rows,
    with_ranks,
)
from chargelake.register.listings import valid_id
from chargelake.register.schemas import CITY, POINT_ID, STATION_ID
from chargelake.sources.scratch import checkpoint

# HLL sketches with 2 ** 13 buckets have a 1.15% standard error and are near-exact at low cardinality.
_SKETCH_BITS = 13


def ranked_cities(counts: DataFrame) -> DataFrame:
    """Add ``city_rank`` based on ``count``, giving tied cities the same rank."""
    return with_ranks(checkpoint(counts), city_rank="count")


def get_top_cities(listings: DataFrame, limit: int) -> DataFrame:
    """Return the top cities by listing count, with their position, count and share of the total."""
    counts = checkpoint(count_by(listings, CITY))
    total = counts.agg(F.sum("count")).scalar()
    top_cities = get_top_rows(counts, limit, *count_desc_order(CITY))
    return top_cities.withColumn("share", F.col("count") / total)


def rank_by_normalized_name(listings: DataFrame) -> DataFrame:
    """Rank cities by listing count, ignoring case, accents and punctuation in their names."""
    cities = (
        count_by(listings, CITY)
        .withColumn("city_key", blank_to_null(name_key(F.col(CITY))))
        .groupBy("city_key")
        .agg(
            weighted_mode(F.col(CITY), F.col("count")).alias("city"),
            F.count(CITY).alias("spelling_count"),
            F.sum("count").alias("count"),
        )
    )
    return ranked_cities(cities)


def rank_by_distinct_points(listings: DataFrame) -> DataFrame:
    """Count listings and distinct points and stations per city; rank by listings and by points."""
    cities = listings.groupBy(CITY).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(valid_id(POINT_ID)).alias("point_count"),
        F.count_distinct(valid_id(STATION_ID)).alias("station_count"),
    )
    return with_ranks(
        checkpoint(cities), rank_by_rows="row_count", rank_by_points="point_count"
    )


def estimate_distinct_points(listings: DataFrame) -> DataFrame:
    """Count listings and estimate distinct points and stations per city, shuffling only sketches."""

    def approx_distinct_ids(column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(valid_id(column), _SKETCH_BITS))

    return listings.groupBy(CITY).agg(
        F.count("*").alias("row_count"),
        approx_distinct_ids(POINT_ID).alias("approx_points"),
        approx_distinct_ids(STATION_ID).alias("approx_stations"),
    )
