"""Estimate a listing's power as the median of older listings with the same features.

The median minimizes absolute error, both in kW and on a log scale. When too few training examples
match all features, the model backs off by dropping the last feature, down to the global median.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelake.functions.text import blank_to_null
from chargelake.models.features import (
    parse_boolean,
    station_name_first_word,
    modified_before,
)
from chargelake.operators.medians import exact_medians
from chargelake.register.listings import with_power
from chargelake.register.schemas import POINT_ID, SITE_TYPE
from chargelake.sources.scratch import checkpoint, stored

log = logging.getLogger(__name__)

MIN_EXAMPLES = 20


def estimate_power(national: DataFrame, cutoff: date) -> DataFrame:
    """Train on rows with valid power before ``cutoff``; return ``estimated_kw`` for the rest."""
    features = _feature_columns()
    is_training = (modified_before(cutoff) & F.col("kw").isNotNull()).alias(
        "is_example"
    )
    listings_df = with_power(national).select(
        POINT_ID, "kw", is_training, F.array(*features).alias("traits")
    )
    medians_df = _fit(listings_df.filter("is_example"), len(features))
    global_median = (
        medians_df.filter(F.size("shared") == 0).agg(F.max("median")).scalar()
    )

    inference_df = listings_df.filter("NOT is_example")
    depths = range(len(features), 0, -1)
    for depth in depths:
        level_df = medians_df.toDF(f"shared_{depth}", f"median_{depth}")
        inference_df = inference_df.join(
            level_df, F.slice("traits", 1, depth) == F.col(f"shared_{depth}"), "left"
        )
    estimate = F.coalesce(*[f"median_{depth}" for depth in depths], global_median)
    estimates_df = checkpoint(
        inference_df.select(
            POINT_ID, F.col("kw").alias("known_kw"), estimate.alias("estimated_kw")
        )
    )
    log.info(
        "power: mean absolute log error %s on the rows left out",
        mean_absolute_log_error(estimates_df),
    )
    return estimates_df


def mean_absolute_log_error(estimates_df: DataFrame) -> float | None:
    """Return the mean absolute log ratio of estimated to known power, or None if none is known."""
    return estimates_df.agg(
        F.avg(F.abs(F.log("estimated_kw") - F.log("known_kw")))
    ).first()[0]


def _feature_columns() -> list[Column]:
    """Return the features most predictive of power. Backoff drops them from last to first."""
    site = F.coalesce(blank_to_null(F.col(SITE_TYPE)), station_name_first_word())
    return [parse_boolean("prise_type_combo_ccs"), site, parse_boolean("prise_type_2")]


def _fit(train_df: DataFrame, num_features: int) -> DataFrame:
    """Compute the ``median`` power for each feature prefix (``shared``) with enough examples."""
    prefixes = F.array(
        *[F.slice("traits", 1, depth) for depth in range(num_features + 1)]
    )
    counts_df = (
        train_df.groupBy("traits", "kw")
        .count()
        .withColumn("shared", F.explode(prefixes))
        .groupBy("shared", "kw")
        .agg(F.sum("count").alias("count"))
    )
    medians_df = exact_medians(counts_df, ["shared"], "kw", examples=F.sum("count"))
    is_reliable = (F.col("examples") >= MIN_EXAMPLES) | (F.size("shared") == 0)
    # Materialize for accurate size statistics, so Spark broadcasts it if and only if it is small.
    return stored(
        medians_df.filter(is_reliable).select("shared", "median"), "power-medians"
    )
