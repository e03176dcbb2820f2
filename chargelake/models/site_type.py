"""Naive Bayes classifier that predicts a listing's site type from its other features.

The model is a table of counts, trained in one pass and applied with a join. It supports any number
of labels and is deterministic regardless of partitioning.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelake.functions.text import fold_case
from chargelake.models.features import (
    parse_boolean,
    station_name_first_word,
    modified_before,
)
from chargelake.operators.frames import join_null_safe
from chargelake.operators.latest import get_max_row_per_key
from chargelake.register.listings import with_power
from chargelake.register.schemas import OPERATOR, POINT_ID, SITE_TYPE
from chargelake.sources.scratch import checkpoint, stored

log = logging.getLogger(__name__)

_SMOOTHING = 0.05


def predict_site_types(national: DataFrame, cutoff: date) -> DataFrame:
    """Train on labelled listings before ``cutoff``; return ``predicted_type`` for the rest."""
    is_training = (modified_before(cutoff) & _has_site_type()).alias("is_example")
    listings_df = with_power(national).select(
        POINT_ID, SITE_TYPE, is_training, _hash_features()
    )
    train_counts_df = stored(
        listings_df.filter("is_example").groupBy(SITE_TYPE, "traits").count(),
        "examples",
    )
    inference_df = checkpoint(listings_df.filter("NOT is_example"))
    type_lookup_df = _predict_most_likely_types(
        inference_df.select("traits").distinct(), train_counts_df
    )
    predictions_df = join_null_safe(inference_df, type_lookup_df, ["traits"], "left")
    predictions_df = checkpoint(
        predictions_df.select(POINT_ID, SITE_TYPE, "predicted_type")
    )
    log.info(
        "site type: accuracy %s on the typed rows left out", accuracy(predictions_df)
    )
    return predictions_df


def accuracy(predictions_df: DataFrame) -> float | None:
    """Return the fraction of labelled rows predicted correctly, or None if no row is labelled."""
    is_correct = F.col("predicted_type") == F.col(SITE_TYPE)
    return (
        predictions_df.filter(_has_site_type())
        .agg(F.avg(is_correct.cast("int")))
        .first()[0]
    )


def _has_site_type() -> Column:
    return (F.col(SITE_TYPE) != "").eqNullSafe(True)


def _hash_features() -> Column:
    """Hash each feature's name and value, treating null as a separate category."""
    features = {
        "place": station_name_first_word(),
        "operator": fold_case(F.col(OPERATOR)),
        "power": F.floor(2 * F.log2("kw")),
        "hours": fold_case(F.col("horaires")),
        "access": fold_case(F.col("condition_acces")),
        "is_free": parse_boolean("gratuit"),
    }
    hashes = [F.xxhash64(F.lit(name), value) for name, value in features.items()]
    return F.array(hashes).alias("traits")


def _predict_most_likely_types(
    feature_vectors_df: DataFrame, train_counts_df: DataFrame
) -> DataFrame:
    """Return the ``predicted_type`` for each distinct ``traits`` array, given training counts.

    A label's log likelihood is a baseline (``floor``), its score if none of the features occurred
    with it in training, plus a ``gain`` for each feature that did. Among labels with no gain, only
    the one with the highest baseline can be selected.
    """
    train_features_df = train_counts_df.select(
        SITE_TYPE, "count", F.posexplode("traits").alias("place", "trait")
    )
    cardinalities = sorted(
        train_features_df.groupBy("place").agg(F.count_distinct("trait")).collect()
    )
    row_count = F.sum("count")
    baseline = F.log(row_count) - sum(
        F.log(row_count + _SMOOTHING * cardinality) for _, cardinality in cardinalities
    )
    baselines_df = train_counts_df.groupBy(SITE_TYPE).agg(
        _to_fixed_point(baseline).alias("floor")
    )
    gain = _to_fixed_point(F.log1p(row_count / _SMOOTHING)).alias("gain")
    gains_df = (
        train_features_df.groupBy("trait", SITE_TYPE)
        .agg(gain)
        .join(baselines_df, SITE_TYPE)
    )
    # Append a null feature to every vector so it also joins to the label with the highest baseline.
    fallback_df = baselines_df.orderBy(F.desc("floor"), F.desc(SITE_TYPE)).limit(1)
    model_df = stored(
        gains_df.unionByName(fallback_df.withColumn("gain", F.lit(0)), True),
        "site-types",
    )
    features_df = feature_vectors_df.withColumn(
        "trait", F.expr("explode(array_append(traits, bigint(NULL)))")
    )
    log_likelihood = (F.max("floor") + F.sum("gain")).alias("likelihood")
    scored_df = (
        join_null_safe(features_df, model_df, ["trait"])
        .groupBy("traits", SITE_TYPE)
        .agg(log_likelihood)
    )
    top_label_df = get_max_row_per_key(scored_df, ["traits"], ["likelihood"])
    return top_label_df.select("traits", F.col(SITE_TYPE).alias("predicted_type"))


def _to_fixed_point(value: Column) -> Column:
    """Convert to a fixed-point integer so that sums do not depend on summation order."""
    return F.round(value * 1e6).cast("long")
