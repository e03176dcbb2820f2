"""Tests that evaluate the models on held-out rows."""

import math
import statistics
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from chargelake.models import power, site_type
from chargelake.models.queries import (
    TRAINING_CUTOFF,
    impute_nominal_power,
    predict_site_type,
)
from chargelake.sources.tables import load_table
from tests import made_up
from tests.compare import assert_same_rows, collect_tuples


def is_before_cutoff(row: dict) -> bool:
    return row["last_modified"] is not None and row["last_modified"] < datetime(
        2025, 4, 1
    )


def valid_power(row: dict) -> float | None:
    try:
        kw = float(row["puissance_nominale"])
    except (TypeError, ValueError):
        return None
    return kw if 0 < kw <= 1000 else None


def test_held_out_rows_get_a_site_type_seen_in_training(spark, any_data):
    rows = made_up.read_rows(any_data, "stations")
    labels = {row["implantation_station"] for row in rows if is_before_cutoff(row)} - {
        None,
        "",
    }
    held_out = [
        row
        for row in rows
        if not (is_before_cutoff(row) and row["implantation_station"])
    ]
    predictions_df = predict_site_type(spark, any_data)
    expected = [
        (row["id_pdc_itinerance"], row["implantation_station"]) for row in held_out
    ]
    assert_same_rows(predictions_df.drop("predicted_type"), expected)
    assert {row.predicted_type for row in predictions_df.collect()} <= labels


def test_held_out_rows_get_a_valid_power_estimate(spark, any_data):
    rows = made_up.read_rows(any_data, "stations")
    held_out = [row for row in rows if not (is_before_cutoff(row) and valid_power(row))]
    predictions_df = impute_nominal_power(spark, any_data)
    expected = [(row["id_pdc_itinerance"], valid_power(row)) for row in held_out]
    assert_same_rows(predictions_df.drop("estimated_kw"), expected)
    assert all(0 < row.estimated_kw <= 1000 for row in predictions_df.collect())


def test_site_type_model_beats_majority_class_baseline(spark, medium_data):
    train_rows = [
        row
        for row in made_up.read_rows(medium_data, "stations")
        if is_before_cutoff(row)
    ]
    majority_class = statistics.mode(
        filter(None, (row["implantation_station"] for row in train_rows))
    )
    predictions_df = predict_site_type(spark, medium_data)
    labeled = [(label, pred) for _, label, pred in predictions_df.collect() if label]
    accuracy = statistics.mean(label == pred for label, pred in labeled)
    assert site_type.accuracy(predictions_df) == pytest.approx(accuracy)
    assert (
        accuracy
        >= statistics.mean(label == majority_class for label, _ in labeled) + 0.25
    )


def test_power_model_beats_median_baseline(spark, medium_data):
    train_rows = [
        row
        for row in made_up.read_rows(medium_data, "stations")
        if is_before_cutoff(row)
    ]
    median = statistics.median(filter(None, map(valid_power, train_rows)))
    predictions_df = impute_nominal_power(spark, medium_data)
    labeled = [(label, pred) for _, label, pred in predictions_df.collect() if label]
    error = statistics.mean(abs(math.log(pred / label)) for label, pred in labeled)
    assert power.mean_absolute_log_error(predictions_df) == pytest.approx(error)
    assert error <= 0.75 * statistics.mean(
        abs(math.log(median / label)) for label, _ in labeled
    )


@pytest.mark.parametrize(
    ("model", "target", "decoy"),
    [
        (site_type.predict_site_types, "implantation_station", "Decoy"),
        (power.estimate_power, "puissance_nominale", "999"),
    ],
)
def test_predictions_are_independent_of_held_out_labels_and_partitioning(
    spark, small_data, model, target, decoy
):
    def predict(listings_df) -> Counter:
        predictions = collect_tuples(model(listings_df, TRAINING_CUTOFF))
        return Counter((point_id, pred) for point_id, _, pred in predictions)

    df = load_table(spark, small_data, "stations")
    masked_label = F.when(
        F.col("last_modified") < TRAINING_CUTOFF, F.col(target)
    ).otherwise(decoy)
    assert predict(df) == predict(df.withColumn(target, masked_label).repartition(5))


@pytest.mark.parametrize(
    ("model", "only_answer"),
    [(site_type.predict_site_types, "Voirie"), (power.estimate_power, 22.0)],
)
def test_predicts_single_training_label_or_null_without_training_data(
    spark, model, only_answer
):
    train_row = {
        "last_modified": datetime(2024, 1, 1),
        "implantation_station": "Voirie",
        "puissance_nominale": "22",
    }
    for train_rows, expected in (([train_row], only_answer), ([], None)):
        df = made_up.make_dataframe(
            spark, "stations", [*train_rows, {"nom_station": "Never seen"}]
        )
        assert collect_tuples(model(df, TRAINING_CUTOFF)) == [(None, None, expected)]


def test_site_type_model_handles_free_text_labels(spark):
    labels = ["Voirie"] * 50 + [f"Note {i}" for i in range(265)]
    base = {"last_modified": datetime(2024, 1, 1)}
    train_rows = [
        base | {"implantation_station": label, "nom_station": label} for label in labels
    ]
    df = made_up.make_dataframe(
        spark, "stations", [*train_rows, {"nom_station": "Voirie"}]
    )
    predictions_df = site_type.predict_site_types(df, TRAINING_CUTOFF)
    assert collect_tuples(predictions_df) == [(None, None, "Voirie")]


def test_site_type_model_supports_600_classes(spark):
    rows = [
        {"implantation_station": f"Type {n}", "nom_operateur": f"Op {n}"}
        for n in range(600)
    ]
    train_rows = [
        row | {"last_modified": datetime(2024, 1, 1)} for row in rows + rows[:50] * 3
    ]
    df = made_up.make_dataframe(spark, "stations", train_rows + rows)
    assert site_type.accuracy(site_type.predict_site_types(df, TRAINING_CUTOFF)) == 1
