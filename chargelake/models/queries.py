"""Prediction queries over the registers in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chargelake.models import power, site_type, trend
from chargelake.register.merge import load_listings
from chargelake.register.schemas import CITY, EDITION_DATE, NATIONAL, SERVICE_DATE
from chargelake.sources.tables import load_table

TRAINING_CUTOFF = date(2025, 4, 1)


def predict_site_type(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict site types from older listings, to impute missing values and validate newer ones."""
    return site_type.predict_site_types(load_table(spark, data_dir, NATIONAL), cutoff)


def impute_nominal_power(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Impute missing or unparseable charging power using a model trained on older listings."""
    return power.estimate_power(load_table(spark, data_dir, NATIONAL), cutoff)


def forecast_city_commissioning(
    spark: SparkSession, data_dir: str, run_date: date = EDITION_DATE
) -> DataFrame:
    """Forecast each city's new charge points over the next twelve months from its trend."""
    return trend.forecast_cities(
        load_listings(spark, data_dir, CITY, SERVICE_DATE), run_date
    )
