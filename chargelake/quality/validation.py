"""Row-level validation of listings and data quality metrics per publisher."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from chargelake.functions.dates import is_missing_date, lenient_date
from chargelake.functions.text import blank_to_null, join_matching_labels
from chargelake.operators.frames import fingerprint
from chargelake.register.listings import (
    EARLIEST_SERVICE_DATE,
    in_country,
    with_coordinates,
)
from chargelake.register.schemas import CITY, PUBLISHER, SERVICE_DATE
from chargelake.sources.quarantine import QuarantineResult, write_with_quarantine

log = logging.getLogger(__name__)


def quarantine_invalid_rows(
    listings: DataFrame, path: str, run_date: date
) -> QuarantineResult:
    """Write merged rows under ``path`` as accepted or quarantined, and read both sets back.

    Quarantined rows list their failed checks in the comma-separated ``faults`` column. Failure
    counts are collected for logging in the same pass as the write.
    """
    failure_conditions = _validation_failure_conditions(run_date)
    observation = Observation()
    failure_counts = [
        F.count_if(F.col("faults").contains(name)).alias(name)
        for name in failure_conditions
    ]
    validated = with_coordinates(listings).withColumn(
        "faults", join_matching_labels(failure_conditions)
    )
    result = write_with_quarantine(
        validated.observe(observation, *failure_counts), F.col("faults") != "", path
    )
    log.info("%s: quarantined for %s", path, observation.get)
    return QuarantineResult(result.accepted.drop("faults"), result.quarantined)


def build_publisher_scorecard(national: DataFrame) -> DataFrame:
    """Count rows, duplicates, and date, city and coordinate issues per publisher.

    Duplicates are detected by grouping on row fingerprints. This shuffles a tenth of the bytes
    that full rows would, and avoids skew by spreading even the largest publisher across all tasks.
    """
    row_count = F.col("count")
    raw_date = F.col(SERVICE_DATE)
    quality_flags = {
        "undated_rows": is_missing_date(raw_date),
        "unparsed_rows": ~is_missing_date(raw_date) & lenient_date(raw_date).isNull(),
        "no_city_rows": blank_to_null(F.col(CITY)).isNull(),
        "unlocated_rows": ~in_country(),
    }
    return (
        with_coordinates(national)
        .withColumns(quality_flags)
        .groupBy(PUBLISHER, *fingerprint(national.columns), *quality_flags)
        .count()
        .groupBy(PUBLISHER)
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(row_count - 1).alias("repeated_rows"),
            *[
                F.sum(row_count * F.col(name).cast("int")).alias(name)
                for name in quality_flags
            ],
        )
    )


def _validation_failure_conditions(run_date: date) -> dict[str, Column]:
    """Return the conditions that quarantine a merged row, in reporting order."""
    raw_date = F.col(SERVICE_DATE)
    is_valid_date = (
        lenient_date(raw_date).between(EARLIEST_SERVICE_DATE, run_date).eqNullSafe(True)
    )
    return {
        "no_city": F.col(CITY).isNull(),
        "bad_date": raw_date.isNotNull() & ~is_valid_date,
        "bad_position": ~in_country(),
    }
