"""Append-only streams: delivered files and change events to bronze, merged sources to silver."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelake.deliveries.records import build_landing_records
from chargelake.operators.cleaning import nullify_placeholder_dates
from chargelake.operators.partitioning import (
    DAY_PARTITION_COLUMNS,
    PARTITION_DATE,
    with_partition_columns,
    with_partition_date,
)
from chargelake.register.listings import with_coordinates
from chargelake.register.merge import build_merged_listings
from chargelake.register.schemas import SERVICE_DATE
from chargelake.streaming.target import RunningStream, StreamTarget

_CORES_PER_DAY_WRITER = 8


def ingest_files(
    files: DataFrame, target: StreamTarget, run_date: date
) -> RunningStream:
    """Ingest all records from delivered files, partitioned by feed and commissioning date."""
    partition_columns = ["feed", *DAY_PARTITION_COLUMNS]
    dated_df = with_partition_date(build_landing_records(files), SERVICE_DATE, run_date)
    return target.append(
        dated_df.hint("rebalance", *partition_columns), partition_columns
    )


def land_changes(
    changes: DataFrame, target: StreamTarget, writers_per_day: int | None = None
) -> RunningStream:
    """Deduplicate, clean and append changes, partitioned by commissioning date or else receipt date.

    Duplicates can arrive arbitrarily late, so there is no watermark and every ID stays in state.
    Stateful streams cannot rebalance, so each day is salted across ``writers_per_day`` tasks
    (default: one per eight cores). This also caps the files a micro-batch adds to each partition.
    """
    cleaned_df = nullify_placeholder_dates(changes.dropDuplicates(["change_id"]))
    dated_df = with_partition_date(
        cleaned_df, SERVICE_DATE, F.col("received_at").cast("date")
    )
    cores = changes.sparkSession.sparkContext.defaultParallelism
    num_writers = writers_per_day or math.ceil(cores / _CORES_PER_DAY_WRITER)
    salt = F.pmod(F.xxhash64("change_id"), num_writers)
    # Shuffle only the date; the year, month and day columns are derived again afterwards.
    day = F.col(PARTITION_DATE)
    repartitioned_df = dated_df.drop(*DAY_PARTITION_COLUMNS).repartition(
        F.year(day), F.month(day), F.day(day), salt
    )
    return target.append(
        with_partition_columns(repartitioned_df, day), DAY_PARTITION_COLUMNS
    )


def merge_streams(
    national: DataFrame, paris: DataFrame, target: StreamTarget
) -> RunningStream:
    """Append the merged rows of both registers, with aligned types and split coordinates."""
    return target.append(with_coordinates(build_merged_listings(national, paris)))
