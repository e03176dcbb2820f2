"""Route rows to an accepted partition or a quarantine partition."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelake.session import session_settings
from chargelake.sources import storage
from chargelake.sources.partitioned import CONCURRENT_WRITER_SETTINGS

ACCEPTED, QUARANTINED = "accepted", "quarantined"


class QuarantineResult(NamedTuple):
    """The accepted and quarantined rows, read back from storage."""

    accepted: DataFrame
    quarantined: DataFrame


def write_with_quarantine(
    df: DataFrame, is_invalid: Column, path: str
) -> QuarantineResult:
    """Write ``verdict=accepted`` and ``verdict=quarantined`` partitions to the new folder ``path``.

    Both are written in a single pass and commit, so every row is in exactly one of them.
    """
    spark = df.sparkSession
    storage.require_not_exists(spark, path)
    labeled_df = df.withColumn(
        "verdict", F.when(is_invalid, QUARANTINED).otherwise(ACCEPTED)
    )
    with session_settings(spark, CONCURRENT_WRITER_SETTINGS):
        labeled_df.write.partitionBy("verdict").parquet(path)

    written_df = spark.read.schema(labeled_df.schema).parquet(path)
    return QuarantineResult(
        accepted=written_df.filter(F.col("verdict") == ACCEPTED).drop("verdict"),
        quarantined=written_df.filter(F.col("verdict") == QUARANTINED).drop("verdict"),
    )
