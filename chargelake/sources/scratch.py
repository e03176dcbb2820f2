"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

What is written there outlives any executor, so a job that loses one goes on from the last cut.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from operator import itemgetter
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chargelake.errors import ConfigurationError
from chargelake.sources import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_MERGE_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)
_PLACE = "stored_place"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise ConfigurationError(
                f"set {CHECKPOINT_SETTING} to a folder all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="chargelake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return storage.join_path(get_checkpoint_dir(spark), f"{label}-{uuid.uuid4().hex}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` so that downstream steps can reuse the result without recomputing it."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_aggregate(
    rows: DataFrame, agg_expr: Column
) -> tuple[DataFrame, Any]:
    """Checkpoint ``rows`` and compute a global aggregate in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(rows.observe(observation, agg_expr.alias("total")))
    return checkpointed, observation.get["total"]


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as a scratch table and read it back.

    Unlike a checkpoint, the table is columnar and gives the optimizer accurate size statistics. In
    a join, Spark broadcasts it if it is small, and otherwise can split the other side's hot keys.
    """
    return written(rows, new_scratch_path(rows.sparkSession, label))


def materialize_sorted_ranges(rows: DataFrame, label: str) -> list[DataFrame]:
    """Materialize sorted ``rows`` and return the ranges in order, each as one sorted partition."""
    indexed = rows.withColumn(_PLACE, F.monotonically_increasing_id())
    table = _write_and_read(indexed, new_scratch_path(rows.sparkSession, label))
    min_id_per_file = table.groupBy("_metadata.file_path").agg(F.min(_PLACE)).collect()
    ranges = (
        table.filter(F.col("_metadata.file_path") == path)
        for path, _ in sorted(min_id_per_file, key=itemgetter(1))
    )
    sorted_ranges = [
        df.coalesce(1).sortWithinPartitions(_PLACE).drop(_PLACE) for df in ranges
    ]
    return sorted_ranges or [table.drop(_PLACE)]


@contextmanager
def stored_for_now(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize a large table like ``stored``, deleting its scratch folder on exit."""
    scratch_path = new_scratch_path(rows.sparkSession, label)
    table = written(rows, scratch_path)
    try:
        yield table
    finally:
        fs, hadoop_path = storage.get_filesystem_and_path(
            rows.sparkSession, scratch_path
        )
        fs.delete(hadoop_path, True)


def written(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet folder and read it back.

    Without AQE partition coalescing, each small partition would become a tiny file and per-file
    overhead would dominate. In that case, the rows are repartitioned to one file per core.
    """
    spark = rows.sparkSession
    aqe_coalesces = all(
        spark.conf.get(key).lower() == "true" for key in _MERGE_SETTINGS
    )
    output_df = (
        rows
        if aqe_coalesces
        else rows.repartition(spark.sparkContext.defaultParallelism)
    )
    return _write_and_read(output_df, path)


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
