"""Read tables from a data directory with one ``<table>.parquet`` file or folder per table."""

from pyspark.sql import DataFrame, SparkSession

from chargelake.sources import storage

BYTES_PER_BATCH = 64 * 2**30
# The typical size of a Parquet row group, the smallest unit a scan can assign to a task.
ROW_GROUP_BYTES = 128 * 2**20


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a full table from the data directory."""
    path = _table_path(data_dir, name)
    storage.require_exists(spark, path, f"table {name}")
    return spark.read.parquet(path)


def load_table_with_full_parallelism(
    spark: SparkSession, data_dir: str, name: str, key: str
) -> DataFrame:
    """Load a table so that expensive per-row processing can use every core.

    The table is repartitioned by its unique ``key`` only if it is too small to give every core a
    row group.
    """
    df = load_table(spark, data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        storage.size_in_bytes(spark, _table_path(data_dir, name))
        < cores * ROW_GROUP_BYTES
    )
    return df.repartition(cores, key) if is_small else df


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a table as a file stream that also picks up files added later."""
    # The file stream source rejects a single file path, but accepts a glob that matches it.
    pattern = _table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(load_table(spark, data_dir, name).schema)
    return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(pattern)


def _table_path(data_dir: str, name: str) -> str:
    return storage.join_path(data_dir, f"{name}.parquet")
