"""Snappy Parquet folders partitioned by year, month and day, and catalog tables over them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chargelake.errors import VerificationError
from chargelake.operators.partitioning import DAY_PARTITION_COLUMNS
from chargelake.session import session_settings
from chargelake.sources import storage
from chargelake.sources.scratch import checkpoint_with_aggregate

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
ROWS_PER_FILE = 5_000_000
SMALL_FILE_BYTES = 32 * 2**20
FROM_SMALL_FILE = "from_small_file"

SMALL_WRITE_SETTINGS = {
    # Per-file overhead dominates a partitioned write, so even a small one should use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    # The default open cost weights small files about equally, so one task gets the largest days.
    "spark.sql.files.openCostInBytes": "128k",
}
# A task that writes to few partitions can keep a file open for each and skip the sort.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "40"}


def overwrite_folder(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str] = DAY_PARTITION_COLUMNS,
    table: str | None = None,
) -> int:
    """Overwrite an entire partitioned folder with ``df`` and return the number of rows written.

    Raises if the path contains anything other than such partitions. If ``table`` is given, that
    external table is also replaced in the session catalog (in-memory or Hive metastore).

    Rows are rebalanced first: a small partition becomes one file, and a skewed one, such as the run
    date that receives all undated rows, is split across tasks. If ``with_small_file_flag`` was
    applied, only rows from small files are rebalanced; large files need no compaction and are
    copied without a shuffle.
    """
    spark = df.sparkSession
    observation = Observation()
    storage.require_safe_to_overwrite(spark, path, f"{partition_cols[0]}=")
    rebalanced = df.hint("rebalance", *partition_cols)
    settings = SMALL_WRITE_SETTINGS
    if FROM_SMALL_FILE in df.columns:
        small_file_rows = df.filter(F.col(FROM_SMALL_FILE)).hint(
            "rebalance", *partition_cols
        )
        rebalanced = small_file_rows.union(df.filter(~F.col(FROM_SMALL_FILE))).drop(
            FROM_SMALL_FILE
        )
        settings = SMALL_WRITE_SETTINGS | CONCURRENT_WRITER_SETTINGS
    observed = rebalanced.observe(observation, F.count("*").alias("rows"))
    writer = _build_writer(observed, partition_cols).mode("overwrite")
    writer = writer.options(path=path, partitionOverwriteMode="static")
    with session_settings(spark, settings):
        if table is None:
            writer.save()
        else:
            writer.saveAsTable(table)
    row_count = observation.get["rows"]
    if row_count == 0:
        replace_null_partition(rebalanced.limit(0), path, partition_cols)
    return row_count


def with_small_file_flag(df: DataFrame) -> DataFrame:
    """Flag rows read from small files so that ``overwrite_folder`` compacts only those."""
    return df.withColumn(
        FROM_SMALL_FILE, F.col("_metadata.file_size") < SMALL_FILE_BYTES
    )


def append_by_day(df: DataFrame, path: str) -> None:
    """Append ``df`` to its day partitions as new files, leaving existing files untouched."""
    with session_settings(df.sparkSession, SMALL_WRITE_SETTINGS):
        _build_writer(
            df.hint("rebalance", *DAY_PARTITION_COLUMNS), DAY_PARTITION_COLUMNS
        ).mode("append").save(path)


def replace_null_partition(
    df: DataFrame, path: str, partition_cols: Sequence[str] = DAY_PARTITION_COLUMNS
) -> None:
    """Overwrite the null partition. An empty ``df`` still writes a file, preserving the schema."""
    partition_path = storage.join_path(
        path, *[f"{col}={NULL_PARTITION}" for col in partition_cols]
    )
    df.drop(*partition_cols).write.mode("overwrite").parquet(
        partition_path, compression="snappy"
    )


def read_folder(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read an entire partitioned folder, with the partition columns last."""
    storage.require_exists(spark, path, "partitioned folder")
    if schema is not None:
        return spark.read.schema(schema).parquet(path)
    df = spark.read.parquet(path)
    # Spark cannot infer partition column types if only the null partition exists.
    untyped_cols = [
        col
        for col, dtype in df.dtypes
        if col in DAY_PARTITION_COLUMNS and dtype != "int"
    ]
    return df.withColumns({col: F.col(col).cast("int") for col in untyped_cols})


def read_date_range(
    spark: SparkSession, path: str, start: date, end: date
) -> DataFrame:
    """Read the day partitions from ``start`` to ``end``, inclusive.

    File listing is limited to the months in the range, and the scan to the days in the range.
    """

    def is_in_range(month_path: str) -> bool:
        year, month = (
            int(segment.split("=")[1]) for segment in month_path.split("/")[-2:]
        )
        return (start.year, start.month) <= (year, month) <= (end.year, end.month)

    month_paths = storage.matching(
        spark, storage.join_path(path, "year=[0-9]*", "month=[0-9]*")
    )
    selected_paths = [
        month_path for month_path in month_paths if is_in_range(month_path)
    ]
    if not selected_paths:
        return read_folder(spark, path).filter(F.lit(False))
    df = spark.read.option("basePath", path).parquet(*selected_paths)
    return df.filter(date_from_partition_columns().between(start, end))


def date_from_partition_columns() -> Column:
    """Build a date from the partition columns. Filtering on it enables partition pruning."""
    return F.make_date(*DAY_PARTITION_COLUMNS)


def verify_row_counts(
    df: DataFrame,
    expected_rows: int,
    path: str,
    partition_cols: Sequence[str] = DAY_PARTITION_COLUMNS,
) -> DataFrame:
    """Return each written partition's ``row_count``; raise unless they sum to ``expected_rows``."""
    counts = df.groupBy(*partition_cols).agg(F.count("*").alias("row_count"))
    checkpointed, actual_rows = checkpoint_with_aggregate(
        counts, F.coalesce(F.sum("row_count"), F.lit(0))
    )
    if actual_rows != expected_rows:
        raise VerificationError(
            f"{path} holds {actual_rows} rows instead of {expected_rows}"
        )
    return checkpointed.orderBy(*partition_cols)


def _build_writer(df: DataFrame, partition_cols: Sequence[str]) -> DataFrameWriter:
    writer = df.write.format("parquet").partitionBy(*partition_cols)
    return writer.options(compression="snappy", maxRecordsPerFile=ROWS_PER_FILE)
