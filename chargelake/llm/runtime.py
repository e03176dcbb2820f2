"""Cluster runtime helpers for the operators: shared storage and parallelism."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from urllib.parse import unquote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from chargelake.session import session_settings
from chargelake.sources import storage
from chargelake.sources.scratch import stored_for_now
from chargelake.sources.tables import ROW_GROUP_BYTES

Store = Callable[[DataFrame, str], DataFrame]

# Keep Arrow batches small: a task holds several copies of each, in both the JVM and the Python worker.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materialises intermediate results in shared storage until the context exits.

    A step's shuffle files are deleted as soon as its result is written, so peak disk usage is
    determined by the largest step rather than the sum of all steps.
    """
    with session_settings(
        spark, SMALL_ARROW_BATCH_CONF | _SHUFFLE_CLEANUP_CONF
    ), ExitStack() as stack:
        yield lambda df, label: stack.enter_context(stored_for_now(df, label))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame whose input files are too few and too small to use every core."""
    spark, files = df.sparkSession, df.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if not 0 < len(files) < num_cores:
        return df
    total_bytes = sum(storage.size_in_bytes(spark, unquote(path)) for path in files)
    return (
        df.repartition(num_cores) if total_bytes < num_cores * ROW_GROUP_BYTES else df
    )


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute path or URI to a PyArrow filesystem and path, for use inside a task."""
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
