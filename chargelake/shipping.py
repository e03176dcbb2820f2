"""Distribute this package to the executors for jobs that run Python code on them."""

import io
import zipfile
from contextlib import closing
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from chargelake.sources import storage
from chargelake.sources.scratch import new_scratch_path

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on current and future executors, once per SparkContext."""
    if spark.sparkContext in _shipped_contexts:
        return
    pkg_dir = Path(__file__).resolve().parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in sorted(pkg_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(pkg_dir.parent).as_posix(), source.read_bytes()
            )
    zip_path = f"{new_scratch_path(spark, pkg_dir.name)}.zip"
    fs, hadoop_path = storage.get_filesystem_and_path(spark, zip_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _shipped_contexts.add(spark.sparkContext)
