"""Incremental loading of delivered files, deduplicated by content hash."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake.deliveries.records import build_landing_records
from chargelake.errors import MissingInputError
from chargelake.functions.text import blank_to_null
from chargelake.operators.frames import join_null_safe
from chargelake.sources import storage
from chargelake.sources.scratch import checkpoint, written
from chargelake.sources.versions import VersionedDataset

log = logging.getLogger(__name__)

LOADED = "loaded"
RESENT = "resent"
EMPTY = "empty"

_RECORDS, _LEDGER = "records", "ledger"
_LEDGER_SCHEMA = (
    "file_id bigint, feed string, received_at timestamp_ntz, digest string, status string,"
    " copy_of bigint, run_no int, rows_loaded bigint"
)


@dataclass(frozen=True)
class FileLoader:
    """Incremental loader that stores records and a ledger of processed files under ``path``.

    Each run writes its records to a new directory, then commits by writing its ledger entries.
    Records from an uncommitted run are never read, so retries do not create duplicates.
    """

    spark: SparkSession
    path: str

    def load(self, files: DataFrame) -> None:
        """Load records from unprocessed files, skipping empty and duplicate files."""
        ledger = self.ledger()
        run_no = len(self._ledger_parts()) + 1
        min_received_at = _get_earliest_new_arrival(files, ledger)
        if min_received_at is None:
            log.info("%s: no new files", self.path)
            return
        # This filter is pushed down to the scan to avoid rereading content loaded by earlier runs.
        recent_files = files.filter(
            F.col("received_at") >= F.lit(min_received_at).cast("timestamp_ntz")
        )
        new_files = checkpoint(_find_new_files(recent_files, ledger))
        file_statuses = checkpoint(_with_status(new_files, ledger))
        run_dir = self._runs.next_folder()
        files_to_load = recent_files.join(
            file_statuses.filter(F.col("status") == LOADED), "file_id", "left_semi"
        )
        loaded_records = written(
            build_landing_records(files_to_load), storage.join_path(run_dir, _RECORDS)
        )

        row_counts = loaded_records.groupBy("file_id").agg(
            F.count("*").alias("rows_loaded")
        )
        ledger_entries = file_statuses.withColumn("run_no", F.lit(run_no)).join(
            row_counts, "file_id", "left"
        )
        ledger_entries.fillna(0, ["rows_loaded"]).write.parquet(
            storage.join_path(run_dir, _LEDGER)
        )
        log.info("%s: run %d committed", self.path, run_no)

    def ledger(self) -> DataFrame:
        """Return each processed file's status, original file (if duplicate), run and row count."""
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(*self._ledger_parts())

    def records(self) -> DataFrame:
        """Return the records from all committed runs."""
        run_dirs = [
            storage.parent_path(ledger_path) for ledger_path in self._ledger_parts()
        ]
        if not run_dirs:
            raise MissingInputError(f"no files have been loaded into {self.path}")
        return self.spark.read.parquet(
            *[storage.join_path(run_dir, _RECORDS) for run_dir in run_dirs]
        )

    @property
    def _runs(self) -> VersionedDataset:
        return VersionedDataset(self.spark, self.path)

    def _ledger_parts(self) -> list[str]:
        return self._runs.committed(_LEDGER)


def _get_earliest_new_arrival(files: DataFrame, ledger: DataFrame) -> str | None:
    """Return the earliest unprocessed file's arrival time, as a string to avoid time zone shifts."""
    new_files = files.join(ledger, "file_id", "left_anti")
    return new_files.agg(F.min("received_at").cast("string")).first()[0]


def _find_new_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return files not in the ledger, with their content replaced by its hash (null if empty)."""
    digest = F.sha2(blank_to_null(F.col("csv_text")), 256).alias("digest")
    digests = files.select("file_id", "feed", "received_at", digest)
    # Use a left join: Spark would push an anti join below the hashing and shuffle full contents.
    joined = digests.join(ledger.select("file_id", "run_no"), "file_id", "left")
    return joined.filter(F.col("run_no").isNull()).drop("run_no")


def _with_status(new_files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add ``status`` and ``copy_of``. Duplicates point to the loaded file, or else the earliest."""
    loaded_files = ledger.filter(F.col("status") == LOADED).select(*new_files.columns)
    candidates = loaded_files.withColumn("is_new", F.lit(False)).unionByName(
        new_files.withColumn("is_new", F.lit(True))
    )
    original_id = F.min(F.struct("is_new", "received_at", "file_id"))["file_id"]
    originals = candidates.groupBy("feed", "digest").agg(original_id.alias("original"))
    is_empty = F.col("digest").isNull()
    is_duplicate = ~is_empty & (F.col("original") != F.col("file_id"))
    status = F.when(is_empty, EMPTY).when(is_duplicate, RESENT).otherwise(LOADED)
    return join_null_safe(new_files, originals, ["feed", "digest"]).select(
        *new_files.columns,
        status.alias("status"),
        F.when(is_duplicate, F.col("original")).alias("copy_of"),
    )
