"""Immutable dataset versions stored as numbered Parquet directories and never deleted."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chargelake.errors import MissingInputError
from chargelake.sources import storage

_VERSION_GLOB = "[0-9]*"
_POINTER_FILE = "_recent"


@dataclass(frozen=True)
class VersionedDataset:
    """A versioned dataset stored under ``path``. Concurrent writers are not supported.

    A version is visible only after its write commits, and a failed write's number is not reused.
    Readers therefore never see a partial version, and retries need no cleanup.

    A pointer file records a recent version number to avoid listing all versions. It is only a
    hint: newer versions are found by probing forward, and the directory is listed if it is missing.
    """

    spark: SparkSession
    path: str

    def add(self, df: DataFrame) -> None:
        """Write ``df`` as a new version."""
        df.write.parquet(self.next_folder())

    def latest(self) -> DataFrame:
        """Read the latest committed version."""
        folder = next(self.newest_first(""), None)
        if folder is None:
            raise MissingInputError(f"nothing has been stored at {self.path}")
        return self.spark.read.parquet(folder)

    def newest_first(self, *subdirs: str) -> Iterator[str]:
        """Lazily yield the paths of each version's committed ``subdirs``, newest version first."""
        for version in range(self._last_number(), 0, -1):
            for folder in (
                storage.join_path(self._folder(version), subdir) for subdir in subdirs
            ):
                if storage.exists(
                    self.spark, storage.join_path(folder, storage.SUCCESS_MARKER)
                ):
                    yield folder

    def committed(self, *path_parts: str) -> list[str]:
        """List committed version directories, or their ``path_parts`` subpaths, oldest first."""
        return storage.list_committed_folders(
            self.spark, storage.join_path(self.path, _VERSION_GLOB, *path_parts)
        )

    def next_folder(self) -> str:
        """Update the pointer file and return the unused path for the next version."""
        last_version = self._last_number()
        if last_version:
            storage.write_marker(
                self.spark, self._pointer, str(last_version), renew=True
            )
        return self._folder(last_version + 1)

    @property
    def _pointer(self) -> str:
        return storage.join_path(self.path, _POINTER_FILE)

    def _folder(self, version: int) -> str:
        return storage.join_path(self.path, f"{version:010d}")

    def _last_number(self) -> int:
        has_pointer = storage.exists(self.spark, self._pointer)
        version = int(
            has_pointer and storage.read_marker(self.spark, self._pointer) or 0
        )
        if not storage.exists(self.spark, self._folder(version)):
            version_paths = storage.matching(
                self.spark, storage.join_path(self.path, _VERSION_GLOB)
            )
            return int(storage.basename(version_paths[-1])) if version_paths else 0
        while storage.exists(self.spark, self._folder(version + 1)):
            version += 1
        return version
