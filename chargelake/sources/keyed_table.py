"""A merge-on-read table with one current row per key, maintained by batch upserts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chargelake.errors import MissingInputError
from chargelake.operators.latest import get_max_row_per_key
from chargelake.sources import storage
from chargelake.sources.versions import VersionedDataset

_FULL, _DELTA = "full", "delta"


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table that keeps the latest row (the maximum by ``order``) per non-null key.

    A merge writes only the deduplicated batch, as a delta, so its cost scales with the batch rather
    than the table. Once the deltas exceed ``delta_share`` of the last full snapshot's size, or
    their count reaches ``max_deltas``, they are compacted into a new snapshot.

    Because the maximum row is kept, merges are idempotent and batches may arrive in any order.
    """

    spark: SparkSession
    path: str
    key: str
    order: Sequence[str]
    delta_share: float = 0.5
    max_deltas: int = 200

    def version(self) -> str | None:
        """Return the version name of the last committed merge, or None if there is none."""
        latest_folder = next(self._versions.newest_first(_FULL, _DELTA), None)
        return latest_folder and storage.basename(storage.parent_path(latest_folder))

    def read(self) -> DataFrame:
        """Return the current row for each key. Only keys found in a delta are deduplicated."""
        snapshot, deltas = self._stored_rows()
        if deltas is None:
            return snapshot
        delta_keys = deltas.select(self.key)
        affected = snapshot.join(delta_keys, self.key, "left_semi").unionByName(deltas)
        return snapshot.join(delta_keys, self.key, "left_anti").unionByName(
            self._winners(affected)
        )

    def contenders(self, keys: DataFrame) -> DataFrame:
        """Return the stored rows for ``keys``. A key may have several; the maximum is current."""
        snapshot, deltas = self._stored_rows()
        df = snapshot if deltas is None else snapshot.unionByName(deltas)
        return df.join(keys.select(self.key).distinct(), self.key, "left_semi")

    def merge(self, df: DataFrame) -> None:
        """Upsert ``df``, replacing a stored row only if the new row is greater by ``order``."""
        folder = self._versions.next_folder()
        is_first = self.version() is None
        self._winners(df).write.parquet(
            storage.join_path(folder, _FULL if is_first else _DELTA)
        )
        if self._full_copy_is_due():
            self.read().write.parquet(storage.join_path(folder, _FULL))

    def superseded_folders(self) -> list[str]:
        """List the folders that new readers no longer need, for a retention job to expire."""
        return self._versions.committed("*")[: -len(self._live_folders())]

    @property
    def _versions(self) -> VersionedDataset:
        return VersionedDataset(self.spark, self.path)

    def _winners(self, df: DataFrame) -> DataFrame:
        return get_max_row_per_key(df, [self.key], self.order)

    def _stored_rows(self) -> tuple[DataFrame, DataFrame | None]:
        """Read the latest snapshot and its subsequent deltas (None if there are no deltas)."""
        folders = self._live_folders()
        if not folders:
            raise MissingInputError(f"no table has been stored at {self.path}")
        snapshot = self.spark.read.parquet(folders[0])
        paths = folders[1:]
        return snapshot, (
            self.spark.read.schema(snapshot.schema).parquet(*paths) if paths else None
        )

    def _full_copy_is_due(self) -> bool:
        sizes = (
            storage.size_in_bytes(self.spark, folder) for folder in self._live_folders()
        )
        snapshot_bytes, *delta_bytes = sizes
        exceeds_size_limit = sum(delta_bytes) > self.delta_share * snapshot_bytes
        return exceeds_size_limit or len(delta_bytes) >= self.max_deltas

    def _live_folders(self) -> list[str]:
        """List the folders of the latest snapshot and its subsequent deltas, oldest first."""
        folders = []
        for folder in self._versions.newest_first(_FULL, _DELTA):
            folders.append(folder)
            if folder.endswith(_FULL):
                return folders[::-1]
        return []
