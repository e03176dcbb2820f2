"""Persisted counts of active points per city, updated incrementally with each batch of changes."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake.changes.current import (
    PRECEDENCE_COLUMNS,
    filter_active_points,
    get_point_table,
)
from chargelake.operators.ranking import count_by
from chargelake.register.schemas import CITY, POINT_ID
from chargelake.sources.keyed_table import KeyedTable
from chargelake.sources.storage import join_path
from chargelake.sources.versions import VersionedDataset


@dataclass(frozen=True)
class CityCounts:
    """The active point ``count`` per city, stored under ``path`` with its source point table.

    Counts are keyed by the point table's version, so the two stay consistent. They are fully
    recomputed only when a version has no counts, e.g. after the initial load or an interrupted run.
    """

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Return counts for cities with active points, excluding null or empty city names."""
        if self._points.version() and self._counts.committed():
            return self._counts.latest()
        return count_by(
            filter_active_points(self._points.read()).filter(F.col(CITY) != ""), CITY
        )

    def apply(self, states: DataFrame) -> None:
        """Merge point states into the table and write the updated counts."""
        updated_counts = self._adjusted_by(states) if self._points.version() else None
        self._points.merge(states)
        self._counts.add(self.read() if updated_counts is None else updated_counts)

    @property
    def _points(self) -> KeyedTable:
        return get_point_table(self.spark, join_path(self.path, "points"))

    @property
    def _counts(self) -> VersionedDataset:
        return VersionedDataset(
            self.spark, join_path(self.path, "counts", self._points.version())
        )

    def _adjusted_by(self, states: DataFrame) -> DataFrame:
        """Return the counts with -1 applied to each affected point's old city and +1 to its new one.

        If the stored state takes precedence, the two deltas cancel out, so stale and replayed
        batches leave the counts unchanged.
        """
        stored = self._points.contenders(states).withColumn("is_stored", F.lit(True))
        candidates = states.withColumn("is_stored", F.lit(False)).unionByName(stored)
        state = F.struct(*PRECEDENCE_COLUMNS, CITY, "is_deleted")
        old_state = F.max(F.when(F.col("is_stored"), state))
        new_state = F.max(state)
        deltas = candidates.groupBy(POINT_ID).agg(
            F.array(
                _city_count_delta(old_state, -1), _city_count_delta(new_state, 1)
            ).alias("moves")
        )
        return (
            self.read()
            .unionByName(deltas.select(F.inline("moves")))
            .filter(F.col(CITY) != "")
            .groupBy(CITY)
            .agg(F.sum("count").alias("count"))
            .filter(F.col("count") > 0)
        )


def _city_count_delta(state: Column, sign: int) -> Column:
    city = F.when(~state["is_deleted"], state[CITY])
    return F.struct(city.alias(CITY), F.lit(sign).cast("bigint").alias("count"))
