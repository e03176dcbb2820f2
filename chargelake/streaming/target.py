"""Streaming sinks with their output path, checkpoint location and trigger interval."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chargelake.session import session_settings
from chargelake.sources.keyed_table import KeyedTable
from chargelake.sources.partitioned import SMALL_WRITE_SETTINGS
from chargelake.sources.scratch import new_scratch_path
from chargelake.sources.storage import join_path
from chargelake.sources.versions import VersionedDataset

# With no watermark, state is never evicted. Keep it on disk and checkpoint only the changelog.
ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class RunningStream:
    """A started streaming ``query`` and a ``read`` callable that returns its output so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output. Raises if the query failed."""
        self.query.awaitTermination()
        return self.read()


@dataclass(frozen=True)
class StreamTarget:
    """An ``output`` path and its ``checkpoint`` location; reuse both to resume a stream.

    With a trigger ``interval`` such as ``"5 minutes"``, the stream runs until stopped. Without one,
    it processes all available data and terminates.
    """

    output: str
    checkpoint: str
    interval: str | None = None

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "StreamTarget":
        """Create a target in the shared scratch directory."""
        folder = new_scratch_path(spark, "stream")
        return cls(join_path(folder, "output"), join_path(folder, "checkpoint"))

    def append(
        self, df: DataFrame, partition_columns: Sequence[str] = ()
    ) -> RunningStream:
        """Append rows as Parquet. The file sink's metadata log guarantees exactly-once output."""
        spark = df.sparkSession
        writer = (
            df.writeStream.format("parquet")
            .option("path", self.output)
            .partitionBy(*partition_columns)
        )
        return RunningStream(
            self._start(spark, writer),
            lambda: spark.read.schema(df.schema).parquet(self.output),
        )

    def publish(
        self, aggregated_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> RunningStream:
        """After each micro-batch, apply ``transform`` to the full aggregate and write a new version.

        Readers of the previous version are unaffected. The aggregate is held in streaming state,
        so a replayed batch publishes the same result.
        """
        dataset = VersionedDataset(aggregated_df.sparkSession, self.output)
        writer = aggregated_df.writeStream.outputMode("complete")
        writer = writer.foreachBatch(
            lambda batch_df, _: dataset.add(transform(batch_df))
        )
        return RunningStream(
            self._start(aggregated_df.sparkSession, writer), dataset.latest
        )

    def upsert(self, df: DataFrame, key: str, order_by: Sequence[str]) -> RunningStream:
        """Upsert rows into a ``KeyedTable``. The merge is idempotent, so replays are safe."""
        table = KeyedTable(df.sparkSession, self.output, key, order_by)
        writer = df.writeStream.outputMode("update")
        writer = writer.foreachBatch(lambda batch_df, _: table.merge(batch_df))
        return RunningStream(self._start(df.sparkSession, writer), table.read)

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with session_settings(
            spark, {**ROCKSDB_STATE_STORE_SETTINGS, **SMALL_WRITE_SETTINGS}
        ):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", self.checkpoint)
                .start()
            )
