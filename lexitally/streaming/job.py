"""Base class for streaming jobs: directory layout, checkpointing and query lifecycle."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lexitally.jobs.standing_tables import pin_rules
from lexitally.rules import WordRules
from lexitally.session import file_listing_settings, default_settings
from lexitally.storage.paths import Location, SharedPath
from lexitally.storage.scratch import scratch_scope
from lexitally.storage.versioned import VersionedTable

STREAM_SETTINGS = {
    # Vocabularies can exceed executor memory, so keep state on disk in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the number of state rows would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No output waits for the watermark to advance, so no-data micro-batches are unnecessary.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # A job with a Python data source would otherwise process its backlog in one huge batch.
    "spark.sql.streaming.triggerAvailableNowWrapper.enabled": "true",
}


class StreamingJob(ABC):
    """A streaming job that stores its checkpoints and tables in ``folder`` and resumes from them.

    Spark replays interrupted micro-batches and table writes are idempotent per batch, which
    together give exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, folder: Location, rules: WordRules):
        self.spark = spark
        self.folder = SharedPath(spark, folder)
        self.rules = rules
        pin_rules(self.folder, rules)

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    @abstractmethod
    def _changes(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose new and updated rows are passed to :meth:`_store`."""

    @abstractmethod
    def _store(self, batch_key: str, changes_df: DataFrame) -> None:
        """Update the job's tables. May be called again for the same batch after a failure."""

    def _rejected(self, stream_df: DataFrame) -> DataFrame | None:
        """Return the rejected messages to deduplicate and append to ``folder/rejected``, if any."""
        return None

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries, triggering every ``interval`` or with ``availableNow`` if omitted."""
        main_writer = self._changes(stream_df).writeStream.outputMode("update")
        writers: dict[str, DataStreamWriter] = {
            "main": main_writer.foreachBatch(self._on_batch)
        }
        if (rejected_df := self._rejected(stream_df)) is not None:
            rejected_writer = rejected_df.dropDuplicates(
                ["line_id"]
            ).writeStream.format("parquet")
            writers["rejected"] = rejected_writer.option(
                "path", f"{self.folder}/rejected"
            )
        checkpoint_dir = self.folder / "checkpoints"
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with default_settings(self.spark, STREAM_SETTINGS):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{checkpoint_dir}/{name}"
                )
                for name, writer in writers.items()
            ]

    def run(self, stream_df: DataFrame, interval: str | None = None) -> None:
        """:meth:`start` the job and block until it terminates, propagating any query failure."""
        with default_settings(self.spark, file_listing_settings(self.spark)):
            running = queries = self.start(stream_df, interval)
            try:
                while running:
                    running = [
                        query for query in running if not query.awaitTermination(1)
                    ]
            finally:
                for query in queries:
                    query.stop()

    def _table(self, name: str, schema: str, key: Sequence[str] = ()) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}", schema, key)

    def _on_batch(self, changes_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self._store(f"batch-{batch_id}", changes_df)
