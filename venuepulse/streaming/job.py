"""Base class for streaming jobs: storage layout, query startup and idempotent micro-batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from venuepulse.runtime.session import default_conf
from venuepulse.sources.keyed_table import SHUFFLE_HASH, KeyedTable

# State is never evicted, so use RocksDB to keep it on executor disks rather than on the heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # The row count in progress reports costs an extra lookup for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # With fallocate, each store preallocates disk for a full write buffer on snapshot, regardless of row count.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# Changelog checkpointing keeps commits fast by deferring snapshots to a background thread. An availableNow job
# usually exits before a snapshot is taken, so its next run would have to replay the entire changelog.
_CHANGELOG_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"
}


class StreamingJob(ABC):
    """A streaming job that stores its tables and checkpoints in one shared folder and resumes from it on restart.

    With a trigger ``interval`` such as ``"1 minute"``, the job runs until stopped. Without one, it processes
    all available data and exits.
    """

    def __init__(
        self, spark: SparkSession, folder: str, interval: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        self._state_store = (
            _STATE_STORE_CONF | _CHANGELOG_CONF if interval else _STATE_STORE_CONF
        )

    @abstractmethod
    def start(self, *streams: DataFrame) -> list[StreamingQuery]:
        """Start the job's queries on its input streams."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output written so far."""

    def run(self, *streams: DataFrame) -> None:
        """Start the job and block until it terminates. Stop all queries if any of them fails."""
        queries = self.start(*streams)
        try:
            while pending_queries := [
                query for query in queries if query.isActive or query.exception()
            ]:
                for query in pending_queries:
                    query.awaitTermination(1)
        finally:
            for query in queries:
                query.stop()

    def _table(
        self, name: str, schema: str, keys: Sequence[str], lookup: Sequence[str] = ()
    ) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, keys, lookup)

    def _launch(
        self, writer: DataStreamWriter, checkpoint_name: str = "main"
    ) -> StreamingQuery:
        checkpointed_writer = writer.option(
            "checkpointLocation", f"{self.folder}/_checkpoints/{checkpoint_name}"
        )
        with default_conf(self.spark, self._state_store):
            return checkpointed_writer.trigger(**self._trigger).start()

    def _for_each_batch(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, str], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``write_batch`` with each micro-batch and its label. Labels are stable across replays."""
        writer = stream.writeStream.outputMode(output_mode)
        return self._launch(
            writer.foreachBatch(
                lambda batch_df, batch_id: write_batch(batch_df, f"batch-{batch_id}")
            )
        )

    def _mirror(self, aggregated_df: DataFrame, table: KeyedTable) -> StreamingQuery:
        """Sync a table with a streaming aggregation by upserting the groups updated in each micro-batch.

        Spark doesn't rebalance the batches of a stateful query, so the table is bucketed to match the shuffle
        partitioning. Each task then writes one file instead of one per bucket.
        """
        table = replace(table, bucket_hash=SHUFFLE_HASH)

        def upsert_batch(updates_df: DataFrame, batch_label: str) -> None:
            if table.has(batch_label):
                # The state store commits a replayed batch only if all its rows are read.
                updates_df.write.format("noop").mode("append").save()
            else:
                table.upsert(updates_df, batch_label)

        return self._for_each_batch(aggregated_df, upsert_batch, "update")
