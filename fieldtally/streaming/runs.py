"""Trigger, checkpoint and state store configuration for streaming queries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fieldtally.sources.scratch import materialize, scratch_folder, scratch_scope

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SESSION_CONF_LOCK = Lock()


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger settings for a streaming query.

    With ``drain``, the query processes the data available at startup and stops; otherwise it triggers
    every ``interval`` until it is stopped. A checkpoint is tied to the query's output: to restart
    from scratch, use new locations for both.
    """

    checkpoint: str
    drain: bool = False
    interval: str = "30 seconds"

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a configured writer."""
        trigger = (
            {"availableNow": True} if self.drain else {"processingTime": self.interval}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def append_to(self, path: str, stream: DataFrame) -> StreamingQuery:
        """Append a stream to a Parquet directory with exactly-once semantics."""
        return self.start(stream.writeStream.format("parquet").option("path", path))

    def for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch and its ID. A batch may be replayed after a crash."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                handler(batch_df, batch_id)

        return self.start(
            stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        )

    def for_each_update(
        self, aggregate: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``handler`` with the updated rows of a streaming aggregate for each micro-batch."""
        # Materialize first: state is committed only when the rows are computed, and ``handler`` may skip a replayed batch.
        return self.for_each_batch(
            aggregate, lambda df, batch_id: handler(materialize(df), batch_id), "update"
        )


def scratch_run(spark: SparkSession) -> StreamRun:
    """Create a run that processes all available input and stops, with a new checkpoint in the shared scratch directory."""
    return StreamRun(scratch_folder(spark), drain=True)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, without overriding existing session settings.

    Unbounded state would outgrow the default state store, which is held on the executor heap.
    """
    with _SESSION_CONF_LOCK:
        unset_keys = [
            key
            for key in _ROCKSDB_STATE_STORE_CONF
            if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _ROCKSDB_STATE_STORE_CONF[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
