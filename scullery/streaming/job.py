"""Base class for streaming jobs, with checkpointing and exactly-once writes to a table store.

Arbitrarily late records must still be processed, so no job sets a watermark. State is kept
off-heap instead, in RocksDB or in the job's own tables.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from scullery.session import settings
from scullery.sources.storage import Location
from scullery.sources.store import Draft, TableStore

# Default state store configuration, used unless the session sets its own provider.
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_SETTINGS = {
    _STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
_SETTINGS_LOCK = Lock()


class StreamJob(ABC):
    """A streaming job with its checkpoint and tables under ``folder``. Restarts resume from the checkpoint.

    ``answer`` is the name of the output table or view in the job's ``store``.
    """

    answer: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder)
        self.store = TableStore(spark, (self.folder / "tables").uri)

    @abstractmethod
    def plan(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming transformation."""

    @abstractmethod
    def write(self, batch: DataFrame, draft: Draft) -> None:
        """Write one micro-batch of the plan's output to the tables."""

    def result(self) -> DataFrame:
        """Read the output as of the last committed micro-batch."""
        return self.store.current().read(self.answer)

    def start(
        self,
        *streams: DataFrame,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Process the available data and stop, or keep running on a trigger ``interval`` such as "1 minute".

        The number of state ``partitions`` is fixed on the first run and defaults to the session's shuffle partitions.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.plan(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._commit)
            .option("checkpointLocation", (self.folder / "checkpoint").uri)
            .trigger(**trigger)
        )
        # A query copies the session config on startup, so the overrides are only needed while it starts.
        with _SETTINGS_LOCK:
            overrides = (
                {} if self.spark.conf.get(_STATE_STORE, None) else dict(STATE_SETTINGS)
            )
            if partitions:
                overrides["spark.sql.shuffle.partitions"] = str(partitions)
            with settings(self.spark, overrides):
                return writer.start()

    def _commit(self, batch: DataFrame, batch_id: int) -> None:
        draft = self.store.begin()
        if draft.base.tag == batch_id:
            # Replay of a batch that was published but not checkpointed. Run it so Spark rebuilds its state.
            batch.write.format("noop").mode("append").save()
            return
        if batch_id != draft.base.number:
            raise RuntimeError(
                f"the checkpoint and the tables under {self.folder.uri} do not belong together"
            )
        self.write(batch, draft)
        draft.publish(tag=batch_id)


@contextmanager
def held(batch: DataFrame) -> Iterator[None]:
    """Cache and materialize a micro-batch so that writes to multiple tables do not recompute it."""
    batch.persist()
    try:
        batch.count()
        yield
    finally:
        batch.unpersist()
