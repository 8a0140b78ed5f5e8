"""Run a file-source streaming query over one input table, with a folder for its checkpoint and output tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from supplyplan.settings import StreamSettings
from supplyplan.sinks.versioned import BatchTables
from supplyplan.sources.tables import stream_table
from supplyplan.storage import Folder

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob:
    """A streaming job that resumes from the checkpoint in its folder on each run."""

    def __init__(self, folder: Folder, settings: StreamSettings):
        self.folder = folder
        self.settings = settings

    def read(self, data_dir: str, table: str) -> DataFrame:
        """Read an input table as a streaming DataFrame."""
        return stream_table(
            self.folder.spark, data_dir, table, self.settings.batch_bytes
        )

    def run(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Run the query, calling ``process_batch`` with each micro-batch and its batch ID.

        An interrupted batch is replayed with the same rows and ID, so ``process_batch`` must be
        idempotent: key writes by batch ID and skip those already committed. Unless the session
        configures a state store provider, RocksDB is used so that state need not fit in memory.
        """
        conf = self.folder.spark.conf
        conf.set(
            STATE_STORE_PROVIDER_KEY,
            conf.get(STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER),
        )
        poll_seconds = self.settings.poll_seconds
        trigger = (
            {"availableNow": True}
            if poll_seconds is None
            else {"processingTime": f"{poll_seconds} seconds"}
        )
        writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
        query = writer.start(checkpointLocation=(self.folder / "progress").path)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def append(self, table: str, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to one of the job's ``BatchTables`` exactly once."""
        BatchTables(self.folder / table).append(df, batch_id)
