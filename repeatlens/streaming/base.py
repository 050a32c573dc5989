"""Shared streaming infrastructure: the file source, query startup and exactly-once micro-batch processing."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from repeatlens.schemas import INPUT_TABLES
from repeatlens.sources import files
from repeatlens.sources.scratch import ID_CODEC, materialize, scratch_scope

# Late data is never dropped, so there are no watermarks. State grows with the number of keys and must be kept on disk.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress reports would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_START_LOCK = threading.Lock()


def read_table_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the declared schema of the input ``table``."""
    reader = spark.readStream.schema(INPUT_TABLES[table]).option(
        "recursiveFileLookup", True
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


class StreamJob(ABC):
    """Base class for streaming jobs that store their output and checkpoint in ``folder`` and resume on restart.

    Spark replays interrupted micro-batches, so :meth:`write_batch` must be idempotent.
    """

    # Names of the streaming input tables, in the argument order of :meth:`transform`.
    inputs: tuple[str, ...]
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including all stateful operators."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. ``batch_df`` can be scanned repeatedly; scratch tables are deleted after the call."""

    def follow(
        self,
        landing_dir: str,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Call :meth:`start` with a Parquet file stream from ``<landing_dir>/<table>`` for each input table."""
        folders = {table: files.join_path(landing_dir, table) for table in self.inputs}
        streams = (
            read_table_stream(self.spark, folder, table, files_per_batch)
            for table, folder in folders.items()
        )
        return self.start(*streams, every=every)

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process available data and stop, or keep running if ``every`` sets a trigger interval (``"1 minute"``)."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        with _START_LOCK, _session_defaults(self.spark, _STATE_STORE_DEFAULTS):
            return writer.foreachBatch(self._hand_over).start(
                checkpointLocation=self.path("progress")
            )

    def path(self, name: str) -> str:
        """Return a path inside the job's folder."""
        return files.join_path(self.folder, name)

    def _hand_over(self, batch_df: DataFrame, batch_id: int) -> None:
        # Every action on ``batch_df`` would rerun the stateful operators, and self-joins miss Spark's cache.
        # Materializing also lets the job's session plan downstream work with AQE, which streaming queries lack.
        with scratch_scope(self.spark):
            self.write_batch(
                materialize(batch_df, self.spark, codec=ID_CODEC), batch_id
            )


@contextmanager
def _session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` to unset config keys so that a query can copy them at startup."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
