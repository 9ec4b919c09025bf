"""Output targets and query startup helpers for streaming jobs."""

import re
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from moodwire import storage, tables
from moodwire.session import SHUFFLE_PARTITIONS, is_local, shuffle_partitions

TABLE_NAME = re.compile(r"\w+(\.\w+){0,2}", re.ASCII)
# Trigger interval for ``Target.every`` that starts each batch as soon as the previous one ends.
CONTINUOUS_TRIGGER_INTERVAL = "0 seconds"

# Deduplication state can outgrow the heap, so use RocksDB unless the session overrides it.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchWriter = Callable[[DataFrame, int], object]

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class Target:
    """An output table and the shared folder that holds its data and its job's checkpoint.

    Data and checkpoint must stay together, because a new checkpoint restarts batch IDs at 0.
    If ``every`` is set to a trigger interval such as ``"10 seconds"``, the job runs until stopped.
    Otherwise, it processes the available data and terminates.
    """

    table: str
    folder: str
    every: str | None = None

    def __post_init__(self) -> None:
        if not TABLE_NAME.fullmatch(self.table):
            raise ValueError(f"not a plain table name: {self.table!r}")

    @property
    def rows_path(self) -> str:
        return f"{self.folder}/rows"

    @property
    def progress_path(self) -> str:
        return f"{self.folder}/progress"

    def beside(self, suffix: str) -> "Target":
        """Return the target for an auxiliary table written by the same job."""
        return replace(
            self, table=f"{self.table}_{suffix}", folder=f"{self.folder}/{suffix}"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all committed batches. Safe to call while the job is running."""
        spark.catalog.refreshTable(self.table)
        return spark.table(self.table)

    def check_name(self, spark: SparkSession) -> None:
        """Raise if the name belongs to a table in another folder, to avoid repointing that table."""
        if not spark.catalog.tableExists(self.table):
            return
        details = spark.sql(f"DESCRIBE EXTENDED {self.table}").collect()
        locations = [
            storage.qualify_path(spark, row[1])
            for row in details
            if row[0] == "Location"
        ]
        expected_prefix = f"{storage.qualify_path(spark, self.rows_path)}/"
        if not any(location.startswith(expected_prefix) for location in locations):
            raise ValueError(
                f"the name {self.table} is taken by a table outside {self.folder}"
            )


def for_each_batch(
    stream: DataFrame,
    target: Target,
    write_batch: BatchWriter,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Call ``write_batch(df, batch_id)`` at least once for each non-empty batch.

    Each batch is cached after the optional ``transform``, so it is computed once however often
    ``write_batch`` reads it. It is materialized even if never read, because a stateful query
    requires every batch to be fully consumed.
    """
    # AQE is disabled in a stateful query's session. A union uses its left side's session instead.
    to_caller_session = tables.create_empty_df(stream.sparkSession, stream.schema).union

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        df = to_caller_session(batch_df)
        df = (transform(df) if transform else df).persist()
        try:
            if df.count():
                with storage.scratch_scope():
                    write_batch(df, batch_id)
        finally:
            df.unpersist()

    with _configure_writer(stream, target) as writer:
        return writer.outputMode("update").foreachBatch(process_batch).start()


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Stop ``query`` when the context exits, even on error."""
    try:
        yield query
    finally:
        query.stop()


@contextmanager
def _configure_writer(stream: DataFrame, target: Target) -> Iterator[DataStreamWriter]:
    """Yield a stream writer with state defaults temporarily applied to the session.

    A query copies the session config at startup, so the defaults can be unset afterwards.
    """
    conf = stream.sparkSession.conf
    trigger = (
        {"processingTime": target.every} if target.every else {"availableNow": True}
    )
    writer = stream.writeStream.trigger(**trigger).options(
        checkpointLocation=target.progress_path
    )
    with _query_start_lock:
        defaults = {
            **STATE_DEFAULTS,
            SHUFFLE_PARTITIONS: _default_state_partitions(stream.sparkSession),
        }
        missing_keys = [key for key in defaults if conf.get(key, None) is None]
        for key in missing_keys:
            conf.set(key, defaults[key])
        try:
            yield writer
        finally:
            for key in missing_keys:
                conf.unset(key)


def _default_state_partitions(spark: SparkSession) -> int:
    """Return the state partition count to use if none is configured. Spark never adjusts it."""
    cores = spark.sparkContext.defaultParallelism
    return cores if is_local(spark) else max(cores, shuffle_partitions(spark))
