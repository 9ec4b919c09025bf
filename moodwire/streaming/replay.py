"""Replay a stored table through a streaming job to backfill history or test a deployment."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, when
from pyspark.sql.streaming import StreamingQuery

from moodwire import storage
from moodwire.operators.joins import salted_join
from moodwire.operators.ordered import sample_boundaries, with_slice
from moodwire.sources.datasets import Dataset
from moodwire.streaming.target import running

DELIVERIES = 3


class Replay:
    """Replays a table's rows, unchanged, as numbered deliveries to a stream's input directory.

    Each delivery is published with a single rename, so a running stream never sees a partial one.
    A later replay on the same folder delivers only rows missing from the input directory, whether
    they are new or left over from an interrupted replay.
    """

    def __init__(
        self,
        dataset: Dataset,
        rows: DataFrame,
        assign_delivery: Callable[[DataFrame], DataFrame],
        num_deliveries: int,
        folder: str,
    ):
        """``assign_delivery`` must add a ``delivery`` column with values below ``num_deliveries``."""
        self.deliveries = range(num_deliveries)
        self._spark = spark = rows.sparkSession
        self._inbox = f"{folder}/{dataset.name}/inbox"
        self._waiting = f"{folder}/{dataset.name}/waiting-{uuid.uuid4().hex}"
        if self.last_delivery() is not None:
            reader = spark.read.schema(dataset.schema).option(
                "recursiveFileLookup", True
            )
            key = struct(*dataset.key).alias("_key")
            delivered_keys = reader.parquet(self._inbox).select(key).distinct()
            rows = salted_join(
                rows.select("*", key), delivered_keys, "_key", "left_anti"
            ).drop("_key")
            rows = storage.materialize(rows)
        storage.write_new_parquet(
            assign_delivery(rows),
            self._waiting,
            "delivery",
            **storage.SPLITTABLE_PARQUET_OPTIONS,
        )
        storage.make_dir(spark, self._inbox)
        self.stream = dataset.watch(spark, self._inbox)

    @classmethod
    def in_order(
        cls, dataset: Dataset, rows: DataFrame, order_cols: Sequence[str], folder: str
    ) -> "Replay":
        """Create a replay of similarly sized deliveries, range-partitioned by ``order_cols``."""

        def assign_delivery(df: DataFrame) -> DataFrame:
            return with_slice(
                df, sample_boundaries(df, order_cols, DELIVERIES), "delivery"
            )

        return cls(dataset, rows, assign_delivery, DELIVERIES, folder)

    @classmethod
    def in_two(
        cls, dataset: Dataset, rows: DataFrame, is_late: Column, folder: str
    ) -> "Replay":
        """Create a replay that delivers rows matching ``is_late`` second and all others first."""
        delivery = when(is_late, 1).otherwise(0)
        return cls(
            dataset, rows, lambda df: df.withColumn("delivery", delivery), 2, folder
        )

    def last_delivery(self) -> int | None:
        """Return the number of the last delivery published by this or an earlier replay."""
        delivered = storage.list_dir(self._spark, self._inbox)
        return int(max(delivered).rpartition("-")[2]) if delivered else None

    def deliver(self, delivery_id: int) -> bool:
        """Move a staged delivery to the input directory and return whether it had any rows."""
        staging_path = f"{self._waiting}/delivery={delivery_id}"
        if not storage.exists(self._spark, staging_path):
            return False
        num_delivered = len(storage.list_dir(self._spark, self._inbox))
        storage.move(
            self._spark, staging_path, f"{self._inbox}/{num_delivered:09}-{delivery_id}"
        )
        return True

    def feed(self, query: StreamingQuery) -> None:
        """Process the deliveries sequentially with a running ``query``, then stop it."""
        with running(query):
            for delivery_id in self.deliveries:
                self.deliver(delivery_id)
                # The first call can return early if a file listing started before the delivery.
                query.processAllAvailable()
                query.processAllAvailable()


def run_replays(start_query: Callable[[], StreamingQuery], *replays: Replay) -> None:
    """Run a job to completion once per delivery, resuming from its checkpoint each time."""
    for delivery_id in replays[0].deliveries:
        delivered = [replay.deliver(delivery_id) for replay in replays]
        if delivery_id == 0 or any(delivered):
            start_query().awaitTermination()
