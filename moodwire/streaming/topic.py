"""Consume an archived or mirrored topic with at-least-once delivery.

Deduplication costs one state entry per message. A stream from the Kafka connector does not need
it: Spark reads each offset once, so ``messages.decode_topic`` is enough there.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from moodwire import storage, tables
from moodwire.operators.joins import broadcast_if_small
from moodwire.sources.messages import HEADLINE_TOPIC, POSITION, decode
from moodwire.streaming.batch_tables import AppendTable
from moodwire.streaming.dedup import for_each_deduplicated_batch
from moodwire.streaming.target import Target


def get_latest_offsets(
    messages: DataFrame, cutoff: datetime, topic: str = HEADLINE_TOPIC
) -> DataFrame:
    """Return each partition's highest offset before ``cutoff`` as ``start_offset``."""
    before_cutoff = messages.filter(
        (col("topic") == topic) & (col("broker_ts") < cutoff)
    )
    return before_cutoff.groupBy("msg_partition").agg(
        F.max("msg_offset").alias("start_offset")
    )


def consume_from(
    messages: DataFrame, offsets: DataFrame, target: Target, topic: str = HEADLINE_TOPIC
) -> StreamingQuery:
    """Deduplicate and store the messages after each partition's ``start_offset``.

    Partitions without a start offset are consumed in full. ``offsets`` is persisted on the first
    run and ignored afterwards, so a restart cannot skip messages that arrived during downtime.
    """
    spark = messages.sparkSession
    path = f"{target.folder}/start_offsets"
    if storage.get_latest_version(spark, path) is None:
        tables.replace(offsets, path)
    start_offset = col("start_offset")
    filtered_df = (
        messages.filter(col("topic") == topic)
        .join(
            broadcast_if_small(tables.read(spark, path, offsets.schema)),
            "msg_partition",
            "left",
        )
        .filter(start_offset.isNull() | (col("msg_offset") > start_offset))
        .select(*POSITION, "broker_ts", "msg_value")
    )
    table = AppendTable(target, decode(filtered_df).drop("msg_value"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(decode(batch_df).drop("msg_value"), batch_id)

    return for_each_deduplicated_batch(
        filtered_df, POSITION, "broker_ts", target, write_batch
    )
