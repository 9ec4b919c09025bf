"""Kafka streaming source with the same schema as stored messages.

Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodwire.sources.messages import HEADLINE_TOPIC

CONNECTOR = "kafka"
# Maps Kafka connector columns to stored message columns.
COLUMNS = {
    "offset": "msg_offset",
    "topic": "topic",
    "partition": "msg_partition",
    "timestamp": "broker_ts",
    "key": "msg_key",
    "value": "msg_value",
}


def subscribe(
    spark: SparkSession,
    servers: str,
    topic: str = HEADLINE_TOPIC,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a topic from a comma-separated list of ``host:port`` bootstrap servers.

    A new query starts at the latest offsets; a restarted query resumes from its checkpoint.
    ``options`` are passed to the connector, e.g. ``startingOffsets``, ``maxOffsetsPerTrigger``,
    or ``minPartitions`` to split a hot partition across several tasks.
    """
    kafka_options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "latest",
        **(options or {}),
    }
    records = spark.readStream.format(CONNECTOR).options(**kafka_options).load()
    return records.select(
        *(col(kafka_col).alias(output_col) for kafka_col, output_col in COLUMNS.items())
    )
