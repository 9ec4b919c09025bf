"""Parsing of the raw provider publication times on queued headlines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from moodwire.functions.times import parse_time


def with_published_at(queue: DataFrame) -> DataFrame:
    """Replace ``published_raw`` with the parsed ``published_at`` timestamp."""
    published_at = parse_time(col("published_raw"))
    return queue.withColumn("published_at", published_at).drop("published_raw")
