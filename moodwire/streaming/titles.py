"""Streaming jobs that deduplicate titles across channels and track title occurrences."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from moodwire.operators.titles import with_title_key
from moodwire.streaming.batch_tables import AppendTable, AggregateTable
from moodwire.streaming.dedup import for_each_deduplicated_batch
from moodwire.streaming.target import Target, for_each_batch

EARLIEST_FIRST = "struct(first_seen IS NULL, first_seen, first_seq)"
REGISTRY_AGGREGATES = {
    "sightings": "sum(sightings)",
    "first_seen": "min(first_seen)",
    "last_seen": "max(last_seen)",
    "first_seq": f"min_by(first_seq, {EARLIEST_FIRST})",
    "first_source": f"min_by(first_source, {EARLIEST_FIRST})",
}


def merge_distinct(channels: Mapping[str, DataFrame], target: Target) -> StreamingQuery:
    """Union the streams and append one row per title, tagged with its source ``channel``."""
    tagged_streams = (
        with_title_key(stream).select(
            "title_key", lit(name).alias("channel"), "title", "source", "url"
        )
        for name, stream in channels.items()
    )
    merged_df = reduce(DataFrame.unionByName, tagged_streams)
    table = AppendTable(target, merged_df)
    return for_each_deduplicated_batch(
        merged_df, ["title_key"], "channel", target, table.write
    )


def maintain_registry(queue: DataFrame, target: Target) -> StreamingQuery:
    """Maintain each title's count and first and last occurrence, including late-arriving rows."""
    occurrences = with_title_key(queue).select(
        "title_key",
        lit(1).cast("bigint").alias("sightings"),
        col("ingested_at").alias("first_seen"),
        col("ingested_at").alias("last_seen"),
        col("seq").alias("first_seq"),
        col("source").alias("first_source"),
    )
    registry = AggregateTable(target, occurrences, ["title_key"], REGISTRY_AGGREGATES)
    return for_each_batch(occurrences, target, registry.write)
