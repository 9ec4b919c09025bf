"""Blank title filtering and deduplication by title.

Two headlines are duplicates if their titles match after trimming leading and trailing whitespace.
The comparison is sensitive to case and internal whitespace, and ignores source and language.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, count_if, lit, struct

from moodwire.functions.text import stripped
from moodwire.operators.ranking import first_per_key


def with_title_key(headlines: DataFrame) -> DataFrame:
    """Add ``title_key`` and drop rows with a null or blank title. Supports batch and streaming."""
    return headlines.withColumn("title_key", stripped("title")).filter(
        col("title_key") != ""
    )


def occurrence_order() -> Column:
    """Return a sort key that orders rows by ingestion time (nulls last), then by ``seq``."""
    return struct(col("ingested_at").isNull().alias("untimed"), "ingested_at", "seq")


def get_first_occurrences(headlines: DataFrame) -> DataFrame:
    """Return each title's earliest row, adding ``title_key`` and a row count as ``sightings``."""
    return first_per_key(
        with_title_key(headlines),
        ["title_key"],
        occurrence_order(),
        sightings=F.count("*"),
    )


def deduplicate_articles(articles: DataFrame) -> DataFrame:
    """Keep the earliest fetched article for each title across all feeds."""
    order = struct("fetched_at", "response_id", "article_pos")
    return first_per_key(with_title_key(articles), ["title_key"], order)


def count_rows_per_channel(channels: Mapping[str, DataFrame]) -> DataFrame:
    """Count each title's rows as ``<channel>_rows``; ``in_all`` flags titles in every channel."""
    tagged_dfs = (
        with_title_key(df).select("title_key", lit(channel).alias("channel"))
        for channel, df in channels.items()
    )
    counts = {
        f"{channel}_rows": count_if(col("channel") == channel) for channel in channels
    }
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("title_key")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .withColumn("in_all", array_min(array(*counts)) > 0)
    )
