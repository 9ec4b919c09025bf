"""The headline topic's wire format: one UTF-8 JSON object with six string fields per message."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    nullif,
    struct,
    to_json,
    try_validate_utf8,
)

from moodwire.functions.json import parse_string_fields
from moodwire.functions.reuse import evaluate_once_if_used
from moodwire.functions.text import is_blank, null_to_empty, stripped
from moodwire.functions.times import format_time, parse_time

HEADLINE_TOPIC = "news-headlines"
TEXT_MEMBERS = ("title", "description", "source", "url")
TIME_MEMBERS = {"publishedAt": "published_at", "ingestedAt": "ingested_at"}

# Uniquely identifies a message within its topic.
POSITION = ("msg_partition", "msg_offset")


def decode(messages: DataFrame) -> DataFrame:
    """Add decoded headline columns and a ``corrupt`` flag to a batch or streaming DataFrame.

    A value that is not exactly one JSON object in valid UTF-8 is flagged corrupt and yields nulls.
    A null or blank value also yields nulls, but is treated as a valid empty message.
    """
    field_names = (*TEXT_MEMBERS, *TIME_MEMBERS)
    text = try_validate_utf8(col("msg_value").cast("string"))
    is_empty = col("msg_value").isNull() | stripped(text).eqNullSafe("")
    content = col("content")
    columns = {
        **{name: content[name] for name in TEXT_MEMBERS},
        **{column: parse_time(content[name]) for name, column in TIME_MEMBERS.items()},
        "corrupt": content.isNull() & ~is_empty,
    }
    parsed_df = messages.withColumn(
        "content", evaluate_once_if_used(parse_string_fields(text, field_names))
    )
    return parsed_df.withColumns(columns).drop("content")


def decode_topic(messages: DataFrame, topic: str = HEADLINE_TOPIC) -> DataFrame:
    """Decode all messages for ``topic``, including redelivered duplicates."""
    return decode(messages.filter(col("topic") == topic))


def deduplicate_messages(messages: DataFrame, topic: str = HEADLINE_TOPIC) -> DataFrame:
    """Decode the stored messages for ``topic`` and deduplicate by partition and offset."""
    return decode_topic(messages, topic).dropDuplicates(list(POSITION))


def encode(queue: DataFrame, topic: str = HEADLINE_TOPIC) -> DataFrame:
    """Serialize each queued headline with a non-blank title as a message keyed by source.

    A missing publication time defaults to the ingestion time.
    """
    ingested_at = format_time(col("ingested_at"))
    published_at = coalesce(
        nullif(col("published_raw"), lit("")), concat(ingested_at, lit("+00:00"))
    )
    headline = struct(
        *(null_to_empty(name).alias(name) for name in TEXT_MEMBERS),
        published_at.alias("publishedAt"),
        ingested_at.alias("ingestedAt"),
    )
    return queue.filter(~is_blank("title")).select(
        "seq",
        lit(topic).alias("topic"),
        col("source").cast("binary").alias("msg_key"),
        to_json(headline, {"ignoreNullFields": "false"})
        .cast("binary")
        .alias("msg_value"),
    )
