"""Ingest headlines from provider responses or topic messages.

Both inputs are first normalized to a common schema: the headline columns, the position in the
input, a sortable ``arrival`` key and, for invalid records, a ``problem`` and the raw ``payload``.
"""

from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from moodwire.functions.text import is_blank, stripped
from moodwire.operators import search
from moodwire.sources.datasets import MESSAGES, RESPONSES, Dataset
from moodwire.sources.messages import HEADLINE_TOPIC, decode_topic
from moodwire.sources.responses import (
    RESULTS_PAGE_SIZE,
    explode_articles,
    parse_responses,
)
from moodwire.streaming.batch_tables import AppendTable
from moodwire.streaming.dedup import for_each_deduplicated_batch
from moodwire.streaming.target import BatchWriter, Target, for_each_batch

HEADLINE_COLUMNS = ("title", "description", "source", "url", "published_at")
# Response ID and article position for responses; offset and partition for messages.
POSITION_COLUMNS = ("input_id", "input_pos")
QUARANTINE = "quarantine"


class Mode(StrEnum):
    """The type of an input stream: provider responses or topic messages."""

    QUEUE = "queue"
    TOPIC = "topic"

    @property
    def dataset(self) -> Dataset:
        return MESSAGES if self is Mode.TOPIC else RESPONSES

    def place(self) -> list[Column]:
        """Return ``POSITION_COLUMNS`` aliased to their source-specific names."""
        input_id, input_pos = map(col, POSITION_COLUMNS)
        if self is Mode.TOPIC:
            return [input_pos.alias("msg_partition"), input_id.alias("msg_offset")]
        return [input_id.alias("response_id"), input_pos.alias("article_pos")]


@dataclass(frozen=True)
class Intake:
    """Filtering and deduplication settings for a headline stream.

    ``terms`` and ``lang`` define a single search. ``searches`` is a table of saved searches, each
    with its own output rows and deduplication state, keyed by ``feed_id``. ``distinct_titles``
    drops blank and duplicate titles. When it is disabled, each article or message is ingested once,
    including corrupt ones, and a source without ``redeliveries``, such as Spark's Kafka connector,
    needs no state.
    """

    mode: Mode = Mode.QUEUE
    topic: str = HEADLINE_TOPIC
    page_size: int = RESULTS_PAGE_SIZE
    terms: str | None = None
    lang: str | None = None
    searches: DataFrame | None = None
    distinct_titles: bool = True
    redeliveries: bool = True

    def __post_init__(self) -> None:
        if self.mode == Mode.TOPIC and self.lang is not None:
            raise ValueError("topic messages name no language to select by")

    def arrivals(self, stream: DataFrame) -> DataFrame:
        """Return matching headlines (``wanted``) and invalid records, including duplicates."""
        is_match = search.matches_search(self.terms, self.lang)
        if self.distinct_titles:
            is_match &= ~is_blank("title")
        if self.mode == Mode.QUEUE or self.searches is not None:
            is_match &= ~_is_invalid()
        df = (
            self._from_topic(stream)
            if self.mode == Mode.TOPIC
            else self._from_polls(stream)
        )
        df = df.withColumn("wanted", is_match).filter(col("wanted") | _is_invalid())
        if self.searches is None:
            return df.withColumn("feed_id", lit(None).cast("bigint"))
        return search.match_saved_searches(df, self.searches, exempt=_is_invalid())

    def admit(
        self, input_df: DataFrame, target: Target, write_batch: BatchWriter
    ) -> StreamingQuery:
        """Route headlines to ``write_batch`` and invalid records to ``<table>_quarantine``."""

        def select_invalid(df: DataFrame) -> DataFrame:
            return df.filter(_is_invalid()).select(
                *POSITION_COLUMNS, "problem", "payload"
            )

        quarantine = AppendTable(target.beside(QUARANTINE), select_invalid(input_df))

        def route_batch(batch_df: DataFrame, batch_id: int) -> None:
            match_count, invalid_count = batch_df.agg(
                count_if("wanted"), count("problem")
            ).first()
            if match_count:
                write_batch(batch_df.filter("wanted").drop("payload"), batch_id)
            if invalid_count:
                quarantine.write(select_invalid(batch_df), batch_id)

        if not (self.distinct_titles or self.redeliveries):
            return for_each_batch(input_df, target, route_batch)
        dedup_by_title = col("wanted") & self.distinct_titles
        keys = {
            "title_key": when(dedup_by_title, stripped("title")),
            "place": when(dedup_by_title, None).otherwise(struct(*POSITION_COLUMNS)),
        }
        keyed_df = input_df.withColumns(keys)
        return for_each_deduplicated_batch(
            keyed_df, ["feed_id", *keys], "arrival", target, route_batch
        )

    def _from_polls(self, responses: DataFrame) -> DataFrame:
        """Extract articles, using storage order as ``arrival`` and poll time as ``ingested_at``."""
        parsed_df = parse_responses(responses, self.page_size)
        return explode_articles(parsed_df, keep_failed=True).select(
            struct("response_id", "article_pos").alias("arrival"),
            col("response_id").alias("input_id"),
            col("article_pos").alias("input_pos"),
            *HEADLINE_COLUMNS,
            "lang",
            col("fetched_at").alias("ingested_at"),
            col("failure").alias("problem"),
            col("body").cast("binary").alias("payload"),
        )

    def _from_topic(self, messages: DataFrame) -> DataFrame:
        """Decode the topic's messages, using broker timestamp order as ``arrival``."""
        return decode_topic(messages, self.topic).select(
            struct(*MESSAGES.arrival_order).alias("arrival"),
            col("msg_offset").alias("input_id"),
            col("msg_partition").alias("input_pos"),
            *HEADLINE_COLUMNS,
            lit(None).cast("string").alias("lang"),
            "ingested_at",
            when(col("corrupt"), "corrupt_message").alias("problem"),
            when(col("corrupt"), col("msg_value")).alias("payload"),
        )


def store_headlines(
    config: Intake, stream: DataFrame, target: Target
) -> StreamingQuery:
    """Append ingested headlines to the target table without scoring them."""

    def select_headlines(df: DataFrame) -> DataFrame:
        key = stripped("title").alias("title_key")
        return df.select(
            key, *HEADLINE_COLUMNS, "ingested_at", "lang", "feed_id", *POSITION_COLUMNS
        )

    input_df = config.arrivals(stream)
    table = AppendTable(target, select_headlines(input_df))
    return config.admit(
        input_df,
        target,
        lambda df, batch_id: table.write(select_headlines(df), batch_id),
    )


def _is_invalid() -> Column:
    return col("problem").isNotNull()
