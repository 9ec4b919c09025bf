"""Streaming jobs run against replayed historical data.

Each table is replayed in several chunks. The job stops after each chunk and resumes from its
checkpoint for the next. The result is read from the job's output table. A later run with the
same ``out_dir`` processes the rows added since the previous run.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodwire.functions.sentiment import p_positive
from moodwire.model import classifier, labels, training
from moodwire.model.predictions import flat_columns
from moodwire.plans import inputs
from moodwire.sources.datasets import (
    LABELLED,
    MESSAGES,
    PREDICTIONS,
    QUEUE,
    RESPONSES,
    SEARCHES,
)
from moodwire.sources.messages import POSITION, decode_topic
from moodwire.sources.responses import RESULTS_PAGE_SIZE
from moodwire.streaming import (
    expiry,
    feedback,
    monitors,
    scoring,
    service,
    titles,
    topic,
)
from moodwire.streaming.admission import HEADLINE_COLUMNS, Intake, Mode, store_headlines
from moodwire.streaming.batch_tables import BATCH_ID
from moodwire.streaming.replay import Replay, run_replays

FIRST_TRAINING = datetime(2024, 3, 4, tzinfo=UTC)


def stream_poll_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    page_size: int = RESULTS_PAGE_SIZE,
) -> DataFrame:
    """Ingest the first article for each title and quarantine failed responses."""
    target = inputs.build_target(spark, out_dir, "polled_headlines")
    responses = inputs.replay(spark, data_dir, RESPONSES, target)
    run_replays(
        lambda: store_headlines(Intake(page_size=page_size), responses.stream, target),
        responses,
    )
    return target.read(spark).select(
        "title_key", *HEADLINE_COLUMNS, "ingested_at", *Mode.QUEUE.place()
    )


def queue_stream_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score queued headlines in micro-batches and write them to a predictions table."""
    out_dir = inputs.resolve_output_dir(spark, out_dir)
    model = inputs.get_or_create_serving_model(spark, data_dir, out_dir)
    target = inputs.build_target(spark, out_dir, "queue_predictions")
    queue = inputs.replay(spark, data_dir, QUEUE, target)
    run_replays(lambda: scoring.score_queue(queue.stream, model, target), queue)
    return target.read(spark).select("seq", *flat_columns())


def topic_stream_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode and score each headline topic message once, writing to a predictions table."""
    out_dir = inputs.resolve_output_dir(spark, out_dir)
    model = inputs.get_or_create_serving_model(spark, data_dir, out_dir)
    target = inputs.build_target(spark, out_dir, "topic_predictions")
    messages = inputs.replay(spark, data_dir, MESSAGES, target)
    ingest_config = Intake(Mode.TOPIC, distinct_titles=False)
    run_replays(
        lambda: service.start(ingest_config, messages.stream, model, target), messages
    )
    return target.read(spark).select(*Mode.TOPIC.place(), *flat_columns(), "corrupt")


def topic_from_latest_offsets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    joined_at: datetime = inputs.CUTOVER,
) -> DataFrame:
    """Consume the topic starting from its latest offsets as of ``joined_at``."""
    target = inputs.build_target(spark, out_dir, "consumed_messages")
    offsets = topic.get_latest_offsets(MESSAGES.read(spark, data_dir), joined_at)
    messages = inputs.replay(spark, data_dir, MESSAGES, target)
    run_replays(lambda: topic.consume_from(messages.stream, offsets, target), messages)
    return target.read(spark).select(*POSITION, "broker_ts", "title", "corrupt")


def stream_model_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trained_at: datetime = FIRST_TRAINING,
    retrained_at: datetime = inputs.CUTOVER,
) -> DataFrame:
    """Score the queue with model 1 until ``retrained_at``, then resume with model 2.

    Each model is trained only on examples labelled before its cutoff and saved under its version.
    """
    out_dir = inputs.resolve_output_dir(spark, out_dir)
    target = inputs.build_target(spark, out_dir, "versioned_predictions")
    examples = inputs.examples(spark, data_dir)
    analyzer = inputs.analyzer(spark, data_dir)
    cutoffs = {1: trained_at, 2: retrained_at}

    def load_or_train_version(version: int) -> classifier.SentimentModel:
        train_df, _ = labels.split_by_time(examples, cutoffs[version])
        model_dir = f"{out_dir}/models/{version}"
        return classifier.load_or_train(
            spark, model_dir, lambda: training.train(train_df, analyzer)
        )

    models = training.fit_concurrently(spark, cutoffs, load_or_train_version)
    queue_df = QUEUE.read_spread(spark, data_dir)
    queue = Replay.in_two(
        QUEUE, queue_df, col("ingested_at") >= retrained_at, target.folder
    )

    def score_chunk(chunk_id: int) -> None:
        version = chunk_id + 1
        scoring.score_queue(
            queue.stream, models[version], target, version
        ).awaitTermination()

    # Finish any interrupted chunk first so its rows are scored by the correct model version.
    if (last_chunk_id := queue.last_delivery()) is not None:
        score_chunk(last_chunk_id)
    for chunk_id in queue.deliveries:
        queue.deliver(chunk_id)
        score_chunk(chunk_id)
    return target.read(spark).select(
        "seq", "title", "ingested_at", "model_version", p_positive(), "prediction"
    )


def stream_distinct_titles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the queue and topic streams into one table, deduplicated by title."""
    target = inputs.build_target(spark, out_dir, "distinct_titles")
    queue = inputs.replay(spark, data_dir, QUEUE, target)
    messages = inputs.replay(spark, data_dir, MESSAGES, target)
    channels = {"queue": queue.stream, "topic": decode_topic(messages.stream)}
    run_replays(lambda: titles.merge_distinct(channels, target), queue, messages)
    return target.read(spark).drop(BATCH_ID)


def stream_titles_with_expiry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate titles using state with a 24-hour TTL."""
    target = inputs.build_target(spark, out_dir, "admitted_titles")
    queue_df = QUEUE.read(spark, data_dir)
    queue = Replay.in_order(QUEUE, queue_df, ["ingested_at", "seq"], target.folder)
    run_replays(lambda: expiry.deduplicate_with_ttl(queue.stream, target), queue)
    return target.read(spark).select(*expiry.COLUMNS)


def stream_title_registry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a registry of each title's first and last occurrence, accounting for late data."""
    target = inputs.build_target(spark, out_dir, "title_registry")
    queue = inputs.replay(spark, data_dir, QUEUE, target)
    run_replays(lambda: titles.maintain_registry(queue.stream, target), queue)
    return target.read(spark)


def stream_recent_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a table of the latest 200 predictions so the dashboard avoids a full scan."""
    target = inputs.build_target(spark, out_dir, "recent_predictions")
    predictions = inputs.replay(spark, data_dir, PREDICTIONS, target)
    run_replays(
        lambda: monitors.maintain_recent_predictions(predictions.stream, target),
        predictions,
    )
    return target.read(spark).select(
        "recency",
        "seq",
        "sentiment",
        "title",
        "source",
        "url",
        "ingested_at",
        "sentiment_cnt",
    )


def stream_sliding_sentiment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain sentiment counts per source over one-hour windows sliding every 15 minutes."""
    target = inputs.build_target(spark, out_dir, "sliding_sentiment")
    predictions = inputs.replay(spark, data_dir, PREDICTIONS, target)
    run_replays(
        lambda: monitors.maintain_sliding_counts(predictions.stream, target),
        predictions,
    )
    return target.read(spark)


def stream_negative_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit one alert per saved search for each new negative title that matches it."""
    target = inputs.build_target(spark, out_dir, "negative_alerts")
    searches = SEARCHES.read(spark, data_dir)
    predictions = inputs.replay(spark, data_dir, PREDICTIONS, target)
    run_replays(
        lambda: monitors.emit_negative_alerts(predictions.stream, searches, target),
        predictions,
    )
    return target.read(spark).select(
        "feed_id", "title_key", "seq", "source", "url", "ingested_at"
    )


def stream_label_feedback(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join each incoming label to the latest prediction for its text in the preceding 72 hours."""
    target = inputs.build_target(spark, out_dir, "label_feedback")
    predictions = inputs.replay(spark, data_dir, PREDICTIONS, target)
    labelled = inputs.replay(spark, data_dir, LABELLED, target)
    run_replays(
        lambda: feedback.match_labels(predictions.stream, labelled.stream, target),
        predictions,
        labelled,
    )
    return target.read(spark).select("example_id", *feedback.MATCH)
