"""End-to-end serving jobs: training, streaming, scoring and dashboard output."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit

from moodwire import storage
from moodwire.functions.sentiment import p_positive, sentiment
from moodwire.functions.text import stripped
from moodwire.functions.times import utc_day
from moodwire.model.predictions import flat_columns
from moodwire.model.training import fit_concurrently
from moodwire.plans import inputs, predictions, reports
from moodwire.sources import broker
from moodwire.sources.datasets import MESSAGES, PREDICTIONS, SEARCHES
from moodwire.sources.messages import HEADLINE_TOPIC
from moodwire.sources.responses import RESULTS_PAGE_SIZE
from moodwire.streaming import service
from moodwire.streaming.admission import POSITION_COLUMNS, Intake, Mode
from moodwire.streaming.replay import run_replays
from moodwire.streaming.target import (
    CONTINUOUS_TRIGGER_INTERVAL,
    Target,
    for_each_batch,
    running,
)

PANEL_HEADLINE = (
    "recency",
    "listed",
    "title",
    "source",
    "url",
    "published_at",
    "ingested_at",
)


def serve_history(
    spark: SparkSession,
    data_dir: str,
    mode: Mode | str = Mode.QUEUE,
    table: str | None = None,
    out_dir: str | None = None,
    terms: str | None = None,
    lang: str | None = None,
    distinct_titles: bool = True,
    page_size: int = RESULTS_PAGE_SIZE,
) -> DataFrame:
    """Run the service over stored input in queue or topic mode and return both dashboard panels.

    The model is loaded or trained before the stream starts. Headlines that match ``terms`` and
    ``lang`` are scored and written to ``table``; ``distinct_titles`` drops blank and duplicate
    titles. A restart with the same ``out_dir`` appends only newly arrived records.
    """
    config = Intake(
        Mode(mode),
        page_size=page_size,
        terms=terms,
        lang=lang,
        distinct_titles=distinct_titles,
    )
    target = _run_service(
        spark, data_dir, config, out_dir, f"{config.mode}_service", table
    )
    panels_df = service.read_panels(spark, target)
    return panels_df.select(*PANEL_HEADLINE, p_positive(), "sentiment", "sentiment_cnt")


def polls_to_dashboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the dashboard from provider responses in queue mode."""
    return serve_history(spark, data_dir, Mode.QUEUE, out_dir=out_dir)


def topic_to_dashboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the dashboard from messages in topic mode, quarantining corrupt messages."""
    return serve_history(spark, data_dir, Mode.TOPIC, out_dir=out_dir)


def saved_search_service(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str | None = None,
    page_size: int = RESULTS_PAGE_SIZE,
) -> DataFrame:
    """Run the service for all saved searches, each with its own deduplication state and panels.

    Returns every stored match. ``recency`` is set only for matches shown in a search's panels.
    """
    config = Intake(page_size=page_size, searches=SEARCHES.read(spark, data_dir))
    target = _run_service(spark, data_dir, config, out_dir, "search_service", table)
    recency_df = service.read_panels(spark, target).select("seq", "recency")
    matches_df = target.read(spark).join(recency_df, "seq", "left")
    return matches_df.select(
        "feed_id",
        stripped("title").alias("title_key"),
        *Mode.QUEUE.place(),
        *("title", "source", "lang", "ingested_at", "recency"),
        p_positive(),
        sentiment(),
    )


def service_table_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Populate one table per mode and run the dashboard, validation and compaction jobs on each.

    Topic mode keeps blank and duplicate titles here. Each stored row is returned with boolean
    ``listed``, ``flagged`` and ``kept`` columns and the chart's count for its sentiment.
    """
    out_dir = inputs.resolve_output_dir(spark, out_dir)
    inputs.get_or_create_serving_model(spark, data_dir, out_dir)

    def serve_and_report(mode: Mode) -> DataFrame:
        config = Intake(mode, distinct_titles=mode is Mode.QUEUE)
        target = _run_service(spark, data_dir, config, out_dir, f"{mode}_table")
        return _with_report_columns(spark, data_dir, target).select(
            lit(mode.value).alias("stream_mode"),
            *(*POSITION_COLUMNS, "seq", "title", "ingested_at"),
            p_positive(),
            *("sentiment", "listed", "flagged", "kept", "sentiment_cnt"),
        )

    return reduce(
        DataFrame.union, fit_concurrently(spark, Mode, serve_and_report).values()
    )


def live_topic_subscription(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    servers: str | None = None,
    topic: str = HEADLINE_TOPIC,
    stop_after_seconds: float | None = None,
) -> DataFrame:
    """Subscribe to a topic, score messages as they arrive and return all predictions so far.

    If ``servers`` is set, the job consumes from that Kafka cluster until it is interrupted or times
    out, then drains the backlog. Otherwise, the stored messages are replayed through the same
    streaming job.
    """
    out_dir = inputs.resolve_output_dir(spark, out_dir)
    model = inputs.get_or_create_serving_model(spark, data_dir, out_dir)
    target = inputs.build_target(
        spark, out_dir, "subscription", CONTINUOUS_TRIGGER_INTERVAL
    )
    config = Intake(Mode.TOPIC, topic, distinct_titles=False, redeliveries=not servers)
    if servers:
        messages_df = broker.subscribe(spark, servers, topic)
        with running(service.start(config, messages_df, model, target)) as query:
            with suppress(KeyboardInterrupt):
                query.awaitTermination(stop_after_seconds)
        service.start(
            config, messages_df, model, replace(target, every=None)
        ).awaitTermination()
    else:
        replay = inputs.replay(spark, data_dir, MESSAGES, target)
        replay.feed(service.start(config, replay.stream, model, target))
    return target.read(spark).select(*Mode.TOPIC.place(), *flat_columns(), "corrupt")


def dashboard_while_streaming(
    spark: SparkSession, data_dir: str, refresh_seconds: float = service.REFRESH_SECONDS
) -> DataFrame:
    """Refresh both panels at a fixed interval while a streaming query appends to their table.

    The stored predictions are replayed on a separate thread, so refresh timing depends only on the
    clock. Returns a snapshot of each refresh, numbered by ``refresh_no``; the last one is taken
    after all rows have been written.
    """
    target = inputs.build_target(
        spark, None, "live_predictions", CONTINUOUS_TRIGGER_INTERVAL
    )
    replay = inputs.replay(spark, data_dir, PREDICTIONS, target)
    stream_df = replay.stream.select("*", utc_day("ingested_at"))
    query = for_each_batch(
        stream_df, target, service.ServedTable(target, stream_df).write
    )
    with ThreadPoolExecutor(1) as pool, running(query):
        replay_future = pool.submit(replay.feed, query)
        snapshots = [
            storage.materialize(panels_df.withColumn("refresh_no", lit(refresh_no)))
            for refresh_no, panels_df in enumerate(
                service.watch_panels(spark, target, query, refresh_seconds), start=1
            )
        ]
        replay_future.result()
    return reduce(DataFrame.union, snapshots).select(
        "refresh_no", "seq", *PANEL_HEADLINE, "sentiment", "sentiment_cnt"
    )


def _run_service(
    spark: SparkSession,
    data_dir: str,
    intake: Intake,
    out_dir: str | None,
    folder: str,
    table: str | None = None,
) -> Target:
    """Load or train the model, then stream the stored input through the service."""
    out_dir = inputs.resolve_output_dir(spark, out_dir)
    model = inputs.get_or_create_serving_model(spark, data_dir, out_dir)
    target = inputs.build_target(spark, out_dir, folder)
    target = replace(target, table=table or target.table)
    replay = inputs.replay(spark, data_dir, intake.mode.dataset, target)
    run_replays(lambda: service.start(intake, replay.stream, model, target), replay)
    return target


def _with_report_columns(
    spark: SparkSession, data_dir: str, target: Target
) -> DataFrame:
    """Return the target table with a membership flag per report and recent sentiment counts."""
    table_name = target.table
    reports_dir = f"{target.folder}/reports"
    reports_by_flag = {
        "listed": reports.latest_predictions(spark, data_dir, table_name),
        "flagged": predictions.validate_predictions(
            spark, data_dir, reports_dir, table_name
        ),
        "kept": predictions.compact_predictions(
            spark, data_dir, reports_dir, table_name
        ),
    }
    df = target.read(spark).select("*", sentiment())
    for flag, report_df in reports_by_flag.items():
        df = df.join(report_df.select("seq", lit(True).alias(flag)), "seq", "left")
    # Broadcast the counts, which have at most two rows (one per sentiment).
    counts_df = broadcast(reports.recent_sentiment_counts(spark, data_dir, table_name))
    enriched_df = df.join(
        counts_df.withColumnRenamed("cnt", "sentiment_cnt"), "sentiment", "left"
    )
    return enriched_df.fillna(False, list(reports_by_flag)).fillna(0, "sentiment_cnt")
