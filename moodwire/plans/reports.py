"""Dashboard queries and reports on sentiment and traffic.

Reports read the stored predictions or a streaming output ``table``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from moodwire import tables
from moodwire.functions.times import is_on_day
from moodwire.operators import dashboard, sketches, titles, trends
from moodwire.plans import inputs
from moodwire.sources.datasets import QUEUE, SEARCHES


def latest_predictions(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Return the 50 most recently ingested predictions for the dashboard list."""
    return dashboard.latest(inputs.read_predictions(spark, data_dir, table)).select(
        "seq", "sentiment", "title", "source", "url", "published_at", "ingested_at"
    )


def recent_sentiment_counts(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Count the 200 most recently ingested predictions by sentiment for the dashboard chart."""
    return dashboard.count_recent_sentiments(
        inputs.read_predictions(spark, data_dir, table)
    )


def queue_sentiment_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the chart's sentiment counts from the 200 latest distinct titles in the queue.

    Does not require a predictions table, and scores only the titles included in the chart.
    """
    queue_df = QUEUE.read(spark, data_dir).select("seq", "title", "ingested_at")
    latest_df = dashboard.get_latest_headlines(
        titles.get_first_occurrences(queue_df), dashboard.CHART_ROWS
    )
    model = inputs.get_or_create_serving_model(
        spark, data_dir, inputs.resolve_output_dir(spark, out_dir)
    )
    return dashboard.count_recent_sentiments(model.score(latest_df))


def merge_sentiment_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date | None = None,
    table: str | None = None,
) -> DataFrame:
    """Write daily counts per source to ``daily_counts`` and roll them up per source and overall.

    If ``day`` is set, only that partition is recomputed; the totals still cover all stored days.
    """
    path = f"{inputs.resolve_output_dir(spark, out_dir)}/daily_counts"
    predictions_df = inputs.read_predictions(spark, data_dir, table)
    if day is not None:
        predictions_df = predictions_df.filter(is_on_day("ingested_at", day))
    partial_counts_df = dashboard.compute_partial_counts(predictions_df)
    return dashboard.merge_counts(
        tables.overwrite_day_partitions(
            partial_counts_df, path, day and [day.isoformat()]
        )
    )


def source_recent_sentiment(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Return each source's latest title and sentiment counts over its last 200 predictions."""
    return dashboard.count_recent_by_source(
        inputs.read_predictions(spark, data_dir, table)
    )


def recent_counts_history(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Compute the chart's rolling sentiment counts as of each prediction."""
    return trends.compute_rolling_counts(
        inputs.read_predictions(spark, data_dir, table)
    )


def hourly_sentiment_trend(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Count sentiment per hour, with the positive share over the trailing 24 hours."""
    return trends.compute_hourly_trend(inputs.read_predictions(spark, data_dir, table))


def feed_sentiment_daily(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Aggregate daily sentiment for the titles that match each saved search."""
    predictions_df = inputs.read_predictions(spark, data_dir, table)
    return trends.aggregate_daily_by_search(
        predictions_df, SEARCHES.read(spark, data_dir)
    )


def source_sentiment_shifts(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Compute the z-score of each source's daily positive share against its previous seven days."""
    return trends.compute_source_z_scores(
        inputs.read_predictions(spark, data_dir, table)
    )


def approx_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct titles to size deduplication state."""
    return sketches.distinct_titles(QUEUE.read(spark, data_dir))


def approx_ingest_delay(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Estimate each source's typical and worst-case latency from publication to ingestion."""
    return sketches.estimate_ingest_delays(
        inputs.read_predictions(spark, data_dir, table)
    )
