"""Monitoring tables updated from a prediction stream. Rows sharing a ``seq`` are duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, window
from pyspark.sql.streaming import StreamingQuery

from moodwire import tables
from moodwire.functions.sentiment import is_positive
from moodwire.functions.text import null_to_empty
from moodwire.operators import dashboard
from moodwire.operators.search import match_searches_by_title
from moodwire.operators.titles import with_title_key
from moodwire.streaming.batch_tables import AppendTable, AggregateTable, SnapshotTable
from moodwire.streaming.dedup import for_each_deduplicated_batch
from moodwire.streaming.target import Target, for_each_batch


def maintain_recent_predictions(
    predictions: DataFrame, target: Target
) -> StreamingQuery:
    """Merge each batch into a snapshot of the dashboard panels, keeping the latest rows."""
    input_df = predictions.select(
        "seq", "prediction", "title", "source", "url", "ingested_at"
    )
    table = SnapshotTable(
        target,
        dashboard.panels(
            tables.create_empty_df(input_df.sparkSession, input_df.schema)
        ),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        candidates = batch_df.union(table.read().select(*batch_df.columns)).distinct()
        table.write(dashboard.panels(candidates), batch_id)

    return for_each_batch(input_df, target, write_batch)


def maintain_sliding_counts(
    predictions: DataFrame,
    target: Target,
    length: str = "1 hour",
    slide: str = "15 minutes",
) -> StreamingQuery:
    """Maintain sentiment counts per source and sliding window.

    There is no watermark, so late rows are never dropped.
    """

    def to_partial_counts(df: DataFrame) -> DataFrame:
        return df.select(
            window("ingested_at", length, slide)["start"].alias("window_start"),
            null_to_empty("source").alias("source"),
            is_positive().cast("bigint").alias("positives"),
            (~is_positive()).cast("bigint").alias("negatives"),
        )

    input_df = predictions.filter(col("ingested_at").isNotNull())
    input_df = input_df.select("seq", "ingested_at", "source", "prediction")
    sums = {name: f"sum({name})" for name in ("positives", "negatives")}
    table = AggregateTable(
        target, to_partial_counts(input_df), ["window_start", "source"], sums
    )
    return for_each_deduplicated_batch(
        input_df,
        ["seq"],
        "ingested_at",
        target,
        lambda df, batch_id: table.write(to_partial_counts(df), batch_id),
    )


def emit_negative_alerts(
    predictions: DataFrame, searches: DataFrame, target: Target
) -> StreamingQuery:
    """Append one alert per saved search and title, for the first negative row that matches."""
    keys = ["feed_id", "title_key"]
    matches = match_searches_by_title(
        with_title_key(predictions.filter(~is_positive())), searches
    )
    matches = matches.select(*keys, "seq", "source", "url", "ingested_at")
    return for_each_deduplicated_batch(
        matches, keys, "seq", target, AppendTable(target, matches).write
    )
