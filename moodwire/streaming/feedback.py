"""Streaming as-of join of labels to predictions.

A stream-stream join would pair every label of a common title with every prediction for it. Instead,
both streams are appended to one journal, and each label is matched to the latest prior prediction.

The table keeps each label's latest match, so a batch only needs to find matches that involve its
own rows. It reads the predictions before its labels and the labels after its predictions from the
journal. Journal files are clustered by event type, period and title hash, so the rest is skipped.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    floor,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from moodwire import tables
from moodwire.functions.sentiment import sentiment
from moodwire.model.labels import get_valid_examples
from moodwire.operators.joins import broadcast_or_salted_join
from moodwire.operators.ordered import aggregate_preceding
from moodwire.streaming.batch_tables import AppendTable, AggregateTable
from moodwire.streaming.target import Target, for_each_batch

HORIZON = timedelta(hours=72)
PERIODS_PER_HORIZON = 12
TITLE_BUCKETS = 256
EVENT = ("title", "micros", "is_label", "id", "verdict")
MATCH = ("seq", "label_str", "sentiment", "correct")
MATCH_SCHEMA = (
    "example_id bigint, seq bigint, label_str string, sentiment string, correct boolean, "
    "ingested_at timestamp"
)


def match_labels(
    predictions: DataFrame,
    labels: DataFrame,
    target: Target,
    horizon: timedelta = HORIZON,
) -> StreamingQuery:
    """Match each example to the latest prediction for its text in the preceding ``horizon``.

    Either side may arrive first. A late-arriving prediction replaces a match to an older one.
    """
    span = horizon // timedelta(microseconds=1)
    events = as_events(predictions, labels, span)
    journal = AppendTable(
        target.beside("journal"), events, "is_label", "period", "bucket"
    )
    aggregates = {
        name: f"max_by({name}, (ingested_at, seq))" for name in (*MATCH, "ingested_at")
    }
    template_df = tables.create_empty_df(events.sparkSession, MATCH_SCHEMA)
    matches = AggregateTable(target, template_df, ["example_id"], aggregates)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        journal.write(batch, batch_id)
        candidates = possible_partners(journal.before(batch_id), batch, span)
        matches.write(
            _match_labels_as_of(batch.select(*EVENT).union(candidates), span), batch_id
        )

    return for_each_batch(events, target, write_batch, lambda batch: batch.distinct())


def as_events(predictions: DataFrame, labels: DataFrame, span: int) -> DataFrame:
    """Union both inputs in the journal schema. ``span`` is the horizon in microseconds."""
    prediction_events = predictions.select(
        "title", unix_micros("ingested_at"), lit(False), "seq", sentiment()
    )
    label_events = get_valid_examples(labels).select(
        "text", unix_micros("labelled_at"), lit(True), "example_id", "label_str"
    )
    cluster_cols = {
        "period": floor(col("micros") / span * PERIODS_PER_HORIZON),
        "bucket": pmod(F.hash("title"), lit(TITLE_BUCKETS)),
    }
    events = prediction_events.union(label_events).toDF(*EVENT)
    return events.dropna(subset=["title", "micros"]).withColumns(cluster_cols)


def possible_partners(journal: DataFrame, batch: DataFrame, span: int) -> DataFrame:
    """Return the journal events that are as-of join candidates for the batch.

    Only the latest prediction before a title's first new label can match, so a common title's
    history is reduced to one row before any shuffle.
    """
    grouped = batch.groupBy(
        struct("title", (~col("is_label")).alias("is_label")).alias("side")
    )
    bounds_df = grouped.agg(
        F.min("micros").alias("first"), F.max("micros").alias("last")
    )
    pruned_df = journal.filter(_horizon_filter(batch)).withColumn(
        "side", struct("title", "is_label")
    )
    is_label = col("is_label")
    micros = col("micros")
    in_range = when(
        is_label, micros.between(col("first"), col("last") + span)
    ).otherwise(micros.between(col("first") - span, col("last")))
    dedup_key = when(is_label | (micros > col("first")), col("id"))
    latest_event = F.max(struct("micros", "id", "verdict")).alias("event")
    candidates = (
        broadcast_or_salted_join(pruned_df, bounds_df, "side")
        .filter(in_range)
        .groupBy("side", dedup_key)
    )
    return candidates.agg(latest_event).select("side.*", "event.*").select(*EVENT)


def _horizon_filter(batch: DataFrame) -> Column:
    """Build a pushdown filter for the other side's periods and title buckets within the horizon."""
    sides = batch.groupBy("is_label").agg(collect_set("period"), collect_set("bucket"))
    clauses = ["false"]
    for is_label, periods, buckets in sides.collect():
        offsets = (
            range(-PERIODS_PER_HORIZON - 1, 1)
            if is_label
            else range(PERIODS_PER_HORIZON + 2)
        )
        periods_sql = ", ".join(
            {str(period + offset) for period in periods for offset in offsets}
        )
        side_sql = f"is_label = {not is_label}"
        buckets_sql = ", ".join(map(str, buckets))
        clauses.append(
            f"{side_sql} AND period IN ({periods_sql}) AND bucket IN ({buckets_sql})"
        )
    return expr(" OR ".join(clauses))


def _match_labels_as_of(events: DataFrame, span: int) -> DataFrame:
    """Match each label to the latest prior prediction within ``span`` microseconds."""
    is_label = col("is_label")
    as_of_df = aggregate_preceding(
        events,
        group=["title"],
        order=["micros", "is_label", "id"],
        latest=(F.max, when(~is_label, struct("micros", "id", "verdict"))),
    )
    return as_of_df.filter(
        is_label & (col("micros") - col("latest.micros") <= span)
    ).select(
        col("id").alias("example_id"),
        col("latest.id").alias("seq"),
        col("verdict").alias("label_str"),
        col("latest.verdict").alias("sentiment"),
        (col("verdict") == col("latest.verdict")).alias("correct"),
        timestamp_micros("latest.micros").alias("ingested_at"),
    )
