"""Batch jobs that populate and maintain predictions tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from moodwire import storage, tables
from moodwire.functions.sentiment import is_positive, p_positive
from moodwire.functions.text import is_blank
from moodwire.functions.times import is_on_day, utc_day
from moodwire.model import predictions
from moodwire.operators import seen_filter, titles, upkeep
from moodwire.plans import inputs
from moodwire.sources.datasets import PREDICTIONS, QUEUE


def backfill_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Score each title's first occurrence into ``backfill``, partitioned by ingestion day.

    If ``day`` is set, only that partition is scored and overwritten. Deduplication always uses the
    full history, so rerunning a day drops titles that now have an occurrence on an earlier day.
    """
    out_dir = inputs.resolve_output_dir(spark, out_dir)
    headlines_df = titles.get_first_occurrences(
        QUEUE.read(spark, data_dir).drop("description", "lang")
    )
    if day is not None:
        headlines_df = headlines_df.filter(is_on_day("ingested_at", day))
    scored_df = predictions.predict_queue(
        headlines_df, inputs.get_or_create_serving_model(spark, data_dir, out_dir)
    )
    return tables.overwrite_day_partitions(
        scored_df, f"{out_dir}/backfill", day and [day.isoformat()]
    ).select(
        "seq",
        "title",
        "source",
        "url",
        "ingested_at",
        "utc_day",
        p_positive(),
        "prediction",
    )


def merge_unseen_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy the stored predictions to ``merged``, then score and insert the missing titles.

    ``origin`` marks each row as stored or new. Stored scores come from other models and are not
    reported. A rerun scores only titles not yet merged and drops superseded inserted rows.
    """
    out_dir = inputs.resolve_output_dir(spark, out_dir)
    path = f"{out_dir}/merged"
    stored_df = upkeep.drop_replayed_rows(PREDICTIONS.read(spark, data_dir))
    stored_df = stored_df.select(
        "*", utc_day("ingested_at"), lit("stored").alias("origin")
    )
    queue_df = QUEUE.read(spark, data_dir).drop("description", "lang")
    unscored_df = storage.materialize(
        upkeep.get_unscored_headlines(queue_df, PREDICTIONS.read(spark, data_dir))
    )
    prior_inserts_df = tables.read(spark, path, stored_df.schema).filter(
        col("origin") == "new"
    )
    model = inputs.get_or_create_serving_model(spark, data_dir, out_dir)
    new_df = predictions.predict_queue(
        unscored_df.join(prior_inserts_df, "seq", "left_anti"), model
    )
    new_df = new_df.withColumn("origin", lit("new")).unionByName(
        prior_inserts_df.join(unscored_df, "seq", "left_semi")
    )
    merged_df = tables.sync_day_partitions(stored_df.unionByName(new_df), path)
    score = when(col("origin") == "new", p_positive()).alias("p_positive")
    return merged_df.select(
        "origin", "seq", "title", "ingested_at", score, "prediction"
    )


def rescore_stored_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Rescore a copy of the stored predictions with the current model and flag changes.

    The copy, ``rescored``, retains each row's ``old_prediction``. Only day partitions with new rows
    or changed scores are rewritten, so a rerun with the same input and model writes nothing.
    """
    out_dir = inputs.resolve_output_dir(spark, out_dir)
    stored_df = upkeep.drop_replayed_rows(
        inputs.read_predictions(spark, data_dir, table)
    )
    snapshot_df = stored_df.select(
        "*", col("prediction").alias("old_prediction"), utc_day("ingested_at")
    )
    rescored_df = inputs.get_or_create_serving_model(spark, data_dir, out_dir).score(
        snapshot_df
    )
    has_changed = (is_positive("old_prediction") != is_positive()).alias("changed")
    return tables.sync_day_partitions(rescored_df, f"{out_dir}/rescored").select(
        "seq", "title", "old_prediction", p_positive(), "prediction", has_changed
    )


def compact_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Deduplicate the stored predictions into ``compacted``, keeping the earliest row per title.

    Rows with a blank title, which come from malformed messages, are written to ``untitled``.
    """
    out_dir = inputs.resolve_output_dir(spark, out_dir)
    stored_df = inputs.read_predictions(spark, data_dir, table)
    tables.replace(stored_df.filter(is_blank("title")), f"{out_dir}/untitled")
    return tables.replace(upkeep.compact(stored_df), f"{out_dir}/compacted").select(
        "title_key",
        "seq",
        "title",
        "source",
        "prediction",
        "ingested_at",
        "replays",
        "repeats",
    )


def validate_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Write invalid stored predictions to ``quarantine`` with their validation flags."""
    path = f"{inputs.resolve_output_dir(spark, out_dir)}/quarantine"
    invalid_df = upkeep.flag_invalid_rows(
        inputs.read_predictions(spark, data_dir, table)
    )
    return tables.replace(invalid_df, path).select("seq", *upkeep.VALIDATION_FLAGS)


def approx_seen_titles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Save a Bloom filter of scored titles as ``seen_filter``; check queued titles against it."""
    path = f"{inputs.resolve_output_dir(spark, out_dir)}/seen_filter"
    bloom_filter_df = seen_filter.build_bloom_filter(
        inputs.read_predictions(spark, data_dir, table)
    )
    return seen_filter.maybe_seen(
        QUEUE.read(spark, data_dir), tables.replace(bloom_filter_df, path)
    )
