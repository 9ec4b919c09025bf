"""Approximate aggregations that scan the data once and shuffle only mergeable sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    unix_date,
    when,
)

from moodwire.functions.analyzer import Analyzer
from moodwire.functions.text import null_to_empty
from moodwire.functions.times import seconds_between, utc_day
from moodwire.operators.evaluation import area_under_curve, label_counts
from moodwire.operators.titles import with_title_key

# 2**14 HyperLogLog registers give a standard error of 0.8%.
REGISTER_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy. Sketch size grows
# with accuracy, and a high-volume source has to merge one sketch from every task.
DELAY_ACCURACY = 500
SCORE_ACCURACY = 2_000
DELAY_PERCENTILES = (50, 90, 99)
QUANTILES_PER_LABEL = 500
# With this many counters, the error in a term's count is below 0.00025 of all occurrences.
TERM_COUNTERS = 10_000
MERGE_TASKS = 256


def distinct_titles(headlines: DataFrame) -> DataFrame:
    """Count rows per day and estimate daily, trailing 7-day and cumulative distinct titles."""
    daily_sketches = (
        with_title_key(headlines.filter(col("ingested_at").isNotNull()))
        .groupBy(utc_day("ingested_at"))
        .agg(
            count("*").alias("sightings"),
            hll_sketch_agg("title_key", REGISTER_BITS).alias("sketch"),
        )
    )
    date_window = Window.orderBy(unix_date("utc_day"))

    def estimate_distinct_since(day_offset: int) -> Column:
        sketch = hll_union_agg("sketch").over(date_window.rangeBetween(day_offset, 0))
        # Union the sketch with itself: the estimator for an unmerged sketch depends on row order.
        return hll_sketch_estimate(hll_union(sketch, sketch))

    return daily_sketches.select(
        "utc_day",
        "sightings",
        estimate_distinct_since(0).alias("titles_day"),
        estimate_distinct_since(-6).alias("titles_7d"),
        estimate_distinct_since(Window.unboundedPreceding).alias("titles_total"),
    )


def estimate_ingest_delays(predictions: DataFrame) -> DataFrame:
    """Return approximate percentile and max publish-to-ingest delays per source, in seconds."""
    delay = seconds_between("published_at", "ingested_at")
    fractions = [percentile / 100 for percentile in DELAY_PERCENTILES]
    quantiles = percentile_approx(delay, fractions, DELAY_ACCURACY)
    return (
        predictions.filter(
            col("published_at").isNotNull() & col("ingested_at").isNotNull()
        )
        .groupBy(null_to_empty("source").alias("source"))
        .agg(
            count("*").alias("headlines"),
            *(
                quantiles[i].alias(f"p{pct}_seconds")
                for i, pct in enumerate(DELAY_PERCENTILES)
            ),
            F.max(delay).alias("max_seconds"),
        )
    )


def estimate_daily_auc(labelled_predictions: DataFrame) -> DataFrame:
    """Return exact label counts and the approximate ROC AUC for each day.

    Each label's score distribution is approximated by evenly spaced quantiles. Unlike fixed bins,
    this bounds the error by 1 / QUANTILES_PER_LABEL + 2 / SCORE_ACCURACY for any distribution.
    """
    probs = ", ".join(
        f"{(i + 0.5) / QUANTILES_PER_LABEL}D" for i in range(QUANTILES_PER_LABEL)
    )
    quantiles = percentile_approx("p_positive", expr(f"array({probs})"), SCORE_ACCURACY)
    label = col("label")
    by_day = Window.partitionBy("utc_day")

    def count_rows_with_label(value: int) -> Column:
        return F.sum(when(label == value, col("rows")).otherwise(0)).over(by_day)

    return (
        labelled_predictions.filter(col("ingested_at").isNotNull())
        .groupBy(utc_day("ingested_at"), label)
        .agg(count("*").alias("rows"), quantiles.alias("scores"))
        .withColumns(
            {
                "positive_rows": count_rows_with_label(1),
                "negative_rows": count_rows_with_label(0),
            }
        )
        .withColumn("score", explode("scores"))
        .groupBy("utc_day", "positive_rows", "negative_rows", "score")
        .agg(*label_counts())
        .withColumn(
            "below", F.sum("negatives").over(by_day.orderBy("score")) - col("negatives")
        )
        .groupBy("utc_day", "positive_rows", "negative_rows")
        .agg(area_under_curve(col("below")))
        .toDF("utc_day", "positives", "negatives", "auc")
    )


def estimate_frequent_terms(
    headlines: DataFrame, analyzer: Analyzer, min_share: float = 0.0045
) -> DataFrame:
    """Return the terms estimated to make up at least ``min_share`` of all term occurrences.

    The default allows for sketch error in both directions: every term with a share of at least
    0.5% is reported, and none below 0.4%. Sketches are merged in two stages so that no single task
    has to merge a sketch from every partition.
    """
    sketches = (
        headlines.select(
            (spark_partition_id() % MERGE_TASKS).alias("merger"),
            explode(analyzer.terms("title")).alias("term"),
        )
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(term, {TERM_COUNTERS})").alias("sketch"),
            count("*").alias("terms"),
        )
        # Group by a constant: without a grouping key, the combine fails on empty partitions.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {TERM_COUNTERS})").alias("sketch"),
            F.sum("terms").alias("total_terms"),
        )
    )
    top_k = expr(f"approx_top_k_estimate(sketch, {TERM_COUNTERS})")
    terms = sketches.select(inline(top_k).alias("term", "occurrences"), "total_terms")
    return terms.filter(col("occurrences") >= min_share * col("total_terms"))
