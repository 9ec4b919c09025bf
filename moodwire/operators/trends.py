"""Sentiment time series.

Predictions are pre-aggregated by hour or day, so window functions process one row per period.
Window size therefore depends on the date range rather than the data volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    explode,
    floor,
    lag,
    least,
    lit,
    ln,
    sequence,
    sqrt,
    timestamp_seconds,
    try_divide,
    unix_date,
    when,
)

from moodwire.functions import sentiment
from moodwire.functions.text import null_to_empty
from moodwire.functions.times import SECONDS_PER_HOUR, period_number, utc_day
from moodwire.operators.dashboard import CHART_ROWS
from moodwire.operators.ordered import aggregate_preceding
from moodwire.operators.search import match_searches_by_title

TRAILING_HOURS = 24
BASELINE_DAYS = 7
WINDOWS_PER_BLOCK = 50


def compute_hourly_trend(predictions: DataFrame) -> DataFrame:
    """Compute hourly sentiment counts and positive share, plus the trailing 24-hour share."""
    hour = period_number("ingested_at", SECONDS_PER_HOUR).alias("hour")
    hourly = (
        _filter_timestamped(predictions)
        .groupBy(hour)
        .agg(*sentiment.sentiment_counts())
    )
    window = Window.orderBy("hour").rangeBetween(1 - TRAILING_HOURS, 0)
    headline_count = col("positives") + col("negatives")
    return hourly.select(
        timestamp_seconds(col("hour") * SECONDS_PER_HOUR).alias("hour_start"),
        "positives",
        "negatives",
        sentiment.positive_share(),
        (F.sum("positives").over(window) / F.sum(headline_count).over(window)).alias(
            "share_24h"
        ),
    )


def aggregate_daily_by_search(predictions: DataFrame, searches: DataFrame) -> DataFrame:
    """Compute sentiment counts and positive share per saved search and day."""
    return (
        match_searches_by_title(_filter_timestamped(predictions), searches)
        .groupBy("feed_id", utc_day("ingested_at"))
        .agg(*sentiment.sentiment_counts())
        .select("*", sentiment.positive_share())
    )


def compute_source_z_scores(predictions: DataFrame) -> DataFrame:
    """Compute the z-score of each source's daily positive share against its previous 7 days."""
    daily = (
        _filter_timestamped(predictions)
        .groupBy(null_to_empty("source").alias("source"), utc_day("ingested_at"))
        .agg(count("*").alias("headlines"), *sentiment.sentiment_counts())
    )
    window = Window.partitionBy("source").orderBy(unix_date("utc_day"))
    window = window.rangeBetween(-BASELINE_DAYS, -1)
    pooled_share = F.sum("positives").over(window) / F.sum("headlines").over(window)
    baseline = col("baseline_share")
    standard_error = sqrt(baseline * (1 - baseline) / col("headlines"))
    return daily.select(
        "source",
        "utc_day",
        "headlines",
        sentiment.positive_share(),
        pooled_share.alias("baseline_share"),
    ).withColumn(
        "z_score", try_divide(col("positive_share") - baseline, standard_error)
    )


def compute_score_drift(predictions: DataFrame) -> DataFrame:
    """Compute the daily population stability index (PSI) of scores against the first week."""
    score = col("p_positive")
    bin_cols = [f"band_{i}" for i in range(sentiment.NUM_SCORE_BINS)]
    daily = (
        _filter_timestamped(predictions)
        .select(utc_day("ingested_at"), sentiment.p_positive())
        .filter(sentiment.is_probability(score))
        .select("*", sentiment.score_bin(score))
        .groupBy("utc_day")
        .agg(
            count("*").alias("headlines"),
            avg(score).alias("mean_score"),
            *(
                count_if(col("band") == i).alias(name)
                for i, name in enumerate(bin_cols)
            ),
        )
    )
    global_window = Window.partitionBy()
    day_offset = datediff("utc_day", F.min("utc_day").over(global_window))

    def sum_over_baseline(count_col: str) -> Column:
        return F.sum(when(col("age") < BASELINE_DAYS, col(count_col))).over(
            global_window
        )

    def compute_bin_psi(bin_col: str) -> Column:
        # Add-one (Laplace) smoothing keeps the logarithm finite for empty bins.
        actual = (col(bin_col) + 1) / (col("headlines") + len(bin_cols))
        expected = (sum_over_baseline(bin_col) + 1) / (
            sum_over_baseline("headlines") + len(bin_cols)
        )
        return (actual - expected) * ln(actual / expected)

    psi = sum(map(compute_bin_psi, bin_cols)).alias("drift")
    return daily.withColumn("age", day_offset).select(
        "utc_day", "headlines", "mean_score", psi
    )


def compute_rolling_counts(
    predictions: DataFrame, window_size: int = CHART_ROWS
) -> DataFrame:
    """Compute the chart's sentiment counts over the ``window_size`` rows ending at each prediction.

    Each count is the difference between two running totals ``window_size`` rows apart. To compute
    this in parallel, rows are partitioned into overlapping blocks, each of which also includes the
    last ``window_size`` rows of the previous block.
    """
    positive = sentiment.is_positive().cast("long").alias("positive")
    ranked = aggregate_preceding(
        _filter_timestamped(predictions)
        .select("seq", "ingested_at", positive)
        .distinct(),
        group=[],
        order=["ingested_at", "seq"],
        place=(F.sum, lit(1)),
        positives_before=(F.sum, col("positive")),
    ).fillna(0, ["place", "positives_before"])

    def get_block_id(index: Column) -> Column:
        return floor(index / (window_size * WINDOWS_PER_BLOCK))

    index = col("place")
    running_total = col("positives_before") + col("positive")
    lagged_total = lag(running_total, window_size, 0).over(
        Window.partitionBy("block").orderBy(index)
    )
    negatives = least(index + 1, lit(window_size)) - col("positives")
    return (
        ranked.withColumn(
            "block",
            explode(sequence(get_block_id(index), get_block_id(index + window_size))),
        )
        .withColumn("positives", running_total - lagged_total)
        .filter(col("block") == get_block_id(index))
        .select("seq", "ingested_at", "positives", negatives.alias("negatives"))
    )


def _filter_timestamped(predictions: DataFrame) -> DataFrame:
    return predictions.filter(col("ingested_at").isNotNull())
