"""Dashboard queries for the latest predictions list and the recent sentiment chart."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    desc_nulls_last,
    grouping,
    min_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from moodwire.functions.sentiment import sentiment, sentiment_counts
from moodwire.functions.text import null_to_empty
from moodwire.functions.times import utc_day
from moodwire.operators.ranking import top_per_group

LIST_ROWS = 50
CHART_ROWS = 200


def newest_first() -> list[Column]:
    """Return sort keys for descending ingestion time, nulls last, then descending ``seq``."""
    return [desc_nulls_last("ingested_at"), desc("seq")]


def get_latest_headlines(headlines: DataFrame, limit: int) -> DataFrame:
    """Return the most recently ingested rows, using a per-partition top-N to avoid a full sort."""
    return headlines.orderBy(*newest_first()).limit(limit)


def latest(predictions: DataFrame, limit: int = LIST_ROWS) -> DataFrame:
    """Return the latest predictions with their ``sentiment``."""
    return get_latest_headlines(predictions, limit).select("*", sentiment())


def count_recent_sentiments(
    predictions: DataFrame, limit: int = CHART_ROWS
) -> DataFrame:
    """Return the count (``cnt``) of each sentiment present in the latest predictions."""
    return latest(predictions, limit).groupBy("sentiment").agg(count("*").alias("cnt"))


def panels(predictions: DataFrame) -> DataFrame:
    """Build both panels from one scan, so they stay consistent during streaming appends.

    Returns the chart's rows, ranked by ``recency``. ``listed`` flags the rows shown in the list,
    and ``sentiment_cnt`` is the number of chart rows with the same sentiment.
    """
    sortable = struct("ingested_at", "seq", struct("*").alias("row"))
    chart = (
        latest(predictions, CHART_ROWS)
        .agg(sort_array(collect_list(sortable), asc=False).alias("chart"))
        .select(posexplode("chart.row").alias("place", "row"))
        .select("row.*", (col("place") + 1).alias("recency"))
    )
    return _with_panel_columns(chart)


def panels_by(predictions: DataFrame, group: str) -> DataFrame:
    """Build the ``panels`` output for each value of ``group``."""
    with_sentiment = predictions.select("*", sentiment())
    return _with_panel_columns(
        top_per_group(with_sentiment, group, newest_first(), CHART_ROWS, "recency"),
        group,
    )


def count_recent_by_source(
    predictions: DataFrame, limit: int = CHART_ROWS
) -> DataFrame:
    """Return each source's latest headline and sentiment counts over its last ``limit`` rows."""
    by_source = predictions.withColumn("source", null_to_empty("source"))
    return (
        top_per_group(by_source, "source", newest_first(), limit)
        .groupBy("source")
        .agg(
            *sentiment_counts(),
            min_by("title", "rank").alias("latest_title"),
            min_by("ingested_at", "rank").alias("latest_ingested_at"),
        )
    )


def compute_partial_counts(predictions: DataFrame) -> DataFrame:
    """Pre-aggregate to compact, mergeable counts (``cnt``) per day, source and sentiment."""
    keys = [
        utc_day("ingested_at"),
        null_to_empty("source").alias("source"),
        sentiment(),
    ]
    return predictions.groupBy(*keys).agg(count("*").alias("cnt"))


def merge_counts(partial_counts: DataFrame) -> DataFrame:
    """Sum partial sentiment counts per source (scope ``source``) and overall (scope ``all``)."""
    grouping_sets = [["source", "sentiment"], ["sentiment"]]
    totals = partial_counts.groupingSets(grouping_sets, "source", "sentiment").agg(
        when(grouping("source") == 1, "all").otherwise("source").alias("scope"),
        F.sum("cnt").alias("cnt"),
        count("*").alias("partials"),
    )
    return totals.fillna("", "source").select(
        "scope", "source", "sentiment", "cnt", "partials"
    )


def _with_panel_columns(chart: DataFrame, *group: str) -> DataFrame:
    sentiment_count = count("*").over(Window.partitionBy(*group, "sentiment"))
    return chart.withColumns(
        {"listed": col("recency") <= LIST_ROWS, "sentiment_cnt": sentiment_count}
    )
