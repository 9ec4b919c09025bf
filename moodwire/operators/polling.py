"""Simulate smaller page sizes and longer polling intervals by replaying stored responses."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    inline,
    lit,
    pmod,
    posexplode,
    struct,
    unix_seconds,
    when,
)

from moodwire import storage
from moodwire.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    micros_between,
    utc_day,
)
from moodwire.operators.health import POLL_ORDER, with_title_keys

PAGE_SIZES = (5, 20, 50)
POLL_INTERVALS_SECONDS = (10, 600, 3600)
SETTING_COLUMNS = ["feed_id", "page_size", "interval_seconds"]


def simulate_polling_settings(
    responses: DataFrame,
    page_sizes: Sequence[int] = PAGE_SIZES,
    intervals: Sequence[int] = POLL_INTERVALS_SECONDS,
) -> DataFrame:
    """Compute polls, titles seen and missed, and mean delay per feed, page size and interval.

    ``intervals`` are in seconds.
    """
    page_sizes = sorted(set(page_sizes))
    intervals = sorted(set(intervals))
    polls = storage.materialize(with_title_keys(responses))
    sampled_polls = storage.materialize(_first_poll_per_slot(polls, intervals))
    poll_counts = (
        sampled_polls.groupBy("feed_id", "interval_seconds")
        .agg(count("*").alias("polls"))
        .withColumn("page_size", explode(lit(page_sizes)))
    )
    title_stats = (
        _compute_discovery_delays(
            polls, sampled_polls, list(product(page_sizes, intervals))
        )
        .groupBy(*SETTING_COLUMNS)
        .agg(
            count("delay").alias("titles"),
            count_if(col("delay").isNull()).alias("lost"),
            avg(col("delay") / MICROS_PER_SECOND).alias("mean_delay_seconds"),
        )
    )
    return poll_counts.join(title_stats, SETTING_COLUMNS, "left").fillna(
        0, ["titles", "lost"]
    )


def _first_poll_per_slot(polls: DataFrame, intervals: list[int]) -> DataFrame:
    """Return the first poll per feed, interval and time slot. Slots reset at UTC midnight."""
    second_of_day = pmod(unix_seconds("fetched_at"), lit(SECONDS_PER_DAY))
    slot = floor(second_of_day / col("interval_seconds"))
    return (
        polls.withColumn("interval_seconds", explode(lit(intervals)))
        .groupBy("feed_id", "interval_seconds", utc_day("fetched_at"), slot)
        .agg(F.min(struct(*POLL_ORDER))["response_id"].alias("response_id"))
        .select("feed_id", "interval_seconds", "response_id")
    )


def _compute_discovery_delays(
    polls: DataFrame, sampled_polls: DataFrame, settings: list[tuple[int, int]]
) -> DataFrame:
    """Compute the discovery ``delay`` per feed, title and setting (null if the title is missed).

    All settings share one aggregation, so the title occurrences are shuffled only once.
    """
    response_intervals = sampled_polls.groupBy("response_id").agg(
        collect_list("interval_seconds").alias("kept_by")
    )
    title_occurrences = (
        polls.join(response_intervals, "response_id", "left")
        .select("*", posexplode("keys").alias("place", "title_key"))
        .filter(col("title_key") != "")
    )
    delays = []
    for page_size, interval in settings:
        is_seen = (col("place") < page_size) & array_contains("kept_by", interval)
        delay = micros_between(
            F.min("fetched_at"), F.min(when(is_seen, col("fetched_at")))
        )
        setting = (
            lit(page_size).alias("page_size"),
            lit(interval).alias("interval_seconds"),
        )
        delays.append(struct(*setting, delay.alias("delay")))
    titles = title_occurrences.groupBy("feed_id", "title_key").agg(
        array(*delays).alias("delays")
    )
    return titles.select("feed_id", inline("delays"))
