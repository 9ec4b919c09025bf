"""Ingestion health metrics: failed polls, gaps between pages and message delivery problems."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_remove,
    array_size,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    size,
    struct,
    transform,
    when,
)

from moodwire import storage
from moodwire.functions.text import stripped
from moodwire.functions.times import micros_between, utc_day
from moodwire.operators.ordered import aggregate_preceding
from moodwire.operators.ranking import first_per_key
from moodwire.sources.messages import decode
from moodwire.sources.responses import parse_responses

HTTP_TOO_MANY_REQUESTS = 429
POLL_ORDER = ("fetched_at", "response_id")


def compute_poll_stats(responses: DataFrame) -> DataFrame:
    """Count polls, failures, and blank, new and duplicate articles per feed and day."""
    polls = storage.materialize(
        with_title_keys(responses).select("*", utc_day("fetched_at"))
    )
    totals = polls.groupBy("feed_id", "utc_day").agg(
        count("*").alias("polls"),
        count("failure").alias("failed"),
        F.sum(array_size("keys")).alias("articles"),
        F.sum(array_size("keys") - array_size(array_remove("keys", ""))).alias("blank"),
    )
    title_occurrences = polls.select(
        "feed_id",
        "utc_day",
        *POLL_ORDER,
        explode(array_remove("keys", "")).alias("title_key")
    )
    new_title_counts = (
        first_per_key(title_occurrences, ["title_key"], struct(*POLL_ORDER))
        .groupBy("feed_id", "utc_day")
        .agg(count("*").alias("fresh"))
    )
    return (
        totals.join(new_title_counts, ["feed_id", "utc_day"], "left")
        .fillna(0, ["articles", "blank", "fresh"])
        .withColumn("repeated", col("articles") - col("blank") - col("fresh"))
    )


def find_outages(responses: DataFrame) -> DataFrame:
    """Find runs of consecutive failed polls for each feed.

    The failures in a run and the poll that ends it share the same preceding successful poll,
    which is used as the grouping key.
    """
    failed = col("failure").isNotNull()
    poll_key = struct(*POLL_ORDER)
    polls = aggregate_preceding(
        parse_responses(responses).select(
            "feed_id", *POLL_ORDER, "http_status", "failure"
        ),
        group=["feed_id"],
        order=POLL_ORDER,
        last_success=(F.max, when(~failed, poll_key)),
    )
    runs = polls.groupBy("feed_id", "last_success").agg(
        F.min(poll_key)["response_id"].alias("first_response_id"),
        F.min("fetched_at").alias("started_at"),
        F.max(when(failed, col("fetched_at"))).alias("last_failed_at"),
        count_if(failed).alias("polls"),
        count_if(col("http_status") == HTTP_TOO_MANY_REQUESTS).alias("rate_limited"),
        F.max(when(~failed, col("fetched_at"))).alias("recovered_at"),
    )
    return runs.filter(col("polls") > 0).select(
        "first_response_id",
        "feed_id",
        "started_at",
        "last_failed_at",
        "polls",
        "rate_limited",
        "recovered_at",
    )


def compute_page_overlap(responses: DataFrame) -> DataFrame:
    """Count titles each page shares with its feed's previous page. No overlap suggests a gap."""
    pages = (
        with_title_keys(responses)
        .select("feed_id", *POLL_ORDER, array_except("keys", lit([""])).alias("keys"))
        .filter(array_size("keys") > 0)
    )
    with_previous = aggregate_preceding(
        pages, ["feed_id"], POLL_ORDER, previous=(F.max, struct(*POLL_ORDER, "keys"))
    )
    return (
        with_previous.filter(col("previous").isNotNull())
        .select(
            "response_id",
            "feed_id",
            col("previous.response_id").alias("previous_response_id"),
            size("keys").cast("long").alias("titles"),
            size(array_intersect("keys", "previous.keys"))
            .cast("long")
            .alias("shared_titles"),
        )
        .withColumn("possible_gap", col("shared_titles") == 0)
    )


def compute_partition_health(messages: DataFrame) -> DataFrame:
    """Compute redelivery, corruption and lateness metrics for each topic partition."""
    partition_cols = ["topic", "msg_partition"]
    offsets = aggregate_preceding(
        decode(messages)
        .groupBy(*partition_cols, "msg_offset", "broker_ts", "corrupt")
        .count(),
        group=partition_cols,
        order=["msg_offset"],
        latest_before=(F.max, col("broker_ts")),
    )
    lateness = greatest(micros_between("broker_ts", "latest_before"), lit(0))
    return offsets.groupBy(*partition_cols).agg(
        F.sum("count").alias("deliveries"),
        count("*").alias("messages"),
        F.max("msg_offset").alias("last_offset"),
        count_if("corrupt").alias("corrupt_messages"),
        count_if(lateness > 0).alias("out_of_order"),
        F.max(lateness).alias("max_lateness_us"),
    )


def with_title_keys(responses: DataFrame) -> DataFrame:
    """Return each poll with its page's stripped titles as ``keys`` (null for a failed poll)."""
    keys = transform("page", lambda article: stripped(article["title"])).alias("keys")
    return parse_responses(responses).select("feed_id", *POLL_ORDER, "failure", keys)
