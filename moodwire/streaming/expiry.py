"""Deduplication with bounded state: an emitted title suppresses duplicates until its TTL expires.

``dropDuplicatesWithinWatermark`` evicts state only between batches, so its result depends on batch
boundaries. Here the TTL is applied directly to the ingestion timestamps. Batches must arrive in
timestamp order; rows within a batch may be unordered.
"""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    floor,
    inline,
    lit,
    sort_array,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from moodwire import storage
from moodwire.functions.times import micros_between
from moodwire.operators.joins import broadcast_if_small, find_hot_keys, salted_join
from moodwire.operators.ranking import top_per_group
from moodwire.operators.titles import with_title_key
from moodwire.streaming.batch_tables import AppendTable
from moodwire.streaming.target import Target, for_each_batch

SUPPRESSION_PERIOD = timedelta(hours=24)
CANDIDATES_PER_PERIOD = 500
COLUMNS = ("seq", "title_key", "title", "source", "ingested_at")


def deduplicate_with_ttl(
    queue: DataFrame, target: Target, ttl: timedelta = SUPPRESSION_PERIOD
) -> StreamingQuery:
    """Append each row unless its title was last emitted less than ``ttl`` earlier.

    ``<table>_suppressed`` holds all of the job's state: recently emitted titles and their expiry
    times (``until``). Each batch appends only its own entries, and compaction evicts expired ones.
    A small batch broadcasts its titles to filter the state during the scan, so unrelated entries
    are never shuffled.
    """
    span = ttl // timedelta(microseconds=1)
    headlines = with_title_key(queue.filter(col("ingested_at").isNotNull())).select(
        *COLUMNS
    )
    table = AppendTable(target, headlines)
    state = AppendTable(
        target.beside("suppressed"), _compute_expiry_times(headlines, span)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        start, end = batch_df.agg(
            F.min(_ingested_at_micros()), F.max(_ingested_at_micros())
        ).first()

        def drop_expired(state_df: DataFrame, as_of: int = start) -> DataFrame:
            return state_df.filter(col("until") > as_of)

        titles = broadcast_if_small(batch_df.select("title_key").distinct())
        active_df = drop_expired(state.before(batch_id)).join(
            titles, "title_key", "left_semi"
        )
        expiry_df = active_df.groupBy("title_key").agg(F.max("until").alias("until"))
        table.write(select_unsuppressed_rows(batch_df, expiry_df, span), batch_id)
        state.write(
            drop_expired(_compute_expiry_times(table.last_batch(), span), end),
            batch_id,
            drop_expired,
        )

    return for_each_batch(headlines, target, write_batch)


def select_unsuppressed_rows(
    headlines: DataFrame,
    expiry_df: DataFrame,
    span: int,
    candidates: int = CANDIDATES_PER_PERIOD,
) -> DataFrame:
    """Return the rows to emit, given each title's expiry time ``until``. Times are in microseconds.

    Each emitted row depends on the previous one, so a title's rows are scanned in order. To limit
    the scan, the time from ``until`` onward is split into periods of one ``span`` (the TTL). Each
    period emits at most one row, which for a frequent title is usually among its first
    ``candidates`` rows. If it is not, another pass processes that title's remaining rows.
    """
    hot_keys = find_hot_keys(headlines, "title_key")
    is_eligible = col("until").isNull() | (_ingested_at_micros() >= col("until"))
    pending_df = salted_join(
        headlines, expiry_df, "title_key", "left", hot_keys
    ).filter(is_eligible)
    results = []
    while True:
        scanned_df = storage.materialize(_scan_candidates(pending_df, span, candidates))
        results.append(scanned_df.select(inline("admitted")).select(*COLUMNS))
        unfinished_df = scanned_df.filter("unfinished").select(
            inline(F.slice("admitted", -1, 1))
        )
        if unfinished_df.isEmpty():
            return reduce(DataFrame.union, results)
        next_expiry_df = _compute_expiry_times(unfinished_df, span)
        pending_df = salted_join(
            pending_df.drop("until"), next_expiry_df, "title_key", hot=hot_keys
        )
        pending_df = storage.materialize(pending_df.filter(is_eligible))


def _scan_candidates(pending_df: DataFrame, span: int, candidates: int) -> DataFrame:
    """Return each title's confirmed rows (``admitted``) and whether it needs another pass."""
    period = floor((_ingested_at_micros() - coalesce("until", lit(0))) / span)
    bucketed_df = pending_df.withColumn("period", period)
    titles = (
        top_per_group(
            bucketed_df, ["title_key", "period"], ["ingested_at", "seq"], candidates
        )
        .groupBy("title_key")
        .agg(
            sort_array(collect_list(struct("period", "rank", *COLUMNS))).alias(
                "earliest"
            ),
            collect_list(when(col("rank") == candidates, col("period"))).alias(
                "crowded"
            ),
        )
    )

    def append_if_ttl_elapsed(acc: Column, row: Column) -> Column:
        elapsed = micros_between(element_at(acc, -1)["ingested_at"], row["ingested_at"])
        return when(elapsed >= span, concat(acc, array(row))).otherwise(acc)

    # If a period hit the candidate limit and emitted nothing, a truncated row may still qualify.
    cutoff = col("first_doubtful")
    confirmed = F.filter(
        "chain", lambda row: cutoff.isNull() | (row["period"] < cutoff)
    )
    return (
        titles.withColumn(
            "chain",
            aggregate("earliest", F.slice("earliest", 1, 1), append_if_ttl_elapsed),
        )
        .withColumn(
            "first_doubtful", array_min(array_except("crowded", "chain.period"))
        )
        .select(confirmed.alias("admitted"), cutoff.isNotNull().alias("unfinished"))
    )


def _compute_expiry_times(emitted_df: DataFrame, span: int) -> DataFrame:
    return emitted_df.select("title_key", (_ingested_at_micros() + span).alias("until"))


def _ingested_at_micros() -> Column:
    return unix_micros("ingested_at")
