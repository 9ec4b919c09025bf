"""Earliest-deadline-first scheduling over any number of slots, computed in parallel segments.

Assigning each block, in deadline order, to the first free slot at or after its release gives the
same schedule. The blocks due in a segment then depend only on which earlier slots are still free
(``holes``), and there are fewer of those than sources. The set of occupied slots is independent of
block order, so each segment's free slots can be computed before any block is assigned.
"""

from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    concat,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    struct,
    when,
)

from moodwire.functions.reuse import evaluate_once, bind_once
from moodwire.llm.columns import array_literal

# The product of a block number and a period can overflow 64 bits.
WIDE_DECIMAL_TYPE = "decimal(38, 0)"
# Appending to an array copies it, so slots are accumulated in chunks of this size.
CHUNK_SIZE = 200


def build_schedule(
    spark: SparkSession, shares: Sequence[int], num_slots: int, segment_size: int
) -> DataFrame:
    """Return the source ``number`` and its ``turn`` for each ``slot`` below ``num_slots``."""
    period = sum(shares)
    num_segments = -(-num_slots // segment_size)
    # The last segment also includes blocks that are released within it but due after it.
    blocks_sql = f"""sort_array(flatten(transform(shares, (share, number) -> transform(
        array_repeat(
            start * share div {period},
            int((stop * share + IF(stop = {num_slots}, {period - 1}, 0)) div {period}
                - start * share div {period})),
        (done, step) -> named_struct(
            'deadline', ((done + step + 1) * {period}BD + share - 1) div share,
            'number', number,
            'turn', done + step,
            'release', (done + step) * {period}BD div share)))))"""
    segments = (
        spark.range(num_segments, numPartitions=num_segments)
        .withColumn(
            "shares", array_literal(list(shares), f"array<{WIDE_DECIMAL_TYPE}>")
        )
        .withColumn("start", col("id") * segment_size)
        .withColumn("stop", least(col("start") + segment_size, lit(num_slots)))
        .select("id", "start", "stop", evaluate_once(expr(blocks_sql)).alias("blocks"))
    )
    free_slots = _find_free_slots(segments.filter(col("stop") < num_slots), shares)
    filled = _fill_slots(
        segments,
        array_literal(free_slots, "array<array<bigint>>")[col("id").cast("int")],
    )
    return (
        filled.select(inline(arrays_zip("blocks", col("filled.slots").alias("slot"))))
        .select("blocks.number", "blocks.turn", "slot")
        .filter(col("slot") < num_slots)
    )


def _find_free_slots(segments: DataFrame, shares: Sequence[int]) -> list[list[int]]:
    """Return the free slots, in ascending order, before the first segment and after each one."""
    period, free_by_segment = sum(shares), [[]]
    local_blocks = F.filter("blocks", lambda block: block.release >= col("start"))
    local_schedules = _fill_slots(
        segments.withColumn("blocks", evaluate_once(local_blocks)), _empty_slot_array()
    )
    unused_slots = concat("filled.holes", _slot_range(col("filled.next"), col("stop")))
    for start, stop, local_free_slots in sorted(
        local_schedules.select("start", "stop", unused_slots).collect()
    ):
        free_slots = free_by_segment[-1] + local_free_slots
        # At most one block per source is released before the segment and due within it.
        for share in shares:
            turn = start * share // period
            release = turn * period // share
            if release < start and turn < stop * share // period:
                del free_slots[bisect_left(free_slots, release)]
        free_by_segment.append(free_slots)
    return free_by_segment


def _fill_slots(segments: DataFrame, free_slots: Column) -> DataFrame:
    """Add ``filled``: the assigned ``slots``, remaining ``holes`` and ``next`` unvisited slot."""

    def assign_block(state: Column, release: Column) -> Column:
        first_free_slot = get(
            F.filter(state.holes, lambda free_slot: free_slot >= release), 0
        )
        return bind_once(
            coalesce(first_free_slot, greatest(state.next, release)),
            lambda slot: _make_state(
                concat(array_remove(state.holes, slot), _slot_range(state.next, slot)),
                greatest(state.next, slot + 1),
                concat(state.slots, array(slot)),
            ),
        )

    def assign_chunk(state: Column, offset: Column) -> Column:
        return aggregate(
            F.slice("blocks", offset + 1, CHUNK_SIZE).release,
            _make_state(state.holes, state.next, _empty_slot_array()),
            assign_block,
            lambda updated: _make_state(
                updated.holes, updated.next, concat(state.slots, updated.slots)
            ),
        )

    chunk_offsets = sequence(lit(0), size("blocks"), lit(CHUNK_SIZE))
    filled = aggregate(
        chunk_offsets,
        _make_state(free_slots, col("start"), _empty_slot_array()),
        assign_chunk,
    )
    return segments.withColumn("filled", evaluate_once(filled))


def _make_state(free_slots: Column, next_slot: Column, slots: Column) -> Column:
    return struct(
        free_slots.alias("holes"), next_slot.alias("next"), slots.alias("slots")
    )


def _slot_range(start: Column, stop: Column) -> Column:
    return when(start < stop, sequence(start, stop - 1)).otherwise(_empty_slot_array())


def _empty_slot_array() -> Column:
    return array().cast("array<bigint>")
