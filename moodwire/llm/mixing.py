"""Mixing sources to target weights by Pfair scheduling (Baruah, Cohen, Plaxton and Varvel, 1996).

The mixture is a sequence of slots, each holding one block from one source. Block ``b`` of a source
with weight ``w`` is released at slot ``floor(b / w)`` and due before ``ceil((b + 1) / w)``. Each
slot is assigned to the released block with the earliest deadline. After any ``t`` slots, each
source deviates from its target of ``w * t`` blocks by less than one.

With integer weights, the schedule repeats with a period equal to their sum. That period depends
only on the weights, which are never rounded. All per-document values, from the rank within the
source to the slot, are computed with built-in Spark functions.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from types import EllipsisType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode_outer,
    expr,
    lit,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from moodwire import storage
from moodwire.llm import long_schedule
from moodwire.llm.columns import array_literal
from moodwire.operators.joins import broadcast_or_salted_join
from moodwire.operators.ordered import aggregate_preceding

# Number of slots scheduled at a time. Longer periods are split across tasks.
RESOLUTION = 50_000
# Key for the catch-all weight. Sources without an explicit weight share it as a single source.
REST = ...

Weights = Mapping[str | None | EllipsisType, float]


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    id_col: str = "doc_id",
    source_col: str = "source",
    block_rows: int = 1,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Assign each row a position in the mixture for each of ``epochs`` passes over its source.

    Returns the id, ``source``, ``target_weight``, ``epoch``, ``block``, ``release``, ``deadline``,
    ``slot``, ``position`` and ``selected``. A source's rows are shuffled by ``seed`` and split into
    blocks of ``block_rows``. The mixture is the ``selected`` rows ordered by ``position``; it ends
    when a source has too few rows left to meet its weight. High-precision weights can have a period
    far longer than the total block count. The schedule is then computed well past the mixture's
    end, and the remaining unselected blocks are appended after it, source by source.

    Any number of sources is supported: those missing from ``weights`` are scheduled together under
    the ``REST`` key. A null source uses the key ``None``. Rows without a positive weight are
    returned once, unselected and with a null position; weights of absent sources are ignored. Null
    ids and duplicate rows each get a position. Text and other columns are ignored. Empty input
    returns an empty result.
    """
    if (
        block_rows < 1
        or epochs < 1
        or not all(0 <= w < math.inf for w in weights.values())
    ):
        raise ValueError(
            "block rows and epochs must be positive, weights finite and not negative"
        )
    source_names = sorted(
        weights.keys() - {REST}, key=lambda name: (name is not None, name)
    )
    queue_weights = [weights.get(name, 0) for name in (*source_names, REST)]
    rows = docs.select(
        col(id_col).alias("id"), col(source_col).cast("string").alias("source")
    )
    rows = _assign_queues(rows, source_names)
    # Safe to collect: at most one row per named source, plus one for REST.
    counts = sorted(rows.groupBy("queue").count().collect())
    queue_sizes = {queue: size for queue, size in counts if queue_weights[queue]}
    shares = _to_integer_ratio([queue_weights[queue] for queue in queue_sizes])
    block_counts = [-(-size * epochs // block_rows) for size in queue_sizes.values()]
    period = sum(shares)
    if any(
        (n + 2) * period >= min(10**37, share * 2**63)
        for n, share in zip(block_counts, shares)
    ):
        raise ValueError(
            "the weights are too far apart for their deadlines to be represented"
        )
    horizon = min(period, sum(block_counts) + RESOLUTION)
    slots = storage.materialize(_build_schedule(docs.sparkSession, shares, horizon))

    plan: list[dict[str, int] | None] = [None] * len(queue_weights)
    overflow_offsets = list(accumulate(block_counts, initial=horizon))
    for n, (queue, size) in enumerate(queue_sizes.items()):
        plan[queue] = {
            "number": n,
            "size": size,
            "share": shares[n],
            "line": overflow_offsets[n],
        }
    fields = f"number: int, size: bigint, share: {long_schedule.WIDE_DECIMAL_TYPE}, line: bigint"
    entries = array_literal(plan, f"array<struct<{fields}>>")

    shuffled = rows.withColumn("draw", xxhash64(lit(seed), "id"))
    ranked = aggregate_preceding(
        shuffled, ["queue"], ["draw", "id", "source"], ahead=(F.sum, lit(1))
    )
    planned = ranked.withColumn("entry", entries[col("queue")]).select("*", "entry.*")
    positioned = _assign_positions(planned, slots, period, horizon, block_rows, epochs)
    is_selected = (
        col("slot") < _find_first_exhausted_slot(slots, shares, block_counts)
    ).eqNullSafe(True)
    return positioned.withColumn("selected", is_selected).withColumnRenamed(
        "id", id_col
    )


def compute_damped_weights(
    docs: DataFrame,
    source_col: str = "source",
    exponent: float = 0.5,
    named: int = 1_000,
) -> Weights:
    """Compute target weights that prevent large sources from dominating the mixture.

    Up to the mean size, a source's weight equals its row count. Above it, the weight grows only as
    the size to the power ``exponent``, so no source's weight exceeds its row count.

    The ``named`` largest sources get individual weights and determine the mean. Any remaining
    sources are grouped under ``REST``, whose weight is their total row count, without damping.
    """
    counts = docs.groupBy(col(source_col).cast("string").alias("name")).count()
    counts = storage.materialize(counts)
    sizes = dict(counts.orderBy(desc("count"), "name").take(named))
    mean = sum(sizes.values()) / max(len(sizes), 1)
    weights = {
        name: min(size, round(mean * (size / mean) ** exponent))
        for name, size in sizes.items()
    }
    tail_count = (counts.agg(F.sum("count")).first()[0] or 0) - sum(sizes.values())
    return {**weights, REST: tail_count} if tail_count else weights


def earliest_deadline_first(shares: Sequence[int]) -> list[list[int]]:
    """Return each source's slots for one period, breaking deadline ties by source index."""
    period = sum(shares)
    slots: list[list[int]] = [[] for _ in shares]
    releases = defaultdict(list, {0: list(range(len(shares)))})
    ready_heap: list[tuple[int, int]] = []
    for slot in range(period):
        for source in releases.pop(slot, ()):
            deadline = math.ceil((len(slots[source]) + 1) * period / shares[source])
            heapq.heappush(ready_heap, (deadline, source))
        _, source = heapq.heappop(ready_heap)
        slots[source].append(slot)
        releases[max(slot + 1, len(slots[source]) * period // shares[source])].append(
            source
        )
    return slots


def _assign_queues(rows: DataFrame, source_names: Sequence[str | None]) -> DataFrame:
    """Add ``queue``: the source's index in ``source_names``, or ``len(source_names)`` if absent."""
    indexed_names = posexplode(array_literal(source_names, "array<string>")).alias(
        "queue", "name"
    )
    queues = broadcast(rows.sparkSession.range(1).select(indexed_names))
    joined = rows.join(queues, col("source").eqNullSafe(col("name")), "left")
    return joined.withColumn("queue", coalesce("queue", lit(len(source_names)))).drop(
        "name"
    )


def _to_integer_ratio(weights: Sequence[float]) -> list[int]:
    """Return the smallest integers with the same ratio as ``weights``."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights)
    proportions = [weight / total for weight in exact_weights]
    period = math.lcm(*(proportion.denominator for proportion in proportions))
    return [int(proportion * period) for proportion in proportions]


def _build_schedule(spark: SparkSession, shares: list[int], horizon: int) -> DataFrame:
    """Map each ``slot`` below ``horizon`` to a source ``number`` and its ``turn`` in the period."""
    if sum(shares) > RESOLUTION:
        return long_schedule.build_schedule(spark, shares, horizon, RESOLUTION)
    slots = array_literal(earliest_deadline_first(shares), "array<array<bigint>>")
    sources = spark.range(1).select(posexplode(slots).alias("number", "slots"))
    return sources.select("number", posexplode("slots").alias("turn", "slot"))


def _find_first_exhausted_slot(
    slots: DataFrame, shares: list[int], block_counts: list[int]
) -> int:
    """Return the first slot assigned to a source with no blocks left."""
    period = sum(shares)
    exhausted_turns = array_literal(
        [count % share for count, share in zip(block_counts, shares)], "array<bigint>"
    )
    exhausted_slots = slots.filter(
        col("turn") == exhausted_turns[col("number")]
    ).select("number", "slot")
    return min(
        (
            block_counts[n] // shares[n] * period + slot
            for n, slot in exhausted_slots.collect()
        ),
        default=0,
    )


def _assign_positions(
    planned: DataFrame,
    slots: DataFrame,
    period: int,
    horizon: int,
    block_rows: int,
    epochs: int,
) -> DataFrame:
    epoch_ids = when(col("share").isNotNull(), sequence(lit(0), lit(epochs - 1)))
    join_key = struct("number", col("turn").cast("bigint").alias("turn")).alias("key")
    blocks = (
        planned.withColumn("epoch", explode_outer(epoch_ids))
        .withColumn("rank", col("epoch") * col("size") + coalesce("ahead", lit(0)))
        .withColumn("block", expr(f"rank div {block_rows}"))
        .withColumn("turn", expr("block % share"))
        .withColumn("key", join_key)
    )
    scheduled_slot = expr("block div share") * horizon + col("slot")
    weight = try_divide(col("share").cast("double"), lit(float(period)))
    return (
        broadcast_or_salted_join(blocks, slots.select(join_key, "slot"), "key", "left")
        .withColumn("slot", coalesce(scheduled_slot, col("line") + col("block")))
        .select(
            "id",
            "source",
            coalesce(weight, lit(0.0)).alias("target_weight"),
            "epoch",
            "block",
            expr(f"block * {period}BD div share").alias("release"),
            expr(f"((block + 1) * {period}BD + share - 1) div share").alias("deadline"),
            "slot",
            (col("slot") * block_rows + col("rank") % block_rows).alias("position"),
        )
    )
