"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a hash ring. A row is assigned to the owner of the next node
clockwise from its key, or overflows to later nodes if that shard is full. No shard exceeds its
capacity, and adding a shard or a few rows reassigns few existing rows.

Rows are ranked twice using only built-in functions, however many shards a hot key fills. The first
ranking determines which rows fit in their preferred shard. The second queues the overflow rows
clockwise, and each node takes rows from the head of the queue up to its shard's remaining capacity.
"""

import hashlib
import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, xxhash64
from pyspark.sql.types import LongType, StructType

from moodwire import storage
from moodwire.llm import identity
from moodwire.llm.columns import array_literal
from moodwire.operators.joins import salted_join
from moodwire.operators.ordered import SliceBoundaries, aggregate_preceding, with_slice


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    id_col: str = "doc_id",
    key_col: str | None = None,
    slack: float = 0.0,
    virtual_nodes: int = 256,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, its contiguous zero-based index in that shard.

    Without ``slack``, shard sizes differ by at most one row. With it, a shard may exceed the mean
    by that fraction, and fewer rows move when the inputs change. The ring position is the hash of
    ``key_col``, which defaults to the id. Larger groups of equal keys are assigned first, so a
    group is split only if it does not fit alongside larger ones, and each shard splits at most one.
    All columns are carried through the shuffles, so pass narrow rows or use ``write_shards``.

    Null keys and ids are treated like any other value. Duplicate rows each get a slot. Existing
    ``shard`` and ``slot`` columns are replaced. Empty input returns an empty result.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual nodes must be positive, and slack not negative"
        )
    ring = _build_hash_ring(num_shards, virtual_nodes)
    hashed = storage.materialize(
        docs.select(
            struct("*").alias("row"),
            xxhash64(key_col or id_col).alias("point"),
            xxhash64(id_col).alias("tie"),
        )
    )
    capacities = _compute_capacities(hashed.count(), num_shards, slack)
    preferred = storage.materialize(
        _assign_preferred_shards(_with_ring_position(hashed, ring), ring)
    )
    within_capacity = (
        col("slot") < array_literal(capacities, "array<bigint>")[col("shard")]
    )

    # Safe to collect: at most one row per virtual node.
    counts = (
        preferred.groupBy("arc")
        .agg(count_if(within_capacity), count_if(~within_capacity))
        .collect()
    )
    loads = [0] * num_shards
    for arc, num_accepted, _ in counts:
        loads[ring[arc][1]] += num_accepted
    ranges = _plan_overflow_ranges(
        ring, {arc: num_overflow for arc, _, num_overflow in counts}, loads, capacities
    )

    assigned = preferred.filter(within_capacity).unionByName(
        _reassign_overflow(preferred.filter(~within_capacity), ranges)
    )
    row = col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    return assigned.select(row.alias("row")).select("row.*")


def write_shards(
    docs: DataFrame, output_dir: str, num_shards: int, id_col: str = "doc_id"
) -> None:
    """Write ``docs`` to a new ``output_dir/shard=N`` partition per shard, ordered by ``slot``."""
    keyed = identity.with_row_key(docs.drop("shard", "slot"), id_col)
    assignments = assign_shards(keyed.select("key"), num_shards, "key", "key.id")
    sorted_df = identity.join_original_rows(assignments, keyed).orderBy("shard", "slot")
    storage.write_new_parquet(
        sorted_df.select("row.*", "shard", "slot"), output_dir, "shard"
    )


def _build_hash_ring(num_shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Return sorted (point, shard) pairs. A shard's points are independent of the other shards."""

    def hash_node(name: str) -> int:
        return int.from_bytes(
            hashlib.blake2b(name.encode(), digest_size=8).digest(), signed=True
        )

    nodes = range(virtual_nodes)
    return sorted(
        (hash_node(f"{shard}/{node}"), shard)
        for shard in range(num_shards)
        for node in nodes
    )


def _compute_capacities(num_rows: int, num_shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil(num_rows * (1 + slack) / num_shards)] * num_shards
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def _with_ring_position(hashed: DataFrame, ring: list[tuple[int, int]]) -> DataFrame:
    """Add each row's ring ``arc`` and ``turn``, a sort key that puts larger key groups first."""
    group_sizes = hashed.groupBy("point").count().filter(col("count") > 1)
    with_sizes = salted_join(hashed, group_sizes, "point", "left")
    with_priority = with_sizes.withColumn("turn", -coalesce("count", lit(1))).drop(
        "count"
    )
    with_arc = with_slice(
        with_priority, _make_boundaries("point", [point for point, _ in ring]), "arc"
    )
    return with_arc.withColumn("arc", col("arc") % len(ring))


def _assign_preferred_shards(df: DataFrame, ring: list[tuple[int, int]]) -> DataFrame:
    """Add the ``shard`` that owns each row's arc and the row's tentative ``slot`` in that shard."""
    owners = array_literal([shard for _, shard in ring], "array<int>")
    return _with_row_number(
        df.withColumn("shard", owners[col("arc")]), ["shard"], [], "slot"
    )


def _plan_overflow_ranges(
    ring: list[tuple[int, int]],
    overflow_counts: Mapping[int, int],
    loads: list[int],
    capacities: list[int],
) -> list[dict[str, int]]:
    """Split the overflow queue into ranges, each with a starting ``rank``, ``shard`` and ``slot``.

    ``overflow_counts`` holds the number of rows enqueued at each arc. Rows left after one pass over
    the ring always fit in the second, because the total capacity is at least the total row count.
    """
    loads = list(loads)
    ranges = []
    num_queued = 0
    num_assigned = 0
    for arc, (_, shard) in enumerate(ring * 2):
        num_queued += overflow_counts.get(arc, 0)
        if range_size := min(
            num_queued - num_assigned, capacities[shard] - loads[shard]
        ):
            ranges.append({"rank": num_assigned, "shard": shard, "slot": loads[shard]})
            num_assigned += range_size
            loads[shard] += range_size
    return ranges


def _reassign_overflow(
    overflow_df: DataFrame, ranges: list[dict[str, int]]
) -> DataFrame:
    """Assign each overflow row a ``shard`` and ``slot`` from its rank in the overflow queue."""
    ranked = _with_row_number(overflow_df, [], ["arc"], "rank")
    with_range = with_slice(
        ranked,
        _make_boundaries("rank", [entry["rank"] for entry in ranges[1:]]),
        "stop",
    )
    entry = array_literal(
        ranges, "array<struct<rank: bigint, shard: int, slot: bigint>>"
    )[col("stop")]
    assignment = {
        "shard": entry["shard"],
        "slot": entry["slot"] + col("rank") - entry["rank"],
    }
    return with_range.withColumns(assignment).drop("rank", "stop")


def _with_row_number(
    df: DataFrame, group: list[str], leading_cols: list[str], output_col: str
) -> DataFrame:
    """Add a zero-based row number within each group, keeping equal keys adjacent."""
    order_cols = [*leading_cols, "turn", "point", "tie"]
    ranked = aggregate_preceding(df, group, order_cols, **{output_col: (F.sum, lit(1))})
    return ranked.withColumn(output_col, coalesce(output_col, lit(0)))


def _make_boundaries(column: str, values: list[int]) -> SliceBoundaries:
    return SliceBoundaries(
        [{column: value} for value in values], StructType().add(column, LongType())
    )
