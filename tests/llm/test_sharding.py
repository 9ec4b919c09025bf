from bisect import bisect
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, floor, when, xxhash64

from moodwire.llm import sharding
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, assert_same_multiset, documents
from tests.support import rows


def assert_balanced_and_gapless(assignments, num_shards):
    slots = [
        sorted(slot for shard_id, slot in assignments if shard_id == shard)
        for shard in range(num_shards)
    ]
    assert sum(map(len, slots)) == len(assignments)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)


def test_hot_key_spans_shards_while_small_groups_stay_colocated(spark):
    texts = (
        ["hot"] * 300
        + [f"pair {n // 2}" for n in range(20)]
        + list(map(str, range(583)))
    )
    records = [*EDGE_CASE_DOCUMENTS, *enumerate(texts)]
    df = documents(spark, records, "shard", "slot", "row", "point")

    assigned_df = sharding.assign_shards(df, 4, key_col="text")

    result = rows(assigned_df, "doc_id", "text", "shard", "slot")
    assert_same_multiset([row[:2] for row in result], records)
    assert_balanced_and_gapless([row[2:] for row in result], 4)
    shards_by_text = defaultdict(set)
    for _, text, shard, _ in result:
        shards_by_text[text].add(shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "hot"
    ]


@pytest.mark.parametrize(("slack", "capacity"), [(0.0, 40), (0.25, 50)])
def test_assignment_skips_only_full_shards_under_heavy_skew(spark, slack, capacity):
    key = when(col("id") % 3 == 0, -1).otherwise(floor(col("id") / 4))
    df = spark.range(4_000).withColumn("key", key)

    assigned_df = sharding.assign_shards(df, 100, "id", "key", slack, virtual_nodes=4)

    result = rows(assigned_df, "id", xxhash64("key"), "shard", "slot")
    loads = Counter(shard for _, _, shard, _ in result)
    assert [row[0] for row in result] == list(range(4_000))
    assert {row[2:] for row in result} == {
        (s, slot) for s in loads for slot in range(loads[s])
    }
    assert max(loads.values()) == capacity
    ring_hashes, ring_shards = zip(*sharding._build_hash_ring(100, 4))
    for _, key_hash, shard, _ in result:
        probe_order = (ring_shards * 2)[bisect(ring_hashes, key_hash) :]
        assert all(
            loads[skipped] == capacity
            for skipped in probe_order[: probe_order.index(shard)]
        )


def test_adding_a_shard_moves_few_rows_and_keeps_loads_bounded(spark):
    df = spark.range(6_000)

    before, after = (
        dict(
            rows(sharding.assign_shards(df, num_shards, "id", slack=0.1), "id", "shard")
        )
        for num_shards in (5, 6)
    )

    assert sum(before[key] != after[key] for key in before) < 1.3 * 6_000 / 6
    assert max(Counter(after.values()).values()) <= 1_101


@pytest.mark.parametrize("count", [0, 2])
def test_handles_fewer_rows_than_shards(spark, count):
    assignments = rows(
        sharding.assign_shards(spark.range(count), 8, "id"), "shard", "slot"
    )

    assert assignments == [(shard, 0) for shard in range(count)]


def test_write_shards_preserves_all_rows(spark, tmp_path):
    sharding.write_shards(
        documents(spark, EDGE_CASE_DOCUMENTS, "key", "slot"), f"{tmp_path}/shards", 2
    )

    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert_same_multiset(rows(written_df, "doc_id", "text"), EDGE_CASE_DOCUMENTS)
    assert_balanced_and_gapless(rows(written_df, "shard", "slot"), 2)
