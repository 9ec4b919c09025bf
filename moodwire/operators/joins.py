"""Join strategies for skewed keys.

In every join, ``rows`` may be skewed. The lookup ``table`` may be any size but must be unique on
the join key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from moodwire.session import shuffle_partitions

BROADCAST_BYTES = 64 * 1024 * 1024
# A key is hot at about 5,000 rows. Keys outside the top MAX_HOT_KEYS each have under 0.5% of rows.
SAMPLE_SHARE = 0.002
MIN_SAMPLED_ROWS = 10
MAX_HOT_KEYS = 200


def adaptive_skew_join(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split hot keys. Scans ``rows`` only once.

    Spark skips skew handling when a join shares a shuffle with an upstream or downstream
    aggregation on the same key. Adding the key's hash to the join keys forces separate shuffles.
    """
    joined = _with_key_hash(rows, key).join(
        _with_key_hash(table, key), ["_key_hash", key], how
    )
    return joined.drop("_key_hash")


def find_hot_keys(rows: DataFrame, key: str) -> list[int]:
    """Return hashes of the most frequent sampled keys. They affect load balance, never results."""
    key_counts = (
        _with_key_hash(rows, key)
        .sample(SAMPLE_SHARE, seed=0)
        .groupBy("_key_hash")
        .count()
    )
    hot = (
        key_counts.filter(col("count") >= MIN_SAMPLED_ROWS)
        .sort(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return [row["_key_hash"] for row in hot]


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    hot: list[int] | None = None,
) -> DataFrame:
    """Join with salting on the ``hot`` key hashes. If omitted, ``rows`` is sampled to find them.

    AQE detects skew by compressed size, so it underestimates keys whose rows are near-identical.
    The salt is derived from the input partition id, so it is deterministic across task retries.
    """
    hot = find_hot_keys(rows, key) if hot is None else hot
    if not hot:
        return adaptive_skew_join(rows, table, key, how)
    is_hot = xxhash64(key).isin(hot)
    num_salts = when(is_hot, shuffle_partitions(rows.sparkSession)).otherwise(1)
    salted = rows.withColumn("_salt", spark_partition_id() % num_salts)
    replicated = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if ``table`` is small enough, otherwise a salted join."""
    if _estimate_size_bytes(table) <= BROADCAST_BYTES:
        return rows.join(broadcast(table), key, how)
    return salted_join(rows, table, key, how)


def broadcast_if_small(table: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Scan ``table`` to estimate its size, and add a broadcast hint if it fits in ``max_bytes``."""
    return broadcast(table) if _estimate_size_bytes(table) <= max_bytes else table


def _estimate_size_bytes(table: DataFrame) -> int:
    return table.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0


def _with_key_hash(side: DataFrame, key: str) -> DataFrame:
    return side.withColumn("_key_hash", xxhash64(key))
