"""Join on spherical-cap filters to find those matched by multiple vectors.

A vector matches hundreds of filters, nearly all of which match no other vector. To reduce shuffle
size, filters are hashed into bounded-size buckets, and each batch's entries are packed into one row
per bucket. An entry costs little more than the four-byte fingerprint that identifies the filter
within its bucket. Fingerprint collisions merge filters, which can only add candidates.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from moodwire.llm.cap_filters import FILTERS_PER_CODE, CapFilters, to_normalized_matrix
from moodwire.session import shuffle_partitions

VECTORS_AT_ONCE = 2_048
ENTRIES_PER_BUCKET = 2_000_000
SAMPLED_NODES = 2_000
MARK_BITS = 32
# The shifts and multipliers of the SplitMix64 finaliser.
MIXING_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def find_shared_filters(
    nodes: DataFrame, num_nodes: int, filters: CapFilters
) -> DataFrame:
    """Return ``node`` and ``filter`` rows for filters matched by multiple nodes, in one shuffle.

    Each node has a ``vector`` and a bigint ``space``, and each space has separate filters. A filter
    shared even within a small sample may be a hot key. It needs no counting, so its entries are
    spread across negative bucket ids, and its filter id is also negative.
    """
    num_entries = num_nodes * filters.codes * FILTERS_PER_CODE
    buckets = max(
        shuffle_partitions(nodes.sparkSession),
        math.ceil(num_entries / ENTRIES_PER_BUCKET),
    )
    hot_hashes = _find_frequent_filters(
        nodes.sample(min(1.0, SAMPLED_NODES / max(num_nodes, 1)), seed=0), filters
    )

    def pack_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matches in _emit_filter_matches(filters, batches):
            hashes = matches["hash"].to_numpy()
            node_ids = matches["node"].to_numpy()
            hot_idx = pc.index_in(matches["hash"], hot_hashes).fill_null(-1).to_numpy()
            bucket = (
                np.where(hot_idx < 0, hashes >> MARK_BITS, _mix_hash_bits(node_ids))
                % buckets
            )
            fingerprints = np.where(hot_idx < 0, hashes.astype(np.int32), hot_idx)
            yield _pack_buckets(
                np.where(hot_idx < 0, bucket, ~bucket), node_ids, fingerprints
            )

    packed = nodes.mapInArrow(
        pack_matches, "bucket bigint, nodes array<bigint>, marks array<int>"
    )
    return packed.groupBy("bucket").applyInArrow(
        _find_shared_in_bucket, "node bigint, filter bigint"
    )


def _find_frequent_filters(sample: DataFrame, filters: CapFilters) -> pa.Array:
    """Collect the hashes of filters shared within ``sample``. The sample size bounds the result."""
    matches = sample.mapInArrow(
        lambda batches: _emit_filter_matches(filters, batches),
        "node bigint, hash bigint",
    )
    shared = matches.groupBy("hash").count().filter(col("count") > 1)
    return shared.toArrow()["hash"].combine_chunks()


def _emit_filter_matches(
    filters: CapFilters, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches pairing each ``node`` with the ``hash`` of every filter it matches."""
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"])
        for length in lengths.unique():
            same_length = batch.filter(pc.equal(lengths, length))
            node_ids, hashes = [], []
            for start in range(0, len(same_length), VECTORS_AT_ONCE):
                chunk = same_length.slice(start, VECTORS_AT_ONCE)
                rows, caps = filters.passed(to_normalized_matrix(chunk["vector"]))
                node_ids.append(chunk["node"].to_numpy()[rows])
                hashes.append(_mix_hash_bits(chunk["space"].to_numpy()[rows] + caps))
            yield pa.record_batch(
                {"node": np.concatenate(node_ids), "hash": np.concatenate(hashes)}
            )


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    bits = values.view(np.uint64)
    for shift, multiplier in MIXING_STEPS:
        bits = (bits ^ (bits >> shift)) * np.uint64(multiplier)
    return bits.view(np.int64)


def _pack_buckets(
    buckets: np.ndarray, nodes: np.ndarray, fingerprints: np.ndarray
) -> pa.RecordBatch:
    """Pack entries into one row per bucket, sorting node ids so they compress well."""
    order = np.lexsort((nodes, buckets))
    bucket_ids, starts = np.unique(buckets[order], return_index=True)
    offsets = pa.array(np.append(starts, len(order)), pa.int32())
    lists = [
        pa.ListArray.from_arrays(offsets, values[order])
        for values in (nodes, fingerprints)
    ]
    return pa.record_batch([bucket_ids, *lists], ["bucket", "nodes", "marks"])


def _find_shared_in_bucket(bundles: pa.Table) -> pa.Table:
    bucket = bundles["bucket"][0].as_py()
    nodes = pc.list_flatten(bundles["nodes"]).to_numpy()
    fingerprints = pc.list_flatten(bundles["marks"]).to_numpy().astype(np.int64)
    if bucket < 0:
        return pa.table({"node": nodes, "filter": ~fingerprints})
    sorted_values = np.sort(fingerprints)
    is_shared = pc.is_in(
        fingerprints, pa.array(sorted_values[1:][np.diff(sorted_values) == 0])
    )
    filter_ids = (bucket << MARK_BITS) + fingerprints % (1 << MARK_BITS)
    shared = pa.table({"node": nodes, "filter": filter_ids}).filter(is_shared)
    # Deduplicate, since two filters of the same node may have colliding fingerprints.
    return shared.group_by(["node", "filter"], use_threads=False).aggregate([])
