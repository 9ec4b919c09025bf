"""Near-duplicate detection with SimHash (Charikar, 2002) and a meet-in-the-middle search.

Two fingerprints are within a given Hamming distance if and only if some variant lies within half
that distance of both. Each fingerprint therefore emits every variant in its Hamming ball (2,081
for distance 4), and fingerprints that emit the same variant become candidate pairs.

Variants are shuffled by their low bits, the *prefix* (column ``stem``). All variants of a
fingerprint that share a prefix go to the same task, so they are shuffled as one row, a *bundle*,
which that task expands. With 12-bit prefixes, 79 rows represent the 2,081 variants. Prefix length
grows with the corpus, and hot prefixes caused by many near duplicates are extended further, which
bounds the number of variants a task holds in memory.
"""

from functools import partial, reduce
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, col, explode, lit

from moodwire import storage
from moodwire.llm.columns import make_arrow_udf, array_literal
from moodwire.llm.groups import find_local_roots, with_component_id
from moodwire.operators.joins import broadcast_if_small, salted_join
from moodwire.session import shuffle_partitions

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 65_536
MIN_PREFIX_BITS = 12
PREFIX_STEP_BITS = 8
# An average prefix gets at most this fraction of the per-task variant limit.
TYPICAL_LOAD_FACTOR = 1 / 8
SAMPLED_BUNDLES_PER_HOT_PREFIX = 100


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
    max_variants: int = 4_000_000,
) -> DataFrame:
    """Return the id, ``fingerprint`` (bigint) and ``component_id`` of each input row.

    Fingerprints share an edge if they differ in at most ``max_distance`` bits, and ``component_id``
    is the smallest id in the connected component. The search is exact; ``max_variants`` only
    controls task size.

    Null, empty and blank texts have fingerprint 0 and match like any other; long texts are not
    truncated. Duplicate rows and ids are preserved. Rows with a null id are included, but
    ``component_id`` is null only if all ids in the component are null. Other columns are ignored.
    Empty input produces empty output.
    """
    fingerprints = storage.materialize(
        docs.select(
            col(id_col).alias("id"), fingerprint(text_col, shingle_words).alias("node")
        )
    )
    nodes = storage.materialize(
        fingerprints.groupBy("node").agg(F.min("id").alias("first_id"))
    )
    edges = find_near_duplicate_edges(nodes.select("node"), max_distance, max_variants)
    return salted_join(fingerprints, with_component_id(nodes, edges), "node").select(
        col("id").alias(id_col), col("node").alias("fingerprint"), "component_id"
    )


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. Every occurrence of a shingle
    counts. A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint_udf = make_arrow_udf(partial(_fingerprint, shingle_words), "bigint")
    return fingerprint_udf(coalesce(text, lit("")).cast("binary"))


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_variants: int
) -> DataFrame:
    """Return edges (``left``, ``right``) between the distinct fingerprints in column ``node``
    that yield the same connected components as all pairs within ``max_distance``."""
    radius = (max_distance + 1) // 2
    ball_size = _hamming_ball_size(FINGERPRINT_BITS, radius)
    if max_distance < 0 or ball_size > max_variants:
        raise ValueError(
            "the distance must not be negative, nor its ball exceed max_variants"
        )
    num_prefixes = int(
        fingerprints.count() * ball_size / (max_variants * TYPICAL_LOAD_FACTOR)
    )
    width = max(MIN_PREFIX_BITS, num_prefixes.bit_length())
    # A file split holds millions of fingerprints, too many for one task to fan out.
    repartitioned = fingerprints.repartition(
        shuffle_partitions(fingerprints.sparkSession), "node"
    )
    bundles = _extend_prefixes(
        repartitioned.withColumn("stem", lit(0)), 0, width, radius
    )

    edges = []
    while width < FINGERPRINT_BITS:
        hot_prefixes = storage.materialize(
            _find_hot_prefixes(bundles, width, radius, max_variants)
        )
        if hot_prefixes.isEmpty():
            break
        hot_prefixes = broadcast_if_small(hot_prefixes)
        edges.append(
            _find_verified_pairs(
                bundles.join(hot_prefixes, "stem", "left_anti"), width, max_distance
            )
        )
        hot_bundles = storage.materialize(
            bundles.join(hot_prefixes, "stem", "left_semi")
        )
        new_width = min(width + PREFIX_STEP_BITS, FINGERPRINT_BITS)
        bundles = _extend_prefixes(hot_bundles, width, new_width, radius)
        width = new_width
    edges.append(_find_verified_pairs(bundles, width, max_distance))
    return reduce(DataFrame.union, edges).distinct()


def _fingerprint(shingle_words: int, text: bytes) -> int:
    words = text.lower().split()
    offsets = range(min(shingle_words, len(words)))
    shingles = map(b" ".join, zip(*(islice(words, offset, None) for offset in offsets)))
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_votes = np.zeros(FINGERPRINT_BITS, np.int64)
    while digests := b"".join(islice(hashes, SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), signed=True)


def _hamming_ball_size(num_bits: int, radius: int) -> int:
    return sum(comb(num_bits, distance) for distance in range(radius + 1))


def _flip_masks(bits: range, max_flips: int) -> np.ndarray:
    """Return all XOR masks that flip at most ``max_flips`` of the positions in ``bits``."""
    subsets = (
        subset for count in range(max_flips + 1) for subset in combinations(bits, count)
    )
    return np.array(
        [sum(1 << bit for bit in subset) for subset in subsets], np.uint64
    ).view(np.int64)


def _low_bits_mask(width: int) -> int:
    return (1 << width) - 1 if width < FINGERPRINT_BITS else -1


def _prefix_distance(width: int) -> Column:
    return bit_count(
        col("node").bitwiseAND(_low_bits_mask(width)).bitwiseXOR(col("stem"))
    )


def _extend_prefixes(
    bundles: DataFrame, width: int, new_width: int, radius: int
) -> DataFrame:
    """Split each bundle into one row per ``new_width``-bit prefix that is still within ``radius``."""
    masks = [
        _flip_masks(range(width, new_width), radius - dist).tolist()
        for dist in range(radius + 1)
    ]
    flip_mask = explode(
        array_literal(masks, "array<array<bigint>>")[_prefix_distance(width)]
    )
    added_bits = col("node").bitwiseAND(
        _low_bits_mask(new_width) ^ _low_bits_mask(width)
    )
    prefix = added_bits.bitwiseXOR(col("flips")).bitwiseOR(col("stem"))
    return bundles.withColumn("flips", flip_mask).select("node", prefix.alias("stem"))


def _find_hot_prefixes(
    bundles: DataFrame, width: int, radius: int, max_variants: int
) -> DataFrame:
    """Estimate which prefixes exceed ``max_variants``. Sampling affects partitioning, not results."""
    fraction = min(
        1.0,
        SAMPLED_BUNDLES_PER_HOT_PREFIX
        * _hamming_ball_size(FINGERPRINT_BITS, radius)
        / max_variants,
    )
    bundle_sizes = [
        _hamming_ball_size(FINGERPRINT_BITS - width, radius - dist)
        for dist in range(radius + 1)
    ]
    variant_count = F.sum(lit(bundle_sizes)[_prefix_distance(width)]).alias("variants")
    sampled_counts = bundles.sample(fraction, seed=0).groupBy("stem").agg(variant_count)
    return sampled_counts.filter(col("variants") > max_variants * fraction).select(
        "stem"
    )


def _find_verified_pairs(
    bundles: DataFrame, width: int, max_distance: int
) -> DataFrame:
    """Shuffle by prefix, expand bundles into variants and verify each candidate pair's distance."""
    radius = (max_distance + 1) // 2
    masks = [
        _flip_masks(range(width, FINGERPRINT_BITS), radius - dist)
        for dist in range(radius + 1)
    ]

    def find_prefix_edges(group: pa.Table) -> pa.Table:
        fingerprints = np.sort(group["node"].to_numpy())
        prefixes = group["stem"].to_numpy()
        bases = (fingerprints & ~_low_bits_mask(width)) | prefixes
        prefix_distances = np.bitwise_count((bases ^ fingerprints).view(np.uint64))
        indices_by_dist = [
            np.flatnonzero(prefix_distances == dist) for dist in range(radius + 1)
        ]
        variants = np.concatenate(
            [(bases[idx, None] ^ m).ravel() for idx, m in zip(indices_by_dist, masks)]
        )
        source_indices = np.concatenate(
            [idx.repeat(len(m)) for idx, m in zip(indices_by_dist, masks)]
        )
        left, right = _find_candidate_pairs(fingerprints, variants, source_indices)
        is_match = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        roots = fingerprints[
            find_local_roots(len(fingerprints), left[is_match], right[is_match])
        ]
        return pa.table(
            {
                "left": roots[roots != fingerprints],
                "right": fingerprints[roots != fingerprints],
            }
        )

    return bundles.groupBy("stem").applyInArrow(
        find_prefix_edges, "left bigint, right bigint"
    )


def _find_candidate_pairs(
    fingerprints: np.ndarray, variants: np.ndarray, source_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each fingerprint that emits a shared variant with the one nearest to that variant.

    Returns distinct index pairs. Any two fingerprints whose midpoint is that variant are both
    within the distance threshold of the nearest one, so connectivity is the same as with all pairs.
    """
    order = np.argsort(variants)
    is_duplicate = np.diff(variants[order]) == 0
    collisions = order[np.append(is_duplicate, False) | np.append(False, is_duplicate)]
    variants = variants[collisions]
    source_indices = source_indices[collisions]
    distances = np.bitwise_count(
        (variants ^ fingerprints[source_indices]).view(np.uint64)
    )
    source_indices = source_indices[np.lexsort((source_indices, distances, variants))]
    nearest = source_indices[np.searchsorted(variants, variants)]
    return np.divmod(
        np.unique(nearest * len(fingerprints) + source_indices), len(fingerprints)
    )
