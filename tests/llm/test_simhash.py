import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import lit, xxhash64

from moodwire.llm import simhash
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_same_multiset,
    documents,
    prose,
    min_component_ids,
)
from tests.support import make_df, rows


def signed(number):
    return number - (number >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(" ".join(shingle), 42) for shingle in shingles]
    bits = (
        2 * sum(value >> bit & 1 for value in hashes) > len(hashes) for bit in range(64)
    )
    return signed(sum(is_set << bit for bit, is_set in enumerate(bits)))


def find_pairs_within_radius(fingerprints, radius):
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (i, j)
        for i, j in pairs
        if hamming_distance(fingerprints[i], fingerprints[j]) <= radius
    ]


def test_clusters_match_brute_force_comparison(spark):
    variants = [(n, f"{prose(n // 5, 400)} {prose(n, n % 5)}") for n in range(20)]
    uppercased = (20, variants[0][1].upper().replace(" ", "\n"))
    records = [
        *EDGE_CASE_DOCUMENTS,
        *variants,
        uppercased,
        (21, "a b c d e"),
        (22, "one two"),
    ]
    ids = [row[0] for row in records]
    fingerprints = [reference_fingerprint(row[1]) for row in records]
    edges = find_pairs_within_radius(fingerprints, 4)

    result = simhash.near_duplicates(
        documents(spark, records, "id", "node", "fingerprint")
    )

    assert any(fingerprints[i] != fingerprints[j] for i, j in edges)
    assert_same_multiset(
        rows(result), zip(ids, fingerprints, min_component_ids(ids, edges))
    )


def test_short_text_fingerprint_equals_xxhash64_of_normalised_text(spark):
    hash_cols = simhash.fingerprint(lit(" Two\tWORDS é ")), xxhash64(lit("two words é"))

    ((actual, expected),) = rows(spark.range(1), *hash_cols)

    assert actual == expected


@pytest.mark.parametrize(
    "radius, max_variants", [(0, 10**6), (1, 10**6), (3, 10**6), (4, 12_000)]
)
def test_edges_preserve_components_at_any_radius_and_with_skewed_buckets(
    spark, radius, max_variants
):
    rng = random.Random(radius)
    hashes = {rng.getrandbits(64), 2**64 - 1}
    while len(hashes) < 60:
        flipped_bits = rng.sample(range(8, 64), rng.choice([radius, radius + 1]))
        hashes.add(rng.choice(sorted(hashes)) ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = sorted(map(signed, hashes))
    nodes_df = make_df(spark, "node bigint", [(value,) for value in fingerprints])

    result = rows(simhash.find_near_duplicate_edges(nodes_df, radius, max_variants))

    edges = [
        (fingerprints.index(left), fingerprints.index(right)) for left, right in result
    ]
    expected = min_component_ids(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )
    assert min_component_ids(fingerprints, edges) == expected


def test_empty_input_returns_no_rows(spark):
    assert rows(simhash.near_duplicates(documents(spark, []))) == []
