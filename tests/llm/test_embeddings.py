import math
from itertools import combinations, product

import numpy as np
import pytest

from moodwire.llm import embeddings, filter_join
from moodwire.llm.cap_filters import NUM_BLOCKS, CapFilters, l2_normalize
from tests.llm.corpus import (
    assert_same_multiset,
    min_component_ids,
    with_conflicting_columns,
)
from tests.support import make_df, rows

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def rotate_vectors(rng, vectors, cosine):
    """Randomly rotate each unit vector so its cosine similarity to the original is ``cosine``."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def compute_expected(records):
    def is_valid(vector, label):
        is_finite = vector and all(
            value is not None and math.isfinite(value) for value in vector
        )
        return label is not None and is_finite and any(vector)

    unit_vectors = {
        n: l2_normalize(np.array(row[1]))
        for n, row in enumerate(records)
        if is_valid(*row[1:])
    }
    edges = [
        (i, j)
        for i, j in combinations(unit_vectors, 2)
        if (records[i][2], len(unit_vectors[i]))
        == (records[j][2], len(unit_vectors[j]))
        and unit_vectors[i] @ unit_vectors[j] >= 0.93
    ]
    ids = [row[0] for row in records]
    degrees = np.bincount(np.ravel(edges), minlength=len(ids))
    return zip(ids, degrees, min_component_ids(ids, edges))


@pytest.mark.parametrize("sampled", [0, 30])
def test_degrees_and_components_match_brute_force(spark, monkeypatch, sampled):
    monkeypatch.setattr(filter_join, "SAMPLED_NODES", sampled)
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.normal(size=(60, 64)))
    cluster = [
        rotate_vectors(rng, base[0], cosine) for cosine in np.linspace(0.95, 0.999, 40)
    ]
    chain = [base[1]]
    for _ in range(5):
        chain.append(rotate_vectors(rng, chain[-1], 0.94))
    matches = rotate_vectors(rng, base[10:30], 0.9301)
    non_matches = rotate_vectors(rng, base[30:50], 0.9299)
    vectors = [
        *base,
        *cluster,
        *chain,
        *matches,
        *non_matches,
        base[2] * 1e300,
        base[2] * 1e-300,
    ]
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [3.0, 4.0],
        [3.0],
    ]
    records = [(n, vector.tolist(), 0) for n, vector in enumerate(vectors)]
    records += [(-n, vector, 0) for n, vector in enumerate(edge_cases * 2, start=1)]
    duplicate = records[0][1]
    records += [
        records[0],
        (None, duplicate, 0),
        (900, duplicate, 1),
        (901, duplicate, None),
        (902, duplicate, None),
    ]
    df = with_conflicting_columns(
        make_df(spark, SCHEMA, records).repartition(3), "id", "point", "n_links"
    )

    result = embeddings.find_near_duplicates(df, label_col="label", tile_rows=15)

    assert_same_multiset(rows(result), compute_expected(records))


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(4)
    centre = l2_normalize(rng.normal(size=64))
    cluster = rotate_vectors(rng, np.tile(centre, (600, 1)), 0.995)
    vectors = [
        *cluster,
        cluster[0],
        cluster[1] * 1e300,
        cluster[2] * 1e-300,
        *rng.normal(size=(9, 64)),
    ]
    records = [(n, vector.tolist(), 0) for n, vector in enumerate(vectors)]
    records += [(1_000 + n, vector.tolist(), 1) for n, vector in enumerate(cluster[:3])]
    original_verify = embeddings._verify
    tile_row_counts = []

    def spy_verify(tiles, min_cosine):
        tile_row_counts.append(tiles.count())
        return original_verify(tiles, min_cosine)

    monkeypatch.setattr(embeddings, "_verify", spy_verify)
    df = make_df(spark, SCHEMA, records)

    result = embeddings.find_near_duplicates(df, label_col="label", tile_rows=10)

    assert_same_multiset(rows(result), compute_expected(records))
    assert tile_row_counts[0] < len(records)


def test_list_decoding_finds_exactly_the_filters_above_threshold():
    filters = CapFilters(words=6, threshold=0.15, codes=1, seed=3)
    vectors = np.random.default_rng(2).normal(size=(20, 64))
    scores = filters.word_scores(vectors, 0)

    expected = [
        (row, filter_id)
        for row in range(len(vectors))
        for filter_id, codewords in enumerate(product(range(6), repeat=NUM_BLOCKS))
        if scores[range(NUM_BLOCKS), row, codewords].sum() >= filters.threshold
    ]

    assert len(expected) > 20
    assert sorted(zip(*filters.passed(vectors))) == expected


@pytest.mark.parametrize("length", [3, 64, 300])
def test_filters_meet_target_recall_at_similarity_threshold(length):
    rng = np.random.default_rng(length)
    vectors = l2_normalize(rng.normal(size=(500, length)))
    filters = CapFilters.design(vectors=10_000, min_cosine=0.93, recall=0.99, seed=0)

    filter_hits = (
        set(zip(*filters.passed(side)))
        for side in (vectors, rotate_vectors(rng, vectors, 0.93))
    )

    assert len({row for row, _ in set.intersection(*filter_hits)}) >= 0.97 * len(
        vectors
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(embeddings.find_near_duplicates(make_df(spark, SCHEMA, []))) == []
