from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodwire.llm import long_schedule, mixing
from tests.llm.corpus import assert_same_multiset, with_conflicting_columns
from tests.support import collect_dicts, make_df, rows

SCHEMA = "doc_id bigint, source string"


def make_corpus(source_sizes):
    return list(enumerate(Counter(source_sizes).elements()))


def assert_fair(source_order, weights):
    total_weight = sum(weights.values())
    counts = Counter()
    for num_slots, source in enumerate(source_order, start=1):
        counts[source] += 1
        assert all(
            abs(counts[s] - Fraction(w * num_slots, total_weight)) < 1
            for s, w in weights.items()
        )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from([1, 1, 2, 3, 7, 40]), min_size=1, max_size=12))
def test_every_schedule_prefix_is_within_one_block_of_target_weights(shares):
    slots_by_source = mixing.earliest_deadline_first(shares)

    schedule = sorted(
        (slot, source) for source, slots in enumerate(slots_by_source) for slot in slots
    )
    assert [slot for slot, _ in schedule] == list(range(sum(shares)))
    assert_fair([source for _, source in schedule], dict(enumerate(shares)))


def test_mixture_follows_weights_until_a_source_is_exhausted(spark):
    records = make_corpus({"hot": 300, "b": 38, None: 50, "unwanted": 5}) + [
        (None, "b"),
        (300, "b"),
    ]
    df = with_conflicting_columns(
        make_df(spark, SCHEMA, records).repartition(3), "slot", "draw", "name"
    )

    result = mixing.mix_sources(df, {"hot": 0.7, "b": 0.2, None: 0.1, "absent": 5})

    assert_same_multiset(rows(result, "doc_id", "source"), records)
    mixture = collect_dicts(result.filter("selected").orderBy("position"))
    assert [row["position"] for row in mixture] == list(range(len(mixture)))
    assert_fair([row["source"] for row in mixture], {"hot": 7, "b": 2, None: 1})
    assert sum(row["source"] == "b" for row in mixture) == 40
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in mixture)
    assert {row["target_weight"] for row in mixture} == {0.7, 0.2, 0.1}


def test_small_sources_repeat_over_epochs_in_whole_blocks(spark):
    df = make_df(spark, SCHEMA, make_corpus({"large": 100, "small": 8}))

    result = mixing.mix_sources(df, {"large": 1, "small": 1}, block_rows=4, epochs=3)

    mixture = rows(result.filter("selected"), "position", "source", "doc_id")
    assert "".join(source[0] for _, source, _ in mixture) == "llllssss" * 6 + "llll"
    assert Counter(Counter(doc_id for _, _, doc_id in mixture).values()) == {
        3: 8,
        1: 28,
    }


def test_damping_downsamples_large_source_and_tiny_source_does_not_truncate_mixture(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "RESOLUTION", 100)
    df = make_df(
        spark, SCHEMA, make_corpus({"hot": 1_000, "b": 300, "c": 299, "tiny": 1})
    )

    weights = mixing.compute_damped_weights(df)
    mixture = mixing.mix_sources(df, weights).filter("selected")

    assert weights == {"b": 300, "c": 299, "hot": 632, "tiny": 1}
    assert dict(rows(mixture.groupBy("source").count())) == pytest.approx(
        weights, rel=0.02
    )


def test_low_weight_source_keeps_all_rows_in_large_corpus(spark):
    source_expr = "IF(id < 5, 'light', string(id % 3)) AS source"
    df = spark.range(126_005).selectExpr("id AS doc_id", source_expr)

    mixture = mixing.mix_sources(df, mixing.compute_damped_weights(df))

    on_time_df = mixture.filter("selected AND release <= slot AND slot < deadline")
    source_counts = dict(rows(on_time_df.groupBy("source").count()))
    assert source_counts == {"light": 5, "0": 42_000, "1": 42_000, "2": 42_000}


@pytest.mark.parametrize("length, stretch", [(1_001, 450), (700, 53)])
def test_chunked_schedule_matches_sequential_schedule(spark, length, stretch):
    shares = [1, 2, 2, 3, 7, 500, 1, 40, 41, 97, 307]
    slots_by_source = mixing.earliest_deadline_first(shares)

    result = rows(long_schedule.build_schedule(spark, shares, length, stretch))

    schedule = [
        (n, turn, slot)
        for n, slots in enumerate(slots_by_source)
        for turn, slot in enumerate(slots)
    ]
    assert result == [entry for entry in schedule if entry[2] < length]


def test_high_precision_weights_are_not_rounded(spark):
    weights = {"a": 1 / 3, "b": 2 / 3, "faint": 1e-9 / 7}
    df = make_df(spark, SCHEMA, make_corpus({"a": 30, "b": 90, "faint": 5}))

    result = collect_dicts(mixing.mix_sources(df, weights).orderBy("position"))

    source_order = [row["source"] for row in result if row["selected"]]
    assert source_order.count("a") == 30
    assert_fair(
        source_order,
        {source: Fraction(str(weight)) for source, weight in weights.items()},
    )
    assert len({row["position"] for row in result} - {None}) == 125
    assert all(
        row["target_weight"] == pytest.approx(weights[row["source"]]) for row in result
    )


def test_unlisted_sources_share_the_catch_all_weight(spark):
    records = make_corpus({"hot": 90, "banned": 5, "x": 10, "y": 19, None: 1})

    result = mixing.mix_sources(
        make_df(spark, SCHEMA, records), {"hot": 3, "banned": 0, ...: 1}
    )

    assert_same_multiset(rows(result, "doc_id", "source"), records)
    source_order = [
        source for _, source in rows(result.filter("selected"), "position", "source")
    ]
    assert Counter(source_order) == {"hot": 90, "x": 10, "y": 19, None: 1}
    assert_fair([source == "hot" for source in source_order], {True: 3, False: 1})


def test_supports_more_sources_than_slots_per_period(spark):
    num_tail_sources = mixing.RESOLUTION + 10_000
    source_expr = f"IF(id < {num_tail_sources}, string(id), 'hot') AS source"
    df = spark.range(num_tail_sources * 3 // 2).selectExpr("id AS doc_id", source_expr)

    weights = mixing.compute_damped_weights(df, named=3)
    result = rows(mixing.mix_sources(df, weights), "position", "source", "selected")

    assert weights == {"hot": 17_321, "0": 1, "1": 1, mixing.REST: num_tail_sources - 2}
    assert len({position for position, _, _ in result} - {None}) == df.count()
    is_hot_counts = Counter(
        source == "hot" for _, source, selected in result if selected
    )
    assert is_hot_counts == pytest.approx(
        {True: weights["hot"], False: num_tail_sources}, rel=0.001
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_df(spark, SCHEMA, [])

    assert (
        rows(mixing.mix_sources(empty_df, mixing.compute_damped_weights(empty_df)))
        == []
    )
