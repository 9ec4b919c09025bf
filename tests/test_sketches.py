"""Tests that approximate jobs match the exact results within their error bounds."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import concat, lit

from moodwire import tables
from moodwire.functions.analyzer import Analyzer
from moodwire.operators import seen_filter, sketches
from moodwire.plans import predictions, quality, reports, text
from moodwire.sources.datasets import PREDICTIONS, QUEUE
from tests import by_hand
from tests.by_hand import title_key
from tests.support import START, collect_dicts, make_df, rows, settings, stored


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def numbered_titles(spark, start, end):
    title = concat(lit("title "), "id").alias("title")
    return spark.range(start, end).select(title, lit(START).alias("ingested_at"))


def test_distinct_title_counts_are_within_five_percent(spark, data_dir):
    keys_by_day = defaultdict(list)
    for row in stored(data_dir, QUEUE):
        if row["ingested_at"] and title_key(row):
            keys_by_day[row["ingested_at"].date()].append(title_key(row))

    estimates = rows(reports.approx_distinct_titles(spark, data_dir))

    assert [row[:2] for row in estimates] == sorted(
        (d, len(keys)) for d, keys in keys_by_day.items()
    )
    for report_day, _, *counts in estimates:
        for estimate, window_days in zip(counts, (1, 7, 100_000)):
            keys = {
                key
                for day in keys_by_day
                if 0 <= (report_day - day).days < window_days
                for key in keys_by_day[day]
            }
            assert estimate == pytest.approx(len(keys), rel=0.05, abs=2)


def test_high_cardinality_estimate_ignores_duplicates_and_row_order(spark):
    titles_df = numbered_titles(spark, 0, 100_000)

    (baseline,) = rows(sketches.distinct_titles(titles_df.coalesce(1)))
    (with_duplicates,) = rows(
        sketches.distinct_titles(titles_df.union(titles_df).repartition(5))
    )

    assert baseline[2:] == with_duplicates[2:] == pytest.approx([100_000] * 3, rel=0.05)


def test_delay_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    delays = defaultdict(list)
    for row in stored(data_dir, PREDICTIONS):
        if row["published_at"] and row["ingested_at"]:
            elapsed = row["ingested_at"] - row["published_at"]
            delays[row["source"] or ""].append(elapsed // timedelta(seconds=1))

    estimates = rows(reports.approx_ingest_delay(spark, data_dir))

    assert [row[0] for row in estimates] == sorted(delays)
    for source, count, *percentiles, max_delay in estimates:
        assert (count, max_delay) == (len(delays[source]), max(delays[source]))
        for estimate, quantile in zip(percentiles, (0.5, 0.9, 0.99)):
            assert (
                sum(delay < estimate for delay in delays[source])
                <= (quantile + 0.005) * count
            )
            assert (
                sum(delay <= estimate for delay in delays[source])
                >= (quantile - 0.005) * count
            )


def test_daily_auc_is_within_tolerance(spark, data_dir):
    examples = sorted(by_hand.examples(data_dir), key=lambda row: row["example_id"])
    labels = {row["text"]: row["label"] for row in examples}
    scores_by_day = defaultdict(list)
    for row in stored(data_dir, PREDICTIONS):
        score = row["prob"][1] if len(row["prob"] or []) > 1 else None
        if (
            score is not None
            and 0 <= score <= 1
            and row["ingested_at"]
            and row["title"] in labels
        ):
            labelled_score = {"p_positive": score, "label": labels[row["title"]]}
            scores_by_day[row["ingested_at"].date()].append(labelled_score)

    estimates = rows(quality.approx_daily_auc(spark, data_dir))

    assert [row[0] for row in estimates] == sorted(scores_by_day)
    for day, positives, negatives, auc in estimates:
        counts = Counter(row["label"] for row in scores_by_day[day])
        assert (positives, negatives) == (counts[1], counts[0])
        assert auc == pytest.approx(by_hand.auc(scores_by_day[day]), abs=0.01)


def test_daily_auc_is_accurate_for_tightly_clustered_scores(spark):
    rng = random.Random(3)
    labelled_scores = [
        {
            "label": label,
            "p_positive": 0.5 + 1e-9 * rng.gauss(label, 1),
            "ingested_at": START,
        }
        for label in [0, 1, 1] * 1_500
    ]
    scores_df = make_df(
        spark, "label int, p_positive double, ingested_at timestamp", labelled_scores
    )

    (estimate,) = collect_dicts(sketches.estimate_daily_auc(scores_df))

    assert estimate["auc"] == pytest.approx(by_hand.auc(labelled_scores), abs=0.003)


def assert_frequent(estimates, exact_counts):
    total = exact_counts.total()
    assert {term for term in exact_counts if exact_counts[term] >= 0.005 * total} <= {
        r[0] for r in estimates
    }
    for term, occurrences, total_terms in estimates:
        assert exact_counts[term] >= 0.004 * total
        assert abs(occurrences - exact_counts[term]) <= 0.001 * total
        assert total_terms == total


def test_finds_all_frequent_terms(spark, data_dir):
    stop_words = by_hand.stop_words(data_dir)
    titles = [row["title"] for row in stored(data_dir, QUEUE)]
    counts = Counter(
        term for title in titles for term in by_hand.terms(title, stop_words)
    )

    assert_frequent(rows(text.approx_frequent_terms(spark, data_dir)), counts)


def test_finds_frequent_terms_when_vocabulary_exceeds_sketch_capacity(spark):
    counts = Counter(
        {"often": 1_010, "almost": 790, **{f"w{n}": 1 for n in range(198_200)}}
    )
    words = random.Random(4).sample(list(counts.elements()), counts.total())
    titles = [
        (" ".join(words[start : start + 50]),) for start in range(0, len(words), 50)
    ]

    estimates_df = sketches.estimate_frequent_terms(
        make_df(spark, "title string", titles), Analyzer()
    )

    assert_frequent(rows(estimates_df), counts)


@pytest.mark.parametrize("title, expected", [(None, []), ("rain", [("rain", 1, 1)])])
def test_frequent_terms_handles_partitions_without_terms(spark, title, expected):
    headlines_df = make_df(spark, "title string", [(title,)]).repartition(3)

    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            rows(sketches.estimate_frequent_terms(headlines_df, Analyzer())) == expected
        )


def test_bloom_filter_has_no_false_negatives(spark, data_dir, tmp_path):
    stored_keys = set(map(title_key, stored(data_dir, PREDICTIONS)))
    queued_keys = set(map(title_key, stored(data_dir, QUEUE))) - {""}

    results = rows(predictions.approx_seen_titles(spark, data_dir, str(tmp_path)))

    assert [key for key, _ in results] == sorted(queued_keys)
    assert all(seen for key, seen in results if key in stored_keys)
    assert (
        sum(seen for key, seen in results if key not in stored_keys)
        <= 0.01 * len(queued_keys - stored_keys) + 5
    )
    assert {
        dtype for _, dtype in tables.read(spark, f"{tmp_path}/seen_filter").dtypes
    } == {"bigint"}


def test_bloom_filter_grows_with_distinct_titles_only(spark):
    stored_df = numbered_titles(spark, 0, 60_000)
    bloom_filter_df = seen_filter.build_bloom_filter(stored_df)

    membership_df = seen_filter.maybe_seen(
        numbered_titles(spark, 60_000, 120_000), bloom_filter_df
    )

    assert membership_df.filter("maybe_seen").count() < 0.005 * 60_000
    assert rows(seen_filter.build_bloom_filter(stored_df.union(stored_df))) == rows(
        bloom_filter_df
    )
