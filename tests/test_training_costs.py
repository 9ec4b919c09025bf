"""Each solver iteration sends a gradient to the driver, so it must cover only active hash buckets."""

from itertools import product

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import explode

from moodwire.model import features
from moodwire.plans import models, streams
from tests.support import at, headline, rows, write_tables

NUM_EXAMPLES = 120
RARE_TERMS_PER_EXAMPLE = 600


@pytest.fixture(scope="module")
def wordy_dir(tmp_path_factory):
    """Write three weeks of examples whose synthetic terms fill about a quarter of the buckets."""

    def make_example(example_id):
        verb, sentiment = [("sinks", "Negative"), ("soars", "Positive")][example_id % 2]
        rare_terms = (
            f"t{example_id}x{index}" for index in range(RARE_TERMS_PER_EXAMPLE)
        )
        return (
            example_id,
            " ".join([verb, verb, *rare_terms]),
            sentiment,
            "en",
            at(weeks=example_id % 3 - 1),
        )

    return write_tables(
        tmp_path_factory.mktemp("wordy"),
        labelled_headlines=map(make_example, range(NUM_EXAMPLES)),
        queued_headlines=[
            headline(1, "soars " * 500, 0, lang="en"),
            headline(2, "sinks " * 500, 500),
        ],
    )


@pytest.fixture
def unused_places(monkeypatch):
    """Record, for each fit, the number of model features that appear in no training example."""
    unused_feature_counts = []
    original_fit = LogisticRegression.fit

    def fit_and_count_unused(estimator, vectors_df):
        model = original_fit(estimator, vectors_df)
        indices, _ = features.entries("features")
        unused_feature_counts.append(
            model.numFeatures - vectors_df.select(explode(indices)).distinct().count()
        )
        return model

    monkeypatch.setattr(LogisticRegression, "fit", fit_and_count_unused)
    return unused_feature_counts


def test_cross_validation_fits_only_active_buckets(spark, wordy_dir, unused_places):
    scored_df = models.cross_validate_penalty(spark, wordy_dir)

    assert rows(scored_df, "example_id", "candidate") == list(
        product(range(NUM_EXAMPLES), (1, 2, 3))
    )
    assert unused_places == [0] * 9


def test_each_backtest_week_fits_only_active_buckets(spark, wordy_dir, unused_places):
    scored_df = models.weekly_retrain_backtest(spark, wordy_dir)

    assert rows(scored_df.groupBy("train_rows").count()) == [(40, 40), (80, 40)]
    assert unused_places == [0, 0]


def test_each_model_version_fits_only_active_buckets(spark, wordy_dir, unused_places):
    scored_df = streams.stream_model_refresh(spark, wordy_dir)

    assert rows(scored_df, "seq", "model_version", "prediction") == [
        (1, 1, 1),
        (2, 2, 0),
    ]
    assert unused_places == [0, 0]


def test_each_language_model_fits_only_active_buckets(spark, wordy_dir, unused_places):
    scored_df = models.language_models(spark, wordy_dir)

    assert rows(scored_df, "seq", "model_lang", "prediction") == [
        (1, "en", 1),
        (2, None, 0),
    ]
    assert unused_places == [0, 0]
