"""Naive pure-Python reference implementations of the library's logic."""

import re
from collections import defaultdict

from moodwire.sources.datasets import LABELLED, STOP_WORDS
from tests.support import stored


def title_key(row):
    return (row["title"] or "").strip()


def get_first_occurrences(headlines):
    """Map each non-empty title key to its earliest row."""
    sorted_rows = sorted(
        headlines, key=lambda r: (r["ingested_at"] is None, r["ingested_at"], r["seq"])
    )
    return {title_key(row): row for row in reversed(sorted_rows) if title_key(row)}


def stop_words(data_dir):
    return {row["word"] for row in stored(data_dir, STOP_WORDS) if row["lang"] == "en"}


def terms(text, excluded_words=()):
    return [
        word
        for word in re.findall("[a-z0-9_]+", (text or "").lower())
        if word not in excluded_words
    ]


def examples(data_dir):
    return [
        {**row, "label": int(row["label_str"] == "Positive")}
        for row in stored(data_dir, LABELLED)
        if row["text"] is not None and row["label_str"] in ("Positive", "Negative")
    ]


def auc(predictions):
    """Compute ROC AUC over all positive-negative pairs, or return None if a class is missing."""
    positives = [row["p_positive"] for row in predictions if row["label"] == 1]
    negatives = [row["p_positive"] for row in predictions if row["label"] == 0]
    if not positives or not negatives:
        return None
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))


def label_agreement(predictions, data_dir):
    """Return the fraction of distinct titles whose prediction matches one of their training labels.

    Titles that are not in the training data are ignored.
    """
    labels = defaultdict(set)
    for example in examples(data_dir):
        labels[example["text"]].add(example["label"])
    predicted = {
        row["title"]: row["p_positive"] > 0.5
        for row in predictions
        if row["title"] in labels
    }
    return sum(
        is_positive in labels[title] for title, is_positive in predicted.items()
    ) / len(predicted)


def assert_consistent_scores(predictions, data_dir, min_agreement=0.75):
    """Assert that scores are valid probabilities that determine the predicted class.

    Scores must also depend only on term counts and reach ``min_agreement`` with the training labels.
    """
    excluded_words = stop_words(data_dir)
    score_by_terms = {}
    for row in predictions:
        score = row["p_positive"]
        assert 0 <= score <= 1
        assert row["prediction"] == (score > 0.5)
        assert (
            score_by_terms.setdefault(
                tuple(sorted(terms(row["title"], excluded_words))), score
            )
            == score
        )
    assert label_agreement(predictions, data_dir) >= min_agreement
