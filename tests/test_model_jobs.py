"""Test model training jobs using holdout metrics and pure-Python reference implementations."""

from collections import Counter, defaultdict
from datetime import timedelta
from statistics import mean

import numpy as np
import pytest

from moodwire import tables
from moodwire.model import features
from moodwire.plans import inputs, models, predictions, quality, reports, text
from moodwire.sources.datasets import LABELLED, PREDICTIONS, QUEUE, STOP_WORDS
from tests import by_hand
from tests.support import (
    assert_same_rows,
    collect_dicts,
    make_df,
    headline,
    rows,
    stored,
    write_tables,
)


def ids(records):
    return sorted(row["example_id"] for row in records)


def is_held_out(example):
    return (
        example["labelled_at"] is not None and example["labelled_at"] >= inputs.CUTOVER
    )


def test_training_reports_auc_and_quarantines_invalid_examples(
    spark, sample_dir, tmp_path
):
    scored = collect_dicts(
        models.train_sentiment_model(spark, sample_dir, str(tmp_path))
    )

    rejected = collect_dicts(tables.read(spark, f"{tmp_path}/rejected_examples"))
    assert ids(scored) == ids(by_hand.examples(sample_dir))
    assert ids(scored + rejected) == ids(stored(sample_dir, LABELLED))
    (auc,) = {row["training_auc"] for row in scored}
    assert auc == pytest.approx(by_hand.auc(scored))
    assert auc > 0.85


def test_retraining_in_same_directory_updates_rescored_predictions(spark, tmp_path):
    out_dir, results = f"{tmp_path}/out", []
    for labels in (["Positive", "Negative"], ["Negative", "Positive"]):
        data_dir = write_tables(
            tmp_path / labels[0],
            labelled_headlines=list(zip([1, 2], ["soars", "sinks"], labels)),
            stored_predictions=[headline(1, "soars")],
        )
        assert (
            models.train_sentiment_model(spark, data_dir, out_dir).first().training_auc
            == 1
        )
        rescored_df = predictions.rescore_stored_predictions(spark, data_dir, out_dir)
        results += rows(rescored_df, "prediction")

    assert results == [(1,), (0,)]


def test_candidate_is_promoted_only_if_auc_is_sufficient(spark, tmp_path):
    out_dir = f"{tmp_path}/out"
    scored = [
        headline(1, "Rail soars", prob=[0.1, 0.9]),
        headline(2, "Rail sinks", prob=[0.8, 0.2], prediction=2),
        headline(3, "Trade soars"),
    ]

    def run_promotion(num_predictions, soars_label, sinks_label):
        eval_examples = [(1, "Rail soars", "Positive"), (2, "Rail sinks", "Negative")]
        other_examples = [
            (3, " Rail soars", "Negative"),
            (4, "soars", soars_label),
            (5, "sinks", sinks_label),
        ]
        data_dir = write_tables(
            tmp_path / soars_label,
            labelled_headlines=eval_examples + other_examples,
            stored_predictions=scored[:num_predictions] * 2,
        )
        return rows(
            models.retrain_and_promote(spark, data_dir, out_dir).drop("p_candidate")
        )

    promoted = run_promotion(2, "Positive", "Negative")
    serving_model = inputs.get_or_create_serving_model(spark, "unread", out_dir)
    rejected = run_promotion(3, "Negative", "Positive")

    assert promoted == [(1, 1, 2, 1, 1, True, 1), (2, 0, 2, 1, 1, True, 0)]
    assert [row[4:] for row in rejected] == [
        (0, False, 1),
        (0, False, 0),
        (0, False, None),
    ]
    assert inputs.get_or_create_serving_model(spark, "unread", out_dir) == serving_model
    candidates_df = spark.read.parquet(f"{out_dir}/candidates")
    assert rows(candidates_df, "version", "promoted") == [(1, True), (2, False)]


def test_candidate_is_evaluated_on_held_out_titles(spark, sample_dir, tmp_path):
    predictions_by_seq = {row["seq"]: row for row in stored(sample_dir, PREDICTIONS)}
    deduplicated_dir = write_tables(
        tmp_path,
        stored_predictions=list(predictions_by_seq.values()),
        labelled_headlines=stored(sample_dir, LABELLED),
    )

    result = collect_dicts(models.retrain_and_promote(spark, sample_dir))

    eval_rows = [
        {**r, "p_positive": r["p_candidate"]} for r in result if r["label"] is not None
    ]
    eval_titles = {predictions_by_seq[row["seq"]]["title"].strip() for row in eval_rows}
    train_examples = [
        row
        for row in by_hand.examples(sample_dir)
        if row["text"].strip() not in eval_titles
    ]
    assert (len(result), result[0]["train_rows"]) == (
        len(predictions_by_seq),
        len(train_examples),
    )
    assert result[0]["stored_auc"] == pytest.approx(
        quality.prediction_auc(spark, deduplicated_dir).first().auc
    )
    assert result[0]["candidate_auc"] == pytest.approx(by_hand.auc(eval_rows))
    assert result[0]["candidate_auc"] > 0.65


def test_trained_and_loaded_models_produce_identical_scores(spark, sample_dir):
    scored = collect_dicts(models.load_or_train_model(spark, sample_dir))

    assert len(scored) == len(stored(sample_dir, QUEUE))
    assert all(row["p_trained"] == row["p_loaded"] for row in scored)
    loaded_scores = [{**row, "p_positive": row["p_loaded"]} for row in scored]
    by_hand.assert_consistent_scores(loaded_scores, sample_dir)


def test_holdout_evaluation_is_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    opposite_labels = {"Positive": "Negative", "Negative": "Positive"}
    flipped = [
        (
            {**row, "label_str": opposite_labels.get(row["label_str"])}
            if is_held_out(row)
            else row
        )
        for row in reversed(stored(sample_dir, LABELLED))
    ]
    stop_words = stored(sample_dir, STOP_WORDS)
    flipped_dir = write_tables(
        tmp_path, labelled_headlines=flipped, stop_words=stop_words
    )

    result = models.holdout_evaluation(spark, sample_dir)

    scored = collect_dicts(result)
    examples = by_hand.examples(sample_dir)
    assert ids(scored) == ids(filter(is_held_out, examples))
    num_timestamped = sum(row["labelled_at"] is not None for row in examples)
    assert scored[0]["train_rows"] == num_timestamped - len(scored)
    assert scored[0]["test_auc"] == pytest.approx(by_hand.auc(scored))
    assert scored[0]["test_auc"] > 0.78
    flipped_result = models.holdout_evaluation(spark, flipped_dir)
    assert rows(flipped_result, "example_id", "p_positive") == rows(
        result, "example_id", "p_positive"
    )


def test_cross_validation_selects_highest_mean_auc(spark, sample_dir):
    scored = collect_dicts(models.cross_validate_penalty(spark, sample_dir))

    folds = defaultdict(list)
    for row in scored:
        assert row["fold"] == row["example_id"] % 3
        folds[row["candidate"], row["fold"]].append(row)
    mean_aucs = {
        c: mean(by_hand.auc(folds[c, fold]) for fold in range(3)) for c in (1, 2, 3)
    }
    best_candidate = max(mean_aucs, key=mean_aucs.get)
    assert ids(scored) == ids(by_hand.examples(sample_dir) * 3)
    assert {row["candidate"]: row["mean_auc"] for row in scored} == pytest.approx(
        mean_aucs
    )
    assert all(row["chosen"] == (row["candidate"] == best_candidate) for row in scored)
    assert 0.8 < mean_aucs[best_candidate] < 0.99


def test_backtest_trains_only_on_prior_weeks(spark, sample_dir):
    def get_week_start(example):
        day = example["labelled_at"].date()
        return day - timedelta(days=day.weekday())

    weeks = {
        r["example_id"]: get_week_start(r)
        for r in by_hand.examples(sample_dir)
        if r["labelled_at"]
    }
    train_counts = {
        week: sum(other < week for other in weeks.values())
        for week in set(weeks.values())
    }

    result = models.weekly_retrain_backtest(spark, sample_dir)

    expected = sorted(
        (key, week, train_counts[week])
        for key, week in weeks.items()
        if train_counts[week]
    )
    assert rows(result, "example_id", "week_start", "train_rows") == expected
    assert 0.7 < by_hand.auc(collect_dicts(result.filter("train_rows >= 1000"))) < 0.99


def test_regularised_weights_minimise_the_objective(spark, sample_dir):
    examples_df = inputs.examples(spark, sample_dir)
    titles_df = examples_df.withColumnRenamed("text", "title")
    tfidf_df = features.tfidf(
        titles_df, examples_df, inputs.analyzer(spark, sample_dir)
    )

    (bucket, term, intercept), *weight_rows = rows(
        models.regularised_weights(spark, sample_dir)
    )

    assert (bucket, term) == (-1, None)
    stop_words = by_hand.stop_words(sample_dir)
    vocabulary = {
        (t,)
        for r in by_hand.examples(sample_dir)
        for t in by_hand.terms(r["text"], stop_words)
    }
    hashed_terms = rows(
        features.with_bucket(make_df(spark, "term string", vocabulary)),
        "bucket",
        "term",
    )
    assert {bucket: term for bucket, term, _ in weight_rows} == dict(
        reversed(hashed_terms)
    )
    labels = dict(rows(examples_df, "example_id", "label"))
    row_index = {example_id: i for i, example_id in enumerate(labels)}
    column_index = {row[0]: i for i, row in enumerate(weight_rows)}
    matrix = np.zeros((len(row_index), len(column_index)))
    for example_id, bucket, tfidf in rows(tfidf_df, "example_id", "bucket", "tfidf"):
        matrix[row_index[example_id], column_index[bucket]] = tfidf
    weights = np.array([row[2] for row in weight_rows])
    feature_std = matrix.std(axis=0, ddof=1)
    residuals = 1 / (1 + np.exp(-(matrix @ weights + intercept))) - list(
        labels.values()
    )
    gradient = (
        residuals @ matrix / len(residuals) / feature_std + 0.01 * feature_std * weights
    )
    assert abs(residuals.mean()) < 1e-5
    assert np.linalg.norm(gradient) < 1e-4


def test_explanations_match_feature_vectors(spark, awkward_dir):
    explanations_df = models.explain_predictions(spark, awkward_dir)

    vectors_df = text.headline_tfidf(spark, awkward_dir)
    assert_same_rows(rows(explanations_df, "seq", "bucket", "tfidf"), rows(vectors_df))


def test_only_languages_with_enough_examples_get_a_model(spark, sample_dir):
    examples = [row for row in by_hand.examples(sample_dir) if row["lang"] is not None]
    counts = Counter((row["lang"].lower(), row["label"]) for row in examples)
    model_langs = {
        lang: lang for lang, _ in counts if min(counts[lang, 0], counts[lang, 1]) >= 50
    }

    scored = collect_dicts(models.language_models(spark, sample_dir))

    expected = {
        r["seq"]: model_langs.get((r["lang"] or "").lower())
        for r in stored(sample_dir, QUEUE)
    }
    assert {row["seq"]: row["model_lang"] for row in scored} == expected
    assert len(set(expected.values())) > 2
    assert by_hand.label_agreement(scored, sample_dir) > 0.75


def test_word_order_model_handles_negation(spark, sample_dir):
    cues = {"not", "no", "up", "down"}
    held_out = list(filter(is_held_out, by_hand.examples(sample_dir)))

    scored = collect_dicts(models.negation_aware_model(spark, sample_dir))

    rows_with_cue = [row for row in scored if row["has_cue"]]
    assert ids(scored) == ids(held_out)
    assert ids(rows_with_cue) == ids(
        row for row in held_out if cues & set(by_hand.terms(row["text"]))
    )
    assert by_hand.auc(scored) > 0.9
    assert mean(row["prediction"] == row["label"] for row in rows_with_cue) >= 0.75


def test_queue_sentiment_counts_use_latest_distinct_titles(
    spark, sample_dir, trained_dir
):
    first_occurrences = by_hand.get_first_occurrences(
        stored(sample_dir, QUEUE)
    ).values()
    sort_keys = [
        (row["ingested_at"], row["seq"])
        for row in first_occurrences
        if row["ingested_at"]
    ]
    model = inputs.get_or_create_serving_model(spark, sample_dir, trained_dir)
    predictions_by_seq = dict(
        rows(model.score(QUEUE.read(spark, sample_dir)), "seq", "prediction")
    )
    num_positives = sum(predictions_by_seq[seq] for _, seq in sorted(sort_keys)[-200:])

    counts_df = reports.queue_sentiment_counts(spark, sample_dir, trained_dir)

    assert rows(counts_df) == [
        ("Negative", 200 - num_positives),
        ("Positive", num_positives),
    ]
