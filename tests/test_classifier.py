import math
from dataclasses import replace

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, length, raise_error, reverse

from moodwire import tables
from moodwire.functions.analyzer import Analyzer
from moodwire.functions.sentiment import p_positive
from moodwire.model import features, labels
from moodwire.model.classifier import SentimentModel, load_or_train
from moodwire.model.routing import score_routed
from moodwire.model.training import SolverConfig, train
from moodwire.plans import inputs
from moodwire.sources.datasets import LABELLED
from tests.awkward import HASH_COLLISION_TERMS
from tests.support import collect_dicts, make_df, rows


def headlines(spark, *titles):
    return make_df(spark, "seq bigint, title string", enumerate(titles))


def scores(model, spark, *titles):
    return [
        score
        for _, score in rows(
            model.score(headlines(spark, *titles)), "seq", p_positive()
        )
    ]


def test_buckets_match_standard_murmur3_for_every_tail_length(spark):
    expected = [
        ("bridges", 21846),
        ("ferry", 1761),
        ("harbor", 190032),
        ("rain", 193254),
    ]

    hashed_df = features.with_bucket(
        make_df(spark, "term string", [(term,) for term, _ in expected])
    )

    assert rows(hashed_df) == expected


def test_distributed_training_matches_mllib_pipeline(spark, sample_dir, monkeypatch):
    monkeypatch.setattr("moodwire.model.training.MAX_EXAMPLES_PER_TASK", 500)
    examples_df = inputs.examples(spark, sample_dir)
    analyzer = inputs.analyzer(spark, sample_dir)
    terms_df = examples_df.withColumn("terms", analyzer.terms("text")).coalesce(1)
    reference_pipeline = Pipeline(
        stages=[
            HashingTF(
                inputCol="terms", outputCol="counts", numFeatures=features.NUM_BUCKETS
            ),
            IDF(inputCol="counts", outputCol="features"),
            LogisticRegression(maxIter=10),
        ]
    )
    scored_df = reference_pipeline.fit(terms_df).transform(terms_df)
    expected = dict(rows(scored_df, "example_id", vector_to_array("probability")[1]))

    model = train(examples_df, analyzer, SolverConfig(max_iterations=10))

    actual = dict(rows(model.score(examples_df, "text"), "example_id", p_positive()))
    assert actual == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("positives, negatives", [(5, 1), (1, 5)])
def test_class_imbalance_does_not_swap_labels(spark, positives, negatives):
    labelled = [("soars", "Positive")] * positives + [("sinks", "Negative")] * negatives
    labelled += [("sinks", "Neutral")] * 9 + [("sinks", "positive"), (None, "Positive")]
    corpus_df = make_df(
        spark,
        LABELLED.schema,
        [{"text": t, "label_str": label} for t, label in labelled],
    )

    positive_score, negative_score = scores(
        train(labels.get_valid_examples(corpus_df), Analyzer()), spark, "soars", "sinks"
    )

    assert negative_score < 0.5 < positive_score


def test_out_of_vocabulary_titles_score_like_empty_text(spark, model):
    results = scores(model, spark, None, "", "The", "unheard words")

    assert results == pytest.approx([1 / (1 + math.exp(-model.intercept))] * 4)


@pytest.mark.parametrize(
    "examples, expected",
    [
        ([], 0.5),
        ([("?", 1), ("", 1), ("!", 1)], 0.875),
        ([("up", 1), ("rain", 1)], 1.0),
    ],
)
def test_degenerate_corpus_produces_constant_model(spark, tmp_path, examples, expected):
    train(make_df(spark, "text string, label int", examples), Analyzer()).save(
        spark, f"{tmp_path}/m"
    )

    loaded_model = SentimentModel.load(spark, f"{tmp_path}/m")

    assert scores(loaded_model, spark, "up", None) == pytest.approx([expected] * 2)


def test_load_or_train_reuses_saved_model(spark, model, tmp_path):
    model_dir = str(tmp_path)

    assert load_or_train(spark, model_dir, lambda: model) is model
    assert (
        load_or_train(spark, model_dir, lambda: pytest.fail("trained again")) == model
    )


def test_loads_latest_complete_version_and_ignores_partial_writes(
    spark, model, tmp_path
):
    model_dir = str(tmp_path)
    newer_model = replace(model, intercept=7.0)
    (tmp_path / "version=1" / "_temporary").mkdir(parents=True)

    assert load_or_train(spark, model_dir, lambda: model) is model
    newer_model.save(spark, model_dir)
    (tmp_path / "version=10" / "_temporary").mkdir(parents=True)

    assert SentimentModel.load(spark, model_dir) == newer_model


def test_load_rejects_model_with_different_label_order(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    saved_df = tables.read(spark, f"{tmp_path}/model")
    tables.replace(
        saved_df.withColumn("labels", reverse("labels")), f"{tmp_path}/swapped"
    )

    with pytest.raises(ValueError, match="other labels"):
        SentimentModel.load(spark, f"{tmp_path}/swapped")


def test_feature_contributions_reproduce_score(spark, model):
    title = f"soars soars sinks {' '.join(reversed(HASH_COLLISION_TERMS))}"

    rows_by_term = {
        row["term"]: row
        for row in collect_dicts(model.explain(headlines(spark, title, None, "the")))
    }

    collision_row = rows_by_term[min(HASH_COLLISION_TERMS)]
    assert len(rows_by_term) == 3
    assert (collision_row["tfidf"], collision_row["weight"]) == (
        pytest.approx(2 * math.log(7)),
        0,
    )
    assert rows_by_term["soars"]["tfidf"] == pytest.approx(2 * math.log(7 / 4))
    margin = model.intercept + sum(row["contribution"] for row in rows_by_term.values())
    assert [collision_row["p_positive"]] == pytest.approx(scores(model, spark, title))
    assert collision_row["p_positive"] == pytest.approx(1 / (1 + math.exp(-margin)))


def test_row_is_scored_only_by_first_matching_route(spark, model):
    class FailingAnalyzer(Analyzer):
        def terms(self, text):
            return raise_error(col(text)).cast("array<string>")

    failing_model = SentimentModel(
        FailingAnalyzer(), model.n_docs, model.intercept, model.buckets
    )
    df = (
        headlines(spark, "soars", "sinks")
        .repartition(2)
        .withColumn("n", length("title"))
    )
    routes = [
        (col("n") > 5, failing_model),
        (col("n") == 5, model),
        (col("n") > 0, failing_model),
    ]

    assert rows(score_routed(df, routes), "seq", "prediction") == [(0, 1), (1, 0)]
