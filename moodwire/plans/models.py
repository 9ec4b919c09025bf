"""Jobs that train, compare and explain classifiers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, col, lit

from moodwire import storage, tables
from moodwire.functions.analyzer import Analyzer
from moodwire.functions.sentiment import p_positive
from moodwire.functions.times import utc_day
from moodwire.model import experiments, labels, release, routing, training
from moodwire.operators import evaluation, upkeep
from moodwire.plans import inputs
from moodwire.sources.datasets import LABELLED, QUEUE

CONVERGED = {"max_iterations": 500, "tolerance": 1e-9}
# Stop words that can reverse a headline's sentiment.
CUE_WORDS = ["not", "no", "up", "down"]
# Most bigrams are rare. Penalising unscaled weights keeps them from overfitting to label noise.
WORD_ORDER_SOLVER = training.SolverConfig(penalty=0.01, standardize=False)


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and encode the labels, adding a frequency-ordered index for comparison.

    That index would make ``Positive`` class 0 whenever it is the majority, so no model uses it.
    """
    encoded_df = labels.with_frequency_index(
        labels.validate(LABELLED.read(spark, data_dir))
    )
    return encoded_df.select("example_id", "label", "frequency_index", "rejected")


def train_sentiment_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the classifier, score the training set and report the training ROC AUC.

    Every run saves a new version of ``model``, which later scoring jobs with the same ``out_dir``
    load. Invalid examples are written to ``rejected_examples`` with the rejection reason.
    """
    out_dir = inputs.resolve_output_dir(spark, out_dir)
    tables.replace(
        labels.get_rejected_examples(LABELLED.read(spark, data_dir)),
        f"{out_dir}/rejected_examples",
    )
    model = inputs.train_default_model(spark, data_dir)
    model.save(spark, f"{out_dir}/{inputs.SERVING_MODEL}")
    scored_df = model.score(inputs.examples(spark, data_dir), "text")
    return evaluation.with_auc(
        scored_df.select("example_id", "label", p_positive(), "prediction"),
        "training_auc",
    )


def load_or_train_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Initialise the serving model twice from one directory and score the queue with both.

    The first call trains and saves the model; the second only loads it. Their scores must match.
    """
    out_dir = inputs.resolve_output_dir(spark, out_dir)
    trained_model = inputs.get_or_create_serving_model(spark, data_dir, out_dir)
    loaded_model = inputs.get_or_create_serving_model(spark, data_dir, out_dir)
    scored_df = trained_model.score(QUEUE.read_spread(spark, data_dir))
    comparison_df = loaded_model.score(
        scored_df.select("seq", "title", p_positive().alias("p_trained"))
    )
    return comparison_df.select(
        "seq", "title", "p_trained", p_positive().alias("p_loaded"), "prediction"
    )


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str | None = None,
    tolerance: float = release.AUC_TOLERANCE,
) -> DataFrame:
    """Train a candidate model and promote it unless AUC drops by more than ``tolerance``.

    The candidate is compared with the stored scores on labelled predictions whose titles were held
    out from training. Every candidate is saved to ``candidates`` with its evaluation result. Only a
    promoted one becomes the latest ``model`` and rescores ``released``, a copy of the predictions;
    otherwise new rows are added to that copy and existing rows are unchanged.
    """
    out_dir = inputs.resolve_output_dir(spark, out_dir)
    stored_df = upkeep.drop_replayed_rows(
        inputs.read_predictions(spark, data_dir, table)
    )
    stored_df = storage.materialize(stored_df.select("*", utc_day("ingested_at")))
    examples_df = inputs.examples(spark, data_dir)
    analyzer = inputs.analyzer(spark, data_dir)
    holdout_df = evaluation.get_evaluable_predictions(stored_df, examples_df).select(
        "seq", "title", "label", "p_positive"
    )
    holdout_df = storage.materialize(holdout_df)
    candidate = release.train_candidate(holdout_df, examples_df, analyzer, tolerance)
    model = candidate.model
    eval_result = candidate.verdict()
    path = f"{out_dir}/released"

    model.save(spark, f"{out_dir}/candidates", **eval_result)
    if candidate.promoted:
        model.save(spark, f"{out_dir}/{inputs.SERVING_MODEL}", **eval_result)
        released_df = model.score(stored_df)
    else:
        existing_df = tables.read(spark, path, stored_df.schema)
        released_df = existing_df.unionByName(
            stored_df.join(existing_df, "seq", "left_anti")
        )
    labelled_df = tables.sync_day_partitions(released_df, path).join(
        holdout_df.select("seq", "label"), "seq", "left"
    )
    return model.score(labelled_df.withColumnRenamed("prediction", "final")).select(
        "seq",
        "label",
        p_positive().alias("p_candidate"),
        lit(model.n_docs).cast("bigint").alias("train_rows"),
        *(value.alias(name) for name, value in eval_result.items()),
        col("final").alias("prediction"),
    )


def holdout_evaluation(
    spark: SparkSession, data_dir: str, split: datetime = inputs.CUTOVER
) -> DataFrame:
    """Train on the examples labelled before ``split`` and evaluate on the later ones."""
    scored_df = experiments.score_holdout(
        inputs.examples(spark, data_dir), split, inputs.analyzer(spark, data_dir)
    )
    return evaluation.with_auc(
        scored_df.select(
            "example_id", "label", "p_positive", "prediction", "train_rows"
        ),
        "test_auc",
    )


def cross_validate_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose among three L2 penalties by three-fold cross-validation."""
    examples_df = inputs.examples(spark, data_dir)
    return experiments.cross_validate(examples_df, inputs.analyzer(spark, data_dir))


def weekly_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each week's examples with a model trained on all earlier weeks."""
    examples_df = inputs.examples(spark, data_dir)
    return experiments.weekly_backtest(examples_df, inputs.analyzer(spark, data_dir))


def regularised_weights(
    spark: SparkSession, data_dir: str, penalty: float = 0.01
) -> DataFrame:
    """Fit a regularised classifier to convergence and return its weights with their terms."""
    examples_df = inputs.examples(spark, data_dir)
    solver_config = training.SolverConfig(penalty, **CONVERGED)
    model = training.train(examples_df, inputs.analyzer(spark, data_dir), solver_config)
    return model.named_weights(examples_df)


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each queued title's score into per-term contributions."""
    return inputs.train_default_model(spark, data_dir).explain(
        QUEUE.read(spark, data_dir)
    )


def language_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one classifier per language and score each queued title with its language's model."""
    models = routing.train_language_models(
        inputs.examples(spark, data_dir), inputs.read_stop_lists(spark, data_dir)
    )
    scored_df = routing.score_by_language(QUEUE.read_spread(spark, data_dir), models)
    return scored_df.select("seq", "title", "model_lang", p_positive(), "prediction")


def negation_aware_model(
    spark: SparkSession, data_dir: str, split: datetime = inputs.CUTOVER
) -> DataFrame:
    """Score a time-based holdout set with a model that keeps stop words and uses word order.

    ``has_cue`` flags examples containing any of ``CUE_WORDS``, which stop word removal would drop.
    """
    examples_df = inputs.examples(spark, data_dir)
    analyzer = Analyzer(word_order=True)
    scored_df = experiments.score_holdout(
        examples_df, split, analyzer, WORD_ORDER_SOLVER
    )
    has_cue = arrays_overlap(analyzer.tokens("text"), lit(CUE_WORDS)).alias("has_cue")
    return scored_df.select("example_id", "label", has_cue, "p_positive", "prediction")
