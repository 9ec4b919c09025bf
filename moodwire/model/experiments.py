"""Out-of-sample model evaluation: holdout scoring, cross-validation and backtesting."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, element_at, explode, lit, pmod, trunc

from moodwire import storage, tables
from moodwire.functions.analyzer import Analyzer
from moodwire.functions.sentiment import p_positive
from moodwire.functions.times import utc_midnight, utc_day
from moodwire.model.classifier import SentimentModel
from moodwire.model.labels import split_by_time
from moodwire.model.routing import score_routed
from moodwire.model.training import (
    DEFAULT_SOLVER,
    SolverConfig,
    prepare_training_set,
    fit_concurrently,
    train,
)
from moodwire.operators.evaluation import label_counts, roc_auc

L2_PENALTIES = (0.0, 0.01, 0.1)
NUM_FOLDS = 3
BACKTEST_SCHEMA = "example_id bigint, week_start date, label int, train_rows bigint, p_positive double"


def score_holdout(
    examples: DataFrame,
    cutoff: datetime,
    analyzer: Analyzer,
    solver: SolverConfig = DEFAULT_SOLVER,
) -> DataFrame:
    """Train on the examples labelled before ``cutoff`` and score those labelled at or after it.

    ``train_rows`` holds the size of the training set.
    """
    train_df, test_df = split_by_time(examples, cutoff)
    model = train(train_df, analyzer, solver)
    train_rows = lit(model.n_docs).cast("long").alias("train_rows")
    return model.score(test_df, "text").select("*", p_positive(), train_rows)


def cross_validate(
    examples: DataFrame,
    analyzer: Analyzer,
    penalties: Sequence[float] = L2_PENALTIES,
    num_folds: int = NUM_FOLDS,
) -> DataFrame:
    """Return each example's out-of-fold score per penalty, numbered from 1 in ``candidate``.

    ``mean_auc`` averages over the folds that contain both labels. ``chosen`` marks the best
    candidate; ties go to the first. Folds are assigned by ``example_id``, so they are deterministic.
    """
    with_folds = examples.withColumn(
        "fold", pmod("example_id", lit(num_folds)).cast("int")
    )
    candidates = dict(enumerate(penalties, start=1))
    spark = examples.sparkSession
    training_sets = fit_concurrently(
        spark,
        range(num_folds),
        lambda fold: prepare_training_set(
            with_folds.filter(col("fold") != fold), analyzer
        ),
    )

    def fit(key: tuple[int, int]) -> SentimentModel:
        candidate, fold = key
        return training_sets[fold].fit(SolverConfig(candidates[candidate]))

    models = fit_concurrently(spark, product(candidates, range(num_folds)), fit)
    routes = [
        ((col("candidate") == candidate) & (col("fold") == fold), model)
        for (candidate, fold), model in models.items()
    ]
    trials = with_folds.withColumn("candidate", explode(lit(list(candidates))))
    scored = storage.materialize(
        score_routed(trials, routes, "text").select(
            "example_id", "candidate", "fold", "label", p_positive()
        )
    )
    mean_aucs = dict(
        roc_auc(scored, ["candidate", "fold"]).groupBy("candidate").avg("auc").collect()
    )
    best = max(candidates, key=lambda candidate: mean_aucs.get(candidate) or 0.0)
    auc_by_candidate = lit([mean_aucs.get(candidate) for candidate in candidates]).cast(
        "array<double>"
    )
    return scored.withColumns(
        {
            "mean_auc": element_at(auc_by_candidate, col("candidate")),
            "chosen": col("candidate") == best,
        }
    )


def weekly_backtest(examples: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Score each week with a model trained on all earlier weeks, once those contain both labels.

    Each week's scores are materialized right after fitting, so models do not accumulate in memory.
    """
    spark = examples.sparkSession
    empty_df = tables.create_empty_df(spark, BACKTEST_SCHEMA)

    def score_week(week_start: date) -> DataFrame:
        history, _ = split_by_time(
            examples, utc_midnight(week_start + timedelta(weeks=1))
        )
        scored = score_holdout(history, utc_midnight(week_start), analyzer).withColumn(
            "week_start", lit(week_start)
        )
        return storage.materialize(scored.select(*empty_df.columns))

    weekly_scores = fit_concurrently(spark, _get_backtest_weeks(examples), score_week)
    return reduce(DataFrame.union, weekly_scores.values(), empty_df)


def _get_backtest_weeks(examples: DataFrame) -> list[date]:
    """Return the Monday of each week that has examples and whose prior weeks contain both labels."""
    week_start = trunc(utc_day("labelled_at"), "week").alias("monday")
    weeks = (
        examples.dropna(subset="labelled_at")
        .groupBy(week_start)
        .agg(*label_counts())
        .collect()
    )
    last_warmup_week = max(
        min((week["monday"] for week in weeks if week[label]), default=date.max)
        for label in ("positives", "negatives")
    )
    return sorted(week["monday"] for week in weeks if week["monday"] > last_warmup_week)
