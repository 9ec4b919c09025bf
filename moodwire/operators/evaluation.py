"""Metrics for evaluating scores and predictions against labels.

``labelled_scores`` inputs have a ``label`` of 0 or 1 and a ``p_positive`` score.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    try_divide,
)

from moodwire import storage
from moodwire.functions.sentiment import (
    is_positive,
    is_probability,
    p_positive,
    score_bin,
)
from moodwire.functions.text import null_to_empty
from moodwire.operators.joins import salted_join
from moodwire.operators.ordered import aggregate_preceding


def with_labels(predictions: DataFrame, examples: DataFrame) -> DataFrame:
    """Inner join predictions, by title, to the latest ``label`` for each example text."""
    labels = examples.groupBy(col("text").alias("title")).agg(
        max_by("label", "example_id").alias("label")
    )
    return salted_join(predictions, labels, "title")


def get_evaluable_predictions(predictions: DataFrame, examples: DataFrame) -> DataFrame:
    """Return the labelled predictions that have a valid score."""
    scored = predictions.select("*", p_positive()).filter(
        is_probability(col("p_positive"))
    )
    return with_labels(scored, examples)


def label_counts() -> list[Column]:
    """Return aggregate expressions that count ``positives`` and ``negatives`` by label."""
    label = col("label")
    return [
        count_if(label == 1).alias("positives"),
        count_if(label == 0).alias("negatives"),
    ]


def area_under_curve(negatives_below: Column) -> Column:
    """Return an aggregate expression for ``auc`` over label counts per distinct score.

    AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties
    counting as half. It is null if there are no pairs. Pair counts use doubles to avoid overflowing
    64-bit integers.
    """
    negatives_outranked = coalesce(negatives_below, lit(0)) + col("negatives") / 2
    num_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return try_divide(F.sum(col("positives") * negatives_outranked), num_pairs).alias(
        "auc"
    )


def roc_auc(labelled_scores: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute label counts and the exact ROC AUC, per group or overall."""
    score_counts = aggregate_preceding(
        labelled_scores.groupBy(*group_cols, "p_positive").agg(*label_counts()),
        group=group_cols,
        order=["p_positive"],
        negatives_below=(F.sum, col("negatives")),
    )
    totals = score_counts.groupBy(*group_cols).agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        area_under_curve(col("negatives_below")),
    )
    return totals.fillna(0, ["positives", "negatives"])


def with_auc(labelled_scores: DataFrame, output_col: str) -> DataFrame:
    """Add the overall ROC AUC as the constant column ``output_col``."""
    labelled_scores = storage.materialize(labelled_scores)
    return labelled_scores.withColumn(
        output_col, lit(roc_auc(labelled_scores).first()["auc"]).cast("double")
    )


def threshold_curve(labelled_scores: DataFrame) -> DataFrame:
    """Compute a ROC and precision-recall point per distinct score, numbered from the highest."""
    score_counts = storage.materialize(
        labelled_scores.groupBy("p_positive").agg(*label_counts())
    )
    total_positives, total_negatives = score_counts.agg(
        F.sum("positives"), F.sum("negatives")
    ).first()
    points = aggregate_preceding(
        score_counts.withColumn("descending", -col("p_positive")),
        group=[],
        order=["descending"],
        points_above=(F.sum, lit(1)),
        positives_above=(F.sum, col("positives")),
        negatives_above=(F.sum, col("negatives")),
    ).fillna(0, ["points_above", "positives_above", "negatives_above"])
    true_pos = col("positives_above") + col("positives")
    false_pos = col("negatives_above") + col("negatives")
    return points.select(
        (col("points_above") + 1).alias("point_no"),
        col("p_positive").alias("threshold"),
        true_pos.alias("true_pos"),
        false_pos.alias("false_pos"),
        try_divide(true_pos, lit(total_positives)).alias("tpr"),
        try_divide(false_pos, lit(total_negatives)).alias("fpr"),
        (true_pos / (true_pos + false_pos)).alias("precision_pos"),
    )


def confusion_by_source(labelled_predictions: DataFrame) -> DataFrame:
    """Compute each source's confusion matrix and accuracy for the sentiment shown to readers."""
    predicted = is_positive()
    actual = col("label") == 1
    return labelled_predictions.groupBy(null_to_empty("source").alias("source")).agg(
        count_if(predicted & actual).alias("true_pos"),
        count_if(predicted & ~actual).alias("false_pos"),
        count_if(~predicted & ~actual).alias("true_neg"),
        count_if(~predicted & actual).alias("false_neg"),
        (count_if(predicted == actual) / count("*")).alias("accuracy"),
    )


def calibration(labelled_scores: DataFrame) -> DataFrame:
    """Compute the mean score, fraction of positive labels and Brier score per score bin."""
    score = col("p_positive")
    return labelled_scores.groupBy(score_bin(score)).agg(
        count("*").alias("headlines"),
        avg(score).alias("mean_score"),
        avg("label").alias("positive_share"),
        avg((score - col("label")) ** 2).alias("brier"),
    )
