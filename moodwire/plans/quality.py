"""Quality monitoring for the stored predictions or a streaming output ``table``."""

from pyspark.sql import DataFrame, SparkSession

from moodwire.operators import evaluation, sketches, trends
from moodwire.plans import inputs


def prediction_auc(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Compute the exact ROC AUC of the stored scores against the labels."""
    return evaluation.roc_auc(_load_labelled_predictions(spark, data_dir, table))


def approx_daily_auc(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Estimate the daily ROC AUC without ranking every score."""
    return sketches.estimate_daily_auc(
        _load_labelled_predictions(spark, data_dir, table)
    )


def threshold_curve(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Compute the full ROC and precision-recall curves for choosing a decision threshold."""
    return evaluation.threshold_curve(
        _load_labelled_predictions(spark, data_dir, table)
    )


def score_calibration(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Compare stored probabilities with the labels in ten score bins."""
    return evaluation.calibration(_load_labelled_predictions(spark, data_dir, table))


def source_confusion(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Compute the confusion matrix and accuracy of the displayed sentiment for each source."""
    predictions_df = inputs.read_predictions(spark, data_dir, table)
    examples_df = inputs.examples(spark, data_dir)
    return evaluation.confusion_by_source(
        evaluation.with_labels(predictions_df, examples_df)
    )


def score_drift(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Measure daily score drift from the first week's baseline, as a retraining signal."""
    return trends.compute_score_drift(inputs.read_predictions(spark, data_dir, table))


def _load_labelled_predictions(
    spark: SparkSession, data_dir: str, table: str | None
) -> DataFrame:
    predictions_df = inputs.read_predictions(spark, data_dir, table)
    return evaluation.get_evaluable_predictions(
        predictions_df, inputs.examples(spark, data_dir)
    )
