"""Binary sentiment labels and column expressions for predictions."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, floor, get, least, lit, when

NEGATIVE = "Negative"
POSITIVE = "Positive"
# The class number is an index into both this tuple and the ``prob`` array.
LABELS = (NEGATIVE, POSITIVE)

NUM_SCORE_BINS = 10


def is_positive(prediction_col: str = "prediction") -> Column:
    """Return whether the class is 1. Any other value, including null, is treated as negative."""
    return col(prediction_col).eqNullSafe(1)


def sentiment(prediction_col: str = "prediction") -> Column:
    """Return the display label for the predicted class."""
    return (
        when(is_positive(prediction_col), POSITIVE)
        .otherwise(NEGATIVE)
        .alias("sentiment")
    )


def sentiment_counts(prediction_col: str = "prediction") -> list[Column]:
    """Return the ``positives`` and ``negatives`` count aggregates."""
    positive = is_positive(prediction_col)
    return [
        count_if(positive).alias("positives"),
        count_if(~positive).alias("negatives"),
    ]


def positive_share() -> Column:
    """Return the ratio ``positives / (positives + negatives)``."""
    return (col("positives") / (col("positives") + col("negatives"))).alias(
        "positive_share"
    )


def p_negative() -> Column:
    """Return the negative-class probability, ``prob[0]``."""
    return get("prob", 0).alias("p_negative")


def p_positive() -> Column:
    """Return the positive-class probability (the score), ``prob[1]``, or null if it is missing."""
    return get("prob", 1).alias("p_positive")


def predicted_class(score: Column) -> Column:
    """Return 1 if ``score`` exceeds 0.5, otherwise 0."""
    return (score > 0.5).cast("int")


def is_probability(value: Column) -> Column:
    """Return whether ``value`` is in [0, 1]; false for null and NaN."""
    return value.between(0, 1).eqNullSafe(True)


def score_bin(score: Column) -> Column:
    """Assign ``score`` to one of ten zero-indexed, equal-width bins. 1 falls in the last bin."""
    return (
        least(floor(score * NUM_SCORE_BINS), lit(NUM_SCORE_BINS - 1))
        .cast("int")
        .alias("band")
    )
