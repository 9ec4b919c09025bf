"""Validate, compact and refresh a predictions table. Rows with the same ``seq`` are duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, size

from moodwire.functions.sentiment import (
    predicted_class,
    is_probability,
    p_negative,
    p_positive,
)
from moodwire.functions.text import is_blank
from moodwire.operators.ranking import first_per_key
from moodwire.operators.titles import (
    get_first_occurrences,
    with_title_key,
    occurrence_order,
)

VALIDATION_FLAGS = (
    "replayed",
    "blank_title",
    "no_time",
    "bad_class",
    "bad_prob",
    "mismatch",
)
PROB_SUM_TOLERANCE = 1e-6


def drop_replayed_rows(predictions: DataFrame) -> DataFrame:
    """Deduplicate predictions by ``seq``."""
    return predictions.dropDuplicates(["seq"])


def compact(predictions: DataFrame) -> DataFrame:
    """Keep each title's earliest row, counting its duplicates as ``replays`` and ``repeats``."""
    deduped = first_per_key(
        with_title_key(predictions), ["seq"], col("seq"), copies=count("*")
    )
    return first_per_key(
        deduped,
        ["title_key"],
        occurrence_order(),
        replays=F.sum(col("copies") - 1),
        repeats=count("*") - 1,
    ).drop("copies")


def flag_invalid_rows(predictions: DataFrame) -> DataFrame:
    """Return invalid rows, one per ``seq``, with a boolean for each of ``VALIDATION_FLAGS``."""
    valid_class = col("prediction").isin(0, 1).eqNullSafe(True)
    valid_prob = _is_valid_distribution()
    flags = {
        "blank_title": is_blank("title"),
        "no_time": col("ingested_at").isNull(),
        "bad_class": ~valid_class,
        "bad_prob": ~valid_prob,
        "mismatch": valid_class
        & valid_prob
        & (col("prediction") != predicted_class(p_positive())),
    }
    deduped = first_per_key(predictions, ["seq"], col("seq"), replayed=count("*") > 1)
    return deduped.withColumns(flags).filter(greatest(*VALIDATION_FLAGS))


def get_unscored_headlines(headlines: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return the first occurrence of each title that is missing from ``predictions``."""
    scored_keys = with_title_key(predictions).select("title_key").distinct()
    unscored = get_first_occurrences(headlines).join(
        scored_keys, "title_key", "left_anti"
    )
    return unscored.select(*headlines.columns)


def _is_valid_distribution() -> Column:
    negative, positive = p_negative(), p_positive()
    return (
        is_probability(negative)
        & is_probability(positive)
        & (size("prob") == 2)
        & (F.abs(negative + positive - 1) <= PROB_SUM_TOLERANCE)
    )
