"""Build the rows of a predictions table, using the same logic for batch and streaming."""

from pyspark.sql import Column, DataFrame

from moodwire.functions.sentiment import p_negative, p_positive
from moodwire.functions.times import utc_day
from moodwire.model.classifier import SentimentModel
from moodwire.sources.queued import with_published_at

PREDICTION_COLUMNS = (
    "title",
    "source",
    "url",
    "prob",
    "prediction",
    "published_at",
    "ingested_at",
)


def flat_columns() -> list[Column | str]:
    """Return ``PREDICTION_COLUMNS`` with ``prob`` replaced by ``p_negative`` and ``p_positive``."""
    index = PREDICTION_COLUMNS.index("prob")
    return [
        *PREDICTION_COLUMNS[:index],
        p_negative(),
        p_positive(),
        *PREDICTION_COLUMNS[index + 1 :],
    ]


def predict(headlines: DataFrame, model: SentimentModel, *extra_cols: str) -> DataFrame:
    """Score the titles and select ``extra_cols``, ``PREDICTION_COLUMNS`` and ``utc_day``."""
    return model.score(headlines).select(
        *extra_cols, *PREDICTION_COLUMNS, utc_day("ingested_at")
    )


def predict_queue(queue: DataFrame, model: SentimentModel) -> DataFrame:
    """Return a prediction for every queued headline, keyed by ``seq``."""
    return predict(with_published_at(queue), model, "seq")
