"""Score a stream of queued headlines into a predictions table clustered by ingestion day."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from moodwire.model.classifier import SentimentModel
from moodwire.model.predictions import predict_queue
from moodwire.streaming.batch_tables import append_to_table
from moodwire.streaming.target import Target


def score_queue(
    queue: DataFrame, model: SentimentModel, target: Target, model_version: int = 1
) -> StreamingQuery:
    """Score every queued headline.

    To change models, stop the job and start it on the same target with the new model and version.
    """
    predictions = predict_queue(queue, model).withColumn(
        "model_version", lit(model_version)
    )
    return append_to_table(predictions, target, "utc_day")
