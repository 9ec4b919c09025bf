"""Input helpers shared across jobs."""

import zlib
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from moodwire import storage
from moodwire.functions.analyzer import Analyzer
from moodwire.model import classifier, labels, training
from moodwire.sources.datasets import LABELLED, PREDICTIONS, STOP_WORDS, Dataset
from moodwire.sources.stop_lists import StopLists, load_stop_lists
from moodwire.streaming import batch_tables
from moodwire.streaming.replay import Replay
from moodwire.streaming.target import TABLE_NAME, Target

# Default cutoff for jobs that split historical data into "before" and "after" periods.
CUTOVER = datetime(2024, 3, 18, tzinfo=UTC)
# Subdirectory of ``out_dir`` from which all scoring jobs load the latest model version.
SERVING_MODEL = "model"


def read_stop_lists(spark: SparkSession, data_dir: str) -> StopLists:
    """Read the stop word lists for all languages."""
    return load_stop_lists(STOP_WORDS.read(spark, data_dir))


def analyzer(spark: SparkSession, data_dir: str) -> Analyzer:
    """Build the text analyzer used by the default model."""
    return Analyzer.standard(
        load_stop_lists(STOP_WORDS.read(spark, data_dir), languages=())
    )


def read_predictions(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Read predictions from ``table`` (a name or stream output path) if set, else ``data_dir``."""
    if table is None:
        return PREDICTIONS.read(spark, data_dir)
    is_table_name = TABLE_NAME.fullmatch(table)
    df = (
        spark.table(table)
        if is_table_name
        else batch_tables.read_table_from_path(spark, table)
    )
    return df.select(*StructType.fromDDL(PREDICTIONS.schema).names)


def examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid examples from the labelled corpus."""
    return labels.get_valid_examples(LABELLED.read(spark, data_dir))


def train_default_model(
    spark: SparkSession, data_dir: str
) -> classifier.SentimentModel:
    """Train the default model on all valid examples."""
    return training.train(examples(spark, data_dir), analyzer(spark, data_dir))


def get_or_create_serving_model(
    spark: SparkSession, data_dir: str, out_dir: str
) -> classifier.SentimentModel:
    """Load the serving model from ``out_dir``, training the default model if none exists."""
    model_dir = f"{out_dir}/{SERVING_MODEL}"
    return classifier.load_or_train(
        spark, model_dir, lambda: train_default_model(spark, data_dir)
    )


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a new scratch path on shared storage."""
    return out_dir or storage.new_scratch_path(spark, "job")


def build_target(
    spark: SparkSession,
    out_dir: str | None,
    name: str,
    trigger_interval: str | None = None,
) -> Target:
    """Build a streaming target in ``out_dir``. A checksum suffix avoids table name collisions."""
    out_dir = resolve_output_dir(spark, out_dir)
    return Target(
        f"{name}_{zlib.crc32(out_dir.encode()):08x}",
        f"{out_dir}/{name}",
        trigger_interval,
    )


def replay(
    spark: SparkSession, data_dir: str, dataset: Dataset, target: Target
) -> Replay:
    """Replay a stored table as a stream for one job, in its original arrival order."""
    df = dataset.read_spread(spark, data_dir)
    return Replay.in_order(dataset, df, dataset.arrival_order, target.folder)
