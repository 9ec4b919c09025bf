"""Train the sentiment classifier with MLlib."""

import logging
import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from moodwire import storage
from moodwire.functions.analyzer import Analyzer
from moodwire.model import features
from moodwire.model.classifier import BUCKET_SCHEMA, SentimentModel

log = logging.getLogger(__name__)

# Each solver iteration runs a job that returns a gradient per task, so small tasks add overhead.
MIN_EXAMPLES_PER_TASK = 25_000
MAX_EXAMPLES_PER_TASK = 1_000_000
CONCURRENT_FITS = 9

Key = TypeVar("Key")
Result = TypeVar("Result")


@dataclass(frozen=True)
class SolverConfig:
    """Logistic regression hyperparameters.

    ``penalty`` is the L2 regularization strength. With ``standardize`` it applies to the weights
    of features scaled to unit standard deviation, otherwise to the unscaled weights.
    """

    penalty: float = 0.0
    max_iterations: int = 50
    tolerance: float = 1e-6
    standardize: bool = True


DEFAULT_SOLVER = SolverConfig()


@dataclass(frozen=True)
class TrainingSet:
    """Materialized TF-IDF vectors that can be reused to fit several models.

    The vectors are compacted to one dimension per active bucket in ``buckets``, because every
    solver iteration sends the driver a dense gradient of the same dimension.
    """

    analyzer: Analyzer
    size: int
    buckets: dict[str, Sequence]
    vectors: DataFrame

    def fit(self, solver: SolverConfig = DEFAULT_SOLVER) -> SentimentModel:
        """Fit a binary logistic regression with an intercept."""
        if len(self.buckets["bucket"]):
            lr_model = LogisticRegression(
                family="binomial",
                regParam=solver.penalty,
                maxIter=solver.max_iterations,
                tol=solver.tolerance,
                standardization=solver.standardize,
            ).fit(self.vectors)
            intercept = lr_model.intercept
            weights = lr_model.coefficients.toArray()
        else:
            log.warning(
                "No terms in %d examples: every text will get the same score", self.size
            )
            positives = self.vectors.filter(col("label") == 1).count()
            intercept = math.log((positives + 0.5) / (self.size - positives + 0.5))
            weights = []
        table = pa.table({**self.buckets, "weight": weights}, schema=BUCKET_SCHEMA)
        return SentimentModel(
            self.analyzer, self.size, intercept, table.sort_by("bucket")
        )


def prepare_training_set(examples: DataFrame, analyzer: Analyzer) -> TrainingSet:
    """Fit IDF weights and vectorize ``examples``, which have ``text`` and a 0/1 ``label``."""
    num_examples = examples.count()
    if not num_examples:
        return TrainingSet(
            analyzer, 0, {"bucket": [], "doc_freq": [], "idf": []}, examples
        )
    counts = features.with_count_vector(
        _repartition_and_sort(examples, num_examples), analyzer.terms("text")
    )
    idf = IDF(inputCol="counts", outputCol="features").fit(counts)
    doc_freq = np.array(idf.docFreq)
    active = np.flatnonzero(doc_freq)
    buckets = {
        "bucket": active,
        "doc_freq": doc_freq[active],
        "idf": idf.idf.toArray()[active],
    }
    vectors = features.compact_vector(idf.transform(counts), "features", active)
    schema = StructType([counts.schema["label"]]).add("features", VectorUDT())
    # Truncate the lineage so the fitted stages are not serialized with every solver task.
    materialized = storage.materialize(vectors.select(*schema.names), schema)
    return TrainingSet(analyzer, num_examples, buckets, materialized)


def train(
    examples: DataFrame, analyzer: Analyzer, solver: SolverConfig = DEFAULT_SOLVER
) -> SentimentModel:
    """Fit the IDF weights and the classifier."""
    with storage.scratch_scope():
        return prepare_training_set(examples, analyzer).fit(solver)


def fit_concurrently(
    spark: SparkSession, keys: Iterable[Key], fit_fn: Callable[[Key], Result]
) -> dict[Key, Result]:
    """Run ``fit_fn`` concurrently for each key, as one fit idles the cluster between iterations."""
    with ThreadPoolExecutor(CONCURRENT_FITS) as pool:
        futures = {
            key: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(fit_fn), key
            )
            for key in keys
        }
        return {key: future.result() for key, future in futures.items()}


def _repartition_and_sort(examples: DataFrame, num_examples: int) -> DataFrame:
    """Balance and sort partitions so floating-point sums do not depend on row arrival order."""
    cores = examples.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(num_examples // MIN_EXAMPLES_PER_TASK, cores),
        num_examples // MAX_EXAMPLES_PER_TASK + 1,
    )
    return (
        examples.select("text", "label")
        .repartition(num_partitions)
        .sortWithinPartitions("text", "label")
    )
