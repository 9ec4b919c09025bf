"""Column helpers shared by the corpus operators."""

import json
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, from_json, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "2m"


def use_small_batches(spark: SparkSession) -> None:
    """Set a small Arrow batch size for the session, unless one is already configured.

    With Spark's default, a batch, its results and their copies can use hundreds of megabytes per
    task, all outside the executor heap.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def to_valid_utf8(column: Column | str) -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD and null with the empty string."""
    return make_valid_utf8(coalesce(column, lit("")))


def array_literal(values: list, data_type: str) -> Column:
    """Build a single literal from a list of any length. The JSON parsing is constant-folded."""
    return from_json(lit(json.dumps(values)), data_type)


def make_arrow_udf(
    func: Callable[..., object], data_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each row of a batch.

    Values are converted to Python objects one at a time to avoid holding two copies of a batch of
    long texts in memory.
    """
    result_type = DataType.fromDDL(data_type)
    arrow_type = to_arrow_type(result_type)

    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        results = [func(*(value.as_py() for value in row)) for row in zip(*columns)]
        return pa.array(results, arrow_type)

    return arrow_udf(apply_to_batch, result_type)
