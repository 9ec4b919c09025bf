"""Streaming deduplication by key. Seen keys are kept in Spark's state store and never expire.

A plain ``dropDuplicates`` on a stream keeps an arbitrary row per key and shuffles all duplicates to
one task. Here the state is a running count per key, partially aggregated before the shuffle. A key
is new if that count equals its row count in the batch, so the state stores no rows and does not
depend on timestamps.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.streaming import StreamingQuery

from moodwire.operators.ranking import first_per_key
from moodwire.streaming.target import BatchWriter, Target, for_each_batch


def for_each_deduplicated_batch(
    stream: DataFrame,
    keys: Sequence[str],
    order_col: str,
    target: Target,
    write_batch: BatchWriter,
) -> StreamingQuery:
    """Call ``write_batch`` with the first row per new key, ordered by a non-null ``order_col``."""
    counts_df = stream.groupBy(*keys).agg((-count("*")).alias("_balance"))
    combined_df = stream.withColumn("_balance", lit(1)).unionByName(
        counts_df, allowMissingColumns=True
    )

    def deduplicate_batch(batch_df: DataFrame) -> DataFrame:
        sort_key = when(col("_balance") > 0, col(order_col))
        deduped_df = first_per_key(
            batch_df, keys, sort_key, _is_new=F.sum("_balance") == 0
        )
        return deduped_df.filter("_is_new").select(*stream.columns)

    return for_each_batch(combined_df, target, write_batch, deduplicate_batch)
