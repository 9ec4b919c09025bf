"""Select the top rows per group without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, spark_partition_id, struct

SALT_BUCKETS = 256


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Column, **aggregates: Column
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the lowest ``order`` plus any ``aggregates``.

    Uses an aggregation so that rows are reduced map-side before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    grouped = df.groupBy(*keys).agg(
        min_by(struct(*value_cols), order).alias("_first"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return grouped.select(*keys, "_first.*", *aggregates)


def top_per_group(
    df: DataFrame,
    group: str | Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Rows are ranked within salt buckets first, then the top rows of all buckets are ranked together.
    The salt is derived from the input partition id, so Spark can still apply the limit within each
    partition before the shuffle.
    """

    def take_top_n(candidates: DataFrame, *keys: str) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return candidates.withColumn(rank_col, row_number).filter(
            col(rank_col) <= limit
        )

    salted = df.withColumn("_salt", spark_partition_id() % SALT_BUCKETS)
    keys = [group] if isinstance(group, str) else group
    return take_top_n(take_top_n(salted, *keys, "_salt").drop("_salt", rank_col), *keys)
