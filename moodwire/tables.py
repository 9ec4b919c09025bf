"""Versioned Parquet tables that batch jobs can safely rewrite after a crash or when input grows.

A table is a directory of versions. Each version is either a full snapshot or a set of day
partitions that supersede the same partitions in older versions. Readers never see an incomplete
write, and writes do not affect running queries.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64
from pyspark.sql.types import StructType

from moodwire import storage

DAY_COLUMN = "utc_day"
# Spark's directory name for a null partition value.
NULL_DAY_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Marks a version that overwrites only the partitions it has a directory for, even an empty one.
PARTIAL_OVERWRITE_MARKER = "_SOME_DAYS"


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def read(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read the table at ``path``. If ``schema`` is given, a missing table reads as empty."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    active_dirs = list_active_dirs(spark, path)
    if not active_dirs and schema is not None:
        return create_empty_df(spark, schema)
    df = reader.option("basePath", path).parquet(*active_dirs).drop("version")
    return df if schema is None else df.select(*schema.names)


def list_active_dirs(spark: SparkSession, path: str) -> list[str]:
    """List the directories in the table's current snapshot, excluding superseded data."""
    partition_dirs: dict[str, str] = {}
    for version_path in storage.iter_complete_versions(spark, path):
        is_full_snapshot = not storage.exists(
            spark, f"{version_path}/{PARTIAL_OVERWRITE_MARKER}"
        )
        if is_full_snapshot and not partition_dirs:
            return [version_path]
        for name in storage.list_dir(spark, version_path, f"{DAY_COLUMN}="):
            partition_dirs.setdefault(name, f"{version_path}/{name}")
        if is_full_snapshot:
            break
    return list(partition_dirs.values())


def replace(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table with ``df`` and return the updated table."""
    storage.write_new_parquet(df, storage.next_version_path(df.sparkSession, path))
    return read(df.sparkSession, path, df.schema)


def overwrite_day_partitions(
    df: DataFrame, path: str, days: Collection[str] | None = None
) -> DataFrame:
    """Overwrite the ``utc_day`` partitions in ``days`` (ISO dates) and return the updated table.

    All partitions are overwritten by default. An overwritten day with no rows in ``df`` is emptied.
    """
    spark = df.sparkSession
    version_path = storage.next_version_path(spark, path)
    if days is not None:
        for name in (
            PARTIAL_OVERWRITE_MARKER,
            *(f"{DAY_COLUMN}={day}" for day in days),
        ):
            storage.make_dir(spark, f"{version_path}/{name}")
        df = df.filter(_day_partition_value().isin(*days))
    # Rebalancing writes one file per small partition and splits a large one across many tasks.
    writer = (
        df.hint("rebalance", DAY_COLUMN)
        .write.partitionBy(DAY_COLUMN)
        .options(**storage.SUCCESS_MARKER_OPTIONS)
    )
    writer.mode("append").parquet(version_path)
    return read(spark, path, df.schema)


def sync_day_partitions(df: DataFrame, path: str) -> DataFrame:
    """Sync a table partitioned by ``utc_day`` with ``df``, rewriting only changed partitions."""
    spark = df.sparkSession
    if storage.get_latest_version(spark, path) is None:
        return overwrite_day_partitions(df, path)
    existing_df = read(spark, path, df.schema)
    changed_days = {
        day
        for day, _ in _compute_day_checksums(df) ^ _compute_day_checksums(existing_df)
    }
    return (
        overwrite_day_partitions(df, path, changed_days)
        if changed_days
        else existing_df
    )


def append_missing(df: DataFrame, path: str, key: str) -> DataFrame:
    """Append rows with a new ``key`` to ``path`` and return its full contents.

    The directory is unversioned, so it can be used as a streaming file source.
    """
    spark = df.sparkSession
    storage.make_dir(spark, path)
    reader = spark.read.schema(df.schema)
    missing_df = df.join(reader.parquet(path).select(key), key, "left_anti")
    missing_df.select(*df.columns).write.mode("append").parquet(path)
    return reader.parquet(path)


def _day_partition_value() -> Column:
    return coalesce(col(DAY_COLUMN).cast("string"), lit(NULL_DAY_PARTITION))


def _compute_day_checksums(df: DataFrame) -> set[tuple]:
    """Return (day, checksum) pairs, where the checksum is an order-independent sum of row hashes."""
    row_hash = xxhash64(*map(xxhash64, df.columns)).cast("decimal(38, 0)")
    return set(
        map(tuple, df.groupBy(_day_partition_value()).agg(F.sum(row_hash)).collect())
    )
