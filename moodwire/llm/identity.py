"""Process narrow row keys, then join the full rows back, so long texts are shuffled only once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, xxhash64


def with_row_key(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Wrap each row in a ``row`` struct and add a ``key`` shared only by identical rows.

    Keys sort by id, with nulls last, and act as surrogate keys when ids are null or duplicated.
    The struct prevents name collisions between input columns and an operator's own columns.
    """
    columns = (col("`" + name.replace("`", "``") + "`") for name in docs.columns)
    row_hash = xxhash64(*(xxhash64(column.cast("string")) for column in columns))
    key = struct(
        isnull(id_col).alias("anonymous"),
        col(id_col).alias("id"),
        row_hash.alias("content"),
    )
    return docs.select(key.alias("key"), struct("*").alias("row"))


def join_original_rows(decisions: DataFrame, keyed_docs: DataFrame) -> DataFrame:
    """Join each row of ``decisions`` to its original ``row`` by ``key``."""
    # Join on flat columns instead of the struct so the join reuses the deduplication shuffle.
    join_keys = {"_id": xxhash64("key.id"), "_content": col("key.content")}
    unique_rows = (
        keyed_docs.withColumns(join_keys).drop("key").dropDuplicates(list(join_keys))
    )
    return (
        decisions.withColumns(join_keys)
        .join(unique_rows, list(join_keys))
        .drop(*join_keys)
    )
