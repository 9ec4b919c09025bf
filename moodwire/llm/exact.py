"""Sort-based exact duplicate detection using only built-in Spark functions.

The normalized bytes are range-partitioned on sampled boundaries. Spark's external sort makes equal
texts adjacent within each partition, and a full comparison with the previous row finds the start of
each run of duplicates. Equality never relies on a hash. The texts are shuffled once.

A boundary consists of a text's prefix, its hash and an id. It stays small regardless of text
length, and the id spreads a very large duplicate group across partitions. Only runs that touch a
boundary, two per partition, are compared again afterwards.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    regexp_replace,
    sha2,
    substring,
    when,
    xxhash64,
)

from moodwire import storage
from moodwire.operators.joins import broadcast_if_small
from moodwire.operators.ordered import sample_boundaries, touches_boundary, with_slice
from moodwire.session import shuffle_partitions

# Matches runs of ASCII whitespace, except single spaces, which are already normalized.
IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
SORT_PREFIX_BYTES = 32


def find_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Texts are duplicates if ``normalize_whitespace`` yields the same bytes. The smallest id in each
    group is kept.

    Null text is treated as empty, which differs from whitespace-only text. Long texts are compared
    in full. Identical rows are all counted, and exactly one row per group is marked ``kept``. A
    null id is kept only if every id in the group is null. Other columns are ignored. Empty input
    produces empty output.
    """
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    runs = storage.materialize(_find_duplicate_runs(texts))
    merged_runs = broadcast_if_small(storage.materialize(_merge_boundary_runs(runs)))
    keep_id = coalesce("merged_id", "run_id")
    return runs.join(merged_runs, ["range", "run"], "left").select(
        col("id").alias(id_col),
        keep_id.alias("keep_id"),
        coalesce("merged_size", "run_size").alias("group_size"),
        (col("starts") & col("id").eqNullSafe(keep_id)).alias("kept"),
        "text_sha256",
    )


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to one space and return the text as UTF-8 bytes."""
    return regexp_replace(
        coalesce(text, lit("")), IRREGULAR_WHITESPACE_PATTERN, " "
    ).cast("binary")


def _with_sort_keys(texts: DataFrame) -> DataFrame:
    keys = {
        "head": substring("content", 1, SORT_PREFIX_BYTES),
        "hash": xxhash64("content"),
    }
    return texts.select(
        "id", normalize_whitespace("text").alias("content")
    ).withColumns(keys)


def _find_duplicate_runs(texts: DataFrame) -> DataFrame:
    """Assign rows to runs of equal text, retaining content only if a run may span partitions."""
    num_partitions = shuffle_partitions(texts.sparkSession)
    boundaries = sample_boundaries(
        texts, ["head", "hash", "id"], num_partitions, _with_sort_keys
    )
    with_ranges = with_slice(_with_sort_keys(texts), boundaries, "range")
    partitioned = with_ranges.repartitionById(num_partitions, "range")

    sort_window = Window.partitionBy("range").orderBy("content", asc_nulls_last("id"))
    is_run_start = ~col("content").eqNullSafe(lag("content").over(sort_window))
    cumulative_window = sort_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    at_boundary = col("starts") & touches_boundary(boundaries, "hash", "range")
    runs = partitioned.withColumn("starts", is_run_start).select(
        "range",
        "id",
        "starts",
        count_if("starts").over(cumulative_window).alias("run"),
        sha2("content", 256).alias("text_sha256"),
        when(at_boundary, col("content")).alias("border_content"),
    )
    run_window = Window.partitionBy("range", "run")
    return runs.withColumns(
        {
            "run_id": F.min("id").over(run_window),
            "run_size": count("*").over(run_window),
        }
    )


def _merge_boundary_runs(runs: DataFrame) -> DataFrame:
    """Merge boundary runs with equal content. Each group has at most one row per range here."""
    content_window = Window.partitionBy("border_content")
    return runs.filter(col("border_content").isNotNull()).select(
        "range",
        "run",
        F.min("run_id").over(content_window).alias("merged_id"),
        F.sum("run_size").over(content_window).alias("merged_size"),
    )
