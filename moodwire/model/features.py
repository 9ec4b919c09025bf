"""Hashed term counts and their inverse document frequencies.

Feature hashing needs no vocabulary and limits every per-bucket table to ``NUM_BUCKETS`` rows.
"""

import numpy as np
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.linalg import SparseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    ln,
    min_by,
    sort_array,
    struct,
    unwrap_udt,
    zip_with,
)

from moodwire.functions.analyzer import Analyzer

NUM_BUCKETS = 2**18
# The ``type`` that marks a stored MLlib vector as sparse.
SPARSE_VECTOR_TYPE = 0


def with_count_vector(
    df: DataFrame, terms: Column, output_col: str = "counts"
) -> DataFrame:
    """Add a sparse vector with the count of ``terms`` in each bucket."""
    hashing_tf = HashingTF(
        inputCol="_terms", outputCol=output_col, numFeatures=NUM_BUCKETS
    )
    return hashing_tf.transform(df.withColumn("_terms", terms)).drop("_terms")


def entries(vector: str) -> tuple[Column, Column]:
    """Return a sparse vector's indices and values without densifying it (2 MiB per dense row)."""
    fields = unwrap_udt(vector)
    return fields["indices"], fields["values"]


def compact_vector(df: DataFrame, vector: str, active_buckets: np.ndarray) -> DataFrame:
    """Reindex ``vector``, a weighted ``counts``, by each bucket's position in ``active_buckets``.

    ``active_buckets`` must be sorted ascending and contain every bucket that occurs. The column is
    replaced with the vector's underlying struct. The cost per row depends only on its own terms,
    whereas ``VectorSlicer`` would scan all of ``active_buckets``.
    """
    index_scaler = ElementwiseProduct(
        scalingVec=SparseVector(
            NUM_BUCKETS, active_buckets, np.arange(len(active_buckets))
        ),
        inputCol="counts",
        outputCol="_times_place",
    )
    (_, products), (_, counts), (_, values) = map(
        entries, ("_times_place", "counts", vector)
    )
    indices = zip_with(
        products, counts, lambda product, count: (product / count).cast("int")
    )
    compacted = struct(
        lit(SPARSE_VECTOR_TYPE).cast("tinyint").alias("type"),
        lit(len(active_buckets)).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    return index_scaler.transform(df).withColumn(vector, compacted).drop("_times_place")


def term_counts(
    df: DataFrame, analyzer: Analyzer, text_col: str = "title"
) -> DataFrame:
    """Explode each text into one row per ``bucket`` with its ``term_count``, without a shuffle."""
    buckets, counts = entries("_counts")
    pairs = inline(arrays_zip(buckets, counts.cast("array<int>")))
    vectorized = with_count_vector(df, analyzer.terms(text_col), "_counts")
    return vectorized.select(*df.columns, pairs.alias("bucket", "term_count"))


def with_bucket(terms: DataFrame) -> DataFrame:
    """Add the ``HashingTF`` ``bucket`` of column ``term``. SQL's ``hash`` is not equivalent."""
    hashed = with_count_vector(terms, array("term"), "_counts")
    return hashed.withColumn("bucket", entries("_counts")[0][0]).drop("_counts")


def idf(doc_freq: Column, n_docs: int) -> Column:
    """Compute the smoothed inverse document frequency, which is finite even for unseen buckets."""
    return ln((n_docs + 1) / (doc_freq + 1))


def document_frequencies(examples: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Compute ``doc_freq`` for each active bucket: the number of examples with a term in it."""
    buckets = term_counts(examples.select("text"), analyzer, "text")
    return buckets.groupBy("bucket").agg(F.count("*").alias("doc_freq"))


def idf_table(examples: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return the document frequencies with ``n_docs`` and ``idf`` columns added."""
    n_docs = examples.count()
    return document_frequencies(examples, analyzer).withColumns(
        {"n_docs": lit(n_docs).cast("long"), "idf": idf(col("doc_freq"), n_docs)}
    )


def with_tfidf(counts: DataFrame, frequencies: DataFrame, n_docs: int) -> DataFrame:
    """Join term counts to document frequencies (at most ``NUM_BUCKETS`` rows) and add ``tfidf``."""
    weight = idf(coalesce("doc_freq", lit(0)), n_docs)
    joined = counts.join(broadcast(frequencies), "bucket", "left")
    return joined.withColumn("tfidf", col("term_count") * weight)


def tfidf(headlines: DataFrame, examples: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Compute ``tfidf`` per headline and bucket, using document frequencies from ``examples``."""
    frequencies = document_frequencies(examples, analyzer)
    return with_tfidf(term_counts(headlines, analyzer), frequencies, examples.count())


def build_vocabulary(examples: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return each distinct ``term`` in the examples with its ``occurrences`` and ``bucket``."""
    terms = examples.select(explode(analyzer.terms("text")).alias("term"))
    return with_bucket(terms.groupBy("term").agg(F.count("*").alias("occurrences")))


def find_hash_collisions(examples: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return the buckets that multiple terms hash to. Colliding terms share one weight."""
    most_frequent_first = struct(-col("occurrences"), "term")
    return (
        build_vocabulary(examples, analyzer)
        .groupBy("bucket")
        .agg(
            F.count("*").cast("int").alias("n_terms"),
            array_join(sort_array(collect_list("term")), " ").alias("terms"),
            F.sum("occurrences").alias("occurrences"),
            min_by("term", most_frequent_first).alias("main_term"),
        )
        .filter(col("n_terms") > 1)
    )
