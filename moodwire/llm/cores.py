"""Count similarity edges within dense vector clusters without pairwise comparisons.

Angular distance satisfies the triangle inequality, so vectors within half the threshold angle of
a centroid all match each other. They form the cluster's *core*, which takes only one cosine
computation per vector to find.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    collect_list,
    greatest,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from moodwire import storage
from moodwire.functions.reuse import bind_once
from moodwire.operators.joins import find_hot_keys, salted_join

# Well above cosine rounding error. Vectors within this margin of the core boundary are excluded.
MARGIN = 1e-9


def find_cluster_cores(members_df: DataFrame, min_cosine: float) -> DataFrame:
    """Find the nodes in each cluster's core, which is centered on the cluster's mean direction.

    ``members_df`` has a unique ``node``, ``copies`` (its row count), ``crowd`` (its cluster) and
    ``vector``, which must be finite, non-zero and of the same dimension throughout the cluster.
    Returns ``node``, ``partners`` (total copies of the core's other nodes) and ``root`` (the
    core's smallest node).
    """
    normalized_df = storage.materialize(
        members_df.withColumn("vector", _l2_normalize(col("vector")))
    )
    hot_keys = find_hot_keys(normalized_df, "crowd")
    # Floating-point sums are order-dependent. Materialize so retried tasks see the same centroid.
    centroids_df = storage.materialize(_compute_centroids(normalized_df))
    vector = col("vector")
    centroid = col("centre")
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + MARGIN
    is_in_core = _dot(vector, centroid) > half_angle_cosine * sqrt(
        _dot(centroid, centroid)
    )
    core_df = salted_join(normalized_df, centroids_df, "crowd", hot=hot_keys).filter(
        is_in_core
    )
    core_df = storage.materialize(core_df.select("node", "copies", "crowd"))

    totals_df = core_df.groupBy("crowd").agg(
        F.sum("copies").alias("rows"), F.min("node").alias("root")
    )
    neighbor_count = (col("rows") - col("copies")).alias("partners")
    return salted_join(core_df, totals_df, "crowd", hot=hot_keys).select(
        "node", neighbor_count, "root"
    )


def _compute_centroids(normalized_df: DataFrame) -> DataFrame:
    components_df = normalized_df.select(
        "crowd", posexplode("vector").alias("axis", "value")
    )
    sums_df = components_df.groupBy("crowd", "axis").agg(F.sum("value").alias("value"))
    sorted_components = sort_array(collect_list(struct("axis", "value")))
    return sums_df.groupBy("crowd").agg(sorted_components["value"].alias("centre"))


def _dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda x, y: x * y)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _divide_vector(vector: Column, divisor: Column) -> Column:
    return bind_once(
        divisor, lambda denominator: transform(vector, lambda x: x / denominator)
    )


def _l2_normalize(vector: Column) -> Column:
    """Scale ``vector`` to unit length in double precision, avoiding overflow and underflow."""
    doubles = vector.cast("array<double>")
    scaled = _divide_vector(doubles, greatest(array_max(doubles), -array_min(doubles)))
    return bind_once(
        scaled, lambda values: _divide_vector(values, sqrt(_dot(values, values)))
    )
