"""Group linked near duplicates into connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from moodwire import storage
from moodwire.operators.components import connected_components
from moodwire.operators.joins import salted_join


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node index reachable from each node through the given edges.

    A task emits one edge from each node to its root instead of every edge it found. This preserves
    connectivity and keeps the output linear in the size of a dense component.
    """
    root = np.arange(num_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := root[root], root):
            root = compressed
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    return root


def with_component_id(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` in a node's component, including its own.

    ``nodes`` has a unique bigint ``node`` column, and ``edges`` has ``left`` and ``right`` node ids.
    """
    labeled = nodes.join(connected_components(edges), "node", "left")
    labeled = storage.materialize(
        labeled.withColumn("component", coalesce("component", "node"))
    )
    component_ids = labeled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return salted_join(labeled, component_ids, "component").drop(
        "component", "first_id"
    )
