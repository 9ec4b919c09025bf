"""Connected components by iterative graph contraction.

Each iteration relabels every node with the lowest-ranked node in its neighbourhood and drops the
resulting self-loops. Re-randomizing the ranks shrinks even a long chain by a constant factor per
iteration, so the iteration count is logarithmic and each is cheaper than the last (Bögeholz, Brand
and Todor, "In-database connected component analysis", 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from moodwire import storage, tables
from moodwire.operators.joins import find_hot_keys, salted_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given edges with bigint ``left`` and ``right``.

    A component's id is the id of one of its nodes. Nodes with only self-loops are excluded.
    """
    mappings = []
    with storage.successive_tables() as replace_table:
        edges = replace_table(edges.filter(col("left") != col("right")))
        while not edges.isEmpty():
            mappings.append(
                storage.materialize(_find_min_rank_neighbours(edges, len(mappings)))
            )
            edges = replace_table(_contract_edges(edges, mappings[-1]))

    components = tables.create_empty_df(
        edges.sparkSession, "node bigint, component bigint"
    )
    for mapping in reversed(mappings):
        components = _relabel_nodes(
            mapping, "component", components, find_hot_keys(mapping, "component")
        )
    return components


def _find_min_rank_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbours."""

    def rank(column: str) -> Column:
        # The first iteration ranks by id, which contracts a star centred on its lowest id at once.
        # Each later ranking is used for two iterations, because any other star needs two.
        if iteration == 0:
            return col(column)
        return xxhash64(lit((iteration + 1) // 2), column)

    min_rank_node = when(rank("left") < rank("right"), col("left")).otherwise(
        col("right")
    )
    endpoints = edges.select(explode(array("left", "right")), min_rank_node).toDF(
        "node", "component"
    )
    return endpoints.groupBy("node").agg(
        min_by("component", rank("component")).alias("component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    hot_keys = find_hot_keys(
        edges.select(explode(array("left", "right")).alias("node")), "node"
    )
    relabelled = _relabel_nodes(
        _relabel_nodes(edges, "left", mapping, hot_keys), "right", mapping, hot_keys
    )
    return (
        relabelled.filter(col("left") != col("right"))
        .select(
            least("left", "right").alias("left"),
            greatest("left", "right").alias("right"),
        )
        .distinct()
    )


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, hot_keys: list[int]
) -> DataFrame:
    """Replace the node ids in ``column`` using ``mapping``, leaving unmapped ids unchanged."""
    joined = salted_join(
        df, mapping.toDF(column, "_new_name"), column, "left", hot_keys
    )
    return joined.withColumn(column, coalesce("_new_name", column)).select(*df.columns)
