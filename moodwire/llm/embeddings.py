"""Find near-duplicate embeddings with a spherical-cap filter join and cosine verification.

1. Deduplicate identical vectors into one node with a copy count.
2. List-decode each node to all filters it matches. Only ids are shuffled by filter, and most
   filters contain a single node.
3. Cluster nodes that share oversized filters and compare them with the cluster centre. Those near
   it form a fully connected core, so a very large group of near duplicates takes linear time.
4. Prune filters whose nodes all belong to one core or one larger filter, as they add no pairs.
5. Split the remaining filters into bounded-size tiles and verify each with one matrix product. A
   pair is counted only in its first shared filter, so links are counted without listing them all.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from moodwire import storage
from moodwire.llm.cap_filters import CapFilters, to_normalized_matrix
from moodwire.llm.cores import find_cluster_cores
from moodwire.llm.filter_join import find_shared_filters
from moodwire.llm.groups import find_local_roots, with_component_id
from moodwire.operators.joins import find_hot_keys, salted_join


def find_near_duplicates(
    embeddings: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = None,
    min_cosine: float = 0.93,
    recall: float = 0.9999,
    tile_rows: int = 1_000,
    seed: int = 0,
) -> DataFrame:
    """Return the id, ``n_links`` and ``component_id`` for each input row.

    Two vectors are linked if they have the same label and length and their double-precision cosine
    similarity is at least ``min_cosine``. A pair exactly at the threshold is found with probability
    ``recall``; closer pairs are more likely to be found, and identical vectors always are.
    ``n_links`` counts directly linked rows, and ``component_id`` is the smallest id in the row's
    connected component, including its own.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or
    non-finite element. Duplicate rows are preserved and linked to each other. Rows with a null id
    are included, but ``component_id`` is null only if every id in the component is null. Other
    columns are ignored. Empty input produces empty output.
    """
    label = col(label_col) if label_col else lit(0)
    point = struct(label.alias("label"), col(vector_col).alias("vector"))
    points = embeddings.select(col(id_col).alias("id"), point.alias("point"))
    valid = points.filter(_is_valid_embedding())
    invalid = points.filter(~_is_valid_embedding())

    distinct_points = valid.groupBy("point").agg(
        F.min("id").alias("first_id"), count("*").alias("copies")
    )
    nodes = storage.materialize(
        distinct_points.withColumn("node", monotonically_increasing_id())
    )
    num_nodes = nodes.count()
    filters = CapFilters.design(num_nodes, min_cosine, recall, seed)
    matches = storage.materialize(
        find_shared_filters(_with_search_space(nodes), num_nodes, filters)
    )
    hot_keys = find_hot_keys(matches, "filter")
    assignments = storage.materialize(
        _assign_primary_filters(matches, hot_keys, tile_rows)
    )
    cores = storage.materialize(
        find_cluster_cores(_cluster_by_leader(nodes, assignments), min_cosine)
    )
    tiles = _build_tiles(
        nodes, _prune_redundant_filters(assignments, cores, hot_keys), tile_rows
    )
    verified = storage.materialize(_verify(tiles, min_cosine)).unionByName(cores)

    edges = verified.select(
        col("root").alias("left"), col("node").alias("right")
    ).distinct()
    neighbor_counts = verified.groupBy("node").agg(F.sum("partners").alias("partners"))
    components = with_component_id(nodes.select("node", "first_id"), edges)
    node_results = nodes.join(components, "node").join(neighbor_counts, "node", "left")
    n_links = coalesce("partners", lit(0)) + col("copies") - 1
    valid_results = salted_join(valid, node_results, "point").select(
        "id", n_links, "component_id"
    )
    invalid_results = invalid.select("id", lit(0), "id")
    return valid_results.union(invalid_results).toDF(id_col, "n_links", "component_id")


def _is_valid_embedding() -> Column:
    finite = forall("point.vector", lambda value: F.abs(value) < float("inf"))
    non_zero = exists("point.vector", lambda value: value != 0)
    return (col("point.label").isNotNull() & finite & non_zero).eqNullSafe(True)


def _with_search_space(nodes: DataFrame) -> DataFrame:
    """Hash the label and vector length into a ``space`` key. Each space has separate filters."""
    space = xxhash64("point.label", size("point.vector")).alias("space")
    return nodes.select("node", space, "point.vector")


def _assign_primary_filters(
    matches: DataFrame, hot: list[int], tile_rows: int
) -> DataFrame:
    """Return each ``node`` with its ``filters``, primary filter (``home``) and ``leader``.

    The primary filter is the node's largest. The leader is the smallest node id across its filters
    that are too large for one tile, or null if it has no such filter.
    """
    sizes = matches.groupBy("filter").agg(
        count("*").alias("size"), F.min("node").alias("lowest")
    )
    by_node = salted_join(matches, sizes, "filter", hot=hot).groupBy("node")
    return by_node.agg(
        collect_list("filter").alias("filters"),
        F.max(struct("size", "filter"))["filter"].alias("home"),
        F.min(when(col("size") > tile_rows, col("lowest"))).alias("leader"),
    )


def _cluster_by_leader(nodes: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return nodes that have a leader, with a cluster key (``crowd``) of leader, label and length."""
    cluster_key = struct("leader", "point.label", size("point.vector").alias("length"))
    clustered_nodes = assignments.filter(col("leader").isNotNull()).join(nodes, "node")
    return clustered_nodes.select(
        "node", "copies", cluster_key.alias("crowd"), "point.vector"
    )


def _prune_redundant_filters(
    assignments: DataFrame, cores: DataFrame, hot: list[int]
) -> DataFrame:
    """Return the ``node``, ``core`` and ``filter`` rows for filters that can add new pairs.

    If all nodes in a filter share another primary filter, that filter already covers their pairs.
    A node without a core is treated as a singleton core. Each row includes its filter's largest
    core (``main``) and the number of the filter's nodes ``inside`` and ``outside`` that core.
    """
    entries = assignments.join(cores, "node", "left").select(
        "node",
        "home",
        coalesce("root", "node").alias("core"),
        explode("filters").alias("filter"),
    )
    core_stats = entries.groupBy("filter", "core").agg(
        count("*").alias("size"),
        F.min("home").alias("lowest"),
        F.max("home").alias("highest"),
    )
    main_core = F.max(struct("size", "core"))
    primary = F.min("lowest")
    filters = core_stats.groupBy("filter").agg(
        main_core["core"].alias("main"),
        main_core["size"].alias("inside"),
        (F.sum("size") - main_core["size"]).alias("outside"),
        ((primary == F.max("highest")) & (primary != col("filter"))).alias(
            "meets_elsewhere"
        ),
    )
    required = storage.materialize(
        filters.filter((col("outside") > 0) & ~col("meets_elsewhere"))
    )
    return salted_join(entries, required, "filter", hot=hot)


def _build_tiles(nodes: DataFrame, candidates: DataFrame, tile_rows: int) -> DataFrame:
    """Hash-partition each filter's nodes into blocks, with one tile per unordered block pair.

    Blocks also pair with themselves. The last blocks are reserved for the largest core and pair
    only with blocks outside it.
    """
    outer_blocks, core_blocks = (
        ceil(col(side) / tile_rows) for side in ("outside", "inside")
    )
    in_main = col("core") == col("main")
    node_hash = xxhash64("node")
    block = when(in_main, outer_blocks + pmod(node_hash, core_blocks)).otherwise(
        pmod(node_hash, outer_blocks)
    )
    num_pairings = when(in_main, outer_blocks).otherwise(outer_blocks + core_blocks)
    entry = struct("filter", block.alias("part"), num_pairings.alias("faced"))
    sorted_filters = sort_array(collect_list(entry)).alias("filters")
    by_node = candidates.groupBy("node").agg(
        sorted_filters, F.min("core").alias("core")
    )
    members = by_node.join(nodes, "node")
    entries = members.select("*", posexplode("filters").alias("rank", "entry"))
    replicated = entries.select(
        "node",
        "core",
        "copies",
        "point.*",
        "entry.filter",
        "entry.part",
        size("point.vector").alias("length"),
        F.slice("filters.filter", 1, "rank").alias("earlier"),
        explode(sequence(lit(0), col("entry.faced") - 1)).alias("facing"),
    )
    tile_keys = {"low": least("part", "facing"), "high": greatest("part", "facing")}
    return replicated.withColumns(tile_keys).drop("facing")


def _verify(tiles: DataFrame, min_cosine: float) -> DataFrame:
    """Verify candidate pairs by cosine similarity, returning one row per tile and linked ``node``.

    ``partners`` counts the rows first matched in that tile, and ``root`` is the tile-local root.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes, core, copies, block, low, high = (
            tile[name].to_numpy()
            for name in ("node", "core", "copies", "part", "low", "high")
        )
        rows = np.flatnonzero(block == low)
        columns = np.flatnonzero(block == high)
        vectors = to_normalized_matrix(tile["vector"])
        prior_filters = _build_incidence_matrix(tile["earlier"])
        adjacency = vectors[rows] @ vectors[columns].T >= min_cosine
        adjacency &= prior_filters[rows] @ prior_filters[columns].T == 0
        adjacency &= core[rows, None] != core[columns]
        row_idx, col_idx = np.nonzero(
            np.triu(adjacency, 1) if low[0] == high[0] else adjacency
        )
        left, right = rows[row_idx], columns[col_idx]
        degrees = np.zeros(len(tile), np.int64)
        np.add.at(degrees, left, copies[right])
        np.add.at(degrees, right, copies[left])
        roots = nodes[find_local_roots(len(tile), left, right)]
        return pa.table({"node": nodes, "partners": degrees, "root": roots}).filter(
            degrees > 0
        )

    by_tile = tiles.groupBy("filter", "label", "length", "low", "high")
    return by_tile.applyInArrow(
        verify_tile, "node bigint, partners bigint, root bigint"
    )


def _build_incidence_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Build a binary membership matrix with a row per list and a column per repeated value."""
    values = pc.list_flatten(lists).to_numpy()
    row_idx = np.arange(len(lists)).repeat(pc.list_value_length(lists).to_numpy())
    distinct, counts = np.unique(values, return_counts=True)
    repeated = distinct[counts > 1]
    is_repeated = np.isin(values, repeated)
    matrix = np.zeros((len(lists), len(repeated)), np.float32)
    matrix[row_idx[is_repeated], np.searchsorted(repeated, values[is_repeated])] = 1
    return matrix
