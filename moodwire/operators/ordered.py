"""Running aggregates over groups of any size.

A window sorts each group in a single task, which does not scale to a high-volume feed, a hot URL
or a whole table. This module range-partitions rows into slices of similar size, regardless of group
boundaries. Each slice is windowed separately, and only a one-row partial aggregate is carried
across each slice boundary.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    from_json,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from moodwire import storage
from moodwire.functions.reuse import evaluate_once
from moodwire.session import shuffle_partitions

SLICES_PER_TASK = 4
MAX_SLICES = 20_000
SAMPLED_ROWS_PER_SLICE = 20
LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# An aggregate function (``F.sum``, ``F.min`` or ``F.max``) and the expression to aggregate.
Measure = tuple[Callable[[str], Column], Column]


@dataclass(frozen=True)
class SliceBoundaries:
    """Slice lower bounds: ascending sort keys, as JSON objects with the schema ``key_type``."""

    keys: list[dict]
    key_type: StructType


def aggregate_preceding(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], **measures: Measure
) -> DataFrame:
    """Add a column per measure, aggregated over the strictly preceding rows in each group.

    ``order`` is ascending and must be unique within a group. A group's first row gets null. To
    emulate ``lag``, take the ``F.max`` of a struct that starts with the order columns. Boundaries
    store a hash of the group columns, so only the ``order`` values need to be small.
    """
    num_partitions = shuffle_partitions(rows.sparkSession)
    rows = storage.materialize(rows.withColumn("_group", xxhash64(lit(0), *group)))
    boundaries = sample_boundaries(
        rows, ["_group", *order], min(SLICES_PER_TASK * num_partitions, MAX_SLICES)
    )
    sliced = with_slice(rows, boundaries, "_slice").withColumns(
        {name: value for name, (_, value) in measures.items()}
    )

    def build_running_aggs(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_fn(name).over(frame) for name, (agg_fn, _) in measures.items()
        }

    # At most two groups per slice touch a boundary, so MAX_SLICES bounds the size of this table.
    carry_over = (
        sliced.filter(touches_boundary(boundaries, "_group", "_slice"))
        .groupBy("_slice", *group)
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in measures.items()))
        .withColumns(build_running_aggs(Window.partitionBy(*group).orderBy("_slice")))
    )
    return (
        sliced.withColumn("_own", lit(True))
        .unionByName(
            carry_over.withColumn("_own", lit(False)), allowMissingColumns=True
        )
        .withColumns(
            build_running_aggs(
                Window.partitionBy("_slice", *group).orderBy("_own", *order)
            )
        )
        .filter("_own")
        .drop("_group", "_slice", "_own")
    )


def sample_boundaries(
    rows: DataFrame,
    order: Sequence[str],
    num_slices: int,
    add_sort_keys: Callable[[DataFrame], DataFrame] | None = None,
) -> SliceBoundaries:
    """Estimate boundaries that split ``rows``, sorted by ``order``, into slices of similar size.

    Boundaries come from a small sample and affect load balance, never results. Expensive sort keys
    can be computed in ``add_sort_keys``, which is applied only to the sample.
    """
    fraction = min(1.0, num_slices * SAMPLED_ROWS_PER_SLICE / max(rows.count(), 1))
    sample = rows.sample(fraction, seed=0)
    sample = (add_sort_keys(sample) if add_sort_keys else sample).select(*order)
    # Sort the keys after a JSON round trip, which alters strings that are not valid UTF-8.
    key = from_json(
        to_json(struct(*order), LOSSLESS_JSON_OPTIONS),
        sample.schema,
        LOSSLESS_JSON_OPTIONS,
    )
    sorted_keys = sample.agg(sort_array(collect_list(key)).alias("keys"))
    boundaries = transform(
        sequence(lit(1), lit(num_slices)),
        lambda i: get("keys", (i / num_slices * size("keys")).cast("int")),
    )
    boundaries_json = sorted_keys.select(
        to_json(array_compact(boundaries), LOSSLESS_JSON_OPTIONS)
    ).first()[0]
    return SliceBoundaries(json.loads(boundaries_json), sample.schema)


def with_slice(
    rows: DataFrame, boundaries: SliceBoundaries, slice_col: str
) -> DataFrame:
    """Add each row's slice index: the number of ``boundaries`` at or below its sort key.

    The binary search is unrolled into one step per bit of the index, each using only the boundaries
    reachable at that step. Unlike a lambda, this supports codegen and is several times faster.
    """
    index = col(slice_col)
    key = struct(*boundaries.key_type.names)
    rows = rows.withColumn(slice_col, lit(0))
    for bit in reversed(range(len(boundaries.keys).bit_length())):
        midpoints = _struct_array_literal(
            boundaries.keys[2**bit - 1 :: 2 ** (bit + 1)], boundaries.key_type
        )
        bit_value = when(get(midpoints, index) <= key, 1).otherwise(0)
        rows = rows.withColumn(slice_col, index * 2 + bit_value)
    return rows.withColumn(slice_col, evaluate_once(index))


def touches_boundary(
    boundaries: SliceBoundaries, column: str, slice_col: str
) -> Column:
    """Check whether a row's value for the sort key ``column`` may also occur in adjacent slices."""
    values = _struct_array_literal(
        boundaries.keys, StructType([boundaries.key_type[column]])
    )
    return struct(column).isin(get(values, col(slice_col) - 1), get(values, slice_col))


def _struct_array_literal(keys: list[dict], key_type: StructType) -> Column:
    """Build a struct array from a single JSON literal. The optimizer constant-folds the parsing."""
    return from_json(lit(json.dumps(keys)), ArrayType(key_type), LOSSLESS_JSON_OPTIONS)
