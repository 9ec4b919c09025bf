"""Table sinks for ``for_each_batch``.

Each micro-batch is written to its own directory (a segment), so a batch that Spark replays after a
crash is detected and skipped. Consecutive small segments are compacted, which keeps the segment
count logarithmic. The catalog table always points to the active segments.

Every constructor takes ``template_df``: a batch or streaming DataFrame with the table's schema.
"""

import re
import time
from collections import deque
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from moodwire import storage, tables
from moodwire.streaming.target import Target, for_each_batch

BATCH_ID = "batch_id"
SEGMENT_NAME = re.compile(r"batches-(\d+)-(\d+)-\w+")
SEGMENTS_PER_COMPACTION = 8
# Compaction rounds segment sizes up to SMALL_BYTES and never rewrites segments above FULL_BYTES.
SMALL_BYTES = 4 * 2**20
FULL_BYTES = 64 * 2**30
# How long superseded segments are retained so that in-flight queries can finish reading them.
GRACE_SECONDS = 3_600


class Segment(NamedTuple):
    """A directory ``name`` containing batches ``first`` through ``last``, inclusive."""

    first: int
    last: int
    name: str


def list_active_segments(spark: SparkSession, rows_path: str) -> list[Segment]:
    """Return committed segments not superseded by a wider batch range, oldest first."""
    matches = filter(
        None, map(SEGMENT_NAME.fullmatch, storage.list_dir(spark, rows_path))
    )
    segments = [Segment(int(match[1]), int(match[2]), match[0]) for match in matches]
    active: list[Segment] = []
    for segment in sorted(segments, key=lambda s: (s.first, -s.last, s.name)):
        is_superseded = active and segment.first <= active[-1].last
        if not is_superseded and storage.is_complete(
            spark, f"{rows_path}/{segment.name}"
        ):
            active.append(segment)
    return active


def read_table_from_path(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table in a job's ``folder`` without requiring a catalog entry."""
    path = Target("unnamed", folder).rows_path
    return spark.read.parquet(
        *(f"{path}/{s.name}" for s in list_active_segments(spark, path))
    )


def append_to_table(
    stream: DataFrame, target: Target, *cluster_by: str
) -> StreamingQuery:
    """Append a stream to the target table with exactly-once semantics."""
    return for_each_batch(
        stream, target, AppendTable(target, stream, *cluster_by).write
    )


class _SegmentTable:
    def __init__(self, target: Target, template_df: DataFrame):
        self._spark = template_df.sparkSession
        self._table = target.table
        self._schema = template_df.schema
        self._path = storage.qualify_path(self._spark, target.rows_path)
        self._segments = list_active_segments(self._spark, self._path)
        self._written: dict[str, storage.OwnFolder] = {}
        self._replaced: deque[tuple[float, storage.OwnFolder]] = deque()
        target.check_name(self._spark)
        columns_ddl = ", ".join(
            f"`{name}` {dtype}" for name, dtype in template_df.dtypes
        )
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} ({columns_ddl}) USING parquet LOCATION :path",
            args={"path": f"{self._path}/none"},
        )
        if self._segments:
            self._publish()

    def read(self) -> DataFrame:
        """Read all rows from the active segments."""
        return self._read(self._segments)

    def _read(self, segments: Sequence[Segment]) -> DataFrame:
        if not segments:
            return tables.create_empty_df(self._spark, self._schema)
        paths = (f"{self._path}/{segment.name}" for segment in segments)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _holds(self, batch_id: int) -> bool:
        return bool(self._segments) and batch_id <= self._segments[-1].last

    def _store(self, rows: DataFrame, first_batch_id: int, last_batch_id: int) -> None:
        """Write a new segment that supersedes all segments from ``first_batch_id`` onward."""
        folder = storage.OwnFolder(
            rows, self._path, f"batches-{first_batch_id}-{last_batch_id}"
        )
        self._written[folder.name] = folder
        superseded = [
            segment.name
            for segment in self._segments
            if segment.first >= first_batch_id
        ]
        self._segments = [
            segment for segment in self._segments if segment.first < first_batch_id
        ]
        self._segments.append(Segment(first_batch_id, last_batch_id, folder.name))
        self._publish()
        self._tidy(superseded)

    def _publish(self) -> None:
        """Expose all active segments to readers atomically by updating the table location."""
        segment_names = ",".join(segment.name for segment in self._segments)
        self._spark.sql(
            f"ALTER TABLE {self._table} SET LOCATION :path",
            args={"path": f"{self._path}/{{{segment_names}}}"},
        )

    def _tidy(self, superseded: list[str]) -> None:
        """Delete superseded segments after the grace period, but only those this run wrote."""
        now = time.monotonic()
        self._replaced += [
            (now, self._written.pop(n)) for n in superseded if n in self._written
        ]
        while self._replaced and now - self._replaced[0][0] >= GRACE_SECONDS:
            self._replaced.popleft()[1].remove()


class AppendTable(_SegmentTable):
    """An append-only table that tags each row with its ``batch_id``.

    Files are clustered by the ``cluster_by`` columns, so filters on them can skip most files.
    """

    def __init__(self, target: Target, template_df: DataFrame, *cluster_by: str):
        super().__init__(target, _with_batch_id(template_df, 0))
        self._cluster_by = cluster_by

    def write(
        self,
        rows: DataFrame,
        batch_id: int,
        compact_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Write a batch idempotently, applying ``compact_fn``, if given, during compaction."""
        if self._holds(batch_id):
            return
        if segments := self._due_for_compaction():
            df = self._read(segments)
            self._store(
                self._arranged(compact_fn(df) if compact_fn else df),
                segments[0].first,
                segments[-1].last,
            )
        self._store(self._arranged(_with_batch_id(rows, batch_id)), batch_id, batch_id)

    def last_batch(self) -> DataFrame:
        """Read the latest batch, which is always in its own uncompacted segment."""
        return self._read(self._segments[-1:])

    def before(self, batch_id: int) -> DataFrame:
        """Read all batches before ``batch_id``, whether or not that batch has been written."""
        return self._read([s for s in self._segments if s.last < batch_id]).drop(
            BATCH_ID
        )

    def _due_for_compaction(self) -> list[Segment]:
        """Select the latest segments to compact, stopping at one too large to justify a rewrite."""
        if len(self._segments) < SEGMENTS_PER_COMPACTION:
            return []
        candidates, total_size = [], 0
        for segment in reversed(self._segments):
            size = max(
                storage.size(self._spark, f"{self._path}/{segment.name}"), SMALL_BYTES
            )
            if size > FULL_BYTES or (candidates and size > 2 * total_size):
                break
            candidates.insert(0, segment)
            total_size += size
        return candidates if len(candidates) >= SEGMENTS_PER_COMPACTION else []

    def _arranged(self, rows: DataFrame) -> DataFrame:
        rebalanced_df = rows.hint("rebalance", *self._cluster_by)
        return (
            rebalanced_df.sortWithinPartitions(*self._cluster_by)
            if self._cluster_by
            else rebalanced_df
        )


class AggregateTable:
    """A view that merges the per-batch partial aggregates in ``<table>_parts`` to one row per key.

    ``aggregations`` maps each non-key column to a SQL aggregate, which must be able to re-aggregate
    its own output. Compaction also applies them, keeping the parts table about as large as the view.
    """

    def __init__(
        self,
        target: Target,
        template_df: DataFrame,
        keys: Sequence[str],
        aggregations: Mapping[str, str],
    ):
        parts_target = target.beside("parts")
        self._parts = AppendTable(parts_target, template_df)
        self._keys = keys
        self._folds = [f"{expr} AS {name}" for name, expr in aggregations.items()]
        template_df.sparkSession.sql(
            f"CREATE OR REPLACE VIEW {target.table} AS SELECT {', '.join([*keys, *self._folds])} "
            f"FROM {parts_target.table} GROUP BY {', '.join(keys)}"
        )

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Aggregate a batch, which may have multiple rows per key, into the table."""
        self._parts.write(
            self._fold(_with_batch_id(rows, batch_id)), batch_id, self._fold
        )

    def _fold(self, rows: DataFrame) -> DataFrame:
        agg_exprs = map(F.expr, [*self._folds, f"max({BATCH_ID}) AS {BATCH_ID}"])
        return rows.groupBy(*self._keys).agg(*agg_exprs)


class SnapshotTable(_SegmentTable):
    """A small table that is fully overwritten by each batch."""

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Overwrite the table with ``rows``, which may be derived from ``read()``."""
        if not self._holds(batch_id):
            self._store(rows, 0, batch_id)


def _with_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.withColumn(BATCH_ID, lit(batch_id).cast("bigint"))
