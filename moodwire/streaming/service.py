"""End-to-end streaming pipeline from provider responses or topic messages to a live dashboard.

In every mode, the output table uses the stored predictions schema, so all reports can run on it.
Each batch also updates the small dashboard snapshot in ``<table>_panels``. A refresh reads only
that snapshot, regardless of how long the service has been running.
"""

import time
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from moodwire import tables
from moodwire.model.classifier import SentimentModel
from moodwire.model.predictions import predict
from moodwire.operators import dashboard
from moodwire.streaming.admission import POSITION_COLUMNS, Intake
from moodwire.streaming.batch_tables import AppendTable, SnapshotTable
from moodwire.streaming.target import Target

PANELS = "panels"
REFRESH_SECONDS = 3.0
SHORTEST_WAIT_SECONDS = 0.01


class ServedTable:
    """A predictions table and its dashboard panels, optionally maintained per ``group``."""

    def __init__(
        self, target: Target, template_df: DataFrame, group: str | None = None
    ):
        self._columns = template_df.columns
        self._panels_of = (
            partial(dashboard.panels_by, group=group) if group else dashboard.panels
        )
        self._predictions = AppendTable(target, template_df, tables.DAY_COLUMN)
        empty_df = tables.create_empty_df(template_df.sparkSession, template_df.schema)
        self._panels = SnapshotTable(target.beside(PANELS), self._panels_of(empty_df))

    def write(self, predictions: DataFrame, batch_id: int) -> None:
        """Append a batch and update the panels.

        The batch is read back from the table, so the panels never show uncommitted rows.
        """
        self._predictions.write(predictions, batch_id)
        batch_df = self._predictions.last_batch()
        panels_df = self._panels.read()
        candidates = batch_df.select(*self._columns).union(
            panels_df.select(*self._columns)
        )
        self._panels.write(self._panels_of(candidates), batch_id)

    def next_seq(self) -> int:
        """Return the latest batch's maximum ``seq`` plus one."""
        return (self._predictions.last_batch().agg(F.max("seq")).first()[0] or 0) + 1


def start(
    config: Intake, stream: DataFrame, model: SentimentModel, target: Target
) -> StreamingQuery:
    """Score and store ingested headlines. ``seq`` increases in arrival order but may have gaps."""

    def score_headlines(headlines: DataFrame) -> DataFrame:
        flagged_df = headlines.withColumn("corrupt", col("problem").isNotNull())
        return predict(
            flagged_df, model, "seq", *POSITION_COLUMNS, "feed_id", "lang", "corrupt"
        )

    input_df = config.arrivals(stream).drop("description")
    template_df = score_headlines(input_df.withColumn("seq", lit(0).cast("bigint")))
    table = ServedTable(
        target, template_df, None if config.searches is None else "feed_id"
    )

    def write_batch(headlines: DataFrame, batch_id: int) -> None:
        seq = monotonically_increasing_id() + table.next_seq()
        sorted_df = headlines.orderBy("arrival", "feed_id").withColumn("seq", seq)
        table.write(score_headlines(sorted_df), batch_id)

    return config.admit(input_df, target, write_batch)


def read_panels(spark: SparkSession, target: Target) -> DataFrame:
    """Read the current snapshot of both dashboard panels."""
    return target.beside(PANELS).read(spark)


def watch_panels(
    spark: SparkSession,
    target: Target,
    query: StreamingQuery,
    seconds: float = REFRESH_SECONDS,
) -> Iterator[DataFrame]:
    """Yield the panels at a fixed interval while ``query`` runs, and once after it terminates.

    If the query fails, its error is raised here.
    """
    terminated = False
    while True:
        next_refresh = time.monotonic() + seconds
        yield read_panels(spark, target)
        if terminated:
            return
        terminated = query.awaitTermination(
            max(next_refresh - time.monotonic(), SHORTEST_WAIT_SECONDS)
        )
