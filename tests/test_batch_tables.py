"""Test that a streaming table's read cost does not grow with the number of batches."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from moodwire.functions.times import utc_day
from moodwire.sources.datasets import PREDICTIONS
from moodwire.streaming import batch_tables, service
from moodwire.streaming.batch_tables import (
    AppendTable,
    AggregateTable,
    read_table_from_path,
)
from tests.support import data_files, make_df, headline, rows


@pytest.fixture
def eager_compaction(monkeypatch):
    monkeypatch.setattr(batch_tables, "SEGMENTS_PER_COMPACTION", 3)
    monkeypatch.setattr(batch_tables, "GRACE_SECONDS", 0)


def test_refresh_reads_same_file_count_after_3_and_2000_batches(spark, target):
    def make_batch(batch_id):
        predictions_df = make_df(
            spark, PREDICTIONS.schema, [headline(batch_id, "t", batch_id)]
        )
        return predictions_df.select("*", utc_day("ingested_at"))

    table = service.ServedTable(target, make_batch(0))
    for batch_id in range(3):
        table.write(make_batch(batch_id), batch_id)
    initial_files = service.read_panels(spark, target).inputFiles()
    # Copy the intermediate snapshots to simulate a service that never cleaned up old ones.
    (snapshot,) = Path(target.beside(service.PANELS).rows_path).glob("batches-0-2-*")
    for batch_id in range(3, 1_999):
        shutil.copytree(snapshot, snapshot.with_name(f"batches-0-{batch_id}-copy"))

    service.ServedTable(target, make_batch(0)).write(make_batch(1_999), 1_999)

    panels_df = service.read_panels(spark, target)
    assert len(panels_df.inputFiles()) == len(initial_files) == 1
    assert rows(panels_df, "recency", "seq") == [(1, 1_999), (2, 2), (3, 1), (4, 0)]


def test_compaction_bounds_aggregate_table_size(spark, target):
    votes_df = spark.range(0, 10, numPartitions=1).withColumn(
        "votes", lit(1).cast("bigint")
    )
    table = AggregateTable(target, votes_df, ["id"], {"votes": "sum(votes)"})
    file_counts = []

    for batch_id in range(50):
        table.write(votes_df, batch_id)
        file_counts.append(len(spark.table(target.beside("parts").table).inputFiles()))

    assert (
        max(file_counts)
        == max(file_counts[:10])
        == batch_tables.SEGMENTS_PER_COMPACTION
    )
    assert target.beside("parts").read(spark).count() == 10 * file_counts[-1]
    assert rows(target.read(spark)) == [(key, 50) for key in range(10)]


def test_batch_replay_is_idempotent_after_compaction(spark, target, eager_compaction):
    table = AppendTable(target, spark.range(0))
    for batch_id in range(4):
        table.write(spark.range(batch_id, batch_id + 1), batch_id)
    files = data_files(target.folder)

    restarted_table = AppendTable(target, spark.range(0))
    for batch_id in (1, 3):
        restarted_table.write(spark.range(batch_id, batch_id + 1), batch_id)

    assert len(files) == 2
    assert data_files(target.folder) == files
    assert rows(target.read(spark)) == [(batch_id, batch_id) for batch_id in range(4)]


def test_ignores_incomplete_segments_and_retains_segments_from_previous_runs(
    spark, target, eager_compaction
):
    AppendTable(target, spark.range(0)).write(spark.range(1), 0)
    (first_segment,) = Path(target.rows_path).iterdir()
    ignore_success_marker = shutil.ignore_patterns("*_SUCCESS*")
    shutil.copytree(
        first_segment,
        first_segment.with_name("batches-0-5-cut"),
        ignore=ignore_success_marker,
    )
    existing_files = data_files(target.folder)

    table = AppendTable(target, spark.range(0))
    for batch_id in range(1, 4):
        table.write(spark.range(batch_id, batch_id + 1), batch_id)

    assert existing_files.items() <= data_files(target.folder).items()
    assert rows(read_table_from_path(spark, target.folder), "id") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]
