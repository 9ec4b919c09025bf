"""Test that a monitor's per-batch cost depends on the rows changed, not on prior batch count."""

import os
from collections import defaultdict
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from moodwire.session import SHUFFLE_PARTITIONS
from moodwire.sources.datasets import LABELLED, PREDICTIONS, QUEUE
from moodwire.streaming import batch_tables, expiry, feedback, monitors, titles
from moodwire.streaming.target import Target
from tests.support import arrow_table, at, headline, rows, settings

NUM_BATCHES = 12
SEGMENTS_PER_COMPACTION = 3
# These initial batches cover two of the five compactions.
EARLY_BATCHES = 6
HOURS_PER_BATCH = 12
TITLES = ("ferry", "harbour", "rail")


def make_stream(spark, dataset, base_dir, make_record):
    """Create a file stream with one ``make_record(number, title, hours)`` per title per batch."""
    source_dir = base_dir / dataset.name
    source_dir.mkdir()
    for batch_id in range(NUM_BATCHES):
        numbered_titles = enumerate(TITLES, start=batch_id * len(TITLES))
        records = [
            make_record(number, title, batch_id * HOURS_PER_BATCH)
            for number, title in numbered_titles
        ]
        path = source_dir / f"{batch_id}.parquet"
        pq.write_table(arrow_table(dataset.schema, records), path)
        os.utime(path, (batch_id + 1, batch_id + 1))
    return dataset.watch(spark, str(source_dir), maxFilesPerTrigger="1")


def judgement(number, title, hours):
    return number, title, "Positive", "en", at(hours=hours + 1)


def count_segment_rows(table, segments):
    segment_dirs = (
        Path(urlparse(table._path).path, segment.name) for segment in segments
    )
    return sum(
        pq.read_metadata(file).num_rows
        for path in segment_dirs
        for file in path.glob("*.parquet")
    )


@pytest.fixture(scope="module")
def costs(spark, tmp_path_factory):
    """Run the monitors concurrently and return row counts by (table, measure), then batch ID."""
    base_dir = tmp_path_factory.mktemp("monitors")
    row_counts = defaultdict(dict)
    original_write = batch_tables.AppendTable.write
    original_possible_partners = feedback.possible_partners

    def spy_write(table, batch_df, batch_id, *args):
        original_write(table, batch_df, batch_id, *args)
        row_counts[table._table, "written"][batch_id] = count_segment_rows(
            table, table._segments[-1:]
        )
        row_counts[table._table, "held"][batch_id] = count_segment_rows(
            table, table._segments
        )

    def spy_possible_partners(*args):
        candidates_df = original_possible_partners(*args)
        counts = row_counts["feedback_journal", "fetched"]
        counts[len(counts)] = candidates_df.count()
        return candidates_df

    def make_target(name):
        return Target(name, str(base_dir / name))

    queue_stream = make_stream(spark, QUEUE, base_dir, headline)
    prediction_stream = make_stream(spark, PREDICTIONS, base_dir, headline)
    label_stream = make_stream(spark, LABELLED, base_dir, judgement)
    with pytest.MonkeyPatch.context() as patch, settings(
        spark, {SHUFFLE_PARTITIONS: "1"}
    ):
        patch.setattr(batch_tables, "SEGMENTS_PER_COMPACTION", SEGMENTS_PER_COMPACTION)
        patch.setattr(batch_tables.AppendTable, "write", spy_write)
        patch.setattr(feedback, "possible_partners", spy_possible_partners)
        queries = [
            titles.maintain_registry(queue_stream, make_target("registry")),
            expiry.deduplicate_with_ttl(queue_stream, make_target("expiry")),
            monitors.maintain_sliding_counts(
                prediction_stream, make_target("sliding"), "1000 days", "500 days"
            ),
            feedback.match_labels(
                prediction_stream, label_stream, make_target("feedback")
            ),
        ]
        for query in queries:
            query.awaitTermination()
    return row_counts


@pytest.mark.parametrize(
    ("table", "measure"),
    [
        ("registry_parts", "written"),
        ("registry_parts", "held"),
        ("sliding_parts", "written"),
        ("sliding_parts", "held"),
        ("expiry", "written"),
        ("expiry_suppressed", "written"),
        ("expiry_suppressed", "held"),
        ("feedback_parts", "written"),
        ("feedback_journal", "written"),
        ("feedback_journal", "fetched"),
    ],
)
def test_rows_processed_per_batch_stay_bounded(costs, table, measure):
    counts = [costs[table, measure][batch_id] for batch_id in range(NUM_BATCHES)]

    assert 0 < max(counts[EARLY_BATCHES:]) <= max(counts[:EARLY_BATCHES])


@pytest.mark.usefixtures("costs")
def test_results_are_complete_after_all_batches(spark):
    seqs = range(NUM_BATCHES * len(TITLES))
    first_seqs_per_day = [(seq,) for seq in seqs if seq // len(TITLES) % 2 == 0]

    assert rows(spark.table("registry"), "title_key", "sightings") == [
        (t, NUM_BATCHES) for t in TITLES
    ]
    assert rows(spark.table("expiry"), "seq") == first_seqs_per_day
    assert rows(spark.table("sliding"), "negatives") == [(len(seqs),)] * 2
    assert rows(spark.table("feedback"), "example_id", "seq") == [(n, n) for n in seqs]
