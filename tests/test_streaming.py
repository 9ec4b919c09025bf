"""Tests for streaming jobs on handwritten micro-batches, with a simulated crash after each."""

import random
import re
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql.functions import timestamp_micros, unix_micros

from moodwire.sources.datasets import (
    LABELLED,
    MESSAGES,
    PREDICTIONS,
    QUEUE,
    RESPONSES,
    SEARCHES,
)
from moodwire.streaming import (
    expiry,
    feedback,
    monitors,
    scoring,
    service,
    titles,
    topic,
)
from moodwire.streaming.admission import (
    POSITION_COLUMNS,
    QUARANTINE,
    Intake,
    Mode,
    store_headlines,
)
from moodwire.streaming.target import STATE_DEFAULTS, Target
from tests.support import (
    START,
    Inbox,
    at,
    data_files,
    final_plan,
    delete_last_commit,
    make_df,
    headline,
    message,
    response,
    rows,
    run_with_crashes,
)


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda dataset: Inbox(spark, dataset, tmp_path)


def test_keeps_first_occurrence_of_each_title(spark, inbox, target):
    polls = inbox(RESPONSES)
    batches = [
        [response(2, "b", "a"), response(1, " ", " a", "a")],
        [response(3, "c", status=500)],
        [response(4, "b ", "c")],
    ]

    def start_query():
        return store_headlines(Intake(), polls.stream, target)

    run_with_crashes(start_query, target, polls, batches)

    stored_rows = rows(target.read(spark), "title", *POSITION_COLUMNS)
    assert stored_rows == [(" a", 1, 1), ("b", 2, 0), ("c", 4, 1)]
    quarantine_df = target.beside(QUARANTINE).read(spark)
    assert rows(quarantine_df, "input_id", "problem") == [(3, "http_error")]


def test_state_stores_only_keys_and_counts_aggregated_before_shuffle(
    spark, inbox, tmp_path
):
    polls = inbox(RESPONSES)
    target = Target("keys_only", f"{tmp_path}/table")
    article = {"title": "a", "description": "lengthy"}
    polls.add([response(1, *[article] * 9), response(2, article, status=500)])

    query = store_headlines(Intake(), polls.stream, target)
    query.awaitTermination()

    state_df = spark.read.format("statestore").load(target.progress_path)
    assert rows(state_df, "key.title_key", "value.*") == [("a", 9), (None, 1)]
    assert "lengthy" not in str(state_df.collect())
    plan = query._jsq.explainInternal(False)
    assert "partial_count" in plan.split("Exchange")[1]
    assert not re.search("Python|Arrow|timestamp\\(", plan)


def test_redeliveries_are_counted_without_reparsing(spark, inbox, target):
    messages = inbox(MESSAGES)
    messages.add([message(0, offset, b'{"title": "a"}') for offset in (1, 1, 2)])

    query = store_headlines(
        Intake(Mode.TOPIC, distinct_titles=False), messages.stream, target
    )
    query.awaitTermination()

    assert rows(target.read(spark), "input_id", "title") == [(1, "a"), (2, "a")]
    # Each parse hashes its input once, so the number of sha1 calls equals the number of parses.
    assert query._jsq.explainInternal(False).count("sha1(") == 1


def test_restart_recovers_table_dropped_from_catalog(spark, inbox, target):
    polls = inbox(RESPONSES)
    polls.add([response(1, "a")])
    store_headlines(Intake(), polls.stream, target).awaitTermination()

    spark.sql(f"DROP TABLE {target.table}")
    polls.add([response(2, "a", "b")])
    store_headlines(Intake(), polls.stream, target).awaitTermination()

    assert rows(target.read(spark), "title", "input_id") == [("a", 1), ("b", 2)]
    assert all(spark.conf.get(key, None) is None for key in STATE_DEFAULTS)
    with pytest.raises(ValueError, match="is taken"):
        store_headlines(
            Intake(), polls.stream, replace(target, folder=f"{target.folder}-other")
        )


def test_rejects_sql_injection_in_table_name():
    with pytest.raises(ValueError, match="not a plain table name"):
        Target("a; DROP TABLE b", "folder")


def test_queue_scoring_writes_exactly_once_and_skips_empty_batches(
    spark, inbox, model, target
):
    queue = inbox(QUEUE)

    def start_query():
        return scoring.score_queue(queue.stream, model, target)

    run_with_crashes(start_query, target, queue, [[]])
    assert data_files(target.rows_path) == {}
    assert target.read(spark).isEmpty()

    negative_headline = headline(
        2, "sinks", description="soars soars", published_raw="2024-03-09 00:00:00"
    )
    run_with_crashes(
        start_query, target, queue, [[headline(1, "soars", 0)], [negative_headline]]
    )

    stored_rows = rows(
        target.read(spark), "seq", "prediction", "published_at", "utc_day"
    )
    assert stored_rows == [(1, 1, None, START.date()), (2, 0, START, None)]


def test_new_model_does_not_rescore_written_batch(spark, inbox, model, target):
    queue = inbox(QUEUE)
    queue.add([headline(1, "soars", 0)])
    scoring.score_queue(queue.stream, model, target, model_version=1).awaitTermination()
    delete_last_commit(target)
    spark.sql(f"DROP TABLE {target.table}")

    queue.add([headline(2, "soars", 1)])
    always_negative_model = replace(model, intercept=-1_000.0)
    scoring.score_queue(
        queue.stream, always_negative_model, target, model_version=2
    ).awaitTermination()

    assert rows(target.read(spark), "seq", "model_version", "prediction") == [
        (1, 1, 1),
        (2, 2, 0),
    ]


def test_topic_scoring_drops_redeliveries_but_keeps_corrupt_messages(
    spark, inbox, model, target
):
    messages = inbox(MESSAGES)
    valid_message = message(0, 1, b'{"title": "soars"}')
    # The malformed payload is synthetic.
    batches = [
        [valid_message] * 50 + [message(0, 2, b"\xff")],
        [valid_message, message(1, 1, b"{}", "staging")],
    ]

    def start_query():
        config = Intake(Mode.TOPIC, distinct_titles=False)
        return service.start(config, messages.stream, model, target)

    run_with_crashes(start_query, target, messages, batches)

    stored_rows = rows(target.read(spark), "seq", "input_id", "title", "corrupt")
    assert stored_rows == [(1, 1, "soars", False), (2, 2, None, True)]
    assert rows(service.read_panels(spark, target), "recency", "seq") == [
        (1, 2),
        (2, 1),
    ]


def test_starting_offsets_are_fixed_on_first_run(spark, inbox, target):
    messages = inbox(MESSAGES)

    def start_query():
        existing_df = spark.read.parquet(str(messages.folder))
        return topic.consume_from(
            messages.stream, topic.get_latest_offsets(existing_df, at(days=9)), target
        )

    old_messages = [message(0, 1, None), message(0, 2, None)]
    downtime_messages = [message(0, 3, None)]
    run_with_crashes(
        start_query,
        target,
        messages,
        [old_messages, [*old_messages, *downtime_messages, message(1, 1, None)]],
    )

    assert rows(target.read(spark), "msg_partition", "msg_offset") == [(0, 3), (1, 1)]


def test_deduplicates_titles_across_merged_streams(spark, inbox, target):
    queue = inbox(QUEUE)
    predictions = inbox(PREDICTIONS)

    def start_query():
        return titles.merge_distinct(
            {"queue": queue.stream, "other": predictions.stream}, target
        )

    run_with_crashes(
        start_query, target, queue, [[headline(1, " a"), headline(2, None)]]
    )
    run_with_crashes(
        start_query, target, predictions, [[headline(1, "a "), headline(2, "A")]]
    )

    assert rows(target.read(spark), "title", "channel") == [
        (" a", "queue"),
        ("A", "other"),
    ]


def test_late_rows_update_title_registry(spark, inbox, target):
    queue = inbox(QUEUE)
    batches = [
        [headline(5, "a", 5, source="Wire"), headline(6, "b"), headline(1, "a")],
        [headline(7, " a", 1), headline(8, "a", 9, source="Post")],
    ]

    run_with_crashes(
        lambda: titles.maintain_registry(queue.stream, target), target, queue, batches
    )

    assert rows(target.read(spark)) == [
        ("a", 4, at(hours=1), at(hours=9), 7, None),
        ("b", 1, None, None, 6, None),
    ]


def test_title_is_reemitted_at_ttl_and_expired_state_is_evicted(
    spark, inbox, target, monkeypatch
):
    monkeypatch.setattr("moodwire.streaming.batch_tables.SEGMENTS_PER_COMPACTION", 2)
    queue = inbox(QUEUE)
    batches = [
        [headline(1, "a", 0), headline(2, "b", 1), headline(3, "a", 23)],
        [headline(4, "untimed")],
        [
            headline(5, "a", 24),
            headline(6, "b", 24),
            headline(7, "a", 47),
            headline(8, "a", 48),
        ],
        [headline(9, "a", 49)],
    ]

    run_with_crashes(
        lambda: expiry.deduplicate_with_ttl(queue.stream, target),
        target,
        queue,
        batches,
    )

    assert rows(target.read(spark), "seq") == [(1,), (2,), (5,), (8,)]
    state_df = target.beside("suppressed").read(spark)
    assert rows(state_df, "title_key", timestamp_micros("until")) == [
        ("a", at(hours=72))
    ]


@pytest.mark.parametrize("candidates", [1, 4])
def test_ttl_deduplication_is_exact_with_few_candidates_per_pass(spark, candidates):
    rng = random.Random(5)
    records = [
        (at(hours=rng.randrange(130)), seq, rng.choice("aaaaaabbc"))
        for seq in range(200)
    ]
    expiry_by_key, expected = {"a": at(hours=5)}, []
    suppressed_df = make_df(
        spark, "title_key string, until timestamp", expiry_by_key.items()
    )
    for ingested_at, seq, key in sorted(records):
        if ingested_at >= expiry_by_key.get(key, ingested_at):
            expiry_by_key[key] = ingested_at + timedelta(days=1)
            expected.append((seq,))
    schema = "ingested_at timestamp, seq bigint, title_key string, title string, source string"

    unsuppressed_df = expiry.select_unsuppressed_rows(
        make_df(spark, f"{schema}, url string", records),
        suppressed_df.withColumn("until", unix_micros("until")),
        span=86_400_000_000,
        candidates=candidates,
    )

    assert rows(unsuppressed_df, "seq") == sorted(expected)


def test_recent_predictions_handles_late_and_duplicate_rows(spark, inbox, target):
    predictions = inbox(PREDICTIONS)
    records = [
        headline(seq, "t", seq, prediction=int(seq >= 290)) for seq in range(300)
    ]
    batches = [records[::2] + records[-1:] * 300, [], records[::-1]]

    run_with_crashes(
        lambda: monitors.maintain_recent_predictions(predictions.stream, target),
        target,
        predictions,
        batches,
    )

    expected = [(n, 300 - n, 10 if n <= 10 else 190) for n in range(1, 201)]
    assert rows(target.read(spark), "recency", "seq", "sentiment_cnt") == expected


def test_late_rows_update_sliding_windows_exactly_once(spark, inbox, target):
    predictions = inbox(PREDICTIONS)
    duplicated_row = headline(1, "t", 1, prediction=1)
    batches = [
        [duplicated_row, headline(2, "t", 9_000), headline(3, "t")],
        [duplicated_row, headline(4, "t", 0.5)],
    ]

    def start_query():
        return monitors.maintain_sliding_counts(predictions.stream, target)

    run_with_crashes(start_query, target, predictions, batches)

    counts = [(0, 1), (0, 1), (1, 1), (1, 1), (1, 0), (1, 0)]
    expected = [
        (at(minutes=15 * n), "", *pair) for n, pair in enumerate(counts, start=-1)
    ]
    assert rows(target.read(spark))[:-4] == expected


def test_alerts_are_deduplicated(spark, inbox, target):
    predictions = inbox(PREDICTIONS)
    searches_df = make_df(spark, SEARCHES.schema, [(1, "Ferry", "de"), (2, None, None)])
    batches = [
        [
            headline(1, "ferry", prediction=1),
            headline(3, "ferry"),
            headline(2, " ferry"),
        ],
        [headline(4, "ferry"), headline(5, "ferry sinks"), headline(6, "ferryman")],
    ]

    def start_query():
        return monitors.emit_negative_alerts(predictions.stream, searches_df, target)

    run_with_crashes(start_query, target, predictions, batches)

    alerts = rows(target.read(spark), "feed_id", "title_key", "seq")
    assert alerts == [(1, "ferry", 2), (1, "ferry sinks", 5)]


def test_label_matches_latest_prediction_regardless_of_arrival_order(
    spark, inbox, target
):
    predictions = inbox(PREDICTIONS)
    labelled = inbox(LABELLED)
    labels = [(1, "a", 72), (2, "a", 73), (3, "b", 50), (4, "c", 10), (5, "c", 9)]
    labelled.add(
        [(n, text, "Positive", None, at(hours=hours)) for n, text, hours in labels]
    )
    batches = [
        [
            headline(10, "a", 0, prediction=1),
            headline(11, "b", 20),
            headline(12, "c", 10),
        ],
        [
            headline(13, "b", 49, prediction=1),
            headline(14, "b", 51),
            headline(9, "c", 10),
        ],
    ]

    def start_query():
        return feedback.match_labels(predictions.stream, labelled.stream, target)

    run_with_crashes(start_query, target, predictions, batches)
    labelled.add([(6, "b", "Negative", None, at(hours=100))])
    start_query().awaitTermination()

    matches = rows(target.read(spark), "example_id", "seq", "correct")
    assert matches == [(1, 10, True), (3, 13, True), (4, 12, False), (6, 14, True)]


def test_batch_reads_only_join_candidates_from_journal(spark, tmp_path):
    horizon_micros = feedback.HORIZON // timedelta(microseconds=1)

    def make_events_df(predictions, labels):
        label_rows = [
            (n, text, "Positive", None, at(hours=hours)) for n, text, hours in labels
        ]
        input_dfs = make_df(spark, PREDICTIONS.schema, predictions), make_df(
            spark, LABELLED.schema, label_rows
        )
        return feedback.as_events(*input_dfs, horizon_micros)

    history = [headline(n, title, n) for n in range(500) for title in ("hot", "other")]
    make_events_df(history, [(1, "hot", 100), (2, "hot", 510)]).write.parquet(
        f"{tmp_path}/journal"
    )
    batch_df = make_events_df([headline(900, "hot", 505)], [(3, "hot", 499)])

    candidates_df = feedback.possible_partners(
        spark.read.parquet(f"{tmp_path}/journal"), batch_df, horizon_micros
    )

    assert rows(candidates_df, "is_label", "id") == [(False, 499), (True, 2)]
    assert re.search(r"PushedFilters: .*Or\(.*In\(period", final_plan(candidates_df))
