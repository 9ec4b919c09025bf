"""Compare streaming jobs with batch jobs where the expected results cannot be expressed in SQL."""

import threading
from collections import Counter

import pytest
from pyspark.sql.functions import col
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

from moodwire import tables
from moodwire.functions.sentiment import p_positive
from moodwire.model.predictions import flat_columns, predict, predict_queue
from moodwire.plans import ingest, inputs, reports, serving, streams
from moodwire.sources import broker
from moodwire.sources.datasets import MESSAGES, PREDICTIONS, QUEUE, SEARCHES
from moodwire.sources.messages import POSITION, deduplicate_messages
from moodwire.streaming import service
from moodwire.streaming.batch_tables import read_table_from_path
from tests import by_hand
from tests.by_hand import title_key
from tests.support import data_files, collect_dicts, rows, stored

HEADLINE_COLUMNS = ("title", "source", "url", "published_at", "ingested_at")


def test_streaming_queue_predictions_match_batch(spark, sample_dir, trained_dir):
    streamed_df = streams.queue_stream_predictions(spark, sample_dir, trained_dir)

    model = inputs.get_or_create_serving_model(spark, sample_dir, trained_dir)
    batch_df = predict_queue(QUEUE.read(spark, sample_dir), model)
    assert rows(streamed_df) == rows(batch_df, "seq", *flat_columns())
    by_hand.assert_consistent_scores(collect_dicts(streamed_df), sample_dir)


@pytest.mark.parametrize(
    "job", [streams.topic_stream_predictions, serving.live_topic_subscription]
)
def test_streaming_topic_predictions_match_batch(spark, awkward_dir, trained_dir, job):
    streamed_df = job(spark, awkward_dir, trained_dir)

    model = inputs.get_or_create_serving_model(spark, awkward_dir, trained_dir)
    decoded_df = ingest.decode_topic_messages(spark, awkward_dir)
    batch_df = predict(decoded_df, model, *POSITION, "corrupt")
    assert rows(streamed_df) == rows(batch_df, *POSITION, *flat_columns(), "corrupt")


def test_subscription_forwards_kafka_options_and_drains_before_stopping(
    spark, sample_dir, trained_dir, monkeypatch
):
    class FakeKafkaReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.options = dict(options)

        def initialOffset(self):
            return {"sent": 0}

        def read(self, start):
            return iter(
                [] if start["sent"] else self.readBetweenOffsets(start, None)
            ), {"sent": 1}

        def readBetweenOffsets(self, start, end):
            title = f"{self.options['kafka.bootstrap.servers']} {self.options['startingoffsets']}"
            value = f'{{"title": "{title}"}}'.encode()
            return iter([(None, value, self.options["subscribe"], 3, 42, None)])

    class FakeKafkaConnector(DataSource):
        """Emit one message that echoes the source options. The server name is a placeholder."""

        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp"
            )

        def simpleStreamReader(self, schema):
            return FakeKafkaReader(self.options)

    spark.dataSource.register(FakeKafkaConnector)
    monkeypatch.setattr(broker, "CONNECTOR", FakeKafkaConnector.name())

    scored_df = serving.live_topic_subscription(
        spark,
        sample_dir,
        trained_dir,
        "broker.example:9092",
        "wire",
        stop_after_seconds=0.01,
    )

    assert rows(scored_df, *POSITION, "title") == [
        (3, 42, "broker.example:9092 latest")
    ]


def test_model_version_changes_at_cutover(spark, sample_dir, tmp_path):
    scored = collect_dicts(
        streams.stream_model_refresh(spark, sample_dir, str(tmp_path))
    )

    expected = [
        (
            row["seq"],
            2 if row["ingested_at"] and row["ingested_at"] >= inputs.CUTOVER else 1,
        )
        for row in stored(sample_dir, QUEUE)
    ]
    assert sorted((row["seq"], row["model_version"]) for row in scored) == sorted(
        expected
    )
    label_times = [
        row["labelled_at"] for row in by_hand.examples(sample_dir) if row["labelled_at"]
    ]
    for version, cutoff in ((1, streams.FIRST_TRAINING), (2, inputs.CUTOVER)):
        model_df = tables.read(spark, f"{tmp_path}/models/{version}")
        assert rows(model_df, "n_docs") == [
            (sum(time < cutoff for time in label_times),)
        ]
        version_rows = [row for row in scored if row["model_version"] == version]
        by_hand.assert_consistent_scores(version_rows, sample_dir, min_agreement=0.65)


def test_distinct_titles_emits_one_input_record_per_title(spark, awkward_dir):
    channels = {
        "queue": stored(awkward_dir, QUEUE),
        "topic": collect_dicts(ingest.decode_topic_messages(spark, awkward_dir)),
    }
    input_rows = {
        (title_key(row), channel, row["title"], row["source"], row["url"])
        for channel, records in channels.items()
        for row in filter(title_key, records)
    }

    emitted = rows(streams.stream_distinct_titles(spark, awkward_dir))

    assert [row[0] for row in emitted] == sorted({row[0] for row in input_rows})
    assert set(emitted) <= input_rows


def arrivals(spark, data_dir, mode):
    """Return the headlines for the given input mode in arrival order."""
    if mode == "topic":
        decoded_df = deduplicate_messages(MESSAGES.read(spark, data_dir))
        return collect_dicts(decoded_df.orderBy(*MESSAGES.arrival_order))
    articles_df = ingest.response_articles(spark, data_dir).orderBy(
        "response_id", "article_pos"
    )
    return collect_dicts(articles_df.withColumnRenamed("fetched_at", "ingested_at"))


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("mode", ["queue", "topic"])
def test_service_shows_latest_deduplicated_headlines(
    spark, request, trained_dir, mode, data
):
    data_dir = request.getfixturevalue(data)
    table_name = f"served_{mode}_{data}"
    input_rows = arrivals(spark, data_dir, mode)
    first_seen = by_hand.get_first_occurrences(
        {**row, "seq": index, "ingested_at": None}
        for index, row in enumerate(input_rows)
    )
    deduplicated = [
        input_rows[index] for index in sorted(row["seq"] for row in first_seen.values())
    ]
    latest_rows = sorted(
        deduplicated, key=lambda r: (r["ingested_at"] is not None, r["ingested_at"])
    )[::-1]

    dashboard_rows = collect_dicts(
        serving.serve_history(spark, data_dir, mode, table_name, trained_dir).sort(
            "recency"
        )
    )

    assert [[row[name] for name in HEADLINE_COLUMNS] for row in dashboard_rows] == [
        [row[name] for name in HEADLINE_COLUMNS] for row in latest_rows[:200]
    ]
    sentiment_counts = Counter(row["sentiment"] for row in dashboard_rows)
    for recency, row in enumerate(dashboard_rows, start=1):
        assert (row["recency"], row["listed"]) == (recency, recency <= 50)
        assert row["sentiment"] == (
            "Positive" if row["p_positive"] > 0.5 else "Negative"
        )
        assert row["sentiment_cnt"] == sentiment_counts[row["sentiment"]]
    served_df = spark.table(table_name)
    model = inputs.get_or_create_serving_model(spark, data_dir, trained_dir)
    assert list(dict(rows(served_df, "seq", "title")).values()) == [
        row["title"] for row in deduplicated
    ]
    assert rows(served_df, "seq", p_positive()) == rows(
        model.score(served_df), "seq", p_positive()
    )
    assert set(PREDICTIONS.read(spark, data_dir).dtypes) <= set(served_df.dtypes)


def test_reports_run_on_service_table_for_each_mode(spark, awkward_dir, trained_dir):
    result_df = serving.service_table_reports(spark, awkward_dir, trained_dir)

    report_rows = collect_dicts(result_df.orderBy("seq"))
    queue_rows, topic_rows = (
        [row for row in report_rows if row["stream_mode"] == m]
        for m in ("queue", "topic")
    )
    assert [
        (row["input_id"], row["input_pos"], row["title"]) for row in topic_rows
    ] == [
        (row["msg_offset"], row["msg_partition"], row["title"])
        for row in arrivals(spark, awkward_dir, "topic")
    ]
    polled_keys = set(map(title_key, arrivals(spark, awkward_dir, "queue"))) - {""}
    assert sorted(map(title_key, queue_rows)) == sorted(polled_keys)
    for mode_rows in (queue_rows, topic_rows):
        latest_rows = sorted(
            mode_rows, key=lambda r: (r["ingested_at"] is not None, r["ingested_at"])
        )[::-1]
        sentiment_counts = Counter(row["sentiment"] for row in latest_rows[:200])
        first_seen = list(by_hand.get_first_occurrences(mode_rows).values())
        for row in mode_rows:
            assert (row["listed"], row["kept"]) == (
                row in latest_rows[:50],
                row in first_seen,
            )
            assert row["flagged"] == (not title_key(row) or row["ingested_at"] is None)
            assert row["sentiment_cnt"] == sentiment_counts[row["sentiment"]]
    table_paths = [f"{trained_dir}/{mode}_table" for mode in ("queue", "topic")]
    assert (
        read_table_from_path(spark, table_paths[0]).dtypes
        == read_table_from_path(spark, table_paths[1]).dtypes
    )
    path_report_df = reports.latest_predictions(spark, "unread", table_paths[1])
    assert rows(path_report_df, "seq") == [
        (row["seq"],) for row in topic_rows if row["listed"]
    ]


def test_each_saved_search_has_independent_titles_and_panels(
    spark, awkward_dir, trained_dir
):
    articles = arrivals(spark, awkward_dir, "queue")
    expected = []
    for search in stored(awkward_dir, SEARCHES):
        first_seen = {}
        for row in filter(title_key, articles):
            article_terms = by_hand.terms(row["title"]) + by_hand.terms(
                row["description"]
            )
            matches_language = search["lang"] in (None, row["lang"])
            if matches_language and set(by_hand.terms(search["search_terms"])) <= set(
                article_terms
            ):
                sort_key = (row["ingested_at"], row["response_id"], row["article_pos"])
                first_seen.setdefault(title_key(row), sort_key)
        for recency, key in enumerate(
            sorted(first_seen, key=first_seen.get, reverse=True), start=1
        ):
            expected_recency = recency if recency <= 200 else None
            expected.append(
                (search["feed_id"], key, *first_seen[key], expected_recency)
            )

    served_df = serving.saved_search_service(spark, awkward_dir, trained_dir)

    columns = (
        "feed_id",
        "title_key",
        "ingested_at",
        "response_id",
        "article_pos",
        "recency",
    )
    assert rows(served_df, *columns) == sorted(expected)
    assert any(row[-1] is None for row in expected)
    quarantined_count = read_table_from_path(
        spark, f"{trained_dir}/search_service/quarantine"
    ).count()
    assert quarantined_count == sum(
        row["failed"] for row in collect_dicts(ingest.poll_yield(spark, awkward_dir))
    )


def test_service_restart_is_idempotent(spark, awkward_dir, trained_dir):
    first_run_rows = rows(serving.topic_to_dashboard(spark, awkward_dir, trained_dir))
    first_run_files = data_files(trained_dir)

    assert (
        rows(serving.topic_to_dashboard(spark, awkward_dir, trained_dir))
        == first_run_rows
    )
    assert data_files(trained_dir) == first_run_files
    quarantine_df = read_table_from_path(
        spark, f"{trained_dir}/topic_service/quarantine"
    )
    corrupt_df = deduplicate_messages(MESSAGES.read(spark, awkward_dir)).filter(
        "corrupt"
    )
    assert rows(quarantine_df, "input_id", "payload") == rows(
        corrupt_df, "msg_offset", "msg_value"
    )


def test_dashboard_refreshes_during_appends_and_final_result_matches_batch(
    spark, sample_dir, monkeypatch
):
    original_write = service.ServedTable.write
    original_read_panels = service.read_panels
    refresh_event = threading.Event()
    refreshed_before_write = []

    def write_after_refresh(table, predictions, batch_id):
        refresh_event.clear()
        refreshed_before_write.append(refresh_event.wait(120))
        original_write(table, predictions, batch_id)

    def read_panels_and_notify(*args):
        panels_df = original_read_panels(*args)
        refresh_event.set()
        return panels_df

    monkeypatch.setattr(service.ServedTable, "write", write_after_refresh)
    monkeypatch.setattr(service, "read_panels", read_panels_and_notify)

    refreshes_df = serving.dashboard_while_streaming(
        spark, sample_dir, refresh_seconds=0.5
    )

    assert refreshed_before_write == [True] * 3
    dashboard_rows = collect_dicts(refreshes_df)
    assert len({row["seq"] for row in dashboard_rows if row["recency"] == 1}) == 3
    sentiment_counts = Counter(
        (row["refresh_no"], row["sentiment"]) for row in dashboard_rows
    )
    assert all(
        row["sentiment_cnt"] == sentiment_counts[row["refresh_no"], row["sentiment"]]
        for row in dashboard_rows
    )
    last_refresh_df = refreshes_df.filter(col("refresh_no") == max(sentiment_counts)[0])
    latest_df = reports.latest_predictions(spark, sample_dir)
    assert rows(last_refresh_df.filter("listed"), *latest_df.columns) == rows(latest_df)
    sentiment_counts = last_refresh_df.select("sentiment", "sentiment_cnt").distinct()
    assert rows(sentiment_counts) == rows(
        reports.recent_sentiment_counts(spark, sample_dir)
    )
    assert not spark.streams.active
