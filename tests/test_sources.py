import json

from pyspark.sql.functions import spark_partition_id

from moodwire.plans.ingest import publish_headline_messages
from moodwire.sources import messages, responses
from moodwire.sources.datasets import MESSAGES, QUEUE, RESPONSES, STOP_WORDS
from moodwire.sources.stop_lists import load_stop_lists
from moodwire.streaming.batch_tables import append_to_table
from tests.by_hand import title_key
from tests.support import START, collect_dicts, make_df, rows, stored


def make_responses_df(spark, *polls):
    records = [
        (response_id, 1, provider, "en", START, status, body)
        for response_id, (provider, status, body) in enumerate(polls)
    ]
    return make_df(spark, RESPONSES.schema, records)


def test_only_results_array_is_truncated_to_page_size(spark):
    body = json.dumps(
        {"articles": [{"title": "a"}] * 51, "results": [{"title": "r"}] * 51}
    )
    polls = [(provider, 200, body) for provider in ("newsdata", "NewsData", None)]

    counts_df = (
        responses.articles(make_responses_df(spark, *polls))
        .groupBy("response_id", "title")
        .count()
    )

    assert rows(counts_df) == [(0, "r", 50), (1, "a", 51), (2, "a", 51)]
    assert (
        responses.articles(make_responses_df(spark, polls[0]), page_size=7).count() == 7
    )


def test_type_mismatch_does_not_discard_page(spark):
    elements = [
        {"source": "not an object", "title": "first"},
        7,
        [{"title": "nested"}],
        None,
        {"source": {"name": "Wire"}, "title": 5, "publishedAt": "soon"},
    ]
    body = json.dumps({"results": "not a list", "articles": elements})

    articles_df = responses.articles(make_responses_df(spark, ("newsapi", 200, body)))

    assert rows(articles_df, "article_pos", "title", "source", "published_at") == [
        (0, "first", "", START),
        (1, "", "", START),
        (2, "", "", START),
        (3, "", "", START),
        (4, "5", "Wire", None),
    ]


def test_double_encoded_json_and_json_with_trailing_data_are_not_parsed(spark):
    article = json.dumps({"title": "a"})
    # These malformed bodies are synthetic.
    bodies = [
        json.dumps({"articles": f"[{article}]"}),
        json.dumps({"articles": [article]}),
        f'{{"articles":[{article}]}}],"junk":[',
    ]

    articles_df = responses.articles(
        make_responses_df(spark, *(("newsapi", 200, body) for body in bodies))
    )

    assert rows(articles_df, "response_id", "title") == [(1, "")]


def test_json_numbers_preserve_original_text(spark):
    numbers = ["1.50", "1e3", "12345678.9", "-0", "7", "-1E+999"]
    expected = {
        f'{{"url": "a \\"-1", "n": [2.0], "title": {text}}}': text for text in numbers
    }
    expected['{"more": {"title": 1.50}, "title": "1.5"}'] = "1.5"
    messages_df = make_df(
        spark, "msg_value binary", [(text.encode(),) for text in expected]
    )

    decoded = collect_dicts(messages.decode(messages_df))

    assert {row["msg_value"].decode(): row["title"] for row in decoded} == expected


def test_failures_have_reason_and_empty_page_is_not_a_failure(spark):
    valid_body = '{"articles": [{"title": "a"}]}'
    cases = [
        (None, valid_body),
        (429, valid_body),
        (200, valid_body[:-1]),
        (200, None),
        (200, '{"articles": 3}'),
    ]

    parsed_df = responses.parse_responses(
        make_responses_df(spark, *((None, *case) for case in cases))
    )

    assert rows(parsed_df, "response_id", "failure", "page") == [
        (0, "no_answer", None),
        (1, "http_error", None),
        (2, "unreadable_body", None),
        (3, "unreadable_body", None),
        (4, None, []),
    ]


def test_flags_malformed_but_not_empty_messages_as_corrupt(spark):
    # The malformed payloads are synthetic.
    expected = {
        None: (None, False),
        b"": (None, False),
        " \xa0\n".encode(): (None, False),
        b'{"Title": "x"}': (None, False),
        b'{"title": "\\ud83d\\udea2", "extra": 1}': ("🚢", False),
        b'{"title": "x", "url": "cut': (None, True),
        b'{"title": "\xff"}': (None, True),
        b'{"title": "x"}\x00': (None, True),
    }

    decoded = collect_dicts(
        messages.decode(make_df(spark, "msg_value binary", [(v,) for v in expected]))
    )

    assert {
        row["msg_value"]: (row["title"], row["corrupt"]) for row in decoded
    } == expected


def test_published_messages_round_trip_losslessly(spark, awkward_dir):
    expected = {}
    for row in filter(title_key, stored(awkward_dir, QUEUE)):
        ingested_at = (
            row["ingested_at"] and f"{row['ingested_at']:%Y-%m-%dT%H:%M:%S.%f}"
        )
        expected[row["seq"]] = {
            **{
                name: row[name] or ""
                for name in ("title", "description", "source", "url")
            },
            "publishedAt": row["published_raw"]
            or (ingested_at and f"{ingested_at}+00:00"),
            "ingestedAt": ingested_at,
        }

    published = rows(publish_headline_messages(spark, awkward_dir))

    assert [(seq, json.loads(message)) for seq, _, message in published] == sorted(
        expected.items()
    )
    assert {topic for _, topic, _ in published} == {"news-headlines"}


def test_stream_decodes_outbox_and_publishing_is_idempotent(
    spark, awkward_dir, tmp_path, target
):
    for _ in range(2):
        publish_headline_messages(spark, awkward_dir, str(tmp_path))

    received_df = messages.decode_topic(MESSAGES.watch(spark, f"{tmp_path}/outbox"))
    append_to_table(received_df, target).awaitTermination()

    sent_df = make_df(
        spark, QUEUE.schema, filter(title_key, stored(awkward_dir, QUEUE))
    )
    assert rows(target.read(spark), "title", "ingested_at") == rows(
        sent_df, "title", "ingested_at"
    )


def test_stop_lists_include_requested_and_default_languages(spark):
    stop_words_df = make_df(spark, STOP_WORDS.schema, [("und", "de"), ("der", "de")])

    assert load_stop_lists(stop_words_df) == {"de": ("der", "und"), "en": ()}
    assert load_stop_lists(stop_words_df, languages=["fr"]) == {"en": ()}


def test_small_table_is_partitioned_across_cores(spark, awkward_dir):
    partition_counts_df = (
        QUEUE.read_spread(spark, awkward_dir).groupBy(spark_partition_id()).count()
    )

    assert partition_counts_df.count() * 2 >= spark.sparkContext.defaultParallelism
