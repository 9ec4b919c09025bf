"""Test jobs against hand-computed results on small inputs with ties and nulls."""

import math

import pytest

from moodwire.plans import ingest, models, quality, reports, text
from tests.awkward import HASH_COLLISION_TERMS
from tests.support import (
    START,
    assert_same_rows,
    at,
    headline,
    message,
    response,
    rows,
    write_tables,
)

DAY, NEXT_DAY = START.date(), at(days=1).date()
STOP_WORDS = [("the", "en"), ("der", "de")]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, **tables):
        return rows(job(spark, write_tables(tmp_path, stop_words=STOP_WORDS, **tables)))

    return run_job


def make_prediction(seq, title, score, hours=0, **overrides):
    return headline(seq, title, hours, prob=[1 - score, score], **overrides)


def test_channel_reconciliation_deduplicates_redeliveries_but_counts_repeated_titles(
    run,
):
    result = run(
        ingest.channel_reconciliation,
        feed_responses=[response(1, "a", " a", ""), response(2, "b", status=500)],
        topic_messages=[message(0, 1, b'{"title": "a "}')] * 2,
        queued_headlines=[headline(1, "a"), headline(2, "A"), headline(3, None)],
    )

    assert result == [("A", 0, 0, 1, False), ("a", 2, 1, 1, True)]


def test_poll_yield_counts_title_as_new_for_first_feed_to_fetch_it(run):
    polls = [
        response(1, "a", " ", "b", "b", hours=2),
        response(2, "a", hours=1, feed=2),
        response(3, "c", hours=24, status=None),
    ]

    assert run(ingest.poll_yield, feed_responses=polls) == [
        (1, DAY, 1, 0, 4, 1, 1, 2),
        (1, NEXT_DAY, 1, 1, 0, 0, 0, 0),
        (2, DAY, 1, 0, 1, 0, 1, 0),
    ]


def test_empty_page_ends_outage_and_unresolved_outage_stays_open(run):
    statuses = [429, 500, 200, None]
    polls = [
        response(n, status=status, hours=max(n, 1)) for n, status in enumerate(statuses)
    ]

    assert run(ingest.feed_outages, feed_responses=polls) == [
        (0, 1, at(hours=1), at(hours=1), 2, 1, at(hours=2)),
        (3, 1, at(hours=3), at(hours=3), 1, 0, None),
    ]


def test_page_overlap_skips_polls_without_titles(run):
    pages = [["a", "b"], [" "], ["b ", "b", "c"], ["d"]]
    polls = [response(n, *page, hours=0) for n, page in enumerate(pages)]

    result = run(ingest.page_overlap, feed_responses=[*polls, response(9, "d", feed=2)])

    assert result == [(2, 1, 0, 2, 1, False), (3, 1, 2, 1, 0, True)]


def test_small_page_size_delays_titles_and_long_poll_interval_misses_them(run):
    polls = [
        response(1, *"abcdef", hours=0),
        response(2, "f", "g", hours=0.5),
        response(3, "x", hours=0, feed=2, status=500),
    ]

    result = {
        row[:3]: row[3:] for row in run(ingest.polling_tradeoffs, feed_responses=polls)
    }

    assert len(result) == 18
    assert result[1, 5, 600] == (2, 7, 0, pytest.approx(1_800 / 7))
    assert result[1, 5, 3_600] == (1, 5, 2, 0)
    assert result[1, 50, 3_600] == (1, 6, 1, 0)
    assert result[2, 20, 10] == (1, 0, 0, None)


def test_lateness_is_measured_from_max_timestamp_at_lower_offsets(run):
    # The malformed payloads are synthetic.
    values = [(5, b"{}"), (5, b" "), (3, b"{"), (4, None)]
    messages = [
        message(0, n, value, hours=hours) for n, (hours, value) in enumerate(values)
    ]

    result = run(ingest.topic_partition_health, topic_messages=[*messages, messages[2]])

    assert result == [("news-headlines", 0, 5, 4, 3, 1, 2, 7_200_000_000)]


def test_source_aliases_groups_sources_by_primary_host(run):
    records = [
        ("Wire", "https://wire.example/1"),
        ("Wire", "HTTP://WIRE.example:80/2"),
        ("wire", "https://wire.example?3"),
        ("wire", "https://gone.example/"),
        ("Post", "https://gone.example/"),
        ("Post", "ftp://wire.example/"),
        ("", "https://gone.example/other"),
    ]
    queue = [
        headline(n, None, source=source, url=url)
        for n, (source, url) in enumerate(records)
    ]

    assert run(ingest.source_aliases, queued_headlines=queue) == [
        ("Post", 2, None, "Post", 2),
        ("Wire", 2, "wire.example", "Wire", 4),
        ("wire", 2, "wire.example", "Wire", 4),
    ]


def test_source_first_reports_credits_all_tied_sources(run):
    data = [("a", 0, "X"), ("a ", 0, "Y"), ("a", 1, "Z"), ("a", 5, "Z")]
    data += [("b", 0, "W"), ("b", 0, "")]
    queue = [
        headline(n, title, hours, source=name)
        for n, (title, hours, name) in enumerate(data)
    ]

    assert run(ingest.source_first_reports, queued_headlines=queue) == [
        ("W", 1, 0, 0, None),
        ("X", 1, 1, 1, 0),
        ("Y", 1, 1, 1, 0),
        ("Z", 1, 1, 0, 3_600),
    ]


def test_reverting_to_earlier_title_creates_new_version(run):
    queue = [
        headline(n, title, n, url="u")
        for n, title in enumerate(["a", " a", "", "b", "a"])
    ]

    result = run(
        ingest.headline_revisions,
        queued_headlines=[*queue, headline(9, "c", 0, url="v")],
    )

    assert result == [
        ("u", 1, "a", at(hours=0), at(hours=3), 2),
        ("u", 2, "b", at(hours=3), at(hours=4), 1),
        ("u", 3, "a", at(hours=4), None, 1),
    ]


def test_story_groups_links_titles_transitively_by_non_empty_url(run):
    records = [
        ("d", ""),
        ("c", "v"),
        ("b", "v"),
        ("b", "u"),
        ("a", "u"),
        ("a", ""),
        (" ", "u"),
    ]
    queue = [headline(n, title, url=url) for n, (title, url) in enumerate(records)]

    result = run(ingest.story_groups, queued_headlines=queue)

    assert result == [("a", 1, 3, 5), ("b", 1, 3, 5), ("c", 1, 3, 5), ("d", 0, 1, 1)]


def test_feed_pages_sort_unparseable_timestamps_last_and_break_ties_by_latest_row(run):
    times = ["soon", "2024-03-09 00:00:00", "2024-03-09T05:30:00+05:30"]
    queue = [
        headline(n, "Ferry", published_raw=time, lang="en")
        for n, time in enumerate(times)
    ]
    searches = [(1, "FERRY!", "en"), (2, "ferry", "EN"), (3, "ferry rain", None)]

    result = run(ingest.feed_newest_pages, queued_headlines=queue, poll_feeds=searches)

    assert [row[:3] for row in result] == [(1, 1, 2), (1, 2, 1), (1, 3, 0)]


def test_search_page_returns_latest_50_matches(run):
    queue = [headline(n, "Technology", lang="en") for n in range(52)]
    queue[0]["published_raw"] = "2024-03-09 00:00:00"

    result = run(
        ingest.newest_search_page, queued_headlines=[*queue, headline(99, "Technology")]
    )

    assert [row[0] for row in result] == [0, *range(3, 52)]


def test_tokenization_uses_per_language_stop_words_and_preserves_non_ascii_words(run):
    queue = [
        headline(1, "Der Umsätze the", lang="DE"),
        headline(2, "der the", lang="xx"),
    ]

    result = run(
        text.language_aware_terms, queued_headlines=[*queue, headline(3, None)]
    )

    assert result == [
        (1, "de", "umsätze the", 2),
        (2, "en", "der", 1),
        (3, "en", "", 0),
    ]


def test_bucket_collisions_reports_most_frequent_term_as_main_term(run):
    low, high = HASH_COLLISION_TERMS
    examples = [
        (1, f"{high} {high} {low} rain", "Positive"),
        (2, f"{low} {low}", "Neutral"),
    ]

    (collision,) = run(text.bucket_collisions, labelled_headlines=examples)

    assert collision[1:] == (2, f"{low} {high}", 3, high)


def test_vocabulary_coverage_counts_titles_with_no_known_terms(run):
    queue = [
        headline(1, "ferry rain rain", 0),
        headline(2, "rain", 0),
        headline(3, "the", 24),
    ]
    examples = [(1, "Ferry", "Positive"), (2, "rain", "positive")]

    result = run(
        text.vocabulary_coverage, queued_headlines=queue, labelled_headlines=examples
    )

    assert result == [(DAY, "", 2, 4, 3, 0.75, 1), (NEXT_DAY, "", 1, 0, 0, None, 1)]


def test_term_sentiment_counts_each_term_once_per_row(run):
    first = headline(1, "Ferry the ferry", prediction=1, source="X")
    others = [
        headline(2, "ferry", source=""),
        headline(3, "ferry", prediction=2, source="x"),
    ]

    result = run(text.term_sentiment, stored_predictions=[first, first, *others])

    assert result == [("ferry", 2, 2, 2, 0.5)]


def test_trending_terms_counts_distinct_titles_and_breaks_ties_by_count_then_term(run):
    records = [("a", 0), (" a", 1), ("a b", 24), ("a c", 25), ("a", 26)]
    queue = [headline(n, title, hours) for n, (title, hours) in enumerate(records)]

    assert run(text.trending_terms, queued_headlines=queue) == [
        (DAY, 1, "a", 1, 0, 2),
        (NEXT_DAY, 1, "a", 3, 1, 2),
        (NEXT_DAY, 2, "b", 1, 0, 2),
        (NEXT_DAY, 3, "c", 1, 0, 2),
    ]


def test_positive_majority_changes_frequency_index_but_not_label(run):
    examples = [
        ("a", "Positive"),
        (None, "Positive"),
        ("a", "Negative"),
        ("a", "1"),
        (None, None),
    ]

    result = run(
        models.encode_labels,
        labelled_headlines=[(n, *x) for n, x in enumerate(examples)],
    )

    assert result == [
        (0, 1, 0, None),
        (1, 1, 0, "no_text"),
        (2, 0, 2, None),
        (3, None, 1, "bad_label"),
        (4, None, 3, "bad_label"),
    ]


def test_rolling_positive_share_uses_24_hour_range_window(run):
    classes = [(0.5, 1), (23, None), (24, 0), (None, 1)]
    predictions = [
        headline(n, "t", hours, prediction=c) for n, (hours, c) in enumerate(classes)
    ]

    assert run(reports.hourly_sentiment_trend, stored_predictions=predictions) == [
        (START, 1, 0, 1, 1),
        (at(hours=23), 0, 1, 0, 0.5),
        (at(hours=24), 0, 1, 0, 0),
    ]


def test_feed_sentiment_counts_prediction_for_each_matching_query_with_tokens(run):
    predictions = [headline(1, "Rain, ferry", 0, prediction=1), headline(2, "ferry", 1)]
    searches = [(1, "ferry", "de"), (2, "ferry rain", None), (3, "?", None)]

    result = run(
        reports.feed_sentiment_daily,
        stored_predictions=predictions,
        poll_feeds=searches,
    )

    assert result == [(1, DAY, 1, 1, 0.5), (2, DAY, 1, 0, 1)]


def test_sentiment_shift_uses_previous_seven_days_as_baseline(run):
    classes = [(0, 1), (0, 0), (7, 1), (8, 0)]
    predictions = [
        headline(n, "t", 24 * day, prediction=c) for n, (day, c) in enumerate(classes)
    ]

    assert run(reports.source_sentiment_shifts, stored_predictions=predictions) == [
        ("", DAY, 2, 0.5, None, None),
        ("", at(days=7).date(), 1, 1, 0.5, 1),
        ("", at(days=8).date(), 1, 0, 1, None),
    ]


def test_recent_sentiment_counts_latest_200_predictions_per_source(run):
    named = [
        headline(n, f"t{n}", 0, prediction=int(n < 3), source="X") for n in range(202)
    ]
    unnamed = [
        headline(900, "untimed", source=""),
        headline(300, "timed", 1, prediction=1),
    ]

    assert run(reports.source_recent_sentiment, stored_predictions=named + unnamed) == [
        ("", 1, 1, "timed", at(hours=1)),
        ("X", 1, 199, "t201", START),
    ]


EVALUATION_TABLES = {
    "stored_predictions": [
        make_prediction(1, "bad", 0.2, prediction=0, source="X"),
        make_prediction(2, "bad", 0.6, prediction=1, source="X"),
        make_prediction(3, "good", 0.6),
        make_prediction(4, "good", 1.0, prediction=1, source="X"),
        make_prediction(5, "good", 80.0, prediction=1),
        make_prediction(6, "good ", 0.5),
    ],
    "labelled_headlines": [
        (1, "good", "Negative"),
        (2, "good", "Positive"),
        (3, "good", "Neutral"),
        (4, "bad", "Negative"),
    ],
}


def test_threshold_curve_merges_tied_scores_into_one_point(run):
    expected = [
        (1, 1.0, 1, 0, 0.5, 0, 1),
        (2, 0.6, 2, 1, 1, 0.5, 2 / 3),
        (3, 0.2, 2, 2, 1, 1, 0.5),
    ]

    assert run(quality.threshold_curve, **EVALUATION_TABLES) == expected


def test_score_calibration_assigns_score_of_one_to_top_bin(run):
    expected = [(2, 1, 0.2, 0.0, 0.04), (6, 2, 0.6, 0.5, 0.26), (9, 1, 1.0, 1.0, 0.0)]

    assert_same_rows(run(quality.score_calibration, **EVALUATION_TABLES), expected)


def test_source_confusion_treats_null_prediction_as_negative(run):
    expected = [("", 1, 0, 0, 1, 0.5), ("X", 1, 1, 1, 0, 2 / 3)]

    assert run(quality.source_confusion, **EVALUATION_TABLES) == expected


def test_score_drift_uses_first_seven_days_as_baseline(run):
    predictions = [
        make_prediction(1, "t", 0.0),
        make_prediction(2, "t", 1.0, 24 * 7),
        make_prediction(3, "t", 2.0),
    ]
    expected_psi = 2 * (2 / 11 - 1 / 11) * math.log(2)

    result = run(quality.score_drift, stored_predictions=predictions)

    assert_same_rows(
        result, [(DAY, 1, 0.0, 0.0), (at(days=7).date(), 1, 1.0, expected_psi)]
    )
