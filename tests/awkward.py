"""Generate small edge-case tables. All data is synthetic, including the malformed records.

The data is skewed: a third of the rows share one title, url, source, feed or partition. Timestamps
have ties, ids can be negative or very large, and every nullable column contains nulls.
"""

import json
import random
from datetime import UTC, datetime

from tests.support import at, write_tables

ID_STEP = 2**33
WORDS = "technology Technology biotechnology ferry rain sales up not the Umsätze рост x_1".split()
HASH_COLLISION_TERMS = ["w1001", "w1054"]
WORDS += HASH_COLLISION_TERMS
BLANK_TITLES = [None, "", " \t", "\u3000\xa0"]
EDGE_CASE_TITLES = [
    *BLANK_TITLES,
    "\u200b",
    "?!",
    "Café isn't 🚢",
    'a "b"\n\\c',
    "rain " * 900,
]
TIMESTAMP_STRINGS = [
    None,
    "",
    "soon",
    "2024",
    "2024-02-30T10:00:00Z",
    "2024-03-10 02:30:00",
    "2024-03-10T02:30:00.25+05:30",
    "1969-12-31T23:59:59.5Z",
]
EDGE_CASE_PROBS = [
    None,
    [],
    [0.3],
    [20.0, 80.0],
    [0.2, 0.7, 0.1],
    [None, 0.5],
    [0.5, None],
    [1.0, 0.0],
]
BROKEN_JSON = [
    None,
    "",
    " \n",
    "ping",
    "[]",
    '[{"title":"x"}]',
    '{"title":"cut',
    "{} {}",
    "7",
]


def write(output_dir):
    generator = _RecordGenerator(random.Random(7))
    return write_tables(
        output_dir,
        queued_headlines=[generator.sighting(seq) for seq in generator.ids(900)],
        feed_responses=[
            generator.response(response_id) for response_id in generator.ids(150)
        ],
        topic_messages=generator.with_copies(
            [generator.message(offset) for offset in generator.ids(400)]
        ),
        labelled_headlines=[
            generator.example(example_id) for example_id in generator.ids(400)
        ],
        stored_predictions=generator.with_copies(
            [generator.prediction(seq) for seq in generator.ids(900)]
        ),
        poll_feeds=[
            (1, "technology", "en"),
            (2, "technology", "en"),
            (3, " SALES, ferry ferry", None),
            (4, None, "de"),
            (5, "?", None),
            (6, "airship", "en"),
        ],
        stop_words=[
            ("the", "en"),
            ("not", "en"),
            ("isn't", "en"),
            ("umsätze", "de"),
            ("up", "de"),
        ],
    )


class _RecordGenerator:
    def __init__(self, source):
        self.random = source
        self.pick = source.choice

    def ids(self, count):
        return [
            number * ID_STEP
            for number in self.random.sample(range(-count, count), count)
        ]

    def with_copies(self, records):
        with_duplicates = (
            records
            + self.random.sample(records, 20)
            + [records[0]] * (len(records) // 2)
        )
        return self.random.sample(with_duplicates, len(with_duplicates))

    def skewed(self, hot_value, other_values):
        return hot_value if self.random.random() < 1 / 3 else self.pick(other_values)

    def title(self):
        words = " ".join(self.random.choices(WORDS, k=self.pick([1, 2, 3])))
        return self.skewed(
            "ferry sales", [words, words, f" {words}\t", self.pick(EDGE_CASE_TITLES)]
        )

    def source(self):
        return self.skewed("Big", [None, "", "big", "Écho", "Wire"])

    def url(self):
        return self.skewed(
            "hot", [None, "", *(f"u{self.random.randrange(200)}" for _ in range(6))]
        )

    def lang(self):
        return self.skewed("en", [None, "", "EN", "de", "DE", "xx"])

    def instant(self):
        if self.random.random() < 0.02:
            return datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC)
        return at(
            hours=3 * self.random.randrange(110), microseconds=self.pick([0, 0, -1])
        )

    def instant_or_null(self):
        return None if self.random.random() < 0.1 else self.instant()

    def without_some(self, fields):
        return {
            name: value for name, value in fields.items() if self.random.random() > 0.1
        }

    def sighting(self, seq):
        text_fields = (
            self.title(),
            self.title(),
            self.source(),
            self.url(),
            self.pick(TIMESTAMP_STRINGS),
        )
        return (seq, *text_fields, self.instant_or_null(), self.lang())

    def element(self):
        fields = {
            "title": self.title(),
            "Title": "ignored",
            "description": self.title(),
            "source": self.pick([None, {}, {"name": self.source()}]),
            "source_id": self.source(),
            "url": self.url(),
            "link": self.url(),
            "publishedAt": self.pick(TIMESTAMP_STRINGS),
            "pubDate": self.pick(TIMESTAMP_STRINGS),
        }
        return (
            self.pick([None, {}])
            if self.random.random() < 0.1
            else self.without_some(fields)
        )

    def response(self, response_id):
        payload = {
            name: [self.element() for _ in range(self.pick([0, 1, 1, 2, 3, 3, 55]))]
            for name in ("articles", "results")
        }
        body = json.dumps(self.without_some(payload))
        return (
            response_id,
            self.skewed(1, [2, 3, 4]),
            self.pick(["newsapi", "newsdata", "newsdata", "NewsData", None]),
            self.lang(),
            self.instant(),
            self.pick([200] * 8 + [399, 400, 429, None]),
            self.pick([body] * 8 + [body[:-1], self.pick(BROKEN_JSON)]),
        )

    def message(self, offset):
        fields = {
            "title": self.pick([self.title()] * 9 + [42]),
            "description": self.title(),
            "source": self.source(),
            "url": self.url(),
            "publishedAt": self.pick(TIMESTAMP_STRINGS),
            "ingestedAt": self.pick(
                [self.instant().isoformat()] * 4 + [self.pick(TIMESTAMP_STRINGS)]
            ),
        }
        payload = json.dumps(
            self.without_some(fields), ensure_ascii=self.pick([True, False])
        )
        payload = self.pick([payload] * 9 + [self.pick(BROKEN_JSON)])
        value = self.pick(
            [None if payload is None else payload.encode()] * 19 + [b'{"title":"\xff"}']
        )
        topic = self.pick(["news-headlines"] * 5 + ["staging"])
        sent_at = at(hours=200 + offset // ID_STEP // 2 - self.pick([0, 0, 0, 1, 40]))
        return (offset, topic, self.skewed(0, [1, 2, 3]), sent_at, None, value)

    def example(self, example_id):
        label = self.pick(
            ["Positive", "Negative"] * 6 + ["Neutral", "positive", "", None]
        )
        return (example_id, self.title(), label, self.lang(), self.instant_or_null())

    def prediction(self, seq):
        score = self.skewed(0.5, [1.0, 0.3, self.random.random(), self.random.random()])
        prob = self.pick([[1 - score, score]] * 4 + [self.pick(EDGE_CASE_PROBS)])
        timestamps = (self.instant_or_null(), self.instant_or_null())
        predicted_label = self.pick([0, 0, 1, 1, 1, 2, None])
        return (
            seq,
            self.title(),
            self.source(),
            self.url(),
            prob,
            predicted_label,
            *timestamps,
        )
