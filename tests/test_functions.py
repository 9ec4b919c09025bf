import sys
from datetime import UTC, date, datetime

from pyspark.sql.functions import col

from moodwire.functions import sentiment, text, times
from moodwire.functions.analyzer import Analyzer
from moodwire.functions.json import parse_object
from tests.support import make_df

TEN_AM = datetime(2024, 3, 1, 10, tzinfo=UTC)
BEFORE_EPOCH = datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC)


def assert_maps(spark, data_type, column_fn, cases):
    input_df = make_df(spark, f"value {data_type}", [(value,) for value in cases])
    results = input_df.select(column_fn(col("value"))).toArrow().column(0).to_pylist()
    assert dict(zip(cases, results)) == cases


def test_whitespace_constant_covers_all_unicode_whitespace():
    assert list(text.WHITESPACE) == [
        c for c in map(chr, range(sys.maxunicode)) if c.isspace()
    ]


def test_strips_only_leading_and_trailing_whitespace(spark):
    padded = f"{text.WHITESPACE}Ferry\tresumes{text.WHITESPACE}"
    zero_width = "\N{ZERO WIDTH SPACE}"
    cases = {
        padded: "Ferry\tresumes",
        f" {zero_width}": zero_width,
        " \n": "",
        None: None,
    }
    assert_maps(spark, "string", text.stripped, cases)


def test_terms_preserve_order_and_duplicates(spark):
    cases = {
        "Sales are NOT up!": ["sales"],
        "Rain, rain: 3.5 cm": ["rain", "rain", "3", "5", "cm"],
        "Café isn't re-opening": ["caf", "isn", "re", "opening"],
        "?!": [],
        None: [],
    }
    assert_maps(spark, "string", Analyzer(("are", "not", "up", "t")).terms, cases)


def test_stop_words_support_special_characters(spark):
    stop_words = ("isn't", "a\\b", "${spark.master}", "%_", "рост")
    assert_maps(
        spark,
        "string",
        Analyzer(stop_words, r"\S+").terms,
        {" ".join(stop_words) + " kept": ["kept"]},
    )


def test_word_order_marks_negation_and_adds_bigrams(spark):
    cases = {
        "not a b c": ["not", "!a", "!b", "c", "not !a", "!a !b", "!b c"],
        "up": ["up"],
        None: [],
    }
    assert_maps(spark, "string", Analyzer(word_order=True).terms, cases)


def test_has_token_matches_only_whole_tokens(spark):
    cases = {
        "TECH!": True,
        "biotech tech": True,
        "étech": True,
        "tech_1": False,
        None: False,
    }
    assert_maps(spark, "string", lambda value: text.has_token(value, "tech"), cases)


def test_parse_time_accepts_only_full_iso_timestamps(spark):
    valid = {
        "2024-03-01T10:00:00Z": TEN_AM,
        "2024-03-01 10:00:00": TEN_AM,
        "2024-03-01T15:30:00+05:30": TEN_AM,
        "2024-03-02T09:59:00+23:59": TEN_AM,
        "2024-03-01T09:30:00-00:30": TEN_AM,
        "2024-03-10T09:00:00+05:00": datetime(2024, 3, 10, 4, tzinfo=UTC),
        "2024-03-01 05:00:00.1234567891-05:00": TEN_AM.replace(microsecond=123_456),
    }
    invalid = [
        None,
        "",
        "soon",
        "2024",
        "2024-03-01",
        "2024-3-1 10:00:00",
        "2024-03-01T10:00:00Z\n",
        "2024-03-01T10:00:00+0530",
        "2024-03-01T10:00:00+24:00",
        "2024-03-01T24:00:00",
        "2023-02-29 10:00:00",
        "0000-01-01 00:00:00",
    ]
    assert_maps(spark, "string", times.parse_time, valid | dict.fromkeys(invalid))


def test_format_time_uses_utc_even_in_session_dst_gap(spark):
    cases = {
        datetime(2024, 3, 10, 2, 30, tzinfo=UTC): "2024-03-10T02:30:00.000000",
        BEFORE_EPOCH: "1969-12-31T23:59:59.500000",
        None: None,
    }
    assert_maps(spark, "timestamp", times.format_time, cases)


def test_days_begin_at_utc_midnight(spark):
    cases = {
        TEN_AM.replace(hour=0): date(2024, 3, 1),
        BEFORE_EPOCH: date(1969, 12, 31),
        None: None,
    }
    assert_maps(spark, "timestamp", times.utc_day, cases)


def test_only_class_one_is_positive(spark):
    cases = {1: "Positive", 0: "Negative", 2: "Negative", None: "Negative"}
    assert_maps(spark, "int", lambda _: sentiment.sentiment("value"), cases)


def test_parse_object_accepts_only_a_single_well_formed_json_object(spark):
    valid = {
        ' {"a": "x", "more": [1]}\n': {"a": "x"},
        '{"a": 5}': {"a": "5"},
        '{"a": {"b": [true]}}': {"a": '{"b":[true]}'},
        '{"A": "x", "error": "e", "closed": false}': {"a": None},
    }
    # These malformed payloads are synthetic.
    invalid = [
        None,
        "",
        "null",
        '"a"',
        '[{"a": "x"}]',
        '{"a": "x"',
        '{"a": "x",}',
        '{"a": "x"} tail',
        '{"a": "x"},{"a": "y"}',
        '{"a": "x"}]}',
        '{"a": "x"}],"junk":[',
        '{"a": "x"}],"junk":[{}',
        '{"a": "x"}],"closed":true} garbage',
        '{"a": "x"},{}]} garbage',
        '{}],"objects":[{},{"a": "x"}',
        "{'a': 'x'}",
        '{"a": NaN}',
        '{"b": "raw\nbreak", "a": "x"}',
    ]
    cases = valid | dict.fromkeys(invalid)
    assert_maps(spark, "string", lambda value: parse_object(value, "a string"), cases)
