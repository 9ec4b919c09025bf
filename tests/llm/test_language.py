import pytest

from moodwire.llm import language, subwords
from tests.llm.corpus import SYLLABLES, documents, prose, with_conflicting_columns
from tests.support import make_df, rows

SCHEMA = "text string, lang string"


def predict_languages(spark, model, texts):
    df = documents(spark, list(enumerate(texts)), "lang", "score")
    predictions_df = df.withColumn("verdict", model.identify("text"))
    return [row[1:] for row in rows(predictions_df, "doc_id", "verdict.*")]


@pytest.fixture(scope="module")
def labelled(spark):
    sizes = {"aa": 900, "bb": 100, "cc": 20}
    records = [
        (prose(n, 1 + n % 50, lang), lang) for lang in sizes for n in range(sizes[lang])
    ]
    edge_cases = [
        (None, "aa"),
        ("", "dd"),
        ("123", "dd"),
        (prose(0, lang="bb"), None),
        *records[:1] * 500,
    ]
    return with_conflicting_columns(
        make_df(spark, SCHEMA, records + edge_cases), "draw", "count"
    )


@pytest.fixture(scope="module")
def identifier(labelled):
    return language.train(labelled, max_examples=400)


def test_unseen_texts_are_identified_and_accepted(spark, identifier):
    lengths = list(enumerate([5, 20, 200] * 10 + [30_000], start=1))
    cases = [
        (prose(-n, num_words, lang), lang)
        for lang in SYLLABLES
        for n, num_words in lengths
    ]

    results = predict_languages(spark, identifier, [text.upper() for text, _ in cases])

    assert [lang for lang, _, _ in results] == [lang for _, lang in cases]
    assert all(0.8 < score <= 1 and not rejected for _, score, rejected in results)


def test_non_alphabetic_and_unknown_language_texts_are_rejected(spark, identifier):
    *non_alphabetic, unknown_language = predict_languages(
        spark, identifier, [None, "", "4 + 2 🚢", "ещё этих булок"]
    )

    assert non_alphabetic == [("und", 0, True)] * 3
    assert unknown_language[0] in SYLLABLES and unknown_language[2]


def test_sample_is_bounded_keeps_rare_languages_and_is_independent_of_partitioning(
    labelled,
):
    valid_df = labelled.select("text", "lang").dropna()

    sample, repartitioned_sample = (
        rows(language._sample_examples(valid_df.repartition(n), 400, 0)) for n in (1, 5)
    )

    assert sample == repartitioned_sample
    assert len(sample) <= 400
    assert sum(lang == "cc" for _, lang, _, _ in sample) == 20


def test_chunking_long_text_preserves_subwords(monkeypatch):
    text = prose(0) + ", x"
    letter_table = subwords.build_letter_table()
    (expected,) = subwords.buckets(text, letter_table)
    monkeypatch.setattr(subwords, "CHARS_AT_ONCE", 7)

    assert sorted(
        b for chunk in subwords.buckets(text, letter_table) for b in chunk
    ) == sorted(expected)


def test_trains_on_one_example_per_language(spark):
    model = language.train(
        make_df(spark, SCHEMA, [(prose(0, lang=x), x) for x in ("aa", "bb")])
    )

    results = predict_languages(
        spark, model, [prose(1, lang="bb"), prose(1, lang="aa")]
    )

    assert [(lang, rejected) for lang, _, rejected in results] == [
        ("bb", False),
        ("aa", False),
    ]


def test_model_without_training_data_rejects_only_non_alphabetic_texts(spark):
    model = language.train(make_df(spark, SCHEMA, []))

    assert predict_languages(spark, model, ["word", "1"]) == [
        ("und", 0, False),
        ("und", 0, True),
    ]
    assert predict_languages(spark, model, []) == []
