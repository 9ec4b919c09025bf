"""Tests for the corpus queries against the realistic sample tables."""

import hashlib
import html
import re
import zlib
from statistics import mean

import pyarrow.parquet as pq
import pytest

from moodwire.llm import identifiers, queries
from moodwire.llm.queries import DOCUMENTS, PAGES
from tests.llm.corpus import prose
from tests.support import (
    arrow_table,
    collect_dicts,
    rows,
    run_sql,
    sorted_tuples,
    get_reference_sql,
    stored,
)


@pytest.mark.parametrize("query", [queries.exact_copies, queries.url_verdicts])
def test_query_matches_reference_sql(spark, sample_dir, query):
    expected = run_sql(get_reference_sql(query), sample_dir, (DOCUMENTS, PAGES))

    result = query(spark, sample_dir)

    assert result.columns == expected.column_names
    assert rows(result) == sorted_tuples(expected)


def test_page_texts_extracts_blocks_from_article_element(spark, sample_dir):
    expected = []
    for page in stored(sample_dir, PAGES):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))

    assert rows(queries.page_texts(spark, sample_dir)) == sorted(expected)


def test_pii_is_counted_and_clean_documents_have_no_spans(spark, sample_dir):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(queries.personal_data(spark, sample_dir))
    }

    for doc in stored(sample_dir, DOCUMENTS):
        row, spans = rows_by_id[doc["doc_id"]], identifiers.find_spans(doc["text"])
        base_spans = ",".join(f"{span.kind}:{span.start}:{span.end}" for span in spans)
        assert row["base_sha256"] == hashlib.sha256(base_spans.encode()).hexdigest()
        assert row["spans"].split(",term")[0] == base_spans
        assert all(
            row[f"n_{kind}"] == base_spans.count(kind) for kind in identifiers.DETECTORS
        )


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    true_langs = {doc["doc_id"]: doc["lang"] for doc in stored(sample_dir, DOCUMENTS)}

    result = collect_dicts(queries.document_languages(spark, sample_dir))

    held_out = {row["doc_id"]: row["lang_pred"] for row in result if row["held_out"]}
    assert held_out.keys() == {
        doc_id for doc_id in true_langs if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert mean(true_langs[doc_id] == lang for doc_id, lang in held_out.items()) > 0.98
    assert mean(row["rejected"] for row in result) < 0.01


def test_documents_with_null_id_are_used_for_training(spark, tmp_path):
    records = [
        (None, prose(n, lang=lang), lang) for n in range(10) for lang in ("aa", "bb")
    ]
    pq.write_table(
        arrow_table(DOCUMENTS.schema, records), tmp_path / "documents.parquet"
    )

    result = queries.document_languages(spark, str(tmp_path))

    assert (
        rows(result, "held_out", "lang_pred")
        == [(False, "aa")] * 10 + [(False, "bb")] * 10
    )
