from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from moodwire import storage
from moodwire.llm.queries import DOCUMENTS
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import arrow_table, make_df, rows


def test_each_stage_drops_expected_rows_and_preserves_schema(spark):
    langs = ["aa", "bb"]
    sources = ["hot"] * 4 + ["other", None]
    clean = [
        (n, prose(n, 900, langs[n % 2]), langs[n % 2], sources[n % 6])
        for n in range(60)
    ]
    non_alphabetic = [(100, None, "aa"), (101, "", "aa"), (102, "1 2 3", None)]
    duplicates = [clean[0], (200, clean[1][1].replace(" ", "\n")), (None, clean[2][1])]
    near_duplicates = [(300, clean[4][1].upper()), (301, clean[6][1] + " kakaka")]
    df = make_df(
        spark,
        DOCUMENTS.schema,
        [*clean, *non_alphabetic, *duplicates, *near_duplicates],
    )
    stage_dfs = [with_conflicting_columns(df, "key", "row", "position", "ids")]

    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(storage.materialize(stage(spark, stage_dfs[-1], "unread")))

    id_counts = [
        Counter(doc_id for (doc_id,) in rows(df, "doc_id")) for df in stage_dfs
    ]
    dropped_ids = [
        set(before - after) for before, after in zip(id_counts, id_counts[1:])
    ]
    assert dropped_ids[:3] == [{100, 101, 102}, {0, 200, None}, {300, 301}]
    assert id_counts[3] == Counter(range(60))
    assert {sources[doc_id % 6] for doc_id in dropped_ids[3]} == {"hot"}
    assert id_counts[5] == id_counts[4]
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    assert set(rows(stage_dfs[-1], "round_trip")) == {(True,)}


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    pq.write_table(arrow_table(DOCUMENTS.schema, []), tmp_path / "documents.parquet")

    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
