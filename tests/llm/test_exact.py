import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from moodwire.llm import exact
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, assert_same_multiset, documents, prose
from tests.support import final_plan, rows

COMMON_PREFIX = "a beginning that is longer than any splitter "


def compute_expected(records):
    ids_by_content = defaultdict(list)
    for doc_id, text in records:
        ids_by_content[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for content, ids in ids_by_content.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        digest = hashlib.sha256(content.encode()).hexdigest()
        yield from (
            (member_id, ids[0], len(ids), rank == 0, digest)
            for rank, member_id in enumerate(ids)
        )


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_duplicate_groups_are_exact_across_range_partitions(
    spark, monkeypatch, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(
            F, "xxhash64", lambda content: length(content).cast("bigint")
        )
    hot_records = [
        (n, COMMON_PREFIX + ["x y", "x\ty", "x \n y", "y x"][n % 4]) for n in range(400)
    ]
    other_records = [(n, prose(n % 150, 5)) for n in range(400, 700)]
    records = [
        *EDGE_CASE_DOCUMENTS,
        *hot_records,
        *other_records,
        (700, " same row"),
        (None, hot_records[0][1]),
    ]

    result = exact.find_exact_duplicates(
        documents(spark, records, "content", "range", "kept")
    )

    assert_same_multiset(rows(result), compute_expected(records))


def test_hot_key_is_split_across_ranges_with_one_shuffle_and_no_python_udf(spark):
    duplicates_df = spark.range(4_000).withColumn("text", lit("hot"))

    runs_df = exact._find_duplicate_runs(duplicates_df)

    assert max(count for _, count in rows(runs_df.groupBy("range").count())) < 1_200
    assert final_plan(runs_df).count("Exchange") == 1
    assert not re.search("Python|Arrow", final_plan(runs_df))


def test_empty_input_returns_no_rows(spark):
    assert rows(exact.find_exact_duplicates(documents(spark, []))) == []
