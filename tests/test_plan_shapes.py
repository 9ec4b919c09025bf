"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit

from moodwire.model.predictions import predict_queue
from moodwire.operators import joins
from moodwire.operators.components import connected_components
from moodwire.operators.ordered import aggregate_preceding
from moodwire.operators.titles import with_title_key
from moodwire.plans import ingest, reports, text
from moodwire.sources import messages, responses
from moodwire.sources.datasets import MESSAGES, QUEUE, RESPONSES
from tests.support import final_plan, rows


@pytest.mark.parametrize(
    "job", [reports.latest_predictions, reports.recent_sentiment_counts]
)
def test_dashboard_panels_avoid_global_sort(spark, awkward_dir, job):
    plan = final_plan(job(spark, awkward_dir))

    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan


def test_scoring_runs_in_single_jvm_stage_and_prunes_description(
    spark, awkward_dir, model
):
    plan = final_plan(predict_queue(QUEUE.read(spark, awkward_dir), model))

    assert not re.search("Exchange|Python|Arrow|description", plan)
    assert plan.count("regexp_extract_all") == 1


def test_downstream_filters_do_not_reparse_json(spark, awkward_dir):
    decoded_df = messages.decode_topic(MESSAGES.read(spark, awkward_dir))
    articles_df = responses.articles(RESPONSES.read(spark, awkward_dir))

    for headlines_df in (decoded_df, articles_df):
        plan = final_plan(
            with_title_key(headlines_df).filter("published_at IS NOT NULL")
        )
        assert sum("from_json" in line for line in plan.splitlines()) == 1


def test_saved_searches_use_equi_join_and_limit_pages_before_shuffle(
    spark, awkward_dir
):
    plan = final_plan(ingest.feed_newest_pages(spark, awkward_dir))

    assert "BroadcastHashJoin" in plan
    assert not re.search("NestedLoop|Cartesian", plan)
    assert len(re.findall("WindowGroupLimit .* Partial", plan)) == 2


def test_duplicate_titles_are_partially_aggregated_before_shuffle(spark, awkward_dir):
    plan = final_plan(ingest.first_seen_headlines(spark, awkward_dir))

    assert plan.count("Exchange") == 1
    assert "partial_min_by" in plan.split("Exchange")[1]


def test_slice_boundaries_are_literal_and_not_parsed_per_row(spark, awkward_dir):
    plan = final_plan(ingest.feed_outages(spark, awkward_dir))

    assert "hashpartitioning(_slice" in plan
    assert "from_json" not in plan


def test_language_filter_is_pushed_down(spark, awkward_dir):
    assert "EqualTo(lang,en)" in final_plan(
        ingest.keyword_language_search(spark, awkward_dir)
    )


def test_title_searches_omit_catch_all_join_key(spark, awkward_dir):
    assert "array_insert" in final_plan(ingest.feed_newest_pages(spark, awkward_dir))
    assert "array_insert" not in final_plan(
        reports.feed_sentiment_daily(spark, awkward_dir)
    )


def test_slice_boundaries_use_hashes_instead_of_long_keys(spark):
    df = spark.range(500).withColumn("title", concat(lit("lengthy" * 99), "id"))

    plan = final_plan(
        aggregate_preceding(df, ["title"], ["id"], earlier=(F.sum, lit(1)))
    )

    assert "lengthy" not in plan


def test_common_terms_are_salted_when_vocabulary_is_large(
    spark, sample_dir, monkeypatch
):
    broadcast_rows = rows(text.vocabulary_coverage(spark, sample_dir))
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "SAMPLE_SHARE", 0.1)

    salted_df = text.vocabulary_coverage(spark, sample_dir)

    assert "_salt" in final_plan(salted_df)
    assert rows(salted_df) == broadcast_rows


def test_high_degree_vertex_in_large_component_is_salted(spark):
    star_edges_df = spark.range(1, 20_000).select(
        lit(0).cast("bigint").alias("left"), "id"
    )

    components_df = connected_components(star_edges_df.toDF("left", "right"))

    assert "_salt" in components_df._jdf.queryExecution().analyzed().toString()
    assert rows(components_df.groupBy("component").count()) == [(0, 20_000)]
