"""Tests that rerunning a job over existing output with additional input matches a fresh run."""

import inspect

import pytest

from moodwire import cli
from moodwire.plans import inputs
from moodwire.sources.datasets import MESSAGES, QUEUE
from tests.support import (
    DATASETS,
    assert_same_rows,
    rows,
    run_sql,
    settings,
    sorted_tuples,
    get_reference_sql,
    stored,
    write_tables,
)

JOBS = {
    name: job
    for name, job in cli.get_jobs().items()
    if "out_dir" in inspect.signature(job).parameters and name != "serve_history"
}
# Columns expected to depend on the first run, because its saved models and selected rows persist.
HISTORY_DEPENDENT_COLUMNS = {
    "retrain_and_promote": ["prediction"],
    "stream_model_refresh": ["p_positive", "prediction"],
    "stream_distinct_titles": ["channel", "title", "source", "url"],
}


@pytest.fixture(autouse=True)
def short_runs(spark, monkeypatch):
    """Use one batch per run and few shuffle partitions; other tests cover higher counts."""
    monkeypatch.setattr("moodwire.streaming.replay.DELIVERIES", 1)
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def make_first_run_tables(data_dir, output_dir, job_name):
    """Write the input subset for the first run. The remaining rows include late-arriving data."""
    initial_tables = {}
    for dataset in DATASETS:
        order_columns, records = dataset.arrival_order, stored(data_dir, dataset)
        if dataset is QUEUE and job_name == "stream_titles_with_expiry":
            order_columns, records = ("ingested_at", "seq"), [
                row for row in records if row["ingested_at"]
            ]
        records.sort(key=lambda row: [row[column] for column in order_columns])
        initial_count = len(records) * 2 // 3 if order_columns else len(records)
        if dataset is MESSAGES:
            initial_count = max(
                initial_count, sum(row["broker_ts"] < inputs.CUTOVER for row in records)
            )
        initial_tables[dataset.name] = records[:initial_count]
    return write_tables(output_dir, **initial_tables)


@pytest.mark.parametrize("name", JOBS)
def test_rerun_with_new_input_matches_fresh_run(
    spark, awkward_dir, model, tmp_path, name
):
    job = JOBS[name]
    rerun_dir = f"{tmp_path}/used"
    fresh_dir = f"{tmp_path}/fresh"

    def run_job(data_dir, out_dir):
        return rows(
            job(spark, data_dir, out_dir=out_dir).drop(
                *HISTORY_DEPENDENT_COLUMNS.get(name, ())
            )
        )

    if get_reference_sql(job):
        expected = sorted_tuples(run_sql(get_reference_sql(job), awkward_dir))
    else:
        for out_dir in (rerun_dir, fresh_dir):
            model.save(spark, f"{out_dir}/model")
        expected = run_job(awkward_dir, fresh_dir)

    assert (
        run_job(make_first_run_tables(awkward_dir, tmp_path / "data", name), rerun_dir)
        != expected
    )
    assert_same_rows(run_job(awkward_dir, rerun_dir), expected)
