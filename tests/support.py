"""Helpers for building small test inputs and comparing results."""

import importlib.util
import json
import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from moodwire.sources import datasets

START = datetime(2024, 3, 9, tzinfo=UTC)
DATASETS = (
    datasets.QUEUE,
    datasets.RESPONSES,
    datasets.MESSAGES,
    datasets.LABELLED,
    datasets.PREDICTIONS,
    datasets.SEARCHES,
    datasets.STOP_WORDS,
)
ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}


def at(**offset):
    """Return a timestamp offset from the start of the test period."""
    return START + timedelta(**offset)


def headline(seq, title, hours=None, **more):
    """Build a queued headline or prediction record."""
    ingested_at = None if hours is None else at(hours=hours)
    return {"seq": seq, "title": title, "ingested_at": ingested_at, **more}


def response(response_id, *items, status=200, hours=None, feed=1, lang="en"):
    """Build a feed response from titles or article dicts. By default, a higher ID is older."""
    articles = [item if isinstance(item, dict) else {"title": item} for item in items]
    fetched_at = at(hours=-response_id if hours is None else hours)
    return (
        response_id,
        feed,
        "newsapi",
        lang,
        fetched_at,
        status,
        json.dumps({"articles": articles}),
    )


def message(partition, offset, value, topic="news-headlines", hours=None):
    return (
        offset,
        topic,
        partition,
        at(hours=offset if hours is None else hours),
        None,
        value,
    )


def arrow_table(schema, records):
    """Build an Arrow table from tuples in schema order or dicts. Missing columns are null."""
    fields = dict(column.split() for column in schema.split(", "))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(fields, row)) for row in records
    ]
    return pa.Table.from_pylist(
        row_dicts, pa.schema({n: ARROW_TYPES[t] for n, t in fields.items()})
    )


def make_df(spark, schema, records):
    return spark.createDataFrame(arrow_table(schema, records))


def write_tables(folder, **records):
    """Write all input tables to ``folder`` and return its path. Unspecified tables are empty."""
    Path(folder).mkdir(exist_ok=True)
    for dataset in DATASETS:
        table = arrow_table(dataset.schema, records.get(dataset.name, []))
        pq.write_table(table, f"{folder}/{dataset.name}.parquet")
    return str(folder)


def stored(data_dir, dataset):
    """Read an input table as a list of dicts without using Spark."""
    return pq.read_table(f"{data_dir}/{dataset.name}.parquet").to_pylist()


def collect_dicts(df):
    return df.toArrow().to_pylist()


def rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples."""
    return sorted_tuples((df.select(*columns) if columns else df).toArrow())


def sorted_tuples(table):
    def to_utc(value):
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    columns = (
        [to_utc(value) for value in column.to_pylist()] for column in table.columns
    )
    return sorted(
        zip(*columns), key=lambda row: [(value is None, value) for value in row]
    )


def assert_same_rows(actual, expected):
    """Assert row-by-row equality, allowing for floating-point rounding."""

    def values_match(left, right):
        both_floats = isinstance(left, float) and isinstance(right, float)
        return math.isclose(left, right, abs_tol=1e-9) if both_floats else left == right

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_reference_sql(job):
    """Return the job's reference DuckDB query, or None if it has none."""
    module = f"{job.__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), job.__name__.upper(), None)


def run_sql(statement, data_dir, datasets=DATASETS):
    with duckdb.connect() as conn:
        for dataset in datasets:
            conn.read_parquet(f"{data_dir}/{dataset.name}.parquet").create_view(
                dataset.name
            )
        return conn.sql(statement).to_arrow_table()


def data_files(folder):
    """Map each Parquet file under ``folder`` to its modification time."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


def final_plan(df):
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


class Inbox:
    """A streaming file source that tests feed one batch at a time."""

    def __init__(self, spark, dataset, parent_dir):
        self.folder = parent_dir / dataset.name
        self.folder.mkdir()
        self.stream = dataset.watch(spark, str(self.folder))
        self._schema = dataset.schema

    def add(self, records):
        file_index = len(list(self.folder.iterdir()))
        staging_path = self.folder / f".{file_index}"
        pq.write_table(arrow_table(self._schema, records), staging_path)
        staging_path.rename(self.folder / f"{file_index}.parquet")


def delete_last_commit(target):
    """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = Path(target.progress_path) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_with_crashes(start_query, target, inbox, batches):
    """Feed a streaming job one batch per run, replaying each batch after a simulated crash."""
    for batch in batches:
        inbox.add(batch)
        start_query().awaitTermination()
        delete_last_commit(target)
        start_query().awaitTermination()
