"""File system utilities for storage shared by all executors.

Intermediate results are written under ``spark.checkpoint.dir`` so they survive executor loss.
Paths are plain strings and may use any scheme supported by the cluster's Hadoop configuration.

Data is never overwritten. Updates are written as new versions, so a crash leaves only an
incomplete directory that readers ignore.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from moodwire.session import is_local

SHARED_DIR_SETTING = "spark.checkpoint.dir"
# Each Parquet row group is read by one task, so small groups allow parallel reads of few files.
SPLITTABLE_PARQUET_OPTIONS = {"parquet.block.size": str(4 * 1024 * 1024)}
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
VERSION_PREFIX = "version="

_scratch_scope: ContextVar[list["OwnFolder"]] = ContextVar("scratch_scope")


class OwnFolder:
    """A uniquely named Parquet directory written by this run. Only these are ever deleted."""

    def __init__(self, rows: DataFrame, parent_dir: str, label: str, **options: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = f"{parent_dir}/{self.name}"
        rows.write.options(**SUCCESS_MARKER_OPTIONS, **options).parquet(self.path)
        self._reader = rows.sparkSession.read.schema(rows.schema)
        self._file_system, self._located = _get_fs_and_path(
            rows.sparkSession, self.path
        )

    def read(self) -> DataFrame:
        return self._reader.parquet(self.path)

    def remove(self) -> None:
        self._file_system.delete(self._located, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._located)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"set {SHARED_DIR_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="moodwire-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/moodwire/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back.

    This truncates the lineage and gives the optimizer size statistics for join planning. The table
    is deleted when the enclosing ``scratch_scope`` exits, or at application exit if there is none.
    If given, ``schema`` is applied on read and must be compatible with the stored physical types.
    """
    folder = _write_scratch(rows)
    scope = _scratch_scope.get(None)
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)
    if schema is not None:
        return rows.sparkSession.read.schema(schema).parquet(folder.path)
    return folder.read()


@contextmanager
def successive_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` variant for loops that deletes each table after writing the next."""
    scratch_dirs: list[OwnFolder] = []

    def replace_table(rows: DataFrame) -> DataFrame:
        scratch_dirs.append(_write_scratch(rows))
        if len(scratch_dirs) > 1:
            scratch_dirs.pop(0).remove()
        return scratch_dirs[0].read()

    try:
        yield replace_table
    finally:
        for folder in scratch_dirs:
            folder.remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track scratch tables created by this thread within the block and delete them on exit."""
    scratch_dirs: list[OwnFolder] = []
    token = _scratch_scope.set(scratch_dirs)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for folder in scratch_dirs:
            folder.remove()


def write_new_parquet(
    rows: DataFrame, folder: str, *partition_by: str, **options: str
) -> None:
    """Write Parquet to a new or empty directory. Raise ``FileExistsError`` if it is not empty."""
    if list_dir(rows.sparkSession, folder):
        raise FileExistsError(f"{folder} is not empty")
    writer = rows.write.options(**SUCCESS_MARKER_OPTIONS, **options).partitionBy(
        list(partition_by)
    )
    writer.mode("append").parquet(folder)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{folder}/_SUCCESS")


def next_version_path(spark: SparkSession, folder: str) -> str:
    """Return the next version path in ``folder``, numbered after even incomplete versions."""
    return f"{folder}/{VERSION_PREFIX}{max(_list_version_numbers(spark, folder), default=0) + 1}"


def iter_complete_versions(spark: SparkSession, folder: str) -> Iterator[str]:
    """Iterate over the paths of complete versions in ``folder``, newest first."""
    versions = sorted(_list_version_numbers(spark, folder), reverse=True)
    paths = (f"{folder}/{VERSION_PREFIX}{version}" for version in versions)
    return (path for path in paths if is_complete(spark, path))


def get_latest_version(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest complete version in ``folder``, or None if there is none."""
    return next(iter_complete_versions(spark, folder), None)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """List the names in ``folder`` that start with ``prefix``; empty if ``folder`` is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    return [
        name
        for status in statuses
        if (name := status.getPath().getName()).startswith(prefix)
    ]


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def make_dir(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a directory within a single file system."""
    fs, source_path = _get_fs_and_path(spark, source)
    if not fs.rename(source_path, _get_fs_and_path(spark, destination)[1]):
        raise OSError(f"could not move {source} to {destination}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI so equivalent paths compare equal."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _write_scratch(rows: DataFrame) -> OwnFolder:
    return OwnFolder(
        rows,
        f"{get_shared_dir(rows.sparkSession)}/moodwire",
        "scratch",
        **SPLITTABLE_PARQUET_OPTIONS,
    )


def _list_version_numbers(spark: SparkSession, folder: str) -> list[int]:
    return [
        int(name.removeprefix(VERSION_PREFIX))
        for name in list_dir(spark, folder, VERSION_PREFIX)
    ]


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` via the JVM, as PySpark does not wrap them."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
