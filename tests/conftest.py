import os
import uuid

import pytest

from moodwire.functions.analyzer import Analyzer
from moodwire.model.training import train
from moodwire.plans import inputs
from moodwire.session import build_session
from moodwire.streaming.target import Target
from tests import awkward
from tests.support import make_df

# Without its native library, Hadoop spawns a process for every local file and checksum file.
FEWER_FILE_OPERATIONS = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            **FEWER_FILE_OPERATIONS,
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the time zone, so use one with a half-hour offset and DST.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of realistic sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write small edge-case tables with ties, nulls, duplicates and hot keys."""
    return awkward.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def model(spark):
    """Train a model that classifies "soars" as positive and "sinks" as negative."""
    examples = [
        (f"{subject} {verb}", label)
        for subject in ("Ferry trade", "The harbour", "Rail")
        for verb, label in (("soars", 1), ("sinks", 0))
    ]
    return train(make_df(spark, "text string, label int", examples), Analyzer(("the",)))


@pytest.fixture(scope="session")
def sample_model(spark, sample_dir):
    return inputs.train_default_model(spark, sample_dir)


@pytest.fixture
def trained_dir(spark, sample_model, tmp_path):
    """Return an output directory containing the default model trained on the sample tables."""
    sample_model.save(spark, f"{tmp_path}/out/model")
    return f"{tmp_path}/out"


@pytest.fixture
def target(tmp_path):
    """Return a target whose path is relative and has a space; catalogs often reinterpret both."""
    return Target(f"table_{uuid.uuid4().hex}", os.path.relpath(tmp_path / "a table"))
