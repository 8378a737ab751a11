import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from weirflow.schemas import TABLE_SCHEMAS
from weirflow.session import BLOCK_ROWS, build_session
from weirflow.sources.folders import Folder

pytest.register_assert_rewrite("tests.helpers")


@pytest.fixture(scope="session")
def spark():
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # The inputs are tiny, so JIT optimisation would cost more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    # Retry failed tasks, as on a cluster.
    session = build_session("local[*,2]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables.")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="module")
def pool():
    """Thread pool for running jobs concurrently. On small tables a single job leaves most cores idle."""
    executor = ThreadPoolExecutor(6)
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(params=["whole", "in_blocks"])
def any_block_size(request, configure):
    """Run a test once with each series in a single block and once with series partitioned into 16-row blocks."""
    if request.param == "in_blocks":
        configure(BLOCK_ROWS, 16)


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "out"))


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows to a table's landing directory as a single file and return a stream that reads the directory."""
    from tests.helpers import table

    def append_and_read_stream(name, rows):
        table(spark, name, rows).coalesce(1).write.mode("append").parquet(
            str(tmp_path / name)
        )
        return spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(
            str(tmp_path / name)
        )

    return append_and_read_stream
