"""Fixtures for the shared Spark session and the sample tables under TEST_DATA_DIR."""

import os
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.messy import MessyDataGenerator
from viewledger.session import build_session
from viewledger.sources.scratch import Scratch
from viewledger.sources.store import Buckets, Store, Table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.driver.memory": "4g",
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(base_dir / "shared"))
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    """Return the medium dataset path, preferring the variant with extra nulls and duplicates."""
    edge_case_dir = data_root / "odd"
    return str(edge_case_dir if edge_case_dir.exists() else data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("messy")
    MessyDataGenerator(seed=1).write(output_dir)
    return str(output_dir)


@pytest.fixture(scope="module", params=["data_dir", "messy_dir"])
def any_dir(request):
    """Parametrize a test over the sample dataset and a small synthetic one."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def large_data_dir(data_root):
    """Return the path of a dataset large enough to measure model and sketch accuracy."""
    return str(data_root / "sf0.1")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture
def split_store(spark, tmp_path):
    """Create a store whose daily and catalogue tables are bucketed by account."""
    return Store.create(spark, tmp_path / "split", Buckets(undated=4, daily=4))


@pytest.fixture
def buckets_used(monkeypatch):
    """Track the buckets read or written in any table since the returned set was last cleared."""
    accessed_buckets = set()
    original_scan = Table._scan
    original_write = Table._write_batch

    def record_buckets(paths):
        accessed_buckets.update(re.findall(r"bucket=\d+", " ".join(paths)))
        return paths

    def write_spy(table, df):
        paths, count = original_write(table, df)
        return record_buckets(paths), count

    monkeypatch.setattr(
        Table, "_scan", lambda table, paths: original_scan(table, record_buckets(paths))
    )
    monkeypatch.setattr(Table, "_write_batch", write_spy)
    return accessed_buckets


@pytest.fixture
def exchanges(monkeypatch):
    """Record the node type and columns of each shuffle and broadcast in Parquet write plans."""
    recorded_exchanges = []
    original_write = DataFrameWriter.parquet

    def record_exchanges(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return record_exchanges(node.executedPlan())
        if node.nodeName().endswith("Exchange"):
            columns = re.findall(r"(\w+):", node.schema().catalogString())
            recorded_exchanges.append((node.nodeName(), set(columns)))
        for index in range(node.children().size()):
            record_exchanges(node.children().apply(index))

    def write_spy(writer, *args, **kwargs):
        record_exchanges(writer._df._jdf.queryExecution().executedPlan())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return recorded_exchanges


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_dir:
        yield scratch_dir


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for one test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
