import itertools
import os
from pathlib import Path

import pytest

from seasonlake import Lake, build_session
from tests import awkward, builders


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_root() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_root(tmp_path_factory) -> str:
    return builders.write_export(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_root(tmp_path_factory) -> str:
    return builders.write_export(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(builders.TABLES, ())
    )


@pytest.fixture(params=["sample_root", "awkward_root", "empty_root"])
def any_root(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def export(spark, tmp_path):
    """Return a factory that builds a read-only lake of single-file tables from lists of rows."""
    counter = itertools.count()
    return lambda **tables: Lake(
        spark, builders.write_export(tmp_path / f"export{next(counter)}", **tables)
    )


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    """Return an empty, writable lake."""
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_huge(monkeypatch, setting):
    """Force the large-data code paths by disabling broadcasts and lowering the threshold for splitting groups."""
    monkeypatch.setattr("seasonlake.cluster.BROADCAST_BYTES", -1)
    monkeypatch.setattr("seasonlake.operators.ordered.MIN_SLICE_ROWS", 8)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
