from __future__ import annotations

from contextlib import closing

import pytest

from paystrata.session import build_session, session_settings
from paystrata.storage.lakehouse import Lakehouse
from tests.awkward import generate_edge_case_tables, write_tables
from tests.plan_runs import PlanRuns
from tests.support import data_dir

_NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[8]",
        {
            "spark.driver.memory": "6g",
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path / "the lake"))


@pytest.fixture
def nothing_is_small(spark):
    """Disable automatic broadcast joins so that small inputs use the same join strategies as large ones."""
    with session_settings(spark, _NO_BROADCAST_SETTINGS):
        yield


@pytest.fixture(params=["10m", "64", "-1"], ids=["small", "large", "huge"])
def any_size(request, spark):
    """Run a test with thresholds that allow broadcasting every table, only a few keys, or nothing."""
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}
    ):
        yield


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session", params=["sample", "awkward"])
def plans(request, spark, awkward_dir):
    """Run the plans on the sample tables, then on edge-case tables with auto-broadcast off and a DST time zone."""
    input_dir, settings = data_dir("sf0.01"), {}
    if request.param == "awkward":
        input_dir = awkward_dir
        settings = {
            **_NO_BROADCAST_SETTINGS,
            "spark.sql.session.timeZone": "America/New_York",
        }
    with closing(PlanRuns(spark, input_dir, settings)) as runs:
        yield runs
