from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from tests.builders import add_file, make_site_page, make_decision_stump
from wafsift.inputs import Inputs
from wafsift.session import BROADCAST_BYTES, ROWS_PER_TASK, build_session

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with daylight saving, which must not affect results."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def inputs(spark, small_data) -> Inputs:
    return Inputs(spark, small_data)


@pytest.fixture
def as_if_large(spark):
    """Lower the size thresholds to force large-input query plans on small test data."""
    spark.conf.set(BROADCAST_BYTES, "0")
    spark.conf.set(ROWS_PER_TASK, "100")
    yield
    spark.conf.unset(BROADCAST_BYTES)
    spark.conf.unset(ROWS_PER_TASK)


@pytest.fixture(params=["small", "large"])
def either_plan(request):
    """Run a test with both the small-input and large-input query plans."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def world(spark, small_data, tmp_path) -> Inputs:
    """Create inputs in `tmp_path`: one active site, one hosting provider, models and no logs."""
    add_file(tmp_path, "waf_logs", [])
    add_file(tmp_path, "admin_pages", [make_site_page(1, "a.test")])
    add_file(tmp_path, "asn_networks", [("10.0.0.0/24", 64500, "Racks Ltd")])
    add_file(tmp_path, "vps_providers", [("racks",)])
    add_file(
        tmp_path,
        "forest_trees",
        [make_decision_stump(1, "20250101_000000", feature=3, value=0)],
    )
    add_file(
        tmp_path,
        "autoencoder_models",
        pq.read_table(f"{small_data}/autoencoder_models.parquet"),
    )
    return Inputs(spark, str(tmp_path))
