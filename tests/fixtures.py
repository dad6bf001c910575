"""Shared Spark session and test data fixtures.

By default, queries run on the smallest sample tables plus the edge-case dataset. To use one of the
sample folders instead, set the ``TEST_TABLES`` environment variable to its name, e.g. ``sf0.01``.
"""

import os
from functools import cache

import pytest

from roofmatch.plans import inputs
from roofmatch.session import build_session
from tests.bruteforce.land import ReferenceDataset
from tests.village import build_edge_case_dataset


def get_sample_folder(name: str) -> str:
    """Return the path of the named sample folder under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "3g",
        # Tests run many code paths on few rows, so the JVM's optimizing JIT is not worth its cost.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "2m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("roofmatch tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def land(tmp_path_factory, sample_dir):
    if "TEST_TABLES" in os.environ:
        return ReferenceDataset(get_sample_folder(os.environ["TEST_TABLES"]))
    return ReferenceDataset(
        build_edge_case_dataset().write(
            tmp_path_factory.mktemp("land"), sample_dir, with_sample=True
        )
    )


@pytest.fixture(scope="session", autouse=True)
def shared_comparison():
    """Cache the comparison per data folder, since most queries use the same features and links."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(inputs, "comparison", cache(inputs.comparison))
        yield
