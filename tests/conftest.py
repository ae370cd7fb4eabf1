import os
from pathlib import Path

import pytest

from tests.support.messy_site import generate_messy_site
from tests.support.site import Site
from tests.support.spark import get_executed_plan
from tidegate import storage
from tidegate.session import override_conf, get_or_create_session


@pytest.fixture(scope="session")
def spark():
    # Use only the C1 JIT compiler: the tests run many tiny jobs, so C2 compilation never pays off.
    jit_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    session = get_or_create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": jit_options,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable auto-broadcast and partition coalescing so small data is planned like large data."""
    cluster_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with override_conf(spark, cluster_conf):
        yield


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the executed plans of the intermediate tables stored during the test."""
    plans, original_store = [], storage.store

    def store_spy(df, *args):
        plans.append(get_executed_plan(df))
        return original_store(df, *args)

    monkeypatch.setattr(storage, "store", store_spy)
    return plans


@pytest.fixture
def far_from_utc(spark):
    with override_conf(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy():
    return generate_messy_site(seed=1)


@pytest.fixture(scope="session")
def messy_dir(messy, tmp_path_factory):
    return messy.write(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return Site().write(tmp_path_factory.mktemp("empty"))
