import os

import pytest

from fakesift.operators import cleaning, lookalikes, ordering, partitioning, photo_files
from fakesift.session import create_local_session
from tests import odd_market


def pytest_collection_modifyitems(items):
    for item in items:
        if {"sample_dir", "large_dir", "as_if_huge"} & set(item.fixturenames):
            item.add_marker(pytest.mark.slow)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    dir_settings = {
        "spark.checkpoint.dir": "shared",
        "spark.sql.warehouse.dir": "warehouse",
    }
    session = create_local_session(
        4,
        {key: str(tmp_path_factory.mktemp(name)) for key, name in dir_settings.items()},
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_market.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Lower all size thresholds so small tables exercise the slicing, salting and join code paths used at scale."""
    monkeypatch.setattr(ordering, "SLICE_ROWS", 7)
    monkeypatch.setattr(ordering, "ONE_TASK_VALUES", 7)
    monkeypatch.setattr(lookalikes, "MAX_RIVALS_PER_THIRD", 1)
    monkeypatch.setattr(partitioning, "HOT_KEY_ROWS", 3)
    monkeypatch.setattr(partitioning, "MIN_TASK_BYTES", 1)
    monkeypatch.setattr(photo_files, "MAX_NAMES_IN_FILTER", 2)
    monkeypatch.setattr(cleaning, "MAX_BROADCAST_ENTRIES", 2)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(params=["small", "huge"])
def either_size(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
