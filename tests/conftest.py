"""Shared fixtures, including the local Spark session and sample data directories."""

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from tests.support import LARGE_DATA_CONF, collect_sorted_rows, write_tables
from wardpost.catalog import QUERIES
from wardpost.session import build_session, session_settings
from wardpost.sources.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session with cluster-like task retries and a non-UTC time zone, which must not affect results."""
    return build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.ui.retainedExecutions": "1",
            # Test queries are too short-lived to benefit from the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.driver.memory": "3g",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )


def _get_sample_data_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def large_data_dir() -> str:
    return _get_sample_data_dir("sf0.1")


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def answer(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., list[tuple]]:
    """Run a catalog query on the given tables and return its sorted rows. Omitted tables are empty."""
    return lambda name, **tables: collect_sorted_rows(
        QUERIES[name](spark, write_tables(tmp_path_factory.mktemp(name), **tables))
    )


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session settings for the duration of a test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            session_settings(spark, {name: value})
        )


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force the large-data code paths on small tables."""
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def at_any_size(request: pytest.FixtureRequest) -> None:
    """Run a test with both the small-data and large-data query plans."""
    if request.param != "small":
        request.getfixturevalue(request.param)


@pytest.fixture
def stop_before_commit(monkeypatch: pytest.MonkeyPatch) -> Callable[[str], None]:
    """Inject a one-time failure after a batch's files are written but before they are committed."""

    def inject_failure(batch_suffix: str) -> None:
        original_publish = Store._publish

        def fail_once(store: Store, batch: str, parts: list) -> None:
            if batch.endswith(batch_suffix):
                monkeypatch.setattr(Store, "_publish", original_publish)
                raise RuntimeError("stopped for the test")
            original_publish(store, batch, parts)

        monkeypatch.setattr(Store, "_publish", fail_once)

    return inject_failure
