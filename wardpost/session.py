"""SparkSession setup for the CLI, with helpers for configuration and parallelism."""

import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import SparkConf, cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # ICU case mappings take seconds to load on each new executor; the JVM mappings produce the same codes.
    "spark.sql.icu.caseMappings.enabled": "false",
    # A single load overflows the default codegen cache, which would force each micro-batch to recompile.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Spark renders the plan for the web UI after every stage, even when the UI is disabled.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession for the jobs. `master` defaults to the one passed to spark-submit."""
    conf = (
        SparkConf()
        .setAppName("wardpost")
        .setAll(list({**_DEFAULT_SPARK_CONF, **(settings or {})}.items()))
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently, based on its default parallelism."""
    return spark.sparkContext.defaultParallelism


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the core count, whichever is larger."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), core_count(spark))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Streaming queries started in the block retain the overrides."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def meanwhile(
    spark: SparkSession, *actions: Callable[[], Result]
) -> Iterator[list[Future[Result]]]:
    """Run Spark actions in background threads and wait for them on exit. The futures capture any exceptions."""
    with ThreadPoolExecutor(len(actions)) as pool:
        yield [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently to make use of idle cores.

    Waits for all actions to finish before returning or raising the first exception.
    """
    if len(actions) <= 1:
        return [action() for action in actions]
    with meanwhile(spark, *actions) as futures:
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value so that executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
