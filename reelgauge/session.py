"""SparkSession creation, configuration and concurrent job execution."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

GROUP_LIMIT_SETTING = "spark.reelgauge.groupLimit"
DEFAULT_GROUP_LIMIT = 100_000

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs reuse more generated classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # The streaming jobs never expire keys, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended defaults, which ``settings`` may override.

    The defaults are optional: every job also runs in an externally created session.
    """
    conf = SparkConf().setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    return SparkSession.builder.appName("reelgauge").config(conf=conf).getOrCreate()


def get_group_limit(spark: SparkSession) -> int:
    """Return the maximum rows per key that a single task should hold; larger groups are split.

    This setting affects only the query plan, never the result.
    """
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in reversed(previous_settings.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle.

    Returns results in input order. If any step fails, the first exception in that order is raised
    after all steps have finished.
    """
    if len(steps) == 1:
        return [steps[0]()]
    with ThreadPoolExecutor() as pool:
        # Wrap each step separately so it gets its own copy of the caller's job group and
        # local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
