"""Create and configure Spark sessions, and run independent Spark actions concurrently."""

import re
import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import copy_context
from threading import Lock
from typing import Any

from pyspark import SparkConf, cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single load generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # The JVM does not JIT-compile methods above this size, so have Spark generate smaller ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Listing a fact table's monthly partitions on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
}

RECORDS_PER_TASK = 200_000

# Maximum bytes per task for large inputs: a few hundred thousand compressed records.
_BYTES_PER_TASK = 16 * 2**20
_TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

# Maps (session, config key) to the original value, followed by each active override.
_CONF_OVERRIDES: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_CONF_OVERRIDES_LOCK = Lock()


def start_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    conf = SparkConf().setAll({**RECOMMENDED_SETTINGS, **(overrides or {})}.items())
    if master:
        conf.setMaster(master)
    return SparkSession.builder.appName("scullery").config(conf=conf).getOrCreate()


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Contexts in different threads may exit in any order."""
    with ExitStack() as stack:
        for name, value in changes.items():
            stack.enter_context(_override_conf(spark, name, value))
        yield


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    token = object()
    with _CONF_OVERRIDES_LOCK:
        previous_value = spark.conf.get(name, None)
        spark.conf.set(name, value)
        values = _CONF_OVERRIDES.setdefault((spark, name), {None: previous_value})
        values[token] = value
    try:
        yield
    finally:
        with _CONF_OVERRIDES_LOCK:
            del values[token]
            *earlier_values, value_to_restore = values.values()
            if not earlier_values:
                del _CONF_OVERRIDES[spark, name]
            if value_to_restore is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value_to_restore)


def scale_tasks_for(spark: SparkSession, records: int) -> AbstractContextManager[None]:
    """Temporarily scale scan and shuffle parallelism to the record count, never reducing it.

    Spark sizes scan tasks by compressed bytes, so one task can get millions of records, and uses the same
    partition count for every shuffle. For large inputs, bytes per task are also capped. Otherwise AQE would
    coalesce the partitions again, and a filter could skew all remaining records into a few scan tasks.
    """
    num_tasks = records // RECORDS_PER_TASK + 1
    defaults = {
        "spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": spark.conf.get(
            "spark.sql.shuffle.partitions"
        ),
    }
    # Override even if the value already matches: it may come from another thread's context, which can exit first.
    conf = {
        key: num_tasks
        for key, value in defaults.items()
        if int(spark.conf.get(key, None) or value) <= num_tasks
    }
    if needs_more_tasks(spark, records):
        conf |= {
            key: min(_parse_bytes(spark.conf.get(key)), _BYTES_PER_TASK)
            for key in _TASK_SIZE_SETTINGS
        }
    return settings(spark, {key: str(value) for key, value in conf.items()})


def needs_more_tasks(spark: SparkSession, records: int) -> bool:
    """Return whether tasks would exceed ``RECORDS_PER_TASK`` at the session's scan or shuffle parallelism."""
    min_tasks = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return records > min_tasks * RECORDS_PER_TASK


def _parse_bytes(size: str) -> int:
    number, unit = re.fullmatch(
        r"([0-9]+)([kmgtp]?)i?b?", size.strip().lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run Spark actions concurrently, so straggler tasks overlap with other work, and return their results."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so it need not be installed on the executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
