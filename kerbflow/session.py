"""SparkSession creation and configuration helpers."""

import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from types import ModuleType

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Results don't depend on these settings, so jobs can also run in an externally created session.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "kerbflow",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def with_isolated_session(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return ``df`` bound to a copy of its session, so ``settings`` don't affect other jobs."""
    spark = df.sparkSession
    view_name = f"kerbflow_{uuid.uuid4().hex}"
    session = spark.newSession()
    defaults = session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        is_hadoop_conf = not key.startswith("spark.")
        if defaults.get(key) != value and (
            is_hadoop_conf or session.conf.isModifiable(key)
        ):
            session.conf.set(key, value)
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results, or raise the first failure.

    Sensor and street jobs are too small to saturate a cluster, so running them sequentially would
    leave executors idle. Waits for all steps to finish before returning or raising.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(*modules: ModuleType) -> None:
    """Register ``modules`` for pickling by value, so their code ships with the tasks that use it.

    Executors then need NumPy and PyArrow, but don't need this package installed.
    """
    for module in modules:
        cloudpickle.register_pickle_by_value(module)
