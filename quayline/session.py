"""Spark session setup and the shared checkpoint directory for intermediate results."""

import atexit
import functools
import gc
import tempfile
import time
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar
from urllib.parse import urlsplit

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

# Static settings, which can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A refresh compiles far more than the default 100 classes, and reuses many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column makes wide projections slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These only affect performance, so they are safe to apply to any session that doesn't set them.
TUNING_DEFAULTS = {
    # The JVM won't JIT-compile longer methods, and codegen for wide projections easily exceeds this.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Above this many groups per task, sketch aggregation falls back to sorting the task's rows.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A task writes to few partitions, so keep a writer open for each instead of sorting wide rows.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Cap the Arrow batch size so that long strings don't cause memory pressure in Python workers.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, none of which affect results."""
    builder = SparkSession.builder.appName("quayline").config(
        "spark.sql.session.timeZone", "UTC"
    )
    if master:
        builder = builder.master(master)
    return apply_tuning_defaults(
        builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def apply_tuning_defaults(spark: SparkSession) -> SparkSession:
    """Apply the tuning defaults for any unset settings and return the session."""
    for setting, value in TUNING_DEFAULTS.items():
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, value)
    return spark


def built_once(build: Callable[..., Result]) -> Callable[..., Result]:
    """Cache a column builder per SparkContext, since columns are backed by JVM objects."""
    cached = functools.cache(lambda _sc, *args: build(*args))
    return functools.wraps(build)(
        lambda *args: cached(SparkContext.getOrCreate(), *args)
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which all executors share and which survives executor loss.

    On a cluster, ``spark.checkpoint.dir`` must be set. In local mode it is optional and defaults
    to a temporary directory that is deleted when the process exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return _get_temp_dir()
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
    )


@functools.cache
def _get_temp_dir() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="quayline-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/quayline-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that it can be reused without recomputation."""
    sc = df.sparkSession.sparkContext
    checkpoint_dir = get_checkpoint_dir(df.sparkSession)
    current_dir = sc.getCheckpointDir()
    if current_dir is None or urlsplit(checkpoint_dir).path not in current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


def materialise_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialise ``df`` and compute the given aggregate metrics in the same pass."""
    observation = Observation()
    metrics = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return materialise(df.observe(observation, *metrics)), observation.get


def trigger_file_cleanup(spark: SparkSession) -> None:
    """Trigger cleanup of the shuffle and checkpoint files of unreferenced DataFrames.

    Spark only cleans up after a garbage collection, which an idle JVM may delay for half an hour.
    Py4J reports released references to the JVM about once a second, hence the wait.
    """
    for delay_seconds in (1.5, 0):
        gc.collect()
        spark._jvm.System.gc()
        time.sleep(delay_seconds)


def run_concurrently(
    spark: SparkSession, actions: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent Spark actions concurrently, so that small jobs can use idle cores."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}
