"""Spark session setup and helpers for storing intermediate results in the checkpoint directory."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# These settings don't affect results; they tune query plans and display timestamps in UTC.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A refresh generates more classes than the default cache holds, and the next one reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Weather data is about three bytes per row, so even small files benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": str(512 << 10),
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # If enabled, key lookups lose bucket pruning unless a join also uses the bucketing.
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. If `master` is omitted, `spark-submit` sets it."""
    builder = SparkSession.builder.appName("forecourt")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    A single-process session without the setting gets a temporary folder. A cluster must
    name one: a folder on one machine would be invisible to the others.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if checkpoint_dir is None:
        if not is_single_process(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="forecourt-")
    if current_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(
    rows: DataFrame, output_dir: str | None = None, codec: str | None = None
) -> DataFrame:
    """Write `rows` to Parquet and read them back, so joins are planned with accurate sizes.

    `output_dir` must not exist and defaults to a scratch path under the checkpoint directory.
    `codec` overrides the session's compression codec.
    """
    spark = rows.sparkSession
    path = str(output_dir or new_scratch_path(spark, "step"))
    rows.write.parquet(path, compression=codec)
    return spark.read.schema(rows.schema).parquet(path)


def observe_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, Observation]:
    """Return `rows` and an observation of the named SQL aggregates, set by the first action."""
    observation = Observation()
    metrics = [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    return rows.observe(observation, *metrics), observation


def materialize_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute the named SQL aggregates in the same pass."""
    rows, observation = observe_metrics(rows, **aggregates)
    return materialize(rows), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and return the result with its row count."""
    rows, metrics = materialize_with_metrics(rows, n_rows="count(*)")
    return rows, metrics["n_rows"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within the context and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after every action in the session.

    Spark otherwise keeps the files until garbage collection, even if the result is materialized.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results in order.

    A failed step doesn't cancel the others; its exception is raised after all steps finish.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
