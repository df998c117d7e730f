"""Spark runtime helpers for session configuration, shared scratch storage, caching and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import files

T = TypeVar("T")
MAX_CONCURRENT_ACTIONS = 8


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a session builder with defaults that do not affect results. The caller sets the master and resources."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        # A stream builds the same plans at every trigger: cache their generated code and skip call-site capture.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # List the folders that accumulate between compactions on the driver instead of launching a Spark job.
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "128")
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch folder under the shared folder. It is deleted when the application exits."""
    folder = f"{get_shared_folder(spark)}/tillroll-{purpose}-{uuid.uuid4().hex}"
    files.make_temp_folder(spark, folder)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a scratch folder and delete it when the context exits."""
    folder = create_scratch_folder(spark, purpose)
    try:
        yield folder
    finally:
        files.remove_folder(spark, folder)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates the lineage and lets the data survive executor loss. It also gives Spark size statistics for
    choosing between a broadcast join and a shuffle join.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, purpose)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame, eager: bool = True) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Lost partitions are recomputed from the lineage.

    If the first action reads every row, pass ``eager=False`` to avoid an extra scan.
    """
    # Without this setting a cached plan keeps all its shuffle partitions, however few rows they hold.
    with default_setting(
        rows.sparkSession,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
        "true",
    ):
        rows.persist()
    try:
        if eager:
            rows.count()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def default_setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Set a session config value until the context exits, unless the user has already set it."""
    is_configured = spark.conf.get(key, None) is not None
    if not is_configured:
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if not is_configured:
            spark.conf.unset(key)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit parallel file listing to one task per core instead of one task per path."""
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return default_setting(spark, config_key, spark.sparkContext.defaultParallelism)


def run_together(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently. Wait for all of them to finish before raising the first failure."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
