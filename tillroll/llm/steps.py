"""Helpers for multi-step jobs: checkpointing to shared storage and size-checked broadcast joins."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tillroll.runtime import default_setting, temporary_folder

CheckpointFn = Callable[[DataFrame], DataFrame]
MAX_BROADCAST_NUMBERS = 2_000_000


@contextmanager
def saved_steps(spark: SparkSession, purpose: str) -> Iterator[CheckpointFn]:
    """Yield a function that checkpoints a DataFrame to shared storage. Checkpoints last until the context exits.

    A checkpoint does not depend on executor-local data, so its shuffle files are cleaned up as soon as it is written.
    """
    shuffle_cleanup = default_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )
    with temporary_folder(spark, purpose) as folder, shuffle_cleanup:
        step_ids = itertools.count()

        def checkpoint(df: DataFrame) -> DataFrame:
            path = f"{folder}/step-{next(step_ids)}"
            df.write.parquet(path, compression="zstd")
            return spark.read.schema(df.schema).parquet(path)

        yield checkpoint


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a numeric DataFrame is small enough to broadcast. Triggers a count."""
    return df.count() * len(df.columns) <= MAX_BROADCAST_NUMBERS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a numeric DataFrame if it ``is_broadcastable``; otherwise let Spark plan the join."""
    return broadcast(df) if is_broadcastable(df) else df
