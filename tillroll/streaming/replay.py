"""Replay an archived dataset into a streaming job, one batch at a time."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit

from tillroll.runtime import run_together, temporary_folder
from tillroll.sources import datasets, files

# The batch ID column of each replayable dataset.
DELIVERY_COLUMNS = {"landed_events": "batch_id", "line_changes": "commit_version"}
# Small row groups let many tasks read a batch written by only a few, without a shuffle to repartition it.
_INBOX_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 4 << 20,
}


def build_batch_filters(
    df: DataFrame, batch_col: str, fresh: int | None = None
) -> list[Column]:
    """Build filters that split the rows into batches, in ascending order.

    If ``fresh`` is set, only the last ``fresh`` batches get their own filter. The first filter selects all earlier
    batches as a single backlog.
    """
    batch_ids = sorted(df.agg(collect_set(batch_col)).first()[0])
    incremental_ids = batch_ids[
        1 if fresh is None else max(len(batch_ids) - fresh, 1) :
    ]
    backlog_filter = (
        col(batch_col) < incremental_ids[0] if incremental_ids else lit(True)
    )
    return [
        backlog_filter,
        *(col(batch_col) == batch_id for batch_id in incremental_ids),
    ]


def replay_batches(
    spark: SparkSession, data_dir: str, dataset_name: str, fresh: int | None = None
) -> Iterator[DataFrame]:
    """Yield the same stream repeatedly, making one more batch of the dataset available each time.

    The backlog is read in place. Later batches are staged concurrently, since each spans only a few of the dataset's
    files, and are then moved one at a time into the stream's input directory.
    """
    archive_df = datasets.load(spark, data_dir, dataset_name)
    backlog_filter, *incremental_filters = build_batch_filters(
        archive_df, DELIVERY_COLUMNS[dataset_name], fresh
    )
    with temporary_folder(spark, "replay") as temp_dir:

        def stage_batch(index: int) -> None:
            archive_df.filter(incremental_filters[index]).write.options(
                **_INBOX_WRITE_OPTIONS
            ).parquet(f"{temp_dir}/waiting/{index}")

        run_together(
            spark,
            *(partial(stage_batch, index) for index in range(len(incremental_filters))),
        )
        files.make_folder(spark, f"{temp_dir}/inbox")
        incremental_stream = spark.readStream.schema(archive_df.schema).parquet(
            f"{temp_dir}/inbox/*"
        )
        stream = (
            datasets.stream(spark, data_dir, dataset_name)
            .filter(backlog_filter)
            .union(incremental_stream)
        )
        yield stream
        for index in range(len(incremental_filters)):
            if not files.rename(
                spark, f"{temp_dir}/waiting/{index}", f"{temp_dir}/inbox/{index}"
            ):
                raise OSError(f"could not move a delivery into {temp_dir}/inbox")
            yield stream
