"""Helpers for running a handler on each micro-batch of a stream.

On restart, Spark replays the unfinished micro-batch with the same source offset, so writes are idempotent for tables
that commit the offset with their rows. The offset includes the query ID, so batches from a new checkpoint are not
mistaken for replays.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillroll.runtime import limit_listing_parallelism
from tillroll.sources.tables import SourceOffset

BatchHandler = Callable[[DataFrame, SourceOffset], None]
TRIGGER_INTERVAL_SECONDS = 5.0


def start(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint_location: str,
    every_seconds: float = TRIGGER_INTERVAL_SECONDS,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a query that calls ``handler`` for each micro-batch until stopped.

    Empty micro-batches are skipped in append mode.
    """
    return _start_query(
        stream_df,
        handler,
        checkpoint_location,
        output_mode,
        processingTime=f"{round(every_seconds * 1000)} milliseconds",
    )


def drain(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint_location: str,
    output_mode: str = "append",
) -> None:
    """Process all data available since the last checkpoint with ``handler``, blocking until complete."""
    with limit_listing_parallelism(stream_df.sparkSession):
        _start_query(
            stream_df, handler, checkpoint_location, output_mode, availableNow=True
        ).awaitTermination()


def _start_query(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint_location: str,
    output_mode: str,
    **trigger_options: str | bool,
) -> StreamingQuery:
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        # A stateful query's batch must be consumed fully and only once, so check for empty batches only in append mode.
        if output_mode != "append" or not batch_df.isEmpty():
            handler(batch_df, SourceOffset(query_id, batch_id))

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger_options)
    )
    return writer.start(checkpointLocation=checkpoint_location)
