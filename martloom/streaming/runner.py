"""Helpers for streaming an input table's files through a ``foreachBatch`` handler."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martloom.plans.workspace import Workspace
from martloom.sources.files import HadoopFileSystem
from martloom.sources.tables import stream_table
from martloom.sources.warehouse import Table

BatchHandler = Callable[[DataFrame, int], None]


def read_source_stream(ws: Workspace, source: str) -> DataFrame:
    return stream_table(
        ws.spark, ws.run.landing_dir or ws.input_dir, source, ws.run.files_per_batch
    )


def checkpoint_path(ws: Workspace, target: Table) -> str:
    return f"{ws.warehouse.root}/checkpoints/{target.name}"


def start_stream(
    ws: Workspace, stream_df: DataFrame, target: Table, process_batch: BatchHandler
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch, resuming from the target's checkpoint."""
    poll_seconds = ws.run.poll_seconds
    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.start(checkpointLocation=checkpoint_path(ws, target))


def run_stream(
    ws: Workspace, source: str, target: Table, process_batch: BatchHandler
) -> None:
    """Stream the unprocessed files of ``source``, passing each micro-batch and its id to ``process_batch``.

    If the run sets ``poll_seconds``, the stream polls for new files until it is stopped. If no file has ever
    arrived, an empty batch is processed to create the target table.
    """
    stream_df = read_source_stream(ws, source)
    start_stream(ws, stream_df, target, process_batch).awaitTermination()
    if not HadoopFileSystem(ws.spark).exists(ws.warehouse.path(target)):
        process_batch(ws.spark.createDataFrame([], stream_df.schema), -1)
