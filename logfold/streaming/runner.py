"""Running stream queries with checkpoints and replay-safe outputs.

Every query keeps a checkpoint, so a stopped query resumes where it left
off.  Each batch's result is kept under the batch's number, so a batch that is
replayed after a failure replaces its earlier output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logfold.sources import batches

SNAPSHOT_EVERY = 16


def batch_writer(output_path: str, keys: list[str] | None = None, skip_empty: bool = True,
                 transform: Callable[[DataFrame, int], DataFrame] | None = None,
                 snapshot_every: int = SNAPSHOT_EVERY) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps each batch's rows, or what ``transform`` makes of them.

    With ``keys`` the batches hold the rows that changed, and every
    ``snapshot_every`` batches their newest state is kept as a snapshot, so
    that ``latest_per_key`` never reads more batches than that.  A snapshot
    covers the batches before the current one, which are never replayed.
    """
    snapshot = None

    def write(batch: DataFrame, batch_id: int) -> None:
        nonlocal snapshot
        spark = batch.sparkSession
        if keys and batch_id >= snapshot_every:
            if snapshot is None:
                snapshot = max(batches.committed_folders(spark, f"{output_path}/{batches.SNAPSHOTS}"), default=-1)
            if batch_id - snapshot > snapshot_every:
                batches.take_snapshot(spark, output_path, keys, batch_id)
                snapshot = batch_id - 1
        # The batch is used twice (emptiness check, write); persist it so the
        # stateful part of the plan runs once per batch.
        batch = batch.persist()
        try:
            if not (skip_empty and batch.isEmpty()):
                batches.commit_batch(transform(batch, batch_id) if transform else batch, output_path, batch_id)
        finally:
            batch.unpersist()
    return write


def start(stream: DataFrame, checkpoint: str, output_mode: str,
          process: Callable[[DataFrame, int], None] | None = None,
          sink_path: str | None = None, available_now: bool = True,
          processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start a query into ``process`` (``foreachBatch``) or a Parquet sink.

    ``available_now`` processes what has landed and stops (the replayable
    form used for backfills and tests); otherwise the query runs on a
    ``processing_time`` trigger until stopped.
    """
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if process is not None:
        writer = writer.foreachBatch(process)
    else:
        writer = writer.format("parquet").option("path", sink_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_until_done(*queries: StreamingQuery) -> None:
    """Wait for available-now queries to finish; re-raise the first failure."""
    for query in queries:
        query.awaitTermination()
    for query in queries:
        if query.exception() is not None:
            raise query.exception()


def run_resumable(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
                  processing_time: str | None = "2 seconds", available_now: bool = False) -> StreamingQuery:
    """Run ``process(batch, batch_id)`` on every non-empty batch of a live stream.

    The checkpoint records each batch's source offsets before it runs and
    its completion after, so a restart replays an unfinished batch with the
    same id; ``process`` should keep its output under that id, as
    ``commit_batch`` does.
    """
    def guarded(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                process(batch, batch_id)
        finally:
            batch.unpersist()

    return start(stream, checkpoint, "append", process=guarded,
                 available_now=available_now, processing_time=processing_time)


def latest_batch(spark: SparkSession, output_path: str, schema: str) -> DataFrame:
    """Rows of the newest finished batch (a complete-mode result)."""
    newest = batches.newest_batch(spark, output_path)
    return newest[1] if newest else spark.createDataFrame([], schema)


def latest_per_key(spark: SparkSession, output_path: str, keys: list[str], schema: str) -> DataFrame:
    """Newest row of every key over all finished batches (an update-mode result)."""
    rows = batches.latest_per_key(spark, output_path, keys)
    return rows if rows is not None else spark.createDataFrame([], schema)


def all_batches(spark: SparkSession, output_path: str, schema: str) -> DataFrame:
    """Every finished batch's rows with their ``batch_id``."""
    rows = batches.read_batches(spark, output_path)
    return rows if rows is not None else spark.createDataFrame([], schema + ", batch_id bigint")


def print_stream(stream: DataFrame, checkpoint: str, n: int = 10, output_mode: str = "append",
                 processing_time: str | None = "5 seconds") -> StreamingQuery:
    """Print the first ``n`` rows of every batch to the console."""
    writer = (stream.writeStream.format("console").option("numRows", str(n))
              .option("truncate", "false").option("checkpointLocation", checkpoint)
              .outputMode(output_mode))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
