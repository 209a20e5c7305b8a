"""Continuous ingest of landing files into the keyed tables.

A file stream picks up new landing files: text files as recorders deliver them, or
Parquet files of ``(source_file, line_no, line)`` rows. Each micro-batch runs the
same load as a bulk load, as a batch of its own, named after the stream's id and the
micro-batch's number. A replay after a failure replaces its own rows and rejects,
and no other stream ever touches them. The checkpoint holds the id and records which
files were taken in, so a restarted stream reads only files it has not processed.
Readers resolve the latest version of each key across batches, whatever the arrival
order.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rotorlog.plans import loads
from rotorlog.schemas import LINES_SCHEMA
from rotorlog.sources.commits import SharedFiles
from rotorlog.sources.feeds import text_lines
from rotorlog.sources.store import KeyedTable


def stream_id(spark: SparkSession, checkpoint_path: str) -> str:
    """Id of the stream that a checkpoint belongs to; a new checkpoint at the same path has another one."""
    return json.loads(SharedFiles(spark).read(f"{checkpoint_path.rstrip('/')}/metadata"))["id"]


def triggered(writer: DataStreamWriter, checkpoint_path: str, available_now: bool) -> StreamingQuery:
    """Start a stream that takes in all there is and stops, or one that keeps looking for more."""
    writer = writer.option("checkpointLocation", checkpoint_path)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def follow_commits(table: KeyedTable, sync: Callable[[], None], checkpoint_path: str, available_now: bool) -> StreamingQuery:
    """Start a stream that calls ``sync`` whenever the folder of ``table`` has new commits."""
    SharedFiles(table.spark).make_folder(table.log.folder)
    stream = table.spark.readStream.text(table.log.folder)
    return triggered(stream.writeStream.foreachBatch(lambda batch, epoch: sync()), checkpoint_path, available_now)


def start_ingest(spark: SparkSession, landing_dir: str, manifest: Callable[[], DataFrame], table: KeyedTable,
                 checkpoint_path: str, text: bool = False, max_files_per_trigger: int | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Start a stream that loads new landing files of the table's feed into ``table``.

    ``text`` says whether ``landing_dir`` holds text files. ``manifest`` reads the file manifest; it
    is called for every micro-batch, so files may be listed while the stream runs. A
    micro-batch with lines of an unlisted file fails and stays unprocessed, to be
    taken in once it is listed. With ``available_now`` the stream takes in every file
    present and stops; otherwise it keeps polling the landing folder.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = text_lines(reader, landing_dir) if text else reader.schema(LINES_SCHEMA).parquet(landing_dir)

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        # A few large files would keep only a few cores busy with parsing.
        spread = batch.repartition(spark.sparkContext.defaultParallelism)
        loads.load_lines(spread, manifest(), table, f"stream-{stream_id(spark, checkpoint_path)}-{epoch_id}")

    return triggered(stream.writeStream.foreachBatch(write_batch), checkpoint_path, available_now)
