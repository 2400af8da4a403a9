"""Write a stream to tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from paystrata.session import session_settings
from paystrata.storage.files import Folder
from paystrata.storage.table import ProgressMarker

BatchWriter = Callable[[DataFrame, ProgressMarker], object]

# Use RocksDB for streams with per-record or per-ID state, which is too large for the executor heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.blockCacheSizeMB": "64",
}


def run_stream(
    stream_df: DataFrame,
    checkpoint_path: str,
    write_batch: BatchWriter,
    *,
    output_mode: str = "append",
    every: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> None:
    """Call ``write_batch`` for each micro-batch, resuming from the checkpoint at ``checkpoint_path``.

    The query stops after processing all available data, unless given a trigger interval such as ``every="1 minute"``.

    Spark replays the last batch after a failure, so ``write_batch`` receives a progress marker that
    is stable across retries and lets a table skip committed batches. The marker includes the query
    ID, so batches from a new checkpoint are not mistaken for old ones.
    """
    spark = stream_df.sparkSession
    checkpoint_dir = Folder(spark, checkpoint_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(
            batch_df,
            ProgressMarker(
                f"stream {checkpoint_dir.read_json('metadata')['id']}", batch_id
            ),
        )

    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with session_settings(spark, settings or {}):
        query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
