"""Deduplicate a stream of records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import unhex

from paystrata.functions.hashing import fingerprint
from paystrata.records import business_columns
from paystrata.storage.table import ProgressMarker, Table
from paystrata.streaming.runner import ROCKSDB_STATE_SETTINGS, run_stream


def append_distinct_records(
    stream_df: DataFrame, table: Table, every: str | None = None
) -> None:
    """Deduplicate the stream on its business columns and append each record's first occurrence to ``table``.

    The state store retains a 32-byte fingerprint per record indefinitely, so duplicates are dropped
    no matter how late they arrive and the cost of a batch is independent of table size.
    """
    records_df = stream_df.select(*business_columns(stream_df))
    table.create(records_df.schema)
    hashed_df = records_df.withColumn("_fingerprint", unhex(fingerprint(records_df)))
    deduplicated_df = (
        _deduplicate_arrow_batches(hashed_df)
        .dropDuplicates(["_fingerprint"])
        .drop("_fingerprint")
    )

    def write_batch(batch_df: DataFrame, mark: ProgressMarker) -> None:
        if table.has_reached(mark):
            # The rows are already committed, but Spark saves the state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.append(batch_df, mark=mark)

    run_stream(
        deduplicated_df,
        table.checkpoint_path,
        write_batch,
        every=every,
        settings=ROCKSDB_STATE_SETTINGS,
    )


def _deduplicate_arrow_batches(hashed_df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch.

    Streaming deduplication has no map-side step before its shuffle, so without this a burst of
    duplicates would cause skew in the single task that holds their state.
    """

    def deduplicate_batches(batches):
        import pyarrow.compute as pc

        for batch in batches:
            fingerprints = batch["_fingerprint"]
            yield batch.take(pc.index_in(pc.unique(fingerprints), fingerprints))

    return hashed_df.mapInArrow(deduplicate_batches, hashed_df.schema)
