"""Upsert a stream of bronze rows into silver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from paystrata.operators.merge import MergeCondition
from paystrata.records import RESCUED_DATA, business_columns
from paystrata.silver.job import Entity
from paystrata.storage.lakehouse import Lakehouse
from paystrata.storage.table import ProgressMarker
from paystrata.streaming.runner import run_stream


class StreamingUpsert:
    """Keeps the latest row per key by the entity's ``order_by``, so late or replayed batches never revert newer data.

    Pass rates are not meaningful for a single micro-batch, so the entity's quality rules are skipped.
    Only rows with rescued data or a missing key are quarantined.
    """

    def __init__(self, lake: Lakehouse, entity: Entity):
        self.entity = entity
        self.table = lake.silver(entity.name)
        self.quarantine = lake.silver(f"{entity.name}_stream_quarantine")

    def run(self, bronze_df: DataFrame, every: str | None = None) -> None:
        """Upsert all available bronze rows and stop, or keep running with the trigger interval ``every``."""
        run_stream(bronze_df, self.table.checkpoint_path, self.write_batch, every=every)

    def write_batch(self, bronze_df: DataFrame, mark: ProgressMarker) -> None:
        entity = self.entity
        is_valid = isnull(RESCUED_DATA) & entity.has_key()
        self.quarantine.append(bronze_df.filter(~is_valid), mark=mark)
        latest_df = entity.latest_rows(bronze_df.filter(is_valid))
        condition = MergeCondition(
            entity.keys,
            compare=[*entity.order_by, *business_columns(latest_df)],
            only_newer=True,
        )
        entity.prepare_merge(self.table, latest_df, condition).publish()
