"""Run bronze, silver and gold in one streaming query, from raw lines to revenue by category and status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from paystrata.bronze.ingest import with_lineage
from paystrata.gold.incremental import IncrementalMetrics
from paystrata.operators.sizes import repartition_for_parallelism
from paystrata.records import (
    INGEST_DAY,
    PAYMENT_KEY,
    PAYMENT_SCHEMA,
    SOURCE_FILE,
    SOURCE_SYSTEM,
)
from paystrata.silver.job import Entity
from paystrata.sources.json_lines import parse_json_lines
from paystrata.storage.lakehouse import Lakehouse
from paystrata.storage.scratch import create_empty_df
from paystrata.storage.table import ProgressMarker
from paystrata.streaming.runner import run_stream
from paystrata.streaming.upsert import StreamingUpsert

LANDED_AT = "_landed_at"
LINE_NO = "_line_no"


class StreamingPipeline:
    """Streams raw lines (``file_path``, ``line_no``, ``landed_at``, ``raw_line``) through bronze, silver and gold.

    Silver keeps each payment's latest record by arrival time, so a correction moves its revenue from
    one gold group to another. Each layer tracks processed batches with its own progress marker, so a
    restart resumes at the layer where the batch stopped.
    """

    def __init__(self, lake: Lakehouse, source: str = "orders"):
        self.source = source
        self.bronze = lake.bronze(source)
        order_by = (LANDED_AT, SOURCE_FILE, LINE_NO)
        entity = Entity(
            source,
            PAYMENT_KEY,
            order_by=order_by,
            track_changes=True,
            period=f"DATE({LANDED_AT})",
        )
        self.silver = StreamingUpsert(lake, entity)
        tables = (
            self.silver.table,
            lake.gold("status_metrics"),
            lake.control("status_customers"),
        )
        self.gold = IncrementalMetrics(
            *tables, by=("category", "status"), order_dates=False
        )

    def run(self, lines_df: DataFrame, every: str | None = None) -> None:
        """Process all available data and stop, or keep running with the trigger interval ``every``."""
        run_stream(lines_df, self.bronze.checkpoint_path, self.write_batch, every=every)
        if not self.gold.table.exists():
            self.write_batch(
                create_empty_df(lines_df.sparkSession, lines_df.schema),
                ProgressMarker("set-up", 0),
            )

    def write_batch(self, lines_df: DataFrame, mark: ProgressMarker) -> None:
        renames = {"file_path": SOURCE_FILE, "line_no": LINE_NO, "landed_at": LANDED_AT}
        raw_df = repartition_for_parallelism(lines_df).select(
            "raw_line", *renames, lit(self.source).alias(SOURCE_SYSTEM)
        )
        parsed_df = parse_json_lines(
            raw_df.withColumnsRenamed(renames), "raw_line", PAYMENT_SCHEMA
        )
        self.bronze.append(
            with_lineage(parsed_df, self.source, "stream"), [INGEST_DAY], mark
        )
        self.silver.write_batch(self.bronze.read_marked(mark), mark)
        self.gold.catch_up()

    def revenue(self) -> DataFrame:
        """Read payment count, revenue and distinct customers by category and status from the gold table."""
        return self.gold.read().selectExpr(
            "category",
            "status",
            "total_transactions AS transactions",
            "total_revenue AS revenue",
            "unique_customers",
        )
