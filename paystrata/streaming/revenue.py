"""Incrementally update daily revenue from a stream of order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

from paystrata.gold.revenue import REVENUE_KEY, with_category
from paystrata.records import PROCESSED_AT
from paystrata.storage.scratch import create_empty_df
from paystrata.storage.table import ProgressMarker, Table
from paystrata.streaming.runner import run_stream


class RunningRevenue:
    """Maintains daily revenue, with each group's latest processing time as ``updated_through``.

    Each micro-batch is enriched with products in a batch join, which handles a large catalog and
    skewed product keys, and its sums are added to the stored totals. The table has only one row per
    date, category and region and also serves as the aggregation state. The batch's progress marker
    is committed with the new totals, so a retried batch is not double-counted.
    """

    def __init__(self, table: Table, products: DataFrame):
        self.table, self.products = table, products

    def run(self, lines_df: DataFrame, every: str | None = None) -> None:
        """Aggregate all available order lines and stop, or keep running with the trigger interval ``every``."""
        if not self.table.exists():
            self.table.create(
                _combine_partial_aggregates(
                    self._parts(create_empty_df(self.table.spark, lines_df.schema))
                ).schema
            )
        run_stream(lines_df, self.table.checkpoint_path, self.write_batch, every=every)

    def write_batch(self, lines_df: DataFrame, mark: ProgressMarker) -> None:
        partials_df = (
            self.table.read().drop("avg_order_value").unionByName(self._parts(lines_df))
        )
        self.table.overwrite(_combine_partial_aggregates(partials_df), mark=mark)

    def read(self) -> DataFrame:
        return self.table.read().drop("_amounts")

    def _parts(self, lines_df: DataFrame) -> DataFrame:
        """Convert each order line to a partial aggregate for its group."""
        return with_category(lines_df, self.products).selectExpr(
            *REVENUE_KEY,
            "total_amount AS revenue",
            "BIGINT(order_id IS NOT NULL) AS order_count",
            "BIGINT(quantity) AS units_sold",
            f"{PROCESSED_AT} AS updated_through",
            "BIGINT(total_amount IS NOT NULL) AS _amounts",
        )


def _combine_partial_aggregates(partials_df: DataFrame) -> DataFrame:
    return partials_df.groupBy(*REVENUE_KEY).agg(
        F.sum("revenue").alias("revenue"),
        F.sum("order_count").alias("order_count"),
        try_divide(F.sum("revenue"), F.sum("_amounts")).alias("avg_order_value"),
        F.sum("units_sold").alias("units_sold"),
        F.max("updated_through").alias("updated_through"),
        F.sum("_amounts").alias("_amounts"),
    )
