"""Update category metrics incrementally from the silver change feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from paystrata.operators.joins import lookup_join
from paystrata.operators.layout import rewrite_table
from paystrata.operators.merge import read_change_feed, get_tracked_merges_after
from paystrata.operators.skipping import enable_bloom_filter, prune_by_keys
from paystrata.silver.changes import SILVER_VERSION
from paystrata.storage.table import ProgressMarker, Table, Version

# To avoid floating-point cancellation, recompute a group if retracted amounts exceed its remaining total by this factor.
_CANCELLATION_LIMIT = 1e5

# After this many merges, compact the ledger to one row per customer and group.
_FOLD_EVERY = 32

_METRICS = (
    "total_revenue",
    "total_transactions",
    "avg_value_by_category",
    "first_order_date",
    "last_order_date",
    "unique_customers",
)


class IncrementalMetrics:
    """Incrementally maintain ``category_metrics(silver, by)`` from silver's tracked merges.

    Sums and counts are adjusted for inserted and updated rows. Distinct customer counts stay exact using
    ``ledger``, which stores payment count deltas per customer and group. Min and max cannot be
    retracted, so a group whose earliest or latest timestamp is removed is recomputed from silver.
    Set ``order_dates=False`` to omit those two columns and avoid that recomputation.

    Both tables record the last applied silver version, which makes updates idempotent.
    """

    def __init__(
        self,
        silver: Table,
        table: Table,
        ledger: Table,
        by: Sequence[str] = ("category",),
        order_dates: bool = True,
    ):
        self.silver = silver
        self.table = table
        self.ledger = ledger
        self.by = list(by)
        self.order_dates = order_dates
        self._writer = f"changes of {silver.path}"

    def read(self) -> DataFrame:
        metrics = self.table.read().select(*self.by, *_METRICS)
        return (
            metrics
            if self.order_dates
            else metrics.drop("first_order_date", "last_order_date")
        )

    def catch_up(self) -> None:
        """Apply unprocessed silver versions, falling back to a full rebuild if their changes were not tracked."""
        merges = get_tracked_merges_after(
            self.silver, self.table.version().marks.get(self._writer)
        )
        with enable_bloom_filter(self.ledger.spark, "user_id"):
            if merges is None:
                self._rebuild(self.silver.version())
            for version in merges or ():
                self._apply(version)
            if len(self.ledger.version().paths) > _FOLD_EVERY:
                rewrite_table(self.ledger, self._folded)

    def _rebuild(self, version: Version) -> None:
        payments = self.silver.read(version).withColumn("sign", lit(1))
        mark = ProgressMarker(self._writer, version.number)
        self.ledger.overwrite(self._ledger_entries(payments, version), mark=mark)
        is_customer = expr("INT(sum(payments) > 0) AS unique_customers")
        customers = self.ledger.read().groupBy(*self.by, "user_id").agg(is_customer)
        self.table.overwrite(
            self._combined(self._moves(payments), customers.drop("user_id")).drop(
                "_stale"
            ),
            mark=mark,
        )

    def _apply(self, version: Version) -> None:
        mark = ProgressMarker(self._writer, version.number)
        changes = read_change_feed(self.silver, version)
        columns = [*self.by, "user_id", "amount", "timestamp"]
        added = changes.selectExpr(*[f"after.{name}" for name in columns], "1 AS sign")
        removed = changes.filter("is_update").selectExpr(
            *[f"before.{name}" for name in columns], "-1 AS sign"
        )
        signed_payments = added.union(removed)

        self.ledger.append(self._ledger_entries(signed_payments, version), mark=mark)
        totals = self._combined(
            self._moves(signed_payments), self._customer_moves(mark), self.table.read()
        )
        next_version = self.table.version().followed_by("overwrite", paths=())
        staged = self.table.draft(
            totals, next_version, counts={"stale": count_if("_stale")}
        )
        if not staged.counts["stale"]:
            staged.publish(mark)
            return
        stale_groups = (
            staged.rows().filter("_stale").select(*self.by, "unique_customers")
        )
        payments = lookup_join(
            self.silver.read(version),
            stale_groups,
            self.by,
            "left_semi",
            null_safe=True,
        )
        recomputed = self._combined(
            self._moves(payments.withColumn("sign", lit(1))), stale_groups
        )
        self.table.overwrite(
            staged.rows().filter("NOT _stale").unionByName(recomputed).drop("_stale"),
            mark=mark,
        )

    def _ledger_entries(
        self, signed_payments: DataFrame, version: Version
    ) -> DataFrame:
        deltas = (
            signed_payments.filter("user_id IS NOT NULL")
            .groupBy(*self.by, "user_id")
            .agg(F.sum("sign").alias("payments"))
        )
        return deltas.filter("payments != 0").withColumn(
            SILVER_VERSION, lit(version.number)
        )

    def _folded(self, ledger: DataFrame) -> DataFrame:
        agg_exprs = F.sum("payments").alias("payments"), F.max(SILVER_VERSION).alias(
            SILVER_VERSION
        )
        return (
            ledger.groupBy(*self.by, "user_id").agg(*agg_exprs).filter("payments != 0")
        )

    def _customer_moves(self, mark: ProgressMarker) -> DataFrame:
        """Return distinct customer deltas for the version at ``mark``: +1 if added to a group, -1 if removed."""
        customer_key = [*self.by, "user_id"]
        changed_keys = self.ledger.read_marked(mark).select(*customer_key)
        ledger = prune_by_keys(self.ledger.read(), changed_keys, "user_id").filter(
            col(SILVER_VERSION) <= mark.position
        )
        previous_count = f"sum(IF({SILVER_VERSION} < {mark.position}, payments, 0))"
        return (
            lookup_join(ledger, changed_keys, customer_key, "left_semi", null_safe=True)
            .groupBy(*customer_key)
            .agg(
                expr(
                    f"INT(sum(payments) > 0) - INT({previous_count} > 0) AS unique_customers"
                )
            )
            .drop("user_id")
        )

    def _moves(self, signed_payments: DataFrame) -> DataFrame:
        """Return the metric deltas for each added (``sign`` 1) or removed (``sign`` -1) payment."""
        if not self.order_dates:
            signed_payments = signed_payments.withColumn(
                "timestamp", lit(None).cast("string")
            )
        return signed_payments.selectExpr(
            *self.by,
            "sign * amount AS total_revenue",
            "sign AS total_transactions",
            "IF(amount IS NULL, 0, sign) AS _amounts",
            "IF(sign > 0, timestamp, NULL) AS first_order_date",
            "IF(sign > 0, timestamp, NULL) AS last_order_date",
            "IF(sign > 0, timestamp, NULL) AS _added_time",
            "IF(sign < 0, timestamp, NULL) AS _removed_time",
            "IF(sign < 0, abs(amount), NULL) AS _removed_amount",
        )

    def _combined(self, deltas: DataFrame, *others: DataFrame) -> DataFrame:
        """Merge deltas and partial aggregates. ``_stale`` flags the groups that must be recomputed."""
        for other in others:
            deltas = deltas.unionByName(other, allowMissingColumns=True)
        stale_condition = f"""
            min(_removed_time) = min(first_order_date) AND NOT min(_removed_time) <=> min(_added_time)
            OR max(_removed_time) = max(last_order_date) AND NOT max(_removed_time) <=> max(_added_time)
            OR sum(_amounts) > 0 AND sum(_removed_amount) > {_CANCELLATION_LIMIT} * abs(sum(total_revenue))
        """
        totals = deltas.groupBy(*self.by).agg(
            expr("IF(sum(_amounts) > 0, sum(total_revenue), NULL) AS total_revenue"),
            expr("sum(total_transactions) AS total_transactions"),
            expr(
                "try_divide(sum(total_revenue), sum(_amounts)) AS avg_value_by_category"
            ),
            expr("min(first_order_date) AS first_order_date"),
            expr("max(last_order_date) AS last_order_date"),
            expr("coalesce(sum(unique_customers), 0) AS unique_customers"),
            expr("sum(_amounts) AS _amounts"),
            expr(f"coalesce({stale_condition}, false) AS _stale"),
        )
        return totals.filter("total_transactions > 0")
