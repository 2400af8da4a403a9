"""Order line revenue by date, product category and region.

Lines with a null or unmatched product are kept with a null category. Duplicates and returns are included.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    last,
    lit,
    sort_array,
    struct,
    unix_date,
)

from paystrata.functions.numbers import sum_or_zero
from paystrata.functions.text import is_one_of
from paystrata.functions.times import ingest_day, truncate_to_month
from paystrata.operators.dedup import keep_latest
from paystrata.operators.joins import lookup_join
from paystrata.operators.layout import replace_where
from paystrata.operators.merge import read_change_feed, get_tracked_merges_after
from paystrata.operators.sizes import materialize_for_stats
from paystrata.storage.table import ProgressMarker, Table

REVENUE_KEY = ("order_date", "product_category", "region")


def with_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``product_category`` to each order line."""
    return lookup_join(
        lines, products.select("product_id", "product_category"), ["product_id"]
    )


def daily_revenue(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute revenue, average line value and units per date, category and region. ``order_count`` counts lines."""
    return (
        with_category(lines, products)
        .groupBy(*REVENUE_KEY)
        .agg(
            F.sum("total_amount").alias("revenue"),
            count("order_id").alias("order_count"),
            avg("total_amount").alias("avg_order_value"),
            F.sum("quantity").alias("units_sold"),
        )
    )


class DailyRevenueTable:
    """Daily revenue table, partitioned by order date. ``_build_no`` is the table version that wrote each row.

    Builds are skipped if the table's progress marker is already at or past ``mark``.
    """

    BUILD_NO = "_build_no"

    def __init__(self, table: Table):
        self.table = table

    def read(self) -> DataFrame:
        return self.table.read().drop(self.BUILD_NO)

    def rebuild(
        self, lines: DataFrame, products: DataFrame, mark: ProgressMarker | None = None
    ) -> None:
        """Overwrite the entire table, removing all existing date partitions."""
        self.table.overwrite(self._stored_form(lines, products), ["order_date"], mark)

    def refresh(
        self,
        lines: DataFrame,
        products: DataFrame,
        touched: DataFrame,
        mark: ProgressMarker | None = None,
    ) -> None:
        """Recompute the order dates in ``touched`` from ``lines``. Other partitions are not rewritten."""
        dates = [day for (day,) in touched.select("order_date").distinct().collect()]
        partition_filter = is_one_of("order_date", dates)
        replace_where(
            self.table,
            partition_filter,
            self._stored_form(lines.filter(partition_filter), products),
            mark,
        )

    def follow(self, lines: Table, products: Table) -> None:
        """Sync with the silver tables, incrementally where possible. The result matches a full rebuild.

        If the only changes since the last sync are tracked merges into ``lines``, the old and new dates of the
        changed rows are refreshed. Any other change, such as a product update, triggers a full rebuild.
        """
        current_version = lines.version()
        mark = ProgressMarker(
            f"{lines.path} with products {products.version().number}",
            current_version.number,
        )
        merges = get_tracked_merges_after(
            lines, self.table.version().marks.get(mark.writer)
        )
        if merges is None:
            self.rebuild(lines.read(current_version), products.read(), mark)
        elif merges:
            dates_expr = "explode(array(after.order_date, IF(is_update, before.order_date, after.order_date)))"
            affected_dates = [
                read_change_feed(lines, version).selectExpr(
                    f"{dates_expr} AS order_date"
                )
                for version in merges
            ]
            self.refresh(
                lines.read(current_version),
                products.read(),
                reduce(DataFrame.union, affected_dates),
                mark,
            )

    def _stored_form(self, lines: DataFrame, products: DataFrame) -> DataFrame:
        revenue = daily_revenue(lines, products).withColumn(
            self.BUILD_NO, lit(self.table.version().number + 1)
        )
        # Write one file per date, in parallel. Each date has only one row per category and region.
        return revenue.repartition(
            self.table.spark.sparkContext.defaultParallelism, "order_date"
        )


def compute_revenue_restatement(
    lines: DataFrame, old_products: DataFrame, new_products: DataFrame
) -> DataFrame:
    """Compare daily revenue before and after a catalog change, for groups that gain or lose order lines."""

    def select_categories(products: DataFrame, alias: str) -> DataFrame:
        return products.select("product_id", col("product_category").alias(alias))

    catalog = materialize_for_stats(
        select_categories(old_products, "old").join(
            select_categories(new_products, "new"), "product_id", "full"
        )
    )
    transitions = (
        lookup_join(lines, catalog, ["product_id"])
        .groupBy("order_date", "region", "old", "new")
        .agg(
            expr("count_if(NOT old <=> new) AS moved"),
            F.sum("total_amount").alias("revenue"),
        )
    )
    unpivot_expr = "stack(2, old, 0L, moved, revenue, 0D, new, moved, 0L, 0D, revenue)"
    metrics = ("lines_in", "lines_out", "old_revenue", "new_revenue")
    return (
        transitions.selectExpr(
            "order_date",
            "region",
            f"{unpivot_expr} AS (product_category, {', '.join(metrics)})",
        )
        .groupBy(*REVENUE_KEY)
        .agg(*[sum_or_zero(name).alias(name) for name in metrics])
        .filter("lines_in + lines_out > 0")
    )


def build_revenue_cube(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Build a cube of revenue, units, line counts and exact distinct orders over month, category and region.

    ``total_level`` is a grouping ID bitmask that distinguishes subtotal nulls from nulls in the data:
    4 for month, 2 for category and 1 for region.

    A plain ``cube`` with a distinct count would shuffle every line eight times. Instead, each order is
    reduced to its set of cube cells, orders with the same set are counted, and only those
    counts and the per-cell totals are expanded to the eight grouping sets.
    """
    dimension_bits = {"order_month": 4, "product_category": 2, "region": 1}
    enriched_lines = with_category(lines, products).withColumn(
        "order_month", truncate_to_month("order_date")
    )
    cell_totals = enriched_lines.groupBy(*dimension_bits).agg(
        array(struct(*dimension_bits)).alias("cells"),
        F.sum("total_amount").alias("revenue"),
        F.sum("quantity").alias("units_sold"),
        count("*").alias("line_count"),
    )
    order_counts = (
        enriched_lines.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(sort_array(collect_set(struct(*dimension_bits))).alias("cells"))
        .groupBy("cells")
        .agg(count("*").alias("orders"))
    )
    masked_fields = ", ".join(
        f"IF(total_level & {bit} > 0, NULL, cell.{name}) AS {name}"
        for name, bit in dimension_bits.items()
    )
    return (
        cell_totals.drop(*dimension_bits)
        .unionByName(order_counts, allowMissingColumns=True)
        .selectExpr(
            "*", f"explode(sequence(0, {sum(dimension_bits.values())})) AS total_level"
        )
        .selectExpr(
            "*",
            f"inline(array_distinct(transform(cells, cell -> struct({masked_fields}))))",
        )
        .groupBy("total_level", *dimension_bits)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("revenue", "units_sold", "line_count")
            ],
            sum_or_zero("orders").alias("distinct_orders"),
        )
    )


def compute_point_in_time_revenue(
    lines: DataFrame, products: DataFrame, changes: DataFrame
) -> DataFrame:
    """Compute line counts, revenue and list value per order date and category, using the catalog as of that date.

    ``products`` is the initial catalog snapshot, and each raw record in ``changes`` is effective from its ingest day.
    Lines with a null order date are kept and matched to the initial snapshot.
    Sales and changes are first reduced to one row per product and day, so the forward-fill window
    is bounded by the number of calendar days, even for high-volume products.
    """
    attributes = struct("product_category", "list_price").alias("entry")
    daily_changes = keep_latest(
        changes.select("*", ingest_day()), ["product_id", "ingest_day"]
    )
    product_history = products.select(
        "product_id", lit(None).cast("date").alias("order_date"), attributes
    ).union(
        daily_changes.filter("product_id IS NOT NULL").select(
            "product_id", "ingest_day", attributes
        )
    )
    sales = lines.groupBy("product_id", "order_date").agg(
        count("*").alias("lines"),
        F.sum("total_amount").alias("revenue"),
        F.sum("quantity").alias("units"),
    )
    # Nulls sort first, so the initial snapshot precedes all other rows and each day's change precedes its sales.
    fill_window = Window.partitionBy("product_id").orderBy("order_date", "lines")
    return (
        sales.unionByName(product_history, allowMissingColumns=True)
        .withColumn("entry", last("entry", ignorenulls=True).over(fill_window))
        .filter("lines IS NOT NULL")
        .groupBy("order_date", "entry.product_category")
        .agg(
            F.sum("lines").alias("line_count"),
            sum_or_zero("revenue").alias("revenue"),
            sum_or_zero(expr("units * entry.list_price")).alias("list_value"),
        )
    )


def compute_revenue_trend(daily_revenue: DataFrame) -> DataFrame:
    """Compute rolling 7-day, month-to-date and same-day-last-week revenue. Rows with a null date are dropped."""
    date_window = Window.partitionBy("product_category", "region").orderBy(
        unix_date("order_date")
    )
    month_window = Window.partitionBy(
        "product_category", "region", truncate_to_month("order_date")
    ).orderBy("order_date")
    revenue = F.sum("revenue")
    return (
        daily_revenue.filter("order_date IS NOT NULL")
        .fillna(0.0, "revenue")
        .select(
            "product_category",
            "region",
            "order_date",
            "revenue",
            revenue.over(date_window.rangeBetween(-6, 0)).alias("revenue_7d"),
            revenue.over(month_window).alias("month_to_date"),
            coalesce(revenue.over(date_window.rangeBetween(-7, -7)), lit(0.0)).alias(
                "week_earlier"
            ),
        )
    )
