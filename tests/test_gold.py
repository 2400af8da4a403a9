"""Gold tables refreshed incrementally from silver must always match a full recompute."""

from __future__ import annotations

import random
from datetime import date

from paystrata.gold import incremental
from paystrata.gold.incremental import IncrementalMetrics
from paystrata.gold.payments import category_metrics
from paystrata.gold.revenue import DailyRevenueTable, daily_revenue
from paystrata.operators.layout import compact
from paystrata.operators.merge import MergeCondition, merge_into
from tests.support import (
    assert_same_rows,
    data_files,
    create_df,
    payment,
    physical_plan,
    collect_sorted_rows,
    create_silver_df,
)

ORDER_LINES_SCHEMA = "order_id bigint, product_id bigint, order_date date, region string, quantity int, total_amount double"
PRODUCTS_SCHEMA = "product_id bigint, product_category string"


def follow(spark, lake, *batches):
    """Upsert each batch into silver and check the incremental metrics against a full recompute after each one."""
    silver = lake.silver("orders")
    metrics = IncrementalMetrics(
        silver, lake.gold("metrics"), lake.control("customers")
    )
    for batch in batches:
        merge_into(
            silver,
            create_silver_df(spark, batch),
            MergeCondition(["transaction_id"]),
            track_changes=True,
        )
        metrics.catch_up()
        assert_same_rows(
            collect_sorted_rows(metrics.read()),
            collect_sorted_rows(category_metrics(silver.read())),
        )
    version = metrics.table.version()
    metrics.catch_up()
    assert metrics.table.version() == version


def test_incremental_metrics_match_full_recompute_after_random_upserts(
    spark, any_size, lake, monkeypatch
):
    monkeypatch.setattr(incremental, "_FOLD_EVERY", 2)
    rng = random.Random(2)
    values = {
        "category": ["food", "travel", None],
        "user_id": [1, 2, None],
        "amount": [0.1, 7.0, None],
        "timestamp": ["2025-01", "2025-02", "2025-03", None],
    }

    def generate_batch():
        keys = rng.sample("abcdef", 4)
        return [
            payment(key, **{name: rng.choice(values[name]) for name in values})
            for key in keys
        ]

    follow(spark, lake, *(generate_batch() for _ in range(4)))
    assert len(lake.control("customers").version().paths) <= 2


def test_retracting_large_amount_leaves_no_rounding_error(spark, lake):
    follow(
        spark,
        lake,
        [payment("a", amount=1e18), payment("b", amount=0.07)],
        [payment("a", amount=0.01)],
    )


def test_empty_category_is_removed_from_metrics(spark, lake):
    follow(spark, lake, [payment("a")], [payment("a", category="travel")])
    assert collect_sorted_rows(lake.gold("metrics").read(), "category") == [("travel",)]


def test_category_metrics_prune_unused_columns(spark, lake):
    lake.silver("orders").overwrite(create_silver_df(spark, [payment("a")]))
    assert "merchant" not in physical_plan(
        category_metrics(lake.silver("orders").read())
    )


def test_daily_revenue_refreshes_old_and_new_partitions_when_order_date_changes(
    spark, lake
):
    def make_order_line(order_id, day):
        return order_id, 1, day and date(2025, 6, day), "north", 1, 10.0

    def refresh_and_verify():
        revenue.follow(order_lines, products)
        assert collect_sorted_rows(revenue.read()) == collect_sorted_rows(
            daily_revenue(order_lines.read(), products.read())
        )

    order_lines = lake.silver("lines")
    products = lake.silver("products")
    revenue = DailyRevenueTable(lake.gold("revenue"))
    products.overwrite(create_df(spark, [(1, "toys")], PRODUCTS_SCHEMA))
    order_lines.overwrite(
        create_df(
            spark,
            [make_order_line(1, 1), make_order_line(2, 2), make_order_line(3, None)],
            ORDER_LINES_SCHEMA,
        )
    )
    refresh_and_verify()

    files_before = data_files(revenue.table)
    merge_into(
        order_lines,
        create_df(
            spark, [make_order_line(2, 3), make_order_line(3, 4)], ORDER_LINES_SCHEMA
        ),
        MergeCondition(["order_id"]),
        track_changes=True,
    )
    compact(order_lines)
    refresh_and_verify()
    [unchanged_file] = files_before & data_files(revenue.table)
    assert "order_date=2025-06-01" in unchanged_file

    products.overwrite(create_df(spark, [(1, "books")], PRODUCTS_SCHEMA))
    refresh_and_verify()
