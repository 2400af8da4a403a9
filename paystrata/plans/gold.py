"""Plans that build gold tables from silver. Each returns the rows of the table that it wrote."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paystrata.functions.times import timestamp_literal
from paystrata.gold import currency, customers, estimates, payments, revenue
from paystrata.gold.incremental import IncrementalMetrics
from paystrata.operators.layout import cluster_by_range
from paystrata.operators.merge import MergeCondition, merge_into, preview_merge
from paystrata.pipeline import CATEGORY_METRICS, DAILY_REVENUE, build_category_table
from paystrata.plans.inputs import REPORTING_DATE, input_path, read_input
from paystrata.plans.silver import init_silver_table
from paystrata.records import INGESTED_AT, PAYMENT_KEY, PROCESSED_AT
from paystrata.silver.job import ORDER_LINES, PRODUCTS
from paystrata.silver.refine import get_latest_payments, with_processed_at
from paystrata.storage.lakehouse import Lakehouse
from paystrata.storage.table import ProgressMarker

# The partition refresh treats order lines processed at or after this time as new.
REFRESH_FROM = datetime(2025, 6, 24)


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "silver_orders")


def _read_lines_and_products(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "silver_order_lines"), read_input(
        spark, data_dir, "products"
    )


def _write_and_read_back(name: str, rows: DataFrame) -> DataFrame:
    table = Lakehouse.scratch(rows.sparkSession).gold(name)
    table.overwrite(rows)
    return table.read()


def gold_category_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, transaction count, first and last order, and distinct customers per category."""
    lake = Lakehouse.scratch(spark)
    init_silver_table(lake, data_dir)
    return build_category_table(lake)


def gold_category_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category table, merge the latest payments into silver, and incrementally apply the changes to gold."""
    lake = Lakehouse.scratch(spark)
    silver_table = init_silver_table(lake, data_dir)
    metrics = IncrementalMetrics(
        silver_table, lake.gold(CATEGORY_METRICS), lake.control("category_customers")
    )
    metrics.catch_up()
    source_df = with_processed_at(
        get_latest_payments(read_input(spark, data_dir, "bronze_orders"))
    )
    merge_into(
        silver_table,
        source_df,
        MergeCondition(PAYMENT_KEY, unique=True),
        unique_source=True,
        track_changes=True,
    )
    metrics.catch_up()
    return metrics.read()


def gold_revenue_in_one_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute USD revenue per category, converting each payment at the exchange rate for its event date."""
    rates_df = read_input(spark, data_dir, "exchange_rates")
    return _write_and_read_back(
        "revenue_usd",
        currency.compute_revenue_usd(_read_payments(spark, data_dir), rates_df),
    )


def gold_approval_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly approvals, declines and approved revenue by payment method, device and currency."""
    return _write_and_read_back(
        "approval_rates",
        payments.compute_approval_rates(_read_payments(spark, data_dir)),
    )


def gold_top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchants by approved revenue for each category and currency."""
    return _write_and_read_back(
        "top_merchants", payments.get_top_merchants(_read_payments(spark, data_dir))
    )


def gold_customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each customer's revenue, order count, first and last order, and recency, clustered by customer."""
    lifetime_value_df = customers.compute_lifetime_value(
        _read_payments(spark, data_dir), REPORTING_DATE
    )
    return _write_and_read_back(
        "customer_lifetime_value", cluster_by_range(lifetime_value_df, ["user_id"])
    )


def gold_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM), relative to all customers."""
    return _write_and_read_back(
        "customer_rfm",
        customers.compute_rfm_scores(_read_payments(spark, data_dir), REPORTING_DATE),
    )


def gold_cohort_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and cumulative value per customer for each monthly cohort."""
    return _write_and_read_back(
        "cohort_value",
        customers.compute_cohort_metrics(_read_payments(spark, data_dir)),
    )


def gold_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 30-day distinct customer counts per category."""
    return _write_and_read_back(
        "active_customers",
        customers.count_active_customers(_read_payments(spark, data_dir)),
    )


def customer_identity_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve identities by linking accounts that share an email or card, and compute totals per person."""
    return _write_and_read_back(
        "person_value", customers.compute_person_totals(_read_payments(spark, data_dir))
    )


def gold_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily revenue by product category and region, partitioned by date."""
    revenue_table = revenue.DailyRevenueTable(
        Lakehouse.scratch(spark).gold(DAILY_REVENUE)
    )
    revenue_table.rebuild(*_read_lines_and_products(spark, data_dir))
    return revenue_table.read()


def gold_partition_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily revenue, then refresh only the date partitions with new order lines, setting ``build_no`` to 2."""
    lines_df, products_df = _read_lines_and_products(spark, data_dir)
    is_new = col(PROCESSED_AT) >= timestamp_literal(REFRESH_FROM)
    revenue_table = revenue.DailyRevenueTable(
        Lakehouse.scratch(spark).gold(DAILY_REVENUE)
    )
    revenue_table.rebuild(
        lines_df.filter(~is_new), products_df, ProgressMarker("build", 1)
    )
    revenue_table.refresh(
        lines_df,
        products_df,
        touched=lines_df.filter(is_new),
        mark=ProgressMarker("build", 2),
    )
    return revenue_table.table.read().withColumnRenamed(
        revenue_table.BUILD_NO, "build_no"
    )


def gold_product_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge product catalog changes, restate daily revenue, and return the groups that gained or lost order lines."""
    lake = Lakehouse.scratch(spark)
    products_table = lake.silver(PRODUCTS.name)
    products_table.adopt(input_path(data_dir, "products"))
    lines_df = read_input(spark, data_dir, "silver_order_lines")
    old_products_df = products_table.read()
    changes_df = PRODUCTS.latest_rows(
        read_input(spark, data_dir, "bronze_products").filter("product_id IS NOT NULL")
    )
    merge_into(
        products_table,
        changes_df.drop(INGESTED_AT),
        MergeCondition(PRODUCTS.keys),
        unique_source=True,
    )
    revenue.DailyRevenueTable(lake.gold(DAILY_REVENUE)).rebuild(
        lines_df, products_table.read()
    )
    return revenue.compute_revenue_restatement(
        lines_df, old_products_df, products_table.read()
    )


def gold_revenue_as_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue for existing and new order lines using the category and list price as of each order date."""
    lines_df, products_df = _read_lines_and_products(spark, data_dir)
    new_lines_df = ORDER_LINES.latest_rows(
        read_input(spark, data_dir, "bronze_order_lines")
    )
    lines_df = preview_merge(lines_df, new_lines_df, MergeCondition(ORDER_LINES.keys))
    changes_df = read_input(spark, data_dir, "bronze_products")
    return _write_and_read_back(
        "revenue_as_sold",
        revenue.compute_point_in_time_revenue(lines_df, products_df, changes_df),
    )


def gold_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of revenue and exact order counts over month, product category and region."""
    return _write_and_read_back(
        "revenue_cube",
        revenue.build_revenue_cube(*_read_lines_and_products(spark, data_dir)),
    )


def gold_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue with trailing 7-day, month-to-date and same-day-last-week metrics."""
    daily_df = revenue.daily_revenue(*_read_lines_and_products(spark, data_dir))
    return _write_and_read_back(
        "revenue_trend", revenue.compute_revenue_trend(daily_df)
    )


def approx_category_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction count, revenue and approximate distinct customers per category and merchant country."""
    return _write_and_read_back(
        "category_country_metrics",
        estimates.compute_approx_metrics(_read_payments(spark, data_dir)),
    )


def approx_customer_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a customer sketch per day and category, then roll up the sketches into monthly and all-time counts."""
    sketches_df = _write_and_read_back(
        "customer_sketches",
        estimates.build_daily_customer_sketches(_read_payments(spark, data_dir)),
    )
    return estimates.roll_up_sketches(sketches_df)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per category and currency for spend reporting and tuning range rules."""
    return estimates.estimate_amount_quantiles(_read_payments(spark, data_dir))
