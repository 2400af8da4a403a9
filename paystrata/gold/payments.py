"""Payment aggregates by category, method and merchant. String grouping keys from silver are not normalized."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    row_number,
    struct,
    trim,
    when,
)

from paystrata.functions.numbers import to_cents, sum_or_zero
from paystrata.functions.text import ascii_lower
from paystrata.functions.times import event_time, truncate_to_month
from paystrata.operators.joins import join_on
from paystrata.records import MAX_AMOUNT

PLAUSIBLE_AMOUNT = f"amount > 0 AND amount <= {MAX_AMOUNT}"


def category_metrics(
    payments: DataFrame, by: Sequence[str] = ("category",)
) -> DataFrame:
    """Compute revenue, transactions, average amount, min/max timestamp strings and exact distinct customers per group.

    Distinct customers are aggregated separately. A single aggregation would sort and shuffle partial
    sums and timestamps for every (group, customer) pair, which takes nearly twice as long.
    """
    totals = payments.groupBy(*by).agg(
        F.sum("amount").alias("total_revenue"),
        count("*").alias("total_transactions"),
        avg("amount").alias("avg_value_by_category"),
        F.min("timestamp").alias("first_order_date"),
        F.max("timestamp").alias("last_order_date"),
    )
    customer_counts = payments.groupBy(*by).agg(
        count_distinct("user_id").alias("unique_customers")
    )
    return join_on(totals, customer_counts, by, "inner", null_safe=True)


def compute_approval_rates(payments: DataFrame) -> DataFrame:
    """Compute status counts, approval rate and approved revenue per month, payment method, device and currency."""
    status = col("status")
    counts = (
        payments.withColumn("status", ascii_lower(trim("status")))
        .groupBy(
            truncate_to_month(event_time()).alias("order_month"),
            "payment_method",
            "device",
            "currency",
        )
        .agg(
            count("*").alias("transactions"),
            *[
                count_if(status == name).alias(name)
                for name in ("approved", "declined", "pending")
            ],
            sum_or_zero(when(status == "approved", col("amount"))).alias(
                "approved_revenue"
            ),
        )
    )
    return counts.selectExpr(
        "* EXCEPT (approved_revenue)",
        "transactions - approved - declined - pending AS other_status",
        "try_divide(approved, approved + declined) AS approval_rate",
        "approved_revenue",
    )


def get_top_merchants(payments: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` merchants by approved revenue per category and currency, with their revenue share.

    Spark applies the rank limit before the shuffle, so each upstream task sends at most ``top_n`` merchants
    per group. Group totals are aggregated separately to preserve this optimization.
    """
    approved = payments.filter(
        f"status = 'approved' AND merchant IS NOT NULL AND {PLAUSIBLE_AMOUNT}"
    ).select(
        "category", "currency", "merchant", "user_id", to_cents("amount").alias("cents")
    )
    merchants = approved.groupBy("category", "currency", "merchant").agg(
        F.sum("cents").alias("revenue_cents"),
        count("*").alias("transactions"),
        count_distinct("user_id").alias("unique_customers"),
    )
    window = Window.partitionBy("category", "currency").orderBy(
        desc("revenue_cents"), "merchant"
    )
    top_merchants = merchants.withColumn(
        "merchant_rank", row_number().over(window)
    ).filter(col("merchant_rank") <= top_n)
    totals = approved.groupBy("category", "currency").agg(
        F.sum("cents").alias("group_cents")
    )
    join_key = struct("category", "currency").alias("group")
    return (
        top_merchants.select("*", join_key)
        .join(totals.select(join_key, "group_cents"), "group")
        .selectExpr(
            "category",
            "currency",
            "merchant_rank",
            "merchant",
            "revenue_cents",
            "transactions",
            "unique_customers",
            "try_divide(revenue_cents, group_cents) AS revenue_share",
        )
    )
