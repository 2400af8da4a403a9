"""Customer-level payment aggregates. Payments of all statuses and currencies are included."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    first,
    inline,
    lag,
    lead,
    lit,
    months_between,
    struct,
    trim,
    unix_date,
    when,
)

from paystrata.functions.numbers import to_cents, sum_or_zero
from paystrata.functions.text import ascii_lower
from paystrata.functions.times import event_time, truncate_to_month
from paystrata.gold.payments import PLAUSIBLE_AMOUNT
from paystrata.operators.components import connected_components
from paystrata.operators.joins import lookup_join
from paystrata.operators.ordered import compute_value_ranks
from paystrata.operators.sizes import materialize_for_stats
from paystrata.storage.scratch import materialize


def get_dated_payments(payments: DataFrame) -> DataFrame:
    """Return payments with a ``user_id`` and a valid event time, adding the event date as ``order_date``."""
    return payments.withColumn("order_date", event_time().cast("date")).dropna(
        subset=["user_id", "order_date"]
    )


def compute_lifetime_value(payments: DataFrame, as_of_date: date) -> DataFrame:
    """Compute revenue, orders, distinct categories, first and last order time, tenure and recency per customer."""
    return (
        payments.filter("user_id IS NOT NULL")
        .withColumn("event_time", event_time())
        .groupBy("user_id")
        .agg(
            F.sum("amount").alias("total_revenue"),
            count("*").alias("total_transactions"),
            avg("amount").alias("avg_order_value"),
            count_distinct("category").alias("categories"),
            F.min("event_time").alias("first_order_at"),
            F.max("event_time").alias("last_order_at"),
        )
        .withColumns(
            {
                "tenure_days": datediff("last_order_at", "first_order_at"),
                "recency_days": datediff(lit(as_of_date), "last_order_at"),
            }
        )
    )


def compute_rfm_scores(
    payments: DataFrame, as_of_date: date, grades: int = 5
) -> DataFrame:
    """Score each customer from 1 to ``grades`` on recency, frequency and monetary value, by exact rank.

    The score is ``1 + floor(grades * lower_ranked_customers / total_customers)``. To avoid ranking every
    customer, this finds the minimum value for each score and compares customers against those thresholds.
    """
    customers = materialize(
        get_dated_payments(payments.filter(PLAUSIBLE_AMOUNT))
        .groupBy("user_id")
        .agg(
            datediff(lit(as_of_date), F.max("order_date")).alias("recency_days"),
            count("*").alias("frequency"),
            F.sum(to_cents("amount")).alias("spend_cents"),
        )
    )
    metrics = {
        "r_score": "BIGINT(-recency_days)",
        "f_score": "frequency",
        "m_score": "spend_cents",
    }
    stack_args = ", ".join(f"'{name}', {metric}" for name, metric in metrics.items())
    ranks = compute_value_ranks(
        customers.selectExpr(f"stack({len(metrics)}, {stack_args}) AS (name, merit)"),
        ["name"],
        "merit",
    )
    thresholds = ranks.groupBy(
        "name", expr(f"INT(1 + {grades} * rows_below div rows_in_group) AS score")
    ).agg(F.min("merit").alias("merit"))
    score_exprs = [
        f"array_max(filter(_bars, bar -> bar.name = '{name}' AND bar.merit <= {metric}).score) AS {name}"
        for name, metric in metrics.items()
    ]
    thresholds_array = thresholds.agg(collect_list(struct("*"))).scalar()
    return customers.withColumn("_bars", thresholds_array).selectExpr(
        *customers.columns, *score_exprs
    )


def compute_cohort_metrics(payments: DataFrame) -> DataFrame:
    """Compute active customers, retention, revenue and cumulative value by first-order month and month offset."""
    month = truncate_to_month("order_date").alias("month")
    monthly_spend = (
        get_dated_payments(payments)
        .groupBy("user_id", month)
        .agg(F.sum("amount").alias("spend"))
    )
    window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        monthly_spend.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(
            count("*").alias("active_customers"), sum_or_zero("spend").alias("revenue")
        )
        .withColumns(
            {
                "cohort_size": first("active_customers").over(window),
                "so_far": F.sum("revenue").over(window),
            }
        )
        .selectExpr(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "active_customers / cohort_size AS retention",
            "revenue",
            "so_far / cohort_size AS value_per_customer",
        )
    )


def count_active_customers(
    payments: DataFrame, lookback_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Compute exact distinct counts of daily, rolling-window and new customers per category and date.

    An order keeps a customer active for the lookback period. Each continuous period of activity adds
    +1 when it starts and -1 when it ends, and the running total is the active customer count. This
    avoids exploding each order into every window that contains it.
    """
    activity = (
        get_dated_payments(payments)
        .select("category", "user_id", "order_date")
        .distinct()
    )
    customer_window = Window.partitionBy("category", "user_id").orderBy("order_date")
    prev_gap = col("since")
    next_gap = col("until")
    daily_counts = (
        activity.withColumn(
            "since", datediff("order_date", lag("order_date").over(customer_window))
        )
        .withColumn(
            "until", datediff(lead("order_date").over(customer_window), "order_date")
        )
        .groupBy("category", "order_date")
        .agg(
            count("*").alias("customers_1d"),
            count_if(prev_gap.isNull()).alias("new_customers"),
            *[
                count_if(prev_gap.isNull() | (prev_gap > days)).alias(
                    f"arriving_{days}"
                )
                for days in lookback_days
            ],
            *[
                count_if(next_gap.isNull() | (next_gap > days)).alias(f"leaving_{days}")
                for days in lookback_days
            ],
        )
    )
    date_window = Window.partitionBy("category").orderBy(unix_date("order_date"))
    active_counts = []
    for days in lookback_days:
        activated = F.sum(f"arriving_{days}").over(date_window)
        expired = F.sum(f"leaving_{days}").over(
            date_window.rangeBetween(Window.unboundedPreceding, -days)
        )
        active_counts.append(
            (activated - coalesce(expired, lit(0))).alias(f"customers_{days}d")
        )
    return daily_counts.select(
        "category", "order_date", "customers_1d", *active_counts, "new_customers"
    )


def find_linked_accounts(payments: DataFrame) -> DataFrame:
    """Find pairs of accounts that share an email, or a card used from the same IP address.

    Each account is paired only with the minimum ``user_id`` per shared identifier, to avoid generating all pairs.
    """
    email = struct(ascii_lower(trim("email")).alias("clue"), lit("").alias("address"))
    card = struct(col("card_last4").alias("clue"), col("ip_address").alias("address"))
    valid_identifiers = array(
        when(col("email").contains("@"), email),
        when(expr("card_last4 != '' AND ip_address NOT IN ('', '0.0.0.0')"), card),
    )
    identifiers = payments.select("user_id", inline(valid_identifiers)).dropna()
    identifiers = materialize_for_stats(identifiers.distinct())
    shared = identifiers.groupBy("clue", "address").agg(
        F.min("user_id").alias("least"), count("*").alias("accounts")
    )
    shared = materialize_for_stats(shared.filter("accounts > 1"))
    return lookup_join(identifiers, shared, ["clue", "address"], "inner").select(
        "user_id", "least"
    )


def compute_person_totals(payments: DataFrame) -> DataFrame:
    """Resolve each account to a ``person_id`` (the minimum linked ``user_id``) and add that person's totals."""
    accounts = (
        payments.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(count("*").alias("transactions"), F.sum("amount").alias("revenue"))
    )
    components = connected_components(find_linked_accounts(payments)).withColumnRenamed(
        "node", "user_id"
    )
    accounts = materialize(
        accounts.join(components, "user_id", "left").withColumn(
            "person_id", coalesce("root", "user_id")
        )
    )
    person_totals = accounts.groupBy("person_id").agg(
        count("*").alias("accounts"),
        F.sum("transactions").alias("person_transactions"),
        sum_or_zero("revenue").alias("person_revenue"),
    )
    return lookup_join(
        accounts.select("user_id", "person_id"), person_totals, ["person_id"]
    )
