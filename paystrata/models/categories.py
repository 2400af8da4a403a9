"""Predict the category of a payment that lacks a valid one."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    lit,
    ln,
    struct,
    substring_index,
    trim,
    var_pop,
)

from paystrata.functions.text import ascii_lower
from paystrata.gold.payments import PLAUSIBLE_AMOUNT
from paystrata.operators.joins import lookup_join
from paystrata.operators.sizes import materialize_for_stats
from paystrata.records import PAYMENT_CATEGORIES

# Variance floor for a category's log amounts, so that a few identical amounts don't rule out all others.
_MIN_VARIANCE = 0.1


def merchant_key() -> Column:
    """Normalize the merchant name: drop any ``||city`` suffix, trim spaces and lowercase ASCII letters."""
    return ascii_lower(trim(substring_index("merchant", "||", 1)))


def log_amount() -> Column:
    """Return the natural log of the amount, or null if the amount is implausible."""
    return expr(f"IF({PLAUSIBLE_AMOUNT}, ln(amount), NULL)")


class _CategoryStats(NamedTuple):
    share: float
    mean: float
    variance: float


@dataclass(frozen=True)
class CategoryModel:
    """Naive Bayes classifier using the merchant and a log-normal amount.

    Per-merchant counts stay in a DataFrame that is joined at prediction time, so their number is not limited.
    """

    categories: Mapping[str, _CategoryStats]
    merchants: DataFrame

    @classmethod
    def train(
        cls, payments: DataFrame, category_names: Sequence[str] = PAYMENT_CATEGORIES
    ) -> CategoryModel:
        """Fit on the payments whose category is in ``category_names``."""
        labelled = payments.filter(col("category").isin(*category_names))
        stats = (
            labelled.groupBy("category")
            .agg(F.count("*"), avg(log_amount()), var_pop(log_amount()))
            .collect()
        )
        stats_by_category = {
            name: (count, mean, variance) for name, count, mean, variance in stats
        }
        total = sum(count for count, _, _ in stats_by_category.values())
        categories = {}
        for name in category_names:
            count, mean, variance = stats_by_category.get(name, (0, None, None))
            prior = (count + 1) / (total + len(category_names))
            categories[name] = _CategoryStats(
                prior, mean or 0.0, max(variance or 0.0, _MIN_VARIANCE)
            )
        counts = array(*[count_if(col("category") == name) for name in category_names])
        merchants = labelled.groupBy(merchant_key().alias("_merchant")).agg(
            counts.alias("_counts")
        )
        return cls(categories, materialize_for_stats(merchants))

    def predict(self, payments: DataFrame) -> DataFrame:
        """Add ``predicted_category``. For unseen merchants, only the amount and class priors are used."""
        candidates = []
        for i, (name, category) in enumerate(self.categories.items()):
            merchant_term = ln(coalesce(col("_counts")[i], lit(0)) + category.share)
            amount_term = (
                -(
                    F.pow(log_amount() - category.mean, 2) / category.variance
                    + math.log(category.variance)
                )
                / 2
            )
            score = merchant_term + coalesce(amount_term, lit(0.0))
            candidates.append(struct(score.alias("score"), lit(name).alias("name")))
        enriched = lookup_join(
            payments.withColumn("_merchant", merchant_key()),
            self.merchants,
            ["_merchant"],
        )
        return enriched.select(
            *payments.columns, greatest(*candidates)["name"].alias("predicted_category")
        )
