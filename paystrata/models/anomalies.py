"""Score payments for anomalies that rule-based validation misses.

The score is a sum of per-feature *surprisals*: the negative log-likelihood of a feature's value relative
to its most likely value. A score can therefore be explained by its top contributing feature.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    element_at,
    expr,
    greatest,
    hour,
    least,
    lit,
    percentile_approx,
    posexplode,
    var_pop,
)

from paystrata.functions.times import event_time
from paystrata.models.categories import log_amount, merchant_key
from paystrata.operators.joins import lookup_join
from paystrata.records import CODED_FIELDS
from paystrata.storage.scratch import materialize

# Unseen values are treated as at least this rare, regardless of the training set size.
_UNSEEN_INVERSE_PROBABILITY = 10_000

# Pseudo-count that shrinks merchant statistics toward the global ones, to stabilize low-volume merchants.
_PRIOR_PAYMENTS = 5
_MIN_VARIANCE = 0.05


def _categorical_features() -> dict[str, Column]:
    """Return the features expected to have low cardinality. Null is treated as a regular value."""
    coded = {name: col(name) for name in CODED_FIELDS}
    derived = {
        "hour": hour(event_time()),
        "card_shape": col("card_last4").rlike(r"\A\d{4}\z"),
        "email_shape": col("email").contains("@"),
        "address_shape": col("ip_address") != "0.0.0.0",
    }
    return {
        name: concat_ws("=", lit(""), value.cast("string"))
        for name, value in {**coded, **derived}.items()
    }


@dataclass(frozen=True)
class AnomalyModel:
    """Anomaly detector based on the feature distributions of historical payments.

    Attributes:
        codes: The surprisal (``surprise``) of each observed ``value``, by feature index (``aspect``).
        merchants: The smoothed mean and variance of each merchant's log amounts.
        overall: The global mean and variance of log amounts, used as a fallback for unseen merchants.
        max_surprise: The surprisal assigned to unseen values, which exceeds that of any observed value.
        alarm_score: The score threshold above which a payment is flagged as an anomaly.
    """

    codes: DataFrame
    merchants: DataFrame
    overall: tuple[float, float]
    max_surprise: float
    alarm_score: float = math.inf

    @classmethod
    def learn(cls, payments: DataFrame, alarm_rate: float = 0.005) -> AnomalyModel:
        """Fit on historical payments and calibrate the threshold to flag a fraction ``alarm_rate`` of them."""
        row_count, mean, variance = payments.agg(
            count("*"), avg(log_amount()), var_pop(log_amount())
        ).first()
        mean = mean or 0.0
        variance = max(variance or 0.0, _MIN_VARIANCE)

        values = payments.select(
            posexplode(array(*_categorical_features().values())).alias(
                "aspect", "value"
            )
        )
        counts = materialize(values.groupBy("aspect", "value").count())
        mode_counts = counts.groupBy("aspect").agg(F.max("count").alias("usual"))
        codes = counts.join(broadcast(mode_counts), "aspect").selectExpr(
            "aspect", "value", "ln(usual / count) AS surprise"
        )

        amount_count = count(log_amount())
        prior = _PRIOR_PAYMENTS
        merchants = payments.groupBy(merchant_key().alias("_merchant")).agg(
            ((F.sum(log_amount()) + prior * mean) / (amount_count + prior)).alias(
                "_mean"
            ),
            (
                (var_pop(log_amount()) * amount_count + prior * variance)
                / (amount_count + prior)
            ).alias("_variance"),
        )
        model = cls(
            materialize(codes),
            materialize(merchants),
            (mean, variance),
            math.log(max(2 * row_count, _UNSEEN_INVERSE_PROBABILITY)),
        )
        threshold = (
            model.score(payments)
            .agg(percentile_approx("anomaly_score", 1 - alarm_rate))
            .first()[0]
        )
        return model if threshold is None else replace(model, alarm_score=threshold)

    def score(self, payments: DataFrame) -> DataFrame:
        """Add ``anomaly_score``, ``main_reason`` (the top contributing feature) and ``is_anomaly``."""
        mean = coalesce("_mean", lit(self.overall[0]))
        variance = coalesce("_variance", lit(self.overall[1]))
        surprisals = {
            "amount": F.pow(log_amount() - mean, 2)
            / greatest(variance, lit(_MIN_VARIANCE))
            / 2
        }
        enriched = lookup_join(
            payments.withColumn("_merchant", merchant_key()),
            self.merchants,
            ["_merchant"],
        )
        for index, (name, value) in enumerate(_categorical_features().items()):
            codes = self.codes.filter(col("aspect") == index).selectExpr(
                "value AS _value", f"surprise AS _{name}"
            )
            values = payments.select(value.alias("_value"))
            enriched = lookup_join(
                enriched.withColumn("_value", value),
                codes,
                ["_value"],
                sample_from=values,
            )
            surprisals[name] = col(f"_{name}")
        # least() skips nulls, so an unseen value or an implausible amount gets the maximum surprisal.
        capped = array(
            *[
                least(surprisal, lit(self.max_surprise))
                for surprisal in surprisals.values()
            ]
        )
        with_contributions = enriched.withColumn("_parts", capped)
        score = expr(" + ".join(f"_parts[{i}]" for i in range(len(surprisals))))
        top_feature_position = expr("INT(array_position(_parts, array_max(_parts)))")
        return with_contributions.select(
            *payments.columns,
            score.alias("anomaly_score"),
            element_at(lit(list(surprisals)), top_feature_position).alias(
                "main_reason"
            ),
            (score > self.alarm_score).alias("is_anomaly"),
        )
