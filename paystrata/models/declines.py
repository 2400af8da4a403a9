"""Predict the probability that a payment is declined."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    exp,
    expr,
    hour,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from paystrata.functions.text import literal_map
from paystrata.functions.times import event_time
from paystrata.gold.payments import PLAUSIBLE_AMOUNT
from paystrata.storage.files import Journal
from paystrata.storage.scratch import materialize


def is_declined() -> Column:
    """Return true for declined payments, false for approved ones and null for unsettled ones."""
    return expr("CASE status WHEN 'declined' THEN true WHEN 'approved' THEN false END")


def _log_amount_bucket() -> Column:
    """Return the log ratio of the amount to a typical amount, rounded to the nearest 0.25 to limit cardinality."""
    return expr(f"IF({PLAUSIBLE_AMOUNT}, rint(4 * ln(amount / 50)) / 4, 0D)")


def _hashed_features(num_buckets: int) -> list[Column]:
    """Encode each categorical feature as a token of its name and hash bucket, such as ``device=4711``."""
    features = {
        "method": F.col("payment_method"),
        "device": F.col("device"),
        "two_hours": shiftright(hour(event_time()), 1),
    }
    return [
        concat(lit(f"{name}="), pmod(xxhash64(col), lit(num_buckets)))
        for name, col in features.items()
    ]


@dataclass(frozen=True)
class DeclineModel:
    """A logistic regression on amount, payment method, device and time of day.

    Only the weights are kept, so the model serializes to readable JSON and scoring is a plain column
    expression that also works on streams. Rare categorical values are not dropped. Values are hashed
    into ``slots`` buckets per feature, which bounds the model size regardless of input cardinality.
    """

    intercept: float
    size_weight: float
    trait_weights: dict[str, float]
    slots: int

    @classmethod
    def train(cls, payments: DataFrame, num_buckets: int = 2**14) -> DeclineModel:
        """Fit on settled payments.

        Payments with identical features and label are pre-aggregated into one weighted row. The fit is
        the same, but the optimizer iterates over only a few thousand rows regardless of input size.
        """
        label = is_declined().cast("int").alias("label")
        examples = payments.select(
            _log_amount_bucket().alias("size"),
            array(*_hashed_features(num_buckets)).alias("traits"),
            label,
        )
        weighted = materialize(
            examples.filter("label IS NOT NULL").groupBy(*examples.columns).count()
        )

        # Add one dummy row per class so the fit is defined even when a class is missing from the data.
        prior = payments.sparkSession.range(0, 2, numPartitions=1).selectExpr(
            "0D", "array('')", "id", "1"
        )
        weighted = weighted.union(prior)
        one_hot = CountVectorizer(
            inputCol="traits", outputCol="has", vocabSize=2**31 - 1
        ).fit(weighted)
        training = VectorAssembler(
            inputCols=["size", "has"], outputCol="features"
        ).transform(one_hot.transform(weighted))
        model = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4).fit(
            training
        )
        amount_weight, *weights = model.coefficients.toArray().tolist()
        return cls(
            model.intercept,
            amount_weight,
            dict(zip(one_hot.vocabulary, weights)),
            num_buckets,
        )

    def score(self, payments: DataFrame) -> DataFrame:
        """Add ``decline_probability``. The payment's own status is not used as a feature."""
        weights = literal_map(self.trait_weights)
        terms = (
            coalesce(weights[feature], lit(0.0))
            for feature in _hashed_features(self.slots)
        )
        log_odds = sum(terms, _log_amount_bucket() * self.size_weight + self.intercept)
        return payments.withColumn("decline_probability", 1 / (1 + exp(-log_odds)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version under ``path``. Earlier versions are kept."""
        journal = Journal(spark, path)
        journal.write(journal.last_number() + 1, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DeclineModel:
        """Load the latest model version under ``path``."""
        journal = Journal(spark, path)
        if not journal.last_number():
            raise LookupError(f"no model has been stored at {path}")
        return cls(**journal.read(journal.last_number()))
