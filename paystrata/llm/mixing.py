"""Mix the sources of a corpus to target weights, using weighted sampling without replacement.

Each source's target is first filled with complete epochs, each including every document once. For the
remaining partial epoch, each document gets an exponential random key divided by its quality (Efraimidis and
Spirakis, "Weighted random sampling with a reservoir", 2006), and documents are selected in key order
until their cumulative size reaches the budget.

To avoid sorting a source in a single task, the cumulative sum is computed over narrow key ranges, then over
the documents in the range containing the cutoff. Both grow with the square root of the source's row count.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    row_number,
    when,
)

from paystrata.llm.columns import (
    WORD_PATTERN,
    row_key,
    uniform,
    row_struct,
    text_or_empty,
)
from paystrata.operators.joins import join_on, lookup_join
from paystrata.storage.scratch import materialize

_LEAST_QUALITY, _GREATEST_QUALITY = 1e-12, 1e12


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Look up each source's weight by name, falling back to ``default``."""
    weight = when(lit(False), default)
    for source, value in weights.items():
        weight = weight.when(col("source").eqNullSafe(source), float(value))
    return weight.otherwise(default)


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to the sources, ordered by name with nulls last.

    Source names are sorted in a single task, so this scales to a few million sources.
    """
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return get(lit([float(weight) for weight in weights]), source_index % len(weights))


def prose_quality() -> Column:
    """Return a cheap quality score: 1 for only letters and whitespace, halved for every 10% of other characters."""
    text = text_or_empty()
    return F.pow(
        0.5,
        10 * regexp_count(text, lit(r"[^\p{L}\s]")) / greatest(length(text), lit(1)),
    )


class SourceMixture:
    """Sampling plan giving the number of copies of each document. Deterministic for the same rows and ``seed``.

    ``weights`` is evaluated on one row per ``source`` with its ``source_size``, for example
    :func:`named_weights` or ``F.pow("source_size", 0.7)``. The ``budget`` (by default the corpus size) is
    allocated by weight. Each source is capped at ``max_epochs`` times its size; the excess is redistributed
    by weight, or left unused once all sources are capped. ``size`` (by default the word count) and
    ``quality`` (by default :func:`prose_quality`) are evaluated on ``docs``.

    Documents are never truncated. The one at the budget cutoff is included if at least half of it fits, so
    a source misses its target by at most half of that document. Rows with the same id and text share a
    sampling key and are included or excluded together. Null ids and sources are treated as regular
    values. A null or negative size or weight counts as 0; a null or negative quality is clamped to the minimum.

    ``sources`` has one row per source: ``source``, ``source_size``, ``weight``, ``target``, ``epochs``,
    ``edge_key`` (the cutoff key of the partial epoch) and ``edge_taken`` (whether the cutoff is inclusive).
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Column,
        *,
        budget: float | None = None,
        max_epochs: float = 3.0,
        source: str = "source",
        size: Column | None = None,
        quality: Column | None = None,
        seed: int = 0,
    ):
        size = (
            regexp_count(text_or_empty(), lit(WORD_PATTERN)) if size is None else size
        )
        quality = nanvl(
            (prose_quality() if quality is None else quality).cast("double"), lit(0.0)
        )
        quality = least(greatest(quality, lit(_LEAST_QUALITY)), lit(_GREATEST_QUALITY))
        self._rows = docs.select(
            "doc_id",
            col(source).cast("string").alias("source"),
            greatest(size.cast("long"), lit(0)).alias("size"),
            (-log(uniform(lit(seed), row_key())) / quality).alias("key"),
            row_struct(),
        )
        self._draws = materialize(self._rows.drop("row"))
        source_stats = self._draws.groupBy("source").agg(
            F.sum("size").alias("source_size"), count("*").alias("rows")
        )
        weight = greatest(nanvl(weights.cast("double"), lit(0.0)), lit(0.0))
        sources = materialize(source_stats.withColumn("weight", weight))
        total_size, max_source_rows = sources.agg(
            F.sum("source_size"), F.max("rows")
        ).first()
        targets = _with_target_sizes(
            sources.drop("rows"),
            (total_size or 0) if budget is None else budget,
            max_epochs,
        )
        cutoffs = _edges(self._draws, targets, max_source_rows or 1)
        self.sources = materialize(
            join_on(targets, cutoffs, ["source"], "left", null_safe=True)
        )

    def counts(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies`` and ``source``."""
        sampled_size = (col("copies") * col("size")).alias("taken")
        copy_counts = self._with_copies(self._draws)
        return copy_counts.select(
            "doc_id", "size", "source_size", "target", sampled_size, "copies", "source"
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with one row per sampled copy and the id and all other columns unchanged."""
        copies = explode(array_repeat(lit(0), col("copies").cast("int")))
        return self._with_copies(self._rows).select("row", copies).select("row.*")

    def _with_copies(self, keyed_docs: DataFrame) -> DataFrame:
        joined = lookup_join(
            keyed_docs,
            self.sources,
            ["source"],
            "inner",
            null_safe=True,
            sample_from=self._draws,
        )
        in_partial_epoch = "key < edge_key OR key = edge_key AND edge_taken"
        return joined.withColumn(
            "copies", expr(f"epochs + IF({in_partial_epoch}, 1, 0)")
        )


def _with_target_sizes(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` and ``epochs``, allocating the budget by weight and redistributing the excess of capped sources."""
    weight = col("weight")
    max_size = col("source_size") * float(max_epochs)
    size_per_weight, prev_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (weight * size_per_weight >= max_size)
        aggregates = (
            count_if(is_capped),
            F.sum(when(is_capped, max_size)),
            F.sum(when(~is_capped, weight)),
        )
        num_capped, capped_size, uncapped_weight = sources.agg(*aggregates).first()
        if num_capped == prev_capped or not uncapped_weight:
            break
        size_per_weight = max(
            size_per_weight, (budget - (capped_size or 0)) / uncapped_weight
        )
        prev_capped = num_capped
    targets = sources.withColumn("target", least(weight * size_per_weight, max_size))
    return targets.withColumn(
        "epochs", expr("coalesce(floor(try_divide(target, source_size)), 0)")
    )


def _edges(
    keyed_docs: DataFrame, targets: DataFrame, max_source_rows: int
) -> DataFrame:
    """Find the cutoff key that exhausts the budget of each source with a partial epoch."""
    # The density of log(key) is below 1/e for any quality distribution, which bounds skew across ranges.
    binned_docs = keyed_docs.withColumn(
        "range", floor(log("key") * (math.sqrt(max_source_rows) / 8))
    )
    budgets = targets.selectExpr("source", "target - epochs * source_size AS room")
    cutoff_ranges = materialize(
        _find_budget_cutoffs(binned_docs, budgets, ["source"], "range").drop("size")
    )
    cutoff_keys = _find_budget_cutoffs(
        binned_docs, cutoff_ranges, ["source", "range"], "key"
    )
    return cutoff_keys.selectExpr(
        "source", "key AS edge_key", "2 * room >= size AS edge_taken"
    )


def _find_budget_cutoffs(
    keyed_docs: DataFrame, budgets: DataFrame, join_keys: list[str], order_col: str
) -> DataFrame:
    """Find the ``order_col`` value at which each source's cumulative size reaches its budget (``room``).

    In the result, ``room`` is the budget remaining just before that value.
    """
    grouped = lookup_join(
        keyed_docs, budgets, join_keys, "inner", null_safe=True
    ).groupBy("source", "room", order_col)
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy(order_col)
    ) - col("size")
    remaining_budgets = grouped.agg(F.sum("size").alias("size")).withColumn(
        "room", col("room") - preceding_size
    )
    return remaining_budgets.filter("0 < room AND room <= size")
