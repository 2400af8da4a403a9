"""Quality rules with cutoffs calibrated to bound the false rejection rate. Uses only DataFrame functions.

Two fixed base rules reject texts that are too short or mostly repetitive. The remaining rules are
calibrated per stratum (e.g. language) on a labelled holdout set. With probability ``confidence``,
simultaneously across all strata, these rules together reject at most ``max_false_rejection`` of the good
texts that pass the base rules, provided the holdout is a random sample of those texts.

Derivation: ``n`` good texts partition the signal space into ``n + 1`` statistically equivalent blocks
(Tukey, "Non-parametric estimation II", 1947). If a cutoff rejects fewer than ``r`` of these texts, its
rejection region lies within ``r`` blocks, regardless of how it was chosen. ``m`` blocks cover more than
a fraction ``p`` of all good texts with probability ``P(Binomial(n, p) < m)``. Each stratum's budget is
therefore the largest number of blocks for which this exact tail probability is within the
Bonferroni-corrected ``1 - confidence``. That budget is allocated round-robin across the rules.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    ceil,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    map_from_entries,
    max_by,
    posexplode,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from paystrata.llm.columns import (
    WORD_PATTERN,
    let,
    row_key,
    row_struct,
    text_or_empty,
    split_words,
)
from paystrata.llm.selection import with_bloom_filter_flag, get_valid_labels
from paystrata.operators.joins import join_on, lookup_join
from paystrata.storage.scratch import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class Rule:
    """Reject a text whose ``signal`` exceeds a cutoff chosen from ``candidates``. Negate both for a lower bound.

    The signal is a SQL expression over ``text`` and the fields of :func:`text_counts`. A null signal passes.
    """

    name: str
    signal: str
    candidates: Sequence[float]


def _inclusive_range(first: float, last: float, step: float) -> tuple[float, ...]:
    return tuple(
        round(first + n * step, 6) for n in range(round((last - first) / step) + 1)
    )


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", _inclusive_range(0.02, 1, 0.02)),
    Rule(
        "repeated_words",
        "try_divide(n_repeat_words, n_words)",
        _inclusive_range(0.05, 0.5, 0.05),
    ),
    Rule(
        "duplicate_lines",
        "try_divide(n_dup_lines, n_lines)",
        _inclusive_range(0.05, 0.95, 0.05),
    ),
    Rule("long_words", "try_divide(word_chars, n_words)", _inclusive_range(5, 30, 0.5)),
    Rule(
        "short_words", "-try_divide(word_chars, n_words)", _inclusive_range(-5, -1, 0.5)
    ),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Quality rules and their false rejection budget.

    If the holdout is too small to allocate a block to every rule, the last rules are disabled. Strata with
    fewer than ``min_holdout`` good texts are pooled, and the guarantee then applies to the pool as a whole.
    """

    rules: Sequence[Rule] = RULES
    stratum: str = "lang"
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    min_holdout: int = 200
    # Cost of rejecting a good text relative to keeping a bad one. Used to rank cutoffs that meet the guarantee.
    false_rejection_cost: float = 10.0

    def __post_init__(self):
        if not (
            self.rules and 0 < self.max_false_rejection <= 0.5 <= self.confidence < 1
        ):
            raise ValueError(
                "a policy needs rules, and 0 < max_false_rejection <= 0.5 <= confidence < 1"
            )


def text_counts(text: Column) -> Column:
    """Return a struct of exact counts over the full text, computed in O(n log n) per row.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (lines
    containing a word), ``n_dup_lines`` (those that duplicate an earlier line) and ``n_repeat_words``
    (words covered by a trigram that occurs more than once).
    """
    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def build_counts(words: Column, lines: Column) -> Column:
        fields = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > _WINDOW_WORDS, _repeated_words(words)
            ).otherwise(0),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in fields.items())
        )

    return let(
        split_words(text),
        lambda words: let(lines_with_words, lambda lines: build_counts(words, lines)),
    )


def _repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting packed integers (hash in the high bits, position in the low bits) finds the few candidate
    n-grams that need a string comparison.
    """

    def get_ngram(pos: Column) -> list[Column]:
        return [get(words, pos + n) for n in range(_WINDOW_WORDS)]

    def build_ngram_struct(pos: Column) -> Column:
        return struct(concat_ws(" ", *get_ngram(pos)).alias("window"), pos.alias("at"))

    starts = sequence(lit(0), size(words) - _WINDOW_WORDS)
    hashed = transform(
        starts, lambda pos: shiftleft(xxhash64(*get_ngram(pos)), 32).bitwiseOR(pos)
    )
    candidates = _filter_duplicate_prefixes(
        hashed, lambda packed: shiftright(packed, 32)
    )
    ngrams = transform(
        candidates,
        lambda packed: build_ngram_struct(packed.bitwiseAND(2**32 - 1).cast("int")),
    )
    duplicates = _filter_duplicate_prefixes(ngrams, lambda ngram: ngram["window"])
    covered = transform(
        duplicates,
        lambda ngram: sequence(ngram["at"], ngram["at"] + (_WINDOW_WORDS - 1)),
    )
    return size(array_distinct(flatten(covered)))


def _filter_duplicate_prefixes(
    items: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Return the items that share a prefix with another item. The prefix must be their leading sort key."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        def matches(item: Column, index: Column) -> Column:
            return get_prefix(item) == get_prefix(get(sorted_items, index))

        return F.filter(
            sorted_items,
            lambda item, index: matches(item, index - 1) | matches(item, index + 1),
        )

    return let(sort_array(items), keep_adjacent_duplicates)


def compute_quality_signals(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return each ``row`` with its ``key``, ``stratum``, :func:`text_counts`, ``base_failed`` and rule ``signals``."""
    stratum = col(policy.stratum).cast("string").alias("stratum")
    texts = docs.select(
        row_struct(), row_key().alias("key"), stratum, text_or_empty().alias("text")
    )
    counts = texts.withColumn("counts", text_counts(col("text"))).select(
        *texts.columns, "counts.*"
    )
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    signals = array(*(expr(rule.signal).cast("double") for rule in policy.rules))
    return counts.withColumns(
        {"base_failed": expr(base_failed), "signals": signals}
    ).drop("text")


def binomial_lower_bound(n: Column, p: float, alpha: Column) -> Column:
    """Return the largest ``m`` such that ``P(Binomial(n, p) < m) <= alpha``.

    The binomial terms are computed by recurrence and summed. Terms more than twelve standard deviations
    from the mean are negligible in double precision and are skipped, so the cost is O(sqrt(n)).
    """
    half_width = 12 * sqrt(n * p * (1 - p)) + 40
    low = greatest(floor(n * p - half_width), lit(0))
    high = least(ceil(n * p + half_width), n)

    def sum_terms(limit: Column) -> Column:
        def add_term(acc: Column, k: Column) -> Column:
            total = acc["total"] + acc["term"]
            term = acc["term"] * (n - k) / (k + 1) * (p / (1 - p))
            n_within_limit = acc["within"] + (total <= limit).cast("int")
            return struct(
                term.alias("term"), total.alias("total"), n_within_limit.alias("within")
            )

        initial = struct(
            lit(1.0).alias("term"), lit(0.0).alias("total"), lit(0).alias("within")
        )
        return aggregate(sequence(low, high), initial, add_term)

    return low + let(alpha * sum_terms(lit(0.0))["total"], sum_terms)["within"]


def calibrate(
    metrics: DataFrame,
    labels: DataFrame,
    policy: QualityPolicy = QualityPolicy(),
    label_col: str = "quality",
) -> DataFrame:
    """Calibrate rule cutoffs per stratum.

    Returns ``stratum``, ``holdout`` (the number of good holdout texts) and ``cutoffs`` (keyed by rule name)
    for each stratum with an active rule.

    The holdout consists of the labelled documents that pass the base rules, deduplicated by text. Each rule
    uses the allowed cutoff with the highest gain, the loosest on ties, or none if no gain is positive.
    """
    counts = materialize(
        _holdout_counts(metrics, get_valid_labels(labels, label_col), policy)
    )
    strata = (
        counts.filter("rule = 0").groupBy("stratum").agg(F.sum("good").alias("good"))
    )
    has_min_holdout = col("good") >= policy.min_holdout
    strata = materialize(
        strata.withColumn(
            "pool", when(has_min_holdout, array("stratum")).otherwise(array())
        )
    )
    pools = strata.groupBy("pool").agg(F.sum("good").alias("holdout"))
    alpha = lit((1 - policy.confidence) / max(pools.count(), 1))
    pools = pools.withColumn(
        "blocks",
        binomial_lower_bound(col("holdout"), policy.max_false_rejection, alpha),
    )

    stratum_pools = strata.select("stratum", "pool")
    pooled = join_on(
        counts.dropna(subset="cutoff"),
        stratum_pools,
        ["stratum"],
        "inner",
        null_safe=True,
    )
    pooled = pooled.groupBy("pool", "rule", "cutoff").agg(
        F.sum("good").alias("good"), F.sum("bad").alias("bad")
    )
    cutoff_window = Window.partitionBy("pool", "rule").orderBy(desc("cutoff"))
    rejected = pooled.withColumns(
        {column: F.sum(column).over(cutoff_window) for column in ("good", "bad")}
    )
    rule_blocks = ceil((col("blocks") - col("rule")) / len(policy.rules))
    gain = col("bad") - policy.false_rejection_cost * col("good")
    allowed = rejected.join(pools, "pool").filter(
        (col("good") < rule_blocks) & (gain > 0)
    )
    best = allowed.groupBy("pool", "holdout", "rule").agg(
        max_by("cutoff", struct(gain, "cutoff")).alias("cutoff")
    )

    map_entry = struct(lit([rule.name for rule in policy.rules])[col("rule")], "cutoff")
    cutoffs = best.groupBy("pool", "holdout").agg(
        map_from_entries(collect_list(map_entry)).alias("cutoffs")
    )
    return materialize(stratum_pools.join(cutoffs, "pool").drop("pool"))


def _holdout_counts(
    metrics: DataFrame, labels: DataFrame, policy: QualityPolicy
) -> DataFrame:
    """Count ``good`` and ``bad`` texts by stratum, ``rule`` index and the loosest ``cutoff`` that rejects them."""
    passing = metrics.filter("NOT base_failed").select("key.*", "stratum", "signals")
    holdout = passing.join(materialize(labels), "doc_id").drop("doc_id").distinct()

    def find_loosest_cutoff(index: int, rule: Rule) -> Column:
        candidates = lit([float(candidate) for candidate in rule.candidates])
        return array_max(
            F.filter(candidates, lambda cutoff: cutoff < col("signals")[index])
        )

    cutoffs = array(
        *(find_loosest_cutoff(index, rule) for index, rule in enumerate(policy.rules))
    )
    return (
        holdout.select("stratum", "good", posexplode(cutoffs).alias("rule", "cutoff"))
        .groupBy("stratum", "rule", "cutoff")
        .agg(count_if("good").alias("good"), count_if(~col("good")).alias("bad"))
    )


def apply_cutoffs(
    metrics: DataFrame, cutoffs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Add ``failed_rules`` and ``kept`` to ``metrics``, which may differ from the calibration data."""
    failures = (
        when(col("signals")[index] > col("cutoffs")[rule.name], rule.name)
        for index, rule in enumerate(policy.rules)
    )
    return (
        lookup_join(
            metrics, cutoffs.select("stratum", "cutoffs"), ["stratum"], null_safe=True
        )
        .withColumn("failed_rules", array_compact(array(*failures)))
        .withColumn("kept", expr("NOT base_failed AND size(failed_rules) = 0"))
        .drop("signals", "cutoffs")
    )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    policy: QualityPolicy = QualityPolicy(),
    label_col: str = "quality",
) -> DataFrame:
    """Calibrate the quality rules and evaluate them on each row.

    Returns ``doc_id``, ``stratum``, the :func:`text_counts` fields, ``base_failed``, ``failed_rules`` and ``kept``.

    ``labels`` must have ``doc_id`` and the column named by ``label_col`` (1 good, 0 bad). Null and
    conflicting labels are ignored. Null or empty text has no words and fails the base rules. A signal
    equal to its cutoff passes. Null is treated as a regular stratum, and strata without labels use only
    the base rules. Duplicate rows and rows with a null ID are evaluated individually.
    """
    metrics = materialize(compute_quality_signals(docs, policy).drop("row"))
    cutoffs = calibrate(metrics, labels, policy, label_col)
    return apply_cutoffs(metrics, cutoffs, policy).select("key.doc_id", "*").drop("key")


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    policy: QualityPolicy = QualityPolicy(),
    label_col: str = "quality",
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all their original columns.

    No text is shuffled. The first pass computes signals for labelled documents, and the second evaluates
    every row within its partition.
    """
    keyed_docs = docs.select(col("doc_id").cast("long"), row_struct())
    holdout = (
        with_bloom_filter_flag(
            keyed_docs, labels.select(col("doc_id").cast("long")), "doc_id"
        )
        .filter("suspect")
        .select("row.*")
    )
    cutoffs = calibrate(
        materialize(compute_quality_signals(holdout, policy).drop("row")),
        labels,
        policy,
        label_col,
    )
    # Filter with explode to avoid predicate pushdown, which would recompute the counts for every reference.
    explode_if_kept = explode(when(col("kept"), array(lit(0))))
    return (
        apply_cutoffs(compute_quality_signals(docs, policy), cutoffs, policy)
        .select("row", explode_if_kept)
        .select("row.*")
    )
