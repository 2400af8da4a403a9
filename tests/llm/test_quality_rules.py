from __future__ import annotations

import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from paystrata.llm import plans
from paystrata.llm.quality_rules import (
    QualityPolicy,
    Rule,
    binomial_lower_bound,
    apply_cutoffs,
    calibrate,
    drop_low_quality,
    evaluate_quality,
)
from tests.llm.corpus import create_corpus, generate_prose, words
from tests.support import create_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, quality int"
MEASURES_SCHEMA = "key struct<doc_id: bigint, text_hash: bigint>, stratum string, base_failed boolean, signals array<double>"
GRID = [step / 500 for step in range(1000)]


def reference_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def labelled_measures(spark, rows):
    """Build the measures and labels DataFrames from (stratum, quality, signals) tuples."""
    measures = [
        ((i, i), stratum, False, signals)
        for i, (stratum, _, signals) in enumerate(rows)
    ]
    return create_df(spark, measures, MEASURES_SCHEMA), create_df(
        spark, [(i, row[1]) for i, row in enumerate(rows)], LABELS_SCHEMA
    )


def test_plan_counts_match_python_reference(spark, sample_dir, sample_docs):
    rows = collect_sorted_rows(plans.quality_rules(spark, sample_dir))
    assert [row[:7] for row in rows] == sorted(
        (doc_id, *reference_counts(doc["text"])) for doc_id, doc in sample_docs.items()
    )
    assert not any(base_failed and kept for *_, base_failed, kept, _ in rows)


def test_quality_predictions_generalize_to_held_out_labels(
    spark, sample_dir, sample_quality
):
    docs, labels = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    result_df = evaluate_quality(docs, labels.filter("doc_id % 2 = 0")).filter(
        "doc_id % 2 = 1 AND NOT base_failed"
    )
    outcomes = Counter(
        (sample_quality.get(doc_id), kept)
        for doc_id, kept in collect_sorted_rows(result_df, "doc_id", "kept")
    )
    assert (
        outcomes[1, False] <= 0.02 * outcomes[1, True]
        and outcomes[0, True] <= 0.25 * outcomes[0, False]
    )


@pytest.mark.parametrize("one_in", [2, 20])
def test_binomial_lower_bound_matches_exact_tail(spark, one_in):
    def exact_lower_bound(n):
        tail, k = 0, 0
        while (tail := tail + math.comb(n, k) * (one_in - 1) ** (n - k)) <= Fraction(
            one_in**n, 80
        ):
            k += 1
        return k

    sizes = [0, 1, 7, 85, 86, 125, 1000, 6000]
    actual = collect_sorted_rows(
        create_df(spark, zip(sizes), "n bigint"),
        "n",
        binomial_lower_bound(col("n"), 1 / one_in, lit(1 / 80)),
    )
    assert actual == [(n, exact_lower_bound(n)) for n in sizes]


def test_binomial_lower_bound_matches_normal_approximation_for_large_n(spark):
    [(lower_bound,)] = collect_sorted_rows(
        spark.range(10**9, 10**9 + 1), binomial_lower_bound(col("id"), 0.05, lit(0.025))
    )
    assert lower_bound == pytest.approx(
        5e7 - 1.959964 * math.sqrt(1e9 * 0.05 * 0.95), abs=2
    )


def test_combined_false_rejection_rate_is_bounded_per_stratum(spark):
    """Good documents have uniform signals, so the true risk is known. Bad ones overlap to encourage aggressive cutoffs."""
    rng = random.Random(3)
    scales = {f"s{i}": 1 + i / 10 for i in range(10)}
    rows = [
        (
            stratum,
            quality,
            [scale * rng.uniform(0 if quality else 0.8, 1) for _ in range(3)],
        )
        for stratum, scale in scales.items()
        for quality in [1] * 800 + [0] * 400
    ]
    policy = QualityPolicy(
        [Rule(name, name, GRID) for name in "abc"],
        max_false_rejection=0.1,
        false_rejection_cost=1,
    )
    cutoffs = calibrate(*labelled_measures(spark, rows), policy).collect()
    risks = [
        1 - math.prod(cutoff / scales[row.stratum] for cutoff in row.cutoffs.values())
        for row in cutoffs
    ]
    assert len(risks) == 10 and 0.03 < min(risks) and max(risks) <= 0.1


def test_more_strata_require_more_labels_and_small_strata_are_pooled(spark):
    def get_calibrated_strata(strata, min_holdout):
        rows = [
            (stratum, quality, [1.0 - quality])
            for stratum in strata
            for quality in [1] * 60 + [0]
        ]
        policy = QualityPolicy([Rule("a", "a", GRID)], min_holdout=min_holdout)
        return collect_sorted_rows(
            calibrate(*labelled_measures(spark, rows), policy), "stratum", "holdout"
        )

    # With zero false rejections, a single stratum needs 59 good documents and two strata need 72 each.
    assert get_calibrated_strata(["x"], min_holdout=1) == [("x", 60)]
    assert get_calibrated_strata(["x", None], min_holdout=1) == []
    assert get_calibrated_strata(["x", None], min_holdout=100) == [
        (None, 120),
        ("x", 120),
    ]


def test_apply_cutoffs_accepts_boundary_values_nulls_and_unlabelled_strata(spark):
    measures, _ = labelled_measures(
        spark, [("x", 1, [0.5]), ("x", 1, [0.51]), ("x", 1, [None]), ("y", 1, [9.0])]
    )
    cutoffs = create_df(
        spark, [("x", {"a": 0.5})], "stratum string, cutoffs map<string, double>"
    )
    result_df = apply_cutoffs(measures, cutoffs, QualityPolicy([Rule("a", "a", GRID)]))
    assert collect_sorted_rows(result_df, "key.doc_id", "failed_rules") == [
        (0, []),
        (1, ["a"]),
        (2, []),
        (3, []),
    ]


def test_custom_rule_drops_rows_regardless_of_doc_id(spark, nothing_is_small):
    uppercase_text = generate_prose(100).upper()
    null_id_rows = [(None, uppercase_text), (None, generate_prose(71))] * 2
    docs = create_corpus(
        spark,
        [
            *((i, generate_prose(i)) for i in range(70)),
            (70, uppercase_text),
            *null_id_rows,
        ],
    )
    labels = create_df(
        spark,
        [*((i, 1) for i in range(70)), (0, 0), (1, 1), (2, None), (None, 0), (70, 0)],
        LABELS_SCHEMA,
    )
    policy = QualityPolicy(
        [Rule("shouting", "regexp_count(text, '[A-Z]') / word_chars", [0.25, 0.5])]
    )
    assert collect_sorted_rows(drop_low_quality(docs, labels, policy), "doc_id") == [
        (None,),
        (None,),
        *zip(range(70)),
    ]
