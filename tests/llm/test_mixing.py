from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql.functions import col, expr, lit, log, sqrt, when

from paystrata.llm import plans
from paystrata.llm.columns import row_key, uniform
from paystrata.llm.mixing import SourceMixture, cyclic_weights, named_weights
from tests.llm.corpus import create_corpus, words
from tests.support import collect_sorted_rows


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets, remaining_budget = (
        {name: i % 3 + 1 for i, name in enumerate(names)},
        {},
        sum(sizes.values()),
    )
    while True:
        shares = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            name for name, share in shares.items() if share > 3 * sizes[name]
        ]
        if not capped_sources:
            return targets | shares
        for name in capped_sources:
            targets[name] = 3 * sizes[name]
            remaining_budget -= targets[name]
            del weights[name]


def assert_meets_mix_targets(rows, source_by_doc_id):
    """Assert that rows from ``SourceMixture.counts`` meet the targets for cyclic weights 1, 2, 3."""
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[source_by_doc_id[row.doc_id]].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        source_rows, copies = rows_by_source[source], {
            row.copies for row in rows_by_source[source]
        }
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert max(copies) <= min(min(copies) + 1, 3)


@pytest.fixture
def many(spark):
    """Create 6,000 documents, with two thirds from one source and every other one rated high quality."""
    columns = (
        "id AS doc_id",
        "repeat('w ', INT(id % 7)) AS text",
        "IF(id % 3 = 0, 'b', 'a') AS source",
    )
    return spark.range(6000).selectExpr(*columns, "IF(id % 2 = 0, 4, 1) AS stars")


def test_plan_meets_source_targets(spark, sample_dir, sample_docs):
    rows = plans.source_mix(spark, sample_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (doc_id, len(words(doc["text"]))) for doc_id, doc in sample_docs.items()
    )
    assert_meets_mix_targets(
        rows, {doc_id: doc["source"] for doc_id, doc in sample_docs.items()}
    )


def test_excess_budget_from_capped_sources_is_redistributed_iteratively(
    spark, nothing_is_small
):
    sizes = {"Z": 900, "a": 0, "b": 10, "\uff5e": 45, "\U0001f600": 100, None: 400}
    source_by_doc_id = dict(
        enumerate(
            source for source, size in sizes.items() for _ in range(size // 5 or 1)
        )
    )
    docs = create_corpus(
        spark,
        [
            (doc_id, "a b c d e" if sizes[source] else None, None, source)
            for doc_id, source in source_by_doc_id.items()
        ],
    )
    assert_meets_mix_targets(
        SourceMixture(docs, cyclic_weights([1, 2, 3])).counts().collect(),
        source_by_doc_id,
    )


def test_partial_epoch_matches_prefix_of_full_sort_by_sampling_key(many):
    mix = SourceMixture(
        many, named_weights({"a": 1}), budget=15_000, quality=col("stars"), seed=7
    )
    sampling_key = -log(uniform(lit(7), row_key())) / col("stars")
    sorted_rows = collect_sorted_rows(
        many.filter("source = 'a'"), sampling_key, "doc_id"
    )
    remaining_budget = 15_000 - sum(doc_id % 7 for _, doc_id in sorted_rows)
    expected = []
    for _, doc_id in sorted_rows:
        expected += [(doc_id,)] * (
            2 if remaining_budget > 0 and 2 * remaining_budget >= doc_id % 7 else 1
        )
        remaining_budget -= doc_id % 7
    assert collect_sorted_rows(mix.documents(), "doc_id") == sorted(expected)


def test_sampling_is_weighted_by_quality(many):
    mix = SourceMixture(many, lit(1), budget=500, size=lit(1), quality=col("stars"))
    (_, n_low_quality), (_, n_high_quality) = collect_sorted_rows(
        mix.documents().groupBy("stars").count()
    )
    assert (
        n_low_quality + n_high_quality == 500
        and 2.8 < n_high_quality / n_low_quality < 5
    )


def test_mix_depends_on_seed_but_not_partitioning(many):
    def collect_copy_counts(docs, seed):
        return collect_sorted_rows(
            SourceMixture(docs, sqrt("source_size"), seed=seed).counts(),
            "doc_id",
            "copies",
        )

    assert (
        collect_copy_counts(many.repartition(7), 0)
        == collect_copy_counts(many, 0)
        != collect_copy_counts(many, 1)
    )


def test_handles_edge_case_weights_sizes_and_rows(spark):
    docs = create_corpus(
        spark,
        [
            (None, "a", None, "s"),
            (1, "b", None, "s"),
            (1, "b", None, "s"),
            (2, "c", None, "t"),
        ],
    )
    quality = expr("CASE text WHEN 'a' THEN DOUBLE('nan') WHEN 'b' THEN -1 END")
    mix = SourceMixture(
        docs, when(col("source") == "s", 1), budget=100, max_epochs=2, quality=quality
    )
    assert collect_sorted_rows(mix.counts(), "doc_id", "target", "copies") == [
        (None, 6, 2),
        (1, 6, 2),
        (1, 6, 2),
        (2, 0, 0),
    ]
