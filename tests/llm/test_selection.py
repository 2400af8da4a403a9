from __future__ import annotations

import numpy as np
import pytest

from paystrata.llm import selection
from paystrata.llm.batches import iter_bounded_slices
from paystrata.llm.quality_rules import drop_low_quality
from paystrata.llm.selection import with_bloom_filter_flag
from tests.support import physical_plan, collect_sorted_rows


@pytest.mark.parametrize(
    ("max_words", "most_suspects"), [(2**22, 1200), (100, 3000), (1, 10_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, max_words, most_suspects
):
    monkeypatch.setattr(selection, "MAX_FILTER_WORDS", max_words)
    candidates = collect_sorted_rows(
        with_bloom_filter_flag(spark.range(10_000), spark.range(1000), "id").filter(
            "suspect"
        ),
        "id",
    )
    assert (
        candidates[:1000] == list(zip(range(1000))) and len(candidates) <= most_suspects
    )


def test_quality_filter_computes_counts_once_without_shuffle(spark, sample_dir):
    docs, labels = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    plan = physical_plan(drop_low_quality(docs, labels))
    assert "Exchange hashpartitioning" not in plan and plan.count("[#*$%&|<>]") == 1


def test_bounded_slices_respect_both_limits_and_cover_all_items():
    sizes = np.array([0, 0, 0, 0, 4, 6, 1, 99, 1])
    assert [list(sizes[batch]) for batch in iter_bounded_slices(sizes, 10, 3)] == [
        [0, 0, 0],
        [0, 4, 6],
        [1],
        [99],
        [1],
    ]
