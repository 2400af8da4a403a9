from __future__ import annotations

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from paystrata.llm import plans
from paystrata.llm.quality_ranker import (
    classify,
    fit_weights,
    quantile_threshold,
    compute_strengths,
)
from tests.llm.corpus import create_corpus, generate_prose
from tests.support import arrow_table, create_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, quality int"
PREFERENCES_SCHEMA = "winner bigint, loser bigint"


def is_held_out(doc_id):
    return zlib.crc32(b"%d" % doc_id) % 3 == 1


@pytest.fixture(scope="module")
def scores(spark, sample_dir):
    return sorted(plans.quality_scores(spark, sample_dir).collect())


def test_plan_is_accurate_on_held_out_labels(scores, sample_docs, sample_quality):
    assert [row[:2] for row in scores] == [
        (doc_id, is_held_out(doc_id)) for doc_id in sorted(sample_docs)
    ]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )
    held_out = [
        (sample_quality.get(row.doc_id), row.score) for row in scores if row.held_out
    ]
    positive_scores, negative_scores = (
        np.array([score for label, score in held_out if label == target_label])
        for target_label in (1, 0)
    )
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.99
    assert (positive_scores >= 0.5).mean() >= 0.98 and (
        negative_scores < 0.5
    ).mean() >= 0.85


def test_held_out_labels_do_not_leak_into_training(
    spark, scores, sample_dir, sample_quality, tmp_path
):
    flipped_labels = [
        (doc_id, quality ^ is_held_out(doc_id))
        for doc_id, quality in sample_quality.items()
    ]
    pq.write_table(
        arrow_table(flipped_labels, LABELS_SCHEMA), tmp_path / "labels.parquet"
    )
    texts_only = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(texts_only, tmp_path / "documents.parquet")
    assert sorted(plans.quality_scores(spark, str(tmp_path)).collect()) == scores


def test_strength_differences_match_pairwise_log_odds(spark):
    docs = create_corpus(
        spark, [(1, generate_prose(1)), (2, generate_prose(2).upper()), (3, "# " * 80)]
    )
    preferences = (
        [(1, 2)] * 3 + [(2, 1)] + [(2, 3)] * 2 + [(3, 2)] + [(1, 99), (None, 1)]
    )
    weights = fit_weights(
        docs, create_df(spark, preferences, PREFERENCES_SCHEMA), l2=1e-7
    )
    first, second, third = (
        strength
        for _, strength in collect_sorted_rows(compute_strengths(docs, weights))
    )
    assert [first - second, second - third] == pytest.approx(np.log([3, 2]), abs=0.01)


@pytest.mark.parametrize(
    ("keep_share", "kept"),
    [(0, 0), (0.1, 1), (0.3, 3), (0.4, 7), (0.7, 7), (0.75, 8), (1, 10)],
)
def test_quantile_threshold_keeps_top_fraction_including_ties(spark, keep_share, kept):
    values = [-3.0, -2.0, -1.0, 0.0, 0.0, 0.0, 0.0, 1.0, 2.0, 3.0]
    threshold = quantile_threshold(
        create_df(spark, zip(values), "strength double"), keep_share
    )
    assert sum(value >= threshold for value in values) == kept


def test_classifier_learns_quality_from_labels(spark):
    docs = create_corpus(
        spark,
        [
            (
                doc_id,
                (
                    generate_prose(doc_id).upper()
                    if doc_id % 2
                    else generate_prose(doc_id)
                ),
            )
            for doc_id in range(40)
        ],
    )
    labels = create_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(20)], LABELS_SCHEMA
    )
    assert collect_sorted_rows(
        classify(docs, labels, keep_share=0.5), "doc_id", "predicted"
    ) == [(doc_id, doc_id % 2) for doc_id in range(40)]


@pytest.mark.parametrize(
    ("labels", "predicted"),
    [([(1, None), (2, 0), (2, 1), (9, 0)], 1), ([(1, 1)], 1), ([(1, 0)], 0)],
)
def test_all_scores_tie_without_preference_pairs(spark, labels, predicted):
    docs = create_corpus(spark, [(1, "text"), (2, None), (2, None), (None, "")])
    rows = collect_sorted_rows(
        classify(docs, create_df(spark, labels, LABELS_SCHEMA)), "predicted", "score"
    )
    assert rows == [(predicted, rows[0][1])] * 4
