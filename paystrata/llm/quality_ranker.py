"""Bradley-Terry quality classifier, trained on pairwise preferences and thresholded at a score quantile.

A document's strength is a weighted sum of its text features. The probability that one document is
preferred to another is the ``sigmoid`` of their difference in strength, so the weights are fitted by
minimizing logistic loss on the feature differences between winners and losers. This gives a ranking
but no intercept, so the decision threshold is set at a quantile of the strengths across the corpus.
"""

from __future__ import annotations

import math
import operator
import string
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, exp, xxhash64

from paystrata.llm.batches import map_texts, find_sorted_indices
from paystrata.llm.selection import get_valid_labels
from paystrata.storage.scratch import materialize

MAX_PAIRS = 20_000
_PAIRS_PER_DOCUMENT = 4

# Strengths are log-odds, rounded and clipped so that the exact histogram of any corpus has at most 32,769 rows.
_STEPS_PER_UNIT, _MAX_STRENGTH = 256, 64

_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "quotes_and_brackets": b"\"'`()[]{}",
    "symbols": b"#$%&*+<=>@\\^|~",
    "control_bytes": bytes([*range(9), *range(14, 32), 127]),
}
FEATURES = (
    *_BYTE_CLASSES,
    "repeated_words",
    "stuttered_words",
    "repeated_word_pairs",
    "repeated_lines",
    "unfinished_lines",
    "log_words",
    "log_word_length",
    "log_line_length",
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES.values()],
    float,
)


def extract_text_features(text: bytes) -> np.ndarray:
    """Extract :data:`FEATURES` from UTF-8 text. Ratios are square-rooted so small amounts of noise are detectable."""
    words = text.split()
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    n_bytes = max(sum(map(len, words)), 1)
    ratios = [
        *_BYTE_CLASS_MATRIX
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / n_bytes,
        (len(words) - len(set(words))) / n_words,
        sum(map(operator.eq, words, islice(words, 1, None))) / n_words,
        (n_words - 1 - len(set(pairwise(words)))) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        sum(line[-1] not in b".!?\"'" for line in lines) / n_lines,
    ]
    return np.concatenate(
        [np.sqrt(ratios), np.log([n_words, n_bytes / n_words, n_words / n_lines])]
    )


def _build_feature_matrix(texts: pa.LargeStringArray) -> np.ndarray:
    return np.array(
        [
            extract_text_features(text)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
    )


def preferences_from_labels(labels: DataFrame, n_pairs: int = MAX_PAIRS) -> DataFrame:
    """Generate ``n_pairs`` preference pairs, each with a good ``winner`` and a bad ``loser``.

    ``labels`` must have ``doc_id`` and ``good``. Pairs are drawn from a deterministic sample of up to
    ``ceil(n_pairs / 4)`` IDs per class. The result is empty unless both classes are present.
    """
    classes = (labels.filter("good"), labels.filter("NOT good"))
    per_class = math.ceil(n_pairs / _PAIRS_PER_DOCUMENT)
    samples = (
        class_df.orderBy(xxhash64("doc_id"), "doc_id").limit(per_class)
        for class_df in classes
    )
    good_ids, bad_ids = (sample.toArrow()["doc_id"].to_numpy() for sample in samples)
    rng = np.random.default_rng(0)
    size = n_pairs if len(good_ids) and len(bad_ids) else 0
    pairs = {
        "winner": np.resize(good_ids, size),
        "loser": rng.permutation(np.resize(bad_ids, size)),
    }
    return labels.sparkSession.createDataFrame(pa.table(pairs))


def fit_weights(
    docs: DataFrame,
    preferences: DataFrame,
    *,
    max_pairs: int = MAX_PAIRS,
    l2: float = 1e-3,
) -> np.ndarray:
    """Fit one weight per feature from pairs of ``winner`` and ``loser`` document IDs.

    Uses a deterministic sample of at most ``max_pairs`` preferences to bound the data broadcast and
    collected. Pairs referencing a missing document are ignored. If no pairs remain, all weights are 0.
    """
    sample = preferences.select(
        col("winner").cast("long"), col("loser").cast("long")
    ).dropna()
    sample = (
        sample.orderBy(xxhash64("winner", "loser"), "winner", "loser")
        .limit(max_pairs)
        .toArrow()
    )
    pairs = np.array([sample["winner"].to_numpy(), sample["loser"].to_numpy()])
    train_ids = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": np.unique(pairs)})
    )
    train_docs = docs.select("doc_id", "text").join(
        broadcast(train_ids), "doc_id", "left_semi"
    )
    features_df = map_texts(
        train_docs,
        lambda texts: [_build_feature_matrix(texts).tolist()],
        "features array<double>",
    )
    table = (
        features_df.groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )

    row_indices = find_sorted_indices(table["doc_id"].to_numpy(), pairs)
    winners, losers = row_indices[:, (row_indices < len(table)).all(axis=0)]
    if not len(winners):
        return np.zeros(len(FEATURES))
    features = np.array(table["features"].to_pylist())
    # Floor the standard deviation so near-constant features in the sample do not get huge weights.
    scale = np.maximum(features.std(axis=0), 0.05)
    return (
        _minimize_logistic_loss((features[winners] - features[losers]) / scale, l2)
        / scale
    )


def _minimize_logistic_loss(differences: np.ndarray, l2: float) -> np.ndarray:
    """Minimize ``mean(-log sigmoid(differences @ weights)) + l2 / 2 * ||weights||^2`` using Newton's method."""
    weights = np.zeros(differences.shape[1])
    for _ in range(100):
        error_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = l2 * weights - error_prob @ differences / len(differences)
        hessian = (
            (differences.T * error_prob * (1 - error_prob))
            @ differences
            / len(differences)
        )
        step = np.linalg.solve(hessian + l2 * np.eye(len(weights)), gradient)
        weights -= step / max(1, np.linalg.norm(step))
        if np.linalg.norm(step) < 1e-9:
            break
    return weights


def compute_strengths(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Score the full text of each row, returning ``doc_id`` and ``strength``."""

    def score_batch(texts: pa.LargeStringArray) -> list:
        strength = np.clip(
            (_build_feature_matrix(texts) * weights).sum(axis=1),
            -_MAX_STRENGTH,
            _MAX_STRENGTH,
        )
        return [np.round(strength * _STEPS_PER_UNIT) / _STEPS_PER_UNIT]

    return map_texts(docs, score_batch, "strength double")


def quantile_threshold(scored: DataFrame, keep_share: float) -> float:
    """Return the strength threshold that keeps the top ``keep_share`` of rows, including ties."""
    values, (row_counts,) = _histogram(scored, count("*"))
    n_keep = math.ceil(round(keep_share * row_counts.sum(), 3))
    n_rejected_bins = np.count_nonzero(
        row_counts.sum() - np.cumsum(row_counts) >= n_keep
    )
    edges = np.concatenate(
        [[values.min(initial=0) - 2], values, [values.max(initial=0) + 2]]
    )
    return float(edges[n_rejected_bins : n_rejected_bins + 2].mean())


def find_best_keep_share(scored: DataFrame, labels: DataFrame) -> float:
    """Return the fraction of rows to keep that minimizes errors on ``labels``, preferring the largest on ties."""
    count_exprs = count("*"), count_if("good"), count_if(~col("good"))
    _, (row_counts, good_counts, bad_counts) = _histogram(
        scored.join(labels, "doc_id", "left"), *count_exprs
    )
    if not len(row_counts):
        return 1.0
    extra_errors = np.concatenate([[0], np.cumsum(good_counts - bad_counts)])
    return row_counts[np.argmin(extra_errors) :].sum() / row_counts.sum()


def _histogram(scored: DataFrame, *count_exprs) -> tuple[np.ndarray, list[np.ndarray]]:
    values, *columns = (
        scored.groupBy("strength")
        .agg(*count_exprs)
        .toArrow()
        .sort_by("strength")
        .columns
    )
    return values.to_numpy(), [column.to_numpy() for column in columns]


def classify(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    keep_share: float | None = None,
    max_pairs: int = MAX_PAIRS,
) -> DataFrame:
    """Train on ``labels`` (1 good, 0 bad) and return ``doc_id``, ``score``, ``predicted`` and ``strength`` per row.

    The score is the probability of being preferred to a document at the threshold, and ``predicted`` is
    1 when ``score >= 0.5``. The threshold keeps ``keep_share`` of the corpus, which defaults to the result
    of :func:`find_best_keep_share`. Weights are fitted on ``max_pairs`` pairs, while the threshold uses
    all rows and labels.

    Null and conflicting labels are ignored. If either class is missing, all scores tie and every row is
    predicted 1 unless all labels are 0. Null and empty texts are scored as texts with no words.
    Duplicate rows and rows with a null ID are scored individually.
    """
    labels = materialize(
        get_valid_labels(labels, label_col).join(
            docs.select("doc_id").distinct(), "doc_id", "left_semi"
        )
    )
    weights = fit_weights(
        docs, preferences_from_labels(labels, max_pairs), max_pairs=max_pairs
    )
    scored = materialize(compute_strengths(docs, weights))
    threshold = quantile_threshold(
        scored,
        find_best_keep_share(scored, labels) if keep_share is None else keep_share,
    )
    score = 1 / (1 + exp(threshold - col("strength")))
    return scored.select(
        "doc_id",
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
        "strength",
    )
