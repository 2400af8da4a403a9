"""Predefined corpus jobs. Each takes ``(spark, data_dir)`` and reads from ``<data_dir>/<name>.parquet``.

=============  =================================================================
documents      ``doc_id``, ``text``, ``lang`` and ``source``.
labels         ``doc_id`` and ``quality`` (1 good, 0 bad) for a subset of documents.
=============  =================================================================
"""

from __future__ import annotations

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, lower, lpad, sha2

from paystrata.llm.exact_dedup import find_exact_duplicates
from paystrata.llm.language import fit_profiles, identify_language
from paystrata.llm.licenses import scan_licenses, train_license_model
from paystrata.llm.line_dedup import dedup_lines
from paystrata.llm.mixing import SourceMixture, cyclic_weights
from paystrata.llm.piece_model import PieceModel, load_model
from paystrata.llm.pieces import encode
from paystrata.llm.quality_ranker import classify
from paystrata.llm.quality_rules import evaluate_quality
from paystrata.llm.simhash import find_near_duplicates
from paystrata.plans.inputs import read_input

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "piece_bpe_32k.model"


def expected_sql(plan: str) -> str:
    """Return a plan's independent DuckDB reference query, which reads views named after the input tables."""
    return (files(__package__) / "sql" / f"{plan}.sql").read_text(encoding="utf-8")


def load_tokenizer(model_dir: str | None = None) -> PieceModel:
    """Load :data:`TOKENIZER_FILE` from ``model_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return load_model(
        os.path.join(model_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's license and report the matching paragraphs."""
    docs = read_input(spark, data_dir, "documents")
    return scan_licenses(docs, train_license_model(docs))


def piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece IDs and check whether they decode to the original text."""
    return encode(
        read_input(spark, data_dir, "documents"), load_tokenizer(), verify=True
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out the labels of a third of the documents for evaluation."""
    held_out = _in_fold(1, 3)
    scores = classify(
        read_input(spark, data_dir, "documents"),
        read_input(spark, data_dir, "labels").filter(~held_out),
    )
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, holding out a fifth of the documents for evaluation."""
    docs = read_input(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    languages = identify_language(docs, fit_profiles(docs.filter(~held_out)))
    return languages.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a corpus-sized mixture, cycling source weights through 1, 2, 3."""
    return SourceMixture(
        read_input(spark, data_dir, "documents"), cyclic_weights(SOURCE_WEIGHTS)
    ).counts()


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the survivor of its exact-duplicate group, ignoring ASCII case."""
    return find_exact_duplicates(read_input(spark, data_dir, "documents"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in three or more documents, returning line counts and a hash of each remaining text."""
    cleaned = dedup_lines(read_input(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and rule results, using per-language cutoffs calibrated on the labels."""
    results = evaluate_quality(
        read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "labels")
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return results.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        concat_ws(",", "failed_rules").alias("failed"),
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and near-duplicate group (four-word shingles, Hamming distance <= 4)."""
    groups = find_near_duplicates(read_input(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
