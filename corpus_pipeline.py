"""Corpus pipeline from raw documents to token IDs: quality filtering, deduplication, source mixing, tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables.
All but the last return rows of ``docs`` with the schema unchanged. See each stage's operator for how it
handles nulls, empty and very long texts, ties, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paystrata.llm.exact_dedup import drop_exact_duplicates
from paystrata.llm.mixing import SourceMixture, cyclic_weights
from paystrata.llm.pieces import encode
from paystrata.llm.plans import SOURCE_WEIGHTS, load_tokenizer
from paystrata.llm.quality_rules import drop_low_quality
from paystrata.llm.simhash import drop_near_duplicates
from paystrata.plans.inputs import read_input
from paystrata.storage.files import Folder
from paystrata.storage.scratch import new_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or thresholds calibrated on ``labels``, including null and empty texts."""
    return drop_low_quality(docs, read_input(spark, sf_dir, "labels"))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the row with the largest ID."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each connected component of SimHashes within Hamming distance 4."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each row appears zero to three times and keeps its ID."""
    return SourceMixture(docs, cyclic_weights(SOURCE_WEIGHTS)).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the IDs decode to the text) per row."""
    return encode(docs, load_tokenizer(), verify=True)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written as Parquet under the shared directory and read back. It is deleted once
    the next stage completes, so at most two copies of the corpus are stored at a time.
    """
    docs = read_input(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        output_dir = new_folder(spark, name)
        result.write.parquet(output_dir)
        if previous_dir:
            Folder(spark, previous_dir).remove()
        docs = spark.read.schema(result.schema).parquet(output_dir)
        previous_dir = output_dir
    return docs
