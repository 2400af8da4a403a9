from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import create_map, lit

import corpus_pipeline
from paystrata.llm import plans
from paystrata.llm.pieces import decode
from paystrata.storage.scratch import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_corpus,
    ascii_lower,
    generate_prose,
)
from tests.support import arrow_table, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, quality int"
PLANS = [
    plans.license_scan,
    plans.piece_tokens,
    plans.source_mix,
    plans.exact_dedup,
    plans.quality_scores,
    plans.language_id,
    plans.line_dedup,
    plans.quality_rules,
    plans.simhash_dedup,
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "key row kept size copies count n_rows n_words fingerprint hash col pos stratum score good a.b".split()


def write_corpus_tables(corpus_dir, docs, labels=()):
    docs.write.parquet(str(corpus_dir / "documents.parquet"))
    pq.write_table(arrow_table(labels, LABELS_SCHEMA), corpus_dir / "labels.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_corpus_tables(
        tmp_path_factory.mktemp("empty"), spark.createDataFrame([], DOCUMENTS_SCHEMA)
    )


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    """Write a corpus with edge-case texts, null and extreme IDs, two duplicate rows and non-comparable map columns."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (2**63 - 1, generate_prose(1), "en", "s"),
        *[(None, generate_prose(2)), (-(2**63), generate_prose(3))] * 2,
    ]
    docs = create_corpus(spark, rows).withColumns(
        {name: create_map(lit(name), lit(1)) for name in CONFLICTING_COLUMN_NAMES}
    )
    return write_corpus_tables(
        tmp_path_factory.mktemp("odd"), docs, [(0, 0), (2**63 - 1, 1), (None, None)]
    )


def test_each_stage_removes_expected_documents(spark, tmp_path):
    long_text, noisy_text = generate_prose(200, 4000), generate_prose(201).replace(
        " ", "### "
    )
    clean_rows = [
        (doc_id, generate_prose(doc_id), "en", "ab"[doc_id % 2]) for doc_id in range(90)
    ]
    injected_texts = {
        100: "Too short.",
        101: noisy_text,
        102: noisy_text + " more",
        103: generate_prose(0).upper(),
        104: long_text,
        105: f"{long_text} Bye.",
    }
    docs = create_corpus(
        spark,
        [
            *clean_rows,
            *((doc_id, text, "en", "a") for doc_id, text in injected_texts.items()),
        ],
    )
    corpus_dir = write_corpus_tables(
        tmp_path, docs, [*((doc_id, 1) for doc_id in range(70)), (101, 0)]
    )
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        input_docs, docs = docs, materialize(stage(spark, docs, corpus_dir))
        removed_ids[name] = [
            doc_id
            for (doc_id,) in collect_sorted_rows(input_docs.exceptAll(docs), "doc_id")
        ]
    assert removed_ids == {
        "quality_rules": [100, 101, 102],
        "exact_dedup": [0],
        "near_dedup": [105],
    }


def test_pipeline_tokenizes_deduplicated_high_quality_documents(
    spark, sample_dir, sample_docs, sample_quality
):
    tokens = corpus_pipeline.run(spark, sample_dir)
    copies = Counter(collect_sorted_rows(decode(tokens, plans.load_tokenizer())))
    assert (
        set(copies.values()) <= {1, 2, 3}
        and max(copies.values()) > 1
        and len(copies) > 500
    )
    assert all(
        text == sample_docs[doc_id]["text"] and sample_quality.get(doc_id) != 0
        for doc_id, text in copies
    )
    assert len({ascii_lower(text) for _, text in copies}) == len(copies)


@pytest.mark.parametrize("plan", [*PLANS, corpus_pipeline.run])
def test_empty_tables_return_no_rows(spark, empty_dir, plan):
    assert plan(spark, empty_dir).collect() == []


@pytest.mark.parametrize("plan", PLANS)
def test_returns_one_row_per_edge_case_document(spark, odd_dir, plan):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id")
    expected = (
        docs.distinct() if plan in (plans.exact_dedup, plans.simhash_dedup) else docs
    )
    assert Counter(row.doc_id for row in plan(spark, odd_dir).collect()) == Counter(
        doc_id for (doc_id,) in expected.collect()
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_preserve_schema_and_values_with_conflicting_columns(
    spark, nothing_is_small, odd_dir, stage
):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    result = stage(spark, docs, odd_dir)
    input_rows = docs.collect()
    output_rows = result.collect()
    assert (
        result.dtypes == docs.dtypes
        and output_rows
        and all(row in input_rows for row in output_rows)
    )
