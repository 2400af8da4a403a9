from __future__ import annotations

from pyspark.sql.functions import col, lit, lower

from paystrata.llm import plans
from paystrata.llm.exact_dedup import (
    split_into_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, create_corpus, generate_prose, sql_rows
from tests.support import assert_same_rows, collect_sorted_rows

DEDUP_RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def chunk_texts(spark, texts):
    return [
        chunks
        for _, chunks in collect_sorted_rows(
            create_corpus(spark, enumerate(texts)),
            "doc_id",
            split_into_chunks(col("text")),
        )
    ]


def test_plan_matches_reference_sql(spark, sample_dir):
    expected = sql_rows(sample_dir, plans.expected_sql("exact_dedup"))
    assert_same_rows(
        collect_sorted_rows(plans.exact_dedup(spark, sample_dir)), expected
    )


def test_chunks_reconstruct_text_and_have_bounded_size(spark):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        generate_prose(1, 20_000),
        "y" * 500_000,
        "Again." * 50_000,
    ]
    for text, chunks in zip(texts, chunk_texts(spark, texts), strict=True):
        assert "".join(chunks) == text
        assert all(0 < len(chunk) <= 64 * 1025 for chunk in chunks)


def test_insertion_changes_only_adjacent_chunks(spark):
    text = generate_prose(2, 10_000)
    original, edited = chunk_texts(spark, [text, f"A new start. {text}"])
    assert len(original) > 30 and len(set(original) - set(edited)) <= 2


def test_chunk_hash_collisions_do_not_affect_results(spark, any_size):
    long_text = generate_prose(3, 2000)
    texts = [
        long_text,
        long_text.upper(),
        long_text + "!",
        "a.b.",
        "b.a.",
        "a.b.",
        "a.a.b.",
        "",
        None,
    ]
    result = find_exact_duplicates(
        create_corpus(spark, enumerate(texts)),
        sentences_per_chunk=1,
        chunk_hash=lambda _: lit(0),
    )
    assert [
        keep_id for _, keep_id in collect_sorted_rows(result, "doc_id", "keep_id")
    ] == [1, 1, 2, 5, 4, 5, 6, 8, 8]


def test_handles_null_and_duplicate_ids(spark):
    docs = create_corpus(
        spark,
        [
            (None, "a"),
            (1, "A"),
            (1, "A"),
            (None, "b"),
            (2, "c"),
            (2, "d"),
            (3, "e"),
            (3, "E"),
        ],
    )
    assert collect_sorted_rows(find_exact_duplicates(docs), *DEDUP_RESULT_COLUMNS) == [
        (None, None, 1, True),
        (None, 1, 3, False),
        (1, 1, 3, True),
        (2, 2, 1, True),
        (2, 2, 1, True),
        (3, 3, 2, False),
        (3, 3, 2, True),
    ]
    deduplicated_rows = collect_sorted_rows(
        drop_exact_duplicates(docs), "doc_id", lower("text")
    )
    assert deduplicated_rows == [(None, "b"), (1, "a"), (2, "c"), (2, "d"), (3, "e")]


def test_handles_skewed_duplicate_group(spark, nothing_is_small):
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'Hot text.', STRING(id)) AS text"
    )
    groups = (
        find_exact_duplicates(docs)
        .filter("group_size > 1")
        .groupBy("keep_id", "group_size", "kept")
        .count()
    )
    assert collect_sorted_rows(groups) == [
        (8997, 3000, False, 2999),
        (8997, 3000, True, 1),
    ]
