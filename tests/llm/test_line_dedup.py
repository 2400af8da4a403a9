from __future__ import annotations

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from paystrata.llm import plans
from paystrata.llm.line_dedup import LineIndex, dedup_lines
from paystrata.storage.files import Journal
from tests.llm.corpus import create_corpus, sql_rows
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    physical_plan,
    collect_sorted_rows,
)

FOOTER = "Subscribe to our newsletter"


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "line index")


def unique_line(doc_id):
    return f"only document {doc_id} has this line"


def with_footer(spark, *doc_ids):
    return create_corpus(
        spark, [(doc_id, f"{unique_line(doc_id)}\n{FOOTER}") for doc_id in doc_ids]
    )


def test_plan_matches_reference_sql(spark, sample_dir):
    expected = sql_rows(sample_dir, plans.expected_sql("line_dedup"))
    assert_same_rows(collect_sorted_rows(plans.line_dedup(spark, sample_dir)), expected)


@pytest.mark.parametrize("batches", [1, 5])
def test_deduplicates_lines_meeting_length_and_frequency_thresholds(
    spark, nothing_is_small, batches
):
    min_length_line = "\U0001f600" * 20
    short_line = "\U0001f600" * 19
    rare_line = "two documents are not enough"
    rows = [
        (None, f"{FOOTER}\n"),
        (
            1,
            f"\t{FOOTER.upper()}\r\n{short_line}\n{min_length_line}\n{rare_line}\n{rare_line}",
        ),
        (2, f"{min_length_line}\n{short_line}\n{rare_line}"),
        (2, f"{min_length_line}\n{short_line}\n{rare_line}"),
        (3, FOOTER),
        (4, None),
        (9, f"{FOOTER}\n{short_line}\n{min_length_line}\n{FOOTER}"),
    ]
    assert collect_sorted_rows(
        dedup_lines(create_corpus(spark, rows), batches=batches)
    ) == [
        (None, "", 2, 1),
        (1, f"{short_line}\n{rare_line}\n{rare_line}", 5, 2),
        (2, f"{short_line}\n{rare_line}", 3, 1),
        (2, f"{short_line}\n{rare_line}", 3, 1),
        (3, "", 1, 1),
        (4, "", 1, 0),
        (*rows[-1], 4, 0),
    ]


def test_runs_are_sorted_compacted_and_skip_redundant_entries(spark, folder):
    run_sizes = []
    for batch_id, doc_ids in enumerate([(10, 11, 12), (9,), (8,), (20,)]):
        index = LineIndex(spark, folder, fan_in=2)
        index.add(with_footer(spark, *doc_ids), batch_id)
        run_sizes.append(
            [
                [spark.read.parquet(run).count() for run in level]
                for level in index.levels
            ]
        )
    assert run_sizes == [[[4]], [[], [5]], [[1], [5]], [[], [], [7]]]
    for file in Path(folder).glob("run-*/*.parquet"):
        hashes = pq.read_table(file)["hash"].to_pylist()
        assert hashes == sorted(hashes)
    assert collect_sorted_rows(
        index.clean(with_footer(spark, 8, 12, 20)), "doc_id", "n_dropped"
    ) == [(8, 1), (12, 1), (20, 0)]


def test_batch_uses_sort_merge_join_with_bucketed_runs(spark, folder):
    index = LineIndex(spark, folder)
    index.add(with_footer(spark, 1, 2, 3), 0)
    with patch.object(index, "_write", wraps=index._write) as write_spy:
        index.add(with_footer(spark, 4), 1)
    plan = physical_plan(write_spy.call_args.args[0])
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan


def test_add_is_idempotent_after_crash_or_replay(spark, folder):
    docs = with_footer(spark, 1, 2)
    with patch.object(Journal, "write", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        LineIndex(spark, folder).add(docs, 0)
    assert LineIndex(spark, folder).common_lines().isEmpty()
    for _ in range(2):
        LineIndex(spark, folder).add(docs, 0)
    assert LineIndex(spark, folder).common_lines().isEmpty()
    with pytest.raises(ValueError, match="was built with"):
        LineIndex(spark, folder, min_documents=2)
