from __future__ import annotations

import random

import pytest

from paystrata.operators.layout import needs_repartition
from paystrata.operators.merge import (
    DuplicateKeyError,
    MergeCondition,
    merge_into,
    prepare_merge,
)
from paystrata.operators.sieve import sieve_of
from paystrata.session import session_settings
from paystrata.silver.changes import UntrackedChangeError, publish_change_feed
from paystrata.storage.files import ConcurrentWriteError
from paystrata.storage.table import Table
from tests.support import (
    assert_same_rows,
    measure_shuffle_bytes,
    data_files,
    create_df,
    collect_sorted_rows,
    stored_files,
)

SCHEMA = "key int, value string"
BY_KEY = MergeCondition(["key"])
BY_STORED_VALUE = MergeCondition(["key"], compare=["value"])
WIDE_ROW_BYTES = 512
LOW_BROADCAST_THRESHOLD_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "16k"}


@pytest.fixture
def table(spark, lake):
    """Create a table with two data directories."""
    table = lake.silver("things")
    for rows in ([(1, "a"), (2, "b"), (2, "B"), (None, "n")], [(3, "c"), (4, None)]):
        table.append(create_df(spark, rows, SCHEMA).coalesce(1))
    return table


@pytest.mark.parametrize("matching", [BY_KEY, BY_STORED_VALUE])
def test_merge_reports_every_action_type(spark, any_size, table, matching):
    merge = merge_into(
        table,
        create_df(spark, [(2, "b"), (4, None), (5, "e"), (None, "n")], SCHEMA),
        matching,
    )
    assert collect_sorted_rows(merge.rows()) == [
        (None, "n", "insert"),
        (None, "n", "kept"),
        (1, "a", "kept"),
        (2, "b", "unchanged"),
        (2, "b", "update"),
        (3, "c", "kept"),
        (4, None, "unchanged"),
        (5, "e", "insert"),
    ]
    assert (merge.inserted, merge.updated, merge.unchanged) == (2, 1, 2)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        merge.rows(), "key", "value"
    )


@pytest.mark.parametrize("matching", [BY_KEY, BY_STORED_VALUE])
def test_merge_is_idempotent(spark, any_size, table, matching):
    source = create_df(spark, [(1, "new"), (3, "c"), (9, "i")], SCHEMA)
    merge_into(table, source, matching)
    version = table.version()
    files = stored_files(table)
    second_merge = merge_into(table, source, matching)
    assert (second_merge.inserted, second_merge.updated, second_merge.unchanged) == (
        0,
        0,
        3,
    )
    assert table.version() == version and stored_files(table) == files


@pytest.mark.parametrize(
    "matching",
    [
        BY_KEY,
        BY_STORED_VALUE,
        MergeCondition(["key"], ["value", "day"], only_newer=True),
    ],
)
def test_merge_rewrites_only_updated_partitions(spark, any_size, lake, matching):
    def merge_and_get_retained_partitions(source_rows):
        files_before = data_files(table)
        merge_into(table, create_df(spark, source_rows, f"{SCHEMA}, day int"), matching)
        return sorted(
            {int(file.split("day=")[1][0]) for file in files_before & data_files(table)}
        )

    table = lake.silver("daily")
    table.overwrite(
        create_df(
            spark,
            [(1, "a", 1), (2, "b", 2), (3, "c", 3), (4, "d", 3)],
            f"{SCHEMA}, day int",
        ),
        ["day"],
    )
    assert merge_and_get_retained_partitions([(1, "a", 1), (5, "e", 2)]) == [1, 2, 3]
    assert merge_and_get_retained_partitions([(1, "a", 1), (3, "new", 4)]) == [1, 2]
    assert collect_sorted_rows(table.read()) == [
        (1, "a", 1),
        (2, "b", 2),
        (3, "new", 4),
        (4, "d", 3),
        (5, "e", 2),
    ]


def test_successive_merges_match_dict_upserts(spark, any_size, lake):
    table = lake.silver("things")
    expected = {}
    rng = random.Random(5)
    for _ in range(4):
        source = {
            rng.choice([None, *range(12)]): rng.choice(["a", "b", None])
            for _ in range(8)
        }
        merge_into(
            table,
            create_df(spark, source.items(), SCHEMA),
            MergeCondition(["key"], ["value"], null_safe=True),
        )
        expected |= source
        assert_same_rows(collect_sorted_rows(table.read()), expected.items())


def test_merge_updates_all_target_rows_for_hot_key(spark, any_size, lake):
    table = lake.silver("things")
    table.overwrite(
        spark.range(6000).selectExpr(
            "INT(IF(id % 3 = 0, 0, id)) AS key", "'old' AS value"
        )
    )
    merge = merge_into(
        table, create_df(spark, [(0, "new"), (-1, "new")], SCHEMA), BY_KEY
    )
    assert (merge.inserted, merge.updated) == (1, 2000)
    assert collect_sorted_rows(table.read().groupBy("value").count()) == [
        ("new", 2001),
        ("old", 4000),
    ]


def test_merge_rejects_multiple_source_rows_matching_one_target_row(spark, table):
    version = table.version()
    with pytest.raises(
        DuplicateKeyError, match="2 source rows match the target key key=3"
    ):
        merge_into(
            table, create_df(spark, [(3, "x"), (3, "x"), (7, "y")], SCHEMA), BY_KEY
        )
    assert table.version() == version
    assert (
        merge_into(
            table,
            create_df(spark, [(7, "x"), (7, "y"), (None, "x"), (None, "x")], SCHEMA),
            BY_KEY,
        ).inserted
        == 4
    )


def test_only_newer_skips_stale_source_rows(spark, any_size, table):
    source = create_df(spark, [(1, "A"), (3, "d"), (4, "")], SCHEMA)
    merge_into(table, source, MergeCondition(["key"], ["value"], only_newer=True))
    assert collect_sorted_rows(table.read().filter("key != 2")) == [
        (1, "a"),
        (3, "d"),
        (4, ""),
    ]


def test_schema_evolution_is_published_atomically_with_data(spark, any_size, table):
    merge = prepare_merge(
        table, create_df(spark, [(1, "a", "web")], f"{SCHEMA}, channel string"), BY_KEY
    )
    assert table.read().columns == ["key", "value"]
    merge.publish()
    assert collect_sorted_rows(table.read().filter("key IN (1, 3)")) == [
        (1, "a", "web"),
        (3, "c", None),
    ]


def test_unpublished_merge_is_invisible_and_conflicts_with_later_commit(spark, table):
    rows_before = collect_sorted_rows(table.read())
    source = create_df(spark, [(8, "h")], SCHEMA)
    pending_merge = prepare_merge(table, source, BY_KEY)
    reopened_table = Table(spark, table.path)
    assert collect_sorted_rows(reopened_table.read()) == rows_before
    merge_into(reopened_table, source, BY_KEY)
    with pytest.raises(ConcurrentWriteError):
        pending_merge.publish()
    assert collect_sorted_rows(table.read()) == [*rows_before, (8, "h")]


def test_change_feed_catches_up_without_duplicates(spark, any_size, lake, table):
    feed = lake.silver("changes")
    for source in ([(1, None), (3, "c")], [(9, "i")], [(9, "i")]):
        merge_into(table, create_df(spark, source, SCHEMA), BY_KEY, track_changes=True)
    assert [publish_change_feed(table, feed), publish_change_feed(table, feed)] == [
        3,
        0,
    ]
    assert collect_sorted_rows(feed.read()) == [
        ("insert", 9, "i", None, 4),
        ("update_after", 1, None, "value", 3),
        ("update_before", 1, "a", "value", 3),
    ]


@pytest.mark.parametrize(
    "change", [lambda table, df: merge_into(table, df, BY_KEY), Table.append]
)
def test_change_feed_raises_on_untracked_change(spark, lake, table, change):
    feed = lake.silver("changes")
    merge_into(table, create_df(spark, [(7, "g")], SCHEMA), BY_KEY, track_changes=True)
    change(table, create_df(spark, [(8, "h")], SCHEMA))
    merge_into(table, create_df(spark, [(9, "i")], SCHEMA), BY_KEY, track_changes=True)
    with pytest.raises(UntrackedChangeError):
        publish_change_feed(table, feed)
    assert publish_change_feed(table, feed, skip_through=4) == 1


def wide_rows(spark, start, end, version="1"):
    """Generate rows ordered by day, with synthetic text that resists shuffle compression."""
    value = " || ".join(f"sha2(concat(id, '{suffix}'), 512)" for suffix in "abcd")
    columns = (
        "id AS key",
        f"{version} AS version",
        f"{value} AS value",
        "INT(id div 4000) AS day",
    )
    return spark.range(start, end, numPartitions=2).selectExpr(*columns)


@pytest.mark.parametrize("stored_by", [[], ["day"]], ids=["first merge", "later merge"])
def test_unmatched_rows_are_not_shuffled(spark, lake, tmp_path, stored_by):
    def run_merge():
        merge = merge_into(
            table, source, condition, unique_source=True, partition_by=["day"]
        )
        assert (merge.inserted, merge.updated, merge.unchanged) == (8000, 100, 100)

    table = lake.silver("wide")
    condition = MergeCondition(
        ["key"], ["version", "value"], only_newer=True, unique=True
    )
    table.overwrite(wide_rows(spark, 0, 8000), stored_by)
    source = wide_rows(spark, 7800, 16_000, "INT(1 + id % 2)")
    with session_settings(spark, LOW_BROADCAST_THRESHOLD_SETTINGS):
        assert (
            measure_shuffle_bytes(spark, tmp_path / "log", run_merge)
            < 16_000 * WIDE_ROW_BYTES / 3
        )
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        wide_rows(spark, 0, 7800).union(source)
    )


def test_unchanged_rows_are_not_shuffled(spark, lake, tmp_path):
    def run_merge():
        merge = merge_into(
            table, source, MergeCondition(["key"], unique=True), unique_source=True
        )
        assert (merge.inserted, merge.updated, merge.unchanged) == (50, 80, 7920)

    table = lake.silver("wide")
    source = wide_rows(spark, 0, 8050, "IF(id % 100 = 0, 2, 1)")
    table.overwrite(wide_rows(spark, 0, 8000), ["day"])
    with session_settings(spark, LOW_BROADCAST_THRESHOLD_SETTINGS):
        assert (
            measure_shuffle_bytes(spark, tmp_path / "log", run_merge)
            < 8000 * WIDE_ROW_BYTES / 3
        )
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(source)


@pytest.mark.parametrize("stored_by", [[], ["day"]], ids=["first merge", "later merge"])
def test_rows_are_not_shuffled_when_source_exceeds_key_filter_capacity(
    spark, lake, tmp_path, stored_by
):
    def run_merge():
        merge = merge_into(
            table,
            source,
            MergeCondition(["key"], unique=True),
            unique_source=True,
            partition_by=["day"],
        )
        assert (merge.inserted, merge.updated, merge.unchanged) == (8000, 100, 100)

    table = lake.silver("wide")
    source = wide_rows(spark, 7800, 16_000, "INT(1 + id % 2)")
    table.overwrite(wide_rows(spark, 0, 8000), stored_by)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "512"}):
        assert (
            measure_shuffle_bytes(spark, tmp_path / "log", run_merge)
            < 16_000 * WIDE_ROW_BYTES / 5
        )
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        wide_rows(spark, 0, 7800).union(source)
    )


def test_inserts_from_many_small_tasks_write_few_files_without_shuffle(
    spark, lake, tmp_path
):
    def run_merge():
        assert (
            merge_into(
                table, source, MergeCondition(["key"], unique=True), unique_source=True
            ).inserted
            == 40_000
        )

    table = lake.silver("wide")
    table.overwrite(wide_rows(spark, 0, 10), ["day"])
    files_before = data_files(table)
    columns = (
        "id AS key",
        "1 AS version",
        "sha2(STRING(id), 512) AS value",
        "INT(id % 2) AS day",
    )
    source = spark.range(10, 40_010, numPartitions=20).selectExpr(*columns)
    with session_settings(spark, LOW_BROADCAST_THRESHOLD_SETTINGS):
        assert (
            measure_shuffle_bytes(spark, tmp_path / "log", run_merge) < 40_000 * 128 / 3
        )
    assert len(data_files(table) - files_before) <= 8
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        wide_rows(spark, 0, 10).union(source)
    )


def test_key_filter_has_no_false_negatives_for_shared_keys(spark, any_size):
    df = spark.range(2000).selectExpr(
        "nullif(id, 0) AS `a.key`", "STRING(nullif(id % 3, 0)) AS other", "id"
    )
    with sieve_of(
        df.filter("id % 2 = 0"),
        ["a.key", "other"],
        also_in=df.union(df).filter("id % 5 = 0"),
    ) as key_filter:
        candidates = collect_sorted_rows(key_filter.passed(df), "id")
        excluded = collect_sorted_rows(key_filter.held_back(df), "id")
    assert sorted(candidates + excluded) == collect_sorted_rows(df, "id") and all(
        row_id % 10 for (row_id,) in excluded
    )


def test_key_filter_has_no_false_negatives_at_any_saturation(spark, any_size):
    df = spark.range(2000).selectExpr(
        "nullif(id, 0) AS `a.key`", "STRING(nullif(id % 3, 0)) AS other", "id"
    )
    with sieve_of(df.filter("id % 10 = 0"), ["a.key", "other"]) as key_filter:
        candidates = collect_sorted_rows(key_filter.passed(df), "id")
        excluded = collect_sorted_rows(key_filter.held_back(df), "id")
    assert sorted(candidates + excluded) == collect_sorted_rows(df, "id") and all(
        row_id % 10 for (row_id,) in excluded
    )


def test_needs_repartition_when_every_task_spans_all_partitions(
    spark, nothing_is_small
):
    df = spark.range(0, 600, numPartitions=6).selectExpr(
        "id % 10 AS mixed", "id div 60 AS ordered"
    )
    assert needs_repartition(df, ["mixed"]) and not needs_repartition(df, ["ordered"])
