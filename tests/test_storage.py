from __future__ import annotations

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from paystrata.functions.text import is_one_of
from paystrata.operators.layout import compact, replace_where
from paystrata.storage.lakehouse import Lakehouse, LayerNotEmptyError
from paystrata.storage.scratch import shared_folder, materialize
from paystrata.storage.table import ProgressMarker, MissingTableError, Table
from tests.support import data_files, create_df, collect_sorted_rows, stored_files

MONDAY = date(2025, 6, 2)
TUESDAY = date(2025, 6, 3)
DAILY_SCHEMA = "day date, value int"


@pytest.fixture
def table(lake):
    return lake.bronze("things")


@pytest.fixture
def named_lake(spark):
    return Lakehouse.scratch(spark, in_catalog=True)


def test_append_evolves_schema_and_overwrite_replaces_it(spark, table):
    assert table.append(create_df(spark, [(1,)], "a int")) == 1
    assert table.append(create_df(spark, [("x", 2), ("y", 3)], "b string, a int")) == 2
    assert collect_sorted_rows(Table(spark, table.path).read()) == [
        (1, None),
        (2, "x"),
        (3, "y"),
    ]
    with pytest.raises(TypeError, match="stored as int"):
        table.append(create_df(spark, [("4",)], "a string"))
    table.overwrite(create_df(spark, [(True,)], "c boolean"))
    assert table.read().dtypes == [("c", "boolean")]


def test_reads_have_snapshot_isolation(spark, table):
    table.overwrite(spark.range(2))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.selectExpr("id + 10 AS id"))
    assert (
        collect_sorted_rows(snapshot_df)
        == collect_sorted_rows(table.read(table.version(1)))
        == [(0,), (1,)]
    )
    assert collect_sorted_rows(table.read()) == [(10,), (11,)]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.overwrite(spark.range(2))
    with pytest.raises(Exception, match="made to fail"):
        table.overwrite(
            spark.range(100).selectExpr(
                "IF(id < 99, id, raise_error('made to fail')) AS id"
            )
        )
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_append_with_progress_marker_is_idempotent(spark, table):
    first_marker = ProgressMarker("stream", 0)
    second_marker = ProgressMarker("stream", 1)
    rows_written = [
        table.append(spark.range(size), mark=marker)
        for size, marker in ((1, first_marker), (2, second_marker), (3, second_marker))
    ]
    assert rows_written == [1, 2, 0]
    compact(table)
    assert [
        table.read_marked(marker).count() for marker in (first_marker, second_marker)
    ] == [1, 2]


def test_truncate_preserves_schema_and_drop_removes_table(spark, table):
    table.drop()
    with pytest.raises(MissingTableError):
        table.truncate()
    table.overwrite(spark.range(2))
    table.truncate()
    assert table.read().dtypes == [("id", "bigint")] and table.read().isEmpty()
    table.drop()
    with pytest.raises(MissingTableError):
        table.read()


@pytest.mark.parametrize("partition_by", [[], ["day"]])
def test_adopted_source_files_are_not_modified(spark, table, tmp_path, partition_by):
    source_dir = tmp_path / "source"
    create_df(spark, [(MONDAY, 1), (TUESDAY, 2)], DAILY_SCHEMA).write.partitionBy(
        *partition_by
    ).parquet(str(source_dir))
    files_before = sorted(source_dir.rglob("*"))
    table.adopt(str(source_dir))
    replace_where(
        table, col("value") == 1, create_df(spark, [(MONDAY, 3)], DAILY_SCHEMA)
    )
    assert collect_sorted_rows(table.read(), "day", "value") == [
        (MONDAY, 3),
        (TUESDAY, 2),
    ]
    table.drop()
    assert sorted(source_dir.rglob("*")) == files_before


def test_replace_where_does_not_rewrite_other_partitions(spark, table):
    table.overwrite(
        create_df(spark, [(MONDAY, 1), (TUESDAY, 2), (None, 3)], DAILY_SCHEMA), ["day"]
    )
    files_before = data_files(table)
    replace_where(
        table,
        is_one_of("day", [MONDAY, None]),
        create_df(spark, [(None, 30)], DAILY_SCHEMA),
    )
    assert collect_sorted_rows(table.read()) == [(None, 30), (TUESDAY, 2)]
    [unchanged_file] = files_before & data_files(table)
    assert f"day={TUESDAY}" in unchanged_file


def test_replace_where_preserves_unmatched_rows_in_same_file(spark, table):
    table.overwrite(
        create_df(spark, [(MONDAY, 1), (TUESDAY, 2), (None, 3)], DAILY_SCHEMA).coalesce(
            1
        )
    )
    replace_where(table, col("day") == MONDAY, create_df(spark, [], DAILY_SCHEMA))
    assert collect_sorted_rows(table.read()) == [(None, 3), (TUESDAY, 2)]


def test_compaction_merges_small_files_and_is_idempotent(spark, table):
    for rows in (
        [(MONDAY, 1), (None, 1), (TUESDAY, 1)],
        [(MONDAY, 1), (None, 2)],
        [(MONDAY, 3)],
    ):
        table.append(create_df(spark, rows, DAILY_SCHEMA), ["day"])
    rows = collect_sorted_rows(table.read())
    files_before = data_files(table)
    assert compact(table, target_bytes=100) == 0
    assert compact(table) == 5
    version = table.version()
    assert collect_sorted_rows(table.read()) == rows
    assert len(data_files(table)) == 3 and len(files_before & data_files(table)) == 1
    assert compact(table) == 0 and table.version() == version


def test_sql_reads_latest_table_version(spark, named_lake):
    table = named_lake.gold("daily")
    table_name = named_lake.sql_name("gold", "daily")
    table.append(create_df(spark, [(MONDAY, 1)], DAILY_SCHEMA), ["day"])
    table.append(create_df(spark, [(None, 2, "x")], f"{DAILY_SCHEMA}, note string"))
    table.append(create_df(spark, [(TUESDAY, 3)], DAILY_SCHEMA))
    assert collect_sorted_rows(spark.sql(f"SELECT * FROM {table_name}")) == [
        (None, 2, "x"),
        (MONDAY, 1, None),
        (TUESDAY, 3, None),
    ]
    table.truncate()
    assert collect_sorted_rows(spark.sql(f"SELECT count(note) FROM {table_name}")) == [
        (0,)
    ]
    table.drop()
    assert (
        not spark.catalog.tableExists(table_name)
        and named_lake.row_count("gold", "daily") is None
    )


def test_namespace_setup_and_drop_are_idempotent_and_preserve_tables(spark, named_lake):
    named_lake.drop_namespace("gold")
    named_lake.set_up()
    named_lake.gold("daily").overwrite(spark.range(1))
    named_lake.set_up()
    with pytest.raises(LayerNotEmptyError, match="daily"):
        named_lake.drop_namespace("gold")
    named_lake.gold("daily").drop()
    named_lake.drop_namespace("gold")
    assert not spark.catalog.databaseExists(named_lake.namespace("gold"))
    assert named_lake.entities("gold") == []


def test_rejects_path_traversal_and_unknown_layers(lake):
    with pytest.raises(ValueError):
        lake.silver("../elsewhere")
    with pytest.raises(ValueError):
        lake.table("platinum", "orders")


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_purge_deletes_only_unreferenced_directories_written_by_current_run(
    spark, table
):
    table.overwrite(
        create_df(spark, [(MONDAY, 1), (TUESDAY, 2)], DAILY_SCHEMA), ["day"]
    )
    assert table.purge() == [] and len(stored_files(table)) == 2
    replace_where(
        table, col("day") == MONDAY, create_df(spark, [(MONDAY, 3)], DAILY_SCHEMA)
    )
    [other_run_dir] = Table(spark, table.path).purge()
    assert other_run_dir.endswith(f"day={MONDAY}") and len(stored_files(table)) == 3
    assert table.purge() == [] and len(stored_files(table)) == 2
    assert collect_sorted_rows(table.read()) == [(MONDAY, 3), (TUESDAY, 2)]


def test_column_named_write_preserves_values(spark, named_lake):
    table = named_lake.bronze("daily")
    table_name = named_lake.sql_name("bronze", "daily")
    table.append(create_df(spark, [(MONDAY, 1)], DAILY_SCHEMA), ["day"])
    table.append(
        create_df(spark, [(MONDAY, 2, "yes")], f"{DAILY_SCHEMA}, write string")
    )
    for replaced_files in (2, 0):
        assert (
            collect_sorted_rows(table.read())
            == collect_sorted_rows(spark.table(table_name))
            == [(MONDAY, 1, None), (MONDAY, 2, "yes")]
        )
        assert compact(table) == replaced_files


def test_compaction_splits_large_partition_into_multiple_files_and_is_idempotent(
    spark, table
):
    df = spark.range(0, 60_000, numPartitions=30).selectExpr(
        "1 AS day", "sha2(STRING(id), 256) AS text"
    )
    table.append(df, ["day"])
    assert compact(table, target_bytes=300_000) == 30
    assert 1 < len(data_files(table)) < 15 and table.read().count() == 60_000
    assert compact(table, target_bytes=300_000) == compact(table) == 0
