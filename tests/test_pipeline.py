"""End-to-end pipeline tests for the Python API and the CLI, using synthetic payments."""

from __future__ import annotations

import json

import pytest

from paystrata import cli
from paystrata.pipeline import (
    run_catalog_payments,
    run_order_lines,
    run_payments,
    run_sources,
)
from paystrata.records import PAYMENT_SCHEMA
from paystrata.sources.landing import LandingZone
from paystrata.storage.lakehouse import LAYERS, Lakehouse, LayerNotEmptyError
from tests.support import (
    SimulatedCrash,
    create_bronze_df,
    data_dir,
    create_df,
    has_bloom_filters,
    payment,
    collect_sorted_rows,
    stopping_at,
    stored_files,
    write_files,
)

EXPECTED_GOLD_ROWS = [("food", 12.0, 2, 6.0, None, None, 1)]


def line(transaction_id, amount):
    return (
        json.dumps(
            {
                "transaction_id": transaction_id,
                "user_id": 1,
                "amount": amount,
                "category": "food",
            }
        )
        + "\n"
    )


@pytest.fixture
def zone(tmp_path):
    files = {
        "1/a.json": line("a", 1) + line("b", 7) + "cut off {",
        "2/b.json": line("a", 5) + line("c", -1),
    }
    return LandingZone(
        "orders", write_files(tmp_path / "landing", files), schema=PAYMENT_SCHEMA
    )


@pytest.fixture
def command(spark, capsys):
    """Provide a helper that runs a CLI command, asserts that it succeeds and returns its stdout."""

    def run(*args):
        assert cli.main(args) == 0
        return capsys.readouterr().out

    return run


def get_table_versions(lake):
    return {
        (layer, name): lake.table(layer, name).version()
        for layer in LAYERS
        for name in lake.entities(layer)
    }


def test_payments_pipeline_is_idempotent(lake, zone):
    assert collect_sorted_rows(run_payments(lake, zone)) == EXPECTED_GOLD_ROWS
    first_run_versions = get_table_versions(lake)
    assert collect_sorted_rows(run_payments(lake, zone)) == EXPECTED_GOLD_ROWS
    assert get_table_versions(lake) == first_run_versions


@pytest.mark.parametrize(
    "table", [("bronze", "orders"), ("silver", "orders"), ("gold", "category_metrics")]
)
def test_pipeline_recovers_after_crash(spark, lake, zone, table):
    with stopping_at(lake.table(*table)), pytest.raises(SimulatedCrash):
        run_payments(lake, zone)
    assert (
        collect_sorted_rows(run_payments(Lakehouse(spark, lake.root), zone))
        == EXPECTED_GOLD_ROWS
    )
    assert [lake.row_count(*name) for name in get_table_versions(lake)] == [5, 2, 1, 1]


def test_order_lines_pipeline_is_noop_without_new_rows(lake, command):
    input_dir = data_dir("sf0.001")
    for layer, entity in (
        ("bronze", "order_lines"),
        ("silver", "order_lines"),
        ("bronze", "products"),
    ):
        command(
            "adopt", lake.root, layer, entity, f"{input_dir}/{layer}_{entity}.parquet"
        )
    command("silver", lake.root, "products")
    revenue = collect_sorted_rows(run_order_lines(lake))
    first_run_versions = get_table_versions(lake)
    assert collect_sorted_rows(run_order_lines(lake)) == revenue
    assert "units_sold" in command("gold", lake.root, "daily_revenue")
    assert get_table_versions(lake) == first_run_versions


def test_cli_loads_files_through_gold_and_resets_layers(lake, zone, command):
    output = command(
        "bronze", lake.root, "orders", zone.folder, "--schema=payment", "--mode=stream"
    )
    assert output == "5 rows written\n"
    assert "quarantined=1, inserted=2" in command("silver", lake.root, "orders")
    assert "food" in command("gold", lake.root, "category_metrics")
    command("cluster", lake.root, "silver", "orders", "category")
    assert has_bloom_filters(lake.silver("orders"), "transaction_id")
    assert command("compact", lake.root, "silver", "orders") == "0 files replaced\n"
    assert "12.0" in command(
        "sql", lake.root, "SELECT sum(amount) FROM lake_silver.orders"
    )
    command("truncate", lake.root, "bronze", "orders")
    command("drop", lake.root, "gold", "category_metrics")
    table_listing = command("tables", lake.root).splitlines()
    assert table_listing == [
        "bronze.orders: 0 rows",
        "silver.orders: 2 rows",
        "silver.orders_quarantine: 1 rows",
    ]


def test_critical_rule_failure_sets_exit_code_until_overridden(
    lake, zone, tmp_path, command
):
    write_files(tmp_path / "landing", {"3/c.json": line(None, 1)})
    assert cli.main(["run", lake.root, zone.folder]) == cli.EXIT_HALTED
    assert not lake.silver("orders").exists()
    command("silver", lake.root, "orders", "--no-halt")
    command("run", lake.root, zone.folder)
    assert (
        collect_sorted_rows(lake.gold("category_metrics").read()) == EXPECTED_GOLD_ROWS
    )


def test_cli_lists_and_runs_plans(spark, tmp_path, command):
    assert "quality_report: Evaluate the payment rules" in command("plans")
    command(
        "plan",
        "quality_report",
        data_dir("sf0.001"),
        "--output",
        str(tmp_path / "report"),
    )
    assert spark.read.parquet(str(tmp_path / "report")).count() == 3


def test_cli_writes_are_visible_to_spark_sql(spark, lake, zone, tmp_path, command):
    for amount in (20, 30):
        write_files(tmp_path / "landing", {f"3/{amount}.json": line("a", amount)})
        command(
            "bronze",
            lake.root,
            "orders",
            zone.folder,
            "--schema=payment",
            "--name=shop",
        )
        command("silver", lake.root, "orders", "--name=shop")
        assert collect_sorted_rows(
            spark.sql("SELECT sum(amount) FROM shop_silver.orders")
        ) == [(7 + amount,)]
    command(
        "sql",
        lake.root,
        "SELECT * FROM range(99)",
        "--name=shop",
        "--output",
        str(tmp_path / "all"),
    )
    assert spark.read.parquet(str(tmp_path / "all")).count() == 99
    assert "/silver/orders/data/" in command(
        "teardown", lake.root, "silver", "--name=shop"
    )
    assert (
        not spark.catalog.databaseExists("shop_silver")
        and spark.table("shop_bronze.orders").count() == 7
    )


def test_partitioned_catalog_table_is_read_in_place(spark, lake):
    for day, amount in (("2025-07-01", 5.0), ("2025-07-02", 7.0)):
        df = create_bronze_df(spark, [payment(day, day, amount=amount)]).selectExpr(
            "*", f"DATE '{day}' AS day"
        )
        df.write.partitionBy("day").mode("append").saveAsTable("raw_payments")
        run_catalog_payments(
            lake, "raw_payments", "default.payments", "default.metrics"
        )
    assert collect_sorted_rows(
        spark.sql("SELECT total_revenue, (SELECT count(*) FROM payments) FROM metrics")
    ) == [(12.0, 2)]
    assert lake.entities("bronze") == [] and collect_sorted_rows(
        lake.control("orders_runs").read(), "rows_read"
    ) == [(1,), (1,)]


def test_halted_source_does_not_block_other_sources(lake, zone, tmp_path):
    tills_zone = LandingZone(
        "tills",
        write_files(tmp_path / "tills", {"a.csv": "amount\n5"}),
        "csv",
        PAYMENT_SCHEMA,
    )
    runs = run_sources(lake, [tills_zone, zone])
    assert (runs["tills"].halted, runs["orders"].inserted) == (True, 2)
    assert (
        run_sources(lake, [tills_zone, zone])["orders"].rows_read == 0
        and lake.row_count("bronze", "tills") == 1
    )


def test_teardown_logs_and_deletes_owned_tables_and_rejects_unowned_tables(spark):
    lake = Lakehouse.scratch(spark, in_catalog=True)
    lake.gold("numbers").overwrite(spark.range(3))
    spark.sql(f"CREATE VIEW {lake.sql_name('gold', 'theirs')} AS SELECT 1 AS one")
    with pytest.raises(LayerNotEmptyError, match="theirs"):
        lake.tear_down("gold")
    spark.sql(f"DROP VIEW {lake.sql_name('gold', 'theirs')}")
    assert lake.tear_down("gold") == lake.tear_down("gold") == []
    assert collect_sorted_rows(lake.control("dropped").read()) == [
        ("gold", "numbers", 3)
    ]
    assert not stored_files(lake.gold("numbers"))


def test_compact_command_adds_bloom_filters_to_silver_files(spark, lake, command):
    table = lake.silver("orders")
    for key in "ab":
        table.append(create_df(spark, [(key,)], "transaction_id string"))
    assert not has_bloom_filters(table, "transaction_id")
    command("compact", lake.root, "silver", "orders")
    assert has_bloom_filters(table, "transaction_id") and collect_sorted_rows(
        table.read()
    ) == [("a",), ("b",)]
