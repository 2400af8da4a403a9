from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import lag, spark_partition_id, struct

from paystrata.operators.casting import cast_columns, failed_casts
from paystrata.operators.components import connected_components
from paystrata.operators.dedup import keep_latest
from paystrata.operators.joins import (
    join_on,
    lookup_join,
    outer_lookup_join,
    salts_per_key,
)
from paystrata.operators.ordered import compute_value_ranks, with_previous
from paystrata.operators.trimming import trim_outliers
from paystrata.session import session_settings
from tests.support import (
    assert_same_rows,
    create_df,
    physical_plan,
    collect_sorted_rows,
)

HIGH_PARALLELISM_CONF = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Create a skewed DataFrame where a third of the rows have key 7 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 != 1 THEN id % 5000 END AS key"
    return spark.range(0, 12_000, numPartitions=24).selectExpr("id", key_expr)


@pytest.fixture
def dimension(spark):
    return spark.range(1, 9000, 2).selectExpr("nullif(id, 1) AS key", "-id AS detail")


def largest_task_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_keep_latest_breaks_ties_deterministically(spark):
    rows = [(None, 1, "x"), (None, 2, "a"), ("K", 0, "")]
    rows += [("k", None, "z"), ("k", 3, None), ("k", 3, "b"), ("k", 3, "b")]
    for ordered_rows in (rows, rows[::-1]):
        df = create_df(spark, ordered_rows, "key string, seen int, value string")
        deduplicated = keep_latest(df, ["key"], ["seen"], count_as="copies")
        assert collect_sorted_rows(deduplicated) == [
            (None, 2, "a", 2),
            ("K", 0, "", 1),
            ("k", 3, "b", 4),
        ]


def test_keep_latest_preserves_non_orderable_columns(spark):
    df = spark.range(3).selectExpr(
        "1 AS `a.key`", "id AS seen", "map('n', id) AS details"
    )
    assert [tuple(row) for row in keep_latest(df, ["a.key"], ["seen"]).collect()] == [
        (1, 2, {"n": 2})
    ]


def test_casts_report_failed_columns_without_raising(spark):
    df = create_df(
        spark, [(" 7 ", 2**40), ("x", 1), (None, None)], "units string, size bigint"
    )
    types = {"size": "int", "units": "int", "absent": "date"}
    assert collect_sorted_rows(cast_columns(df, types, "failed")) == [
        (None, None, None),
        (None, 1, "units"),
        (7, None, "size"),
    ]
    assert collect_sorted_rows(failed_casts(df, types, "failed")) == [
        (" 7 ", 2**40, "size"),
        ("x", 1, "units"),
    ]


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti", "full"])
def test_salted_joins_match_unsalted_joins(
    nothing_is_small, skewed, dimension, how, null_safe
):
    if how == "full":
        joined = outer_lookup_join(skewed, dimension, ["key"], null_safe=null_safe)
    else:
        joined = lookup_join(skewed, dimension, ["key"], how, null_safe=null_safe)
    assert "_salt" in physical_plan(joined) and "Broadcast" not in physical_plan(joined)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        join_on(skewed, dimension, ["key"], how, null_safe)
    )


def test_lookup_distributes_hot_key_across_tasks(
    spark, nothing_is_small, skewed, dimension
):
    with session_settings(spark, HIGH_PARALLELISM_CONF):
        assert largest_task_share(join_on(skewed, dimension, ["key"], "left")) > 1 / 3
        assert largest_task_share(lookup_join(skewed, dimension, ["key"])) < 1 / 6


def test_lookup_broadcasts_a_small_dimension(skewed, dimension):
    assert "BroadcastHashJoin" in physical_plan(lookup_join(skewed, dimension, ["key"]))


def test_uniform_keys_are_not_salted(nothing_is_small, skewed):
    assert salts_per_key(skewed, ["id"]) is None


@pytest.mark.parametrize("blocks", [1, 7, 500])
def test_with_previous_matches_window_lag(skewed, blocks):
    expected = skewed.withColumn(
        "previous", lag(struct("id")).over(Window.partitionBy("key").orderBy("id"))
    )
    assert collect_sorted_rows(
        with_previous(skewed, ["key"], ["id"], ["id"], blocks)
    ) == collect_sorted_rows(expected)


def test_with_previous_distributes_hot_key_across_tasks(spark, skewed):
    with session_settings(spark, HIGH_PARALLELISM_CONF):
        lagged = with_previous(skewed, ["key"], ["id"], ["id"]).filter(
            "coalesce(previous.id, 0) >= 0"
        )
        assert largest_task_share(lagged) < 1 / 6


def test_ranks_are_cumulative_across_blocks(spark):
    values = [-(2**40), -1, 0, 0, 65_535, 65_536, 65_536, 2**50]
    df = create_df(
        spark,
        [(key, value) for key in ("a", None) for value in [*values, None]],
        "key string, value bigint",
    )
    expected = [
        (value, values.count(value), values.index(value), len(values))
        for value in set(values)
    ]
    ranked = compute_value_ranks(df, ["key"], "value").dropna(subset="value")
    assert_same_rows(
        collect_sorted_rows(ranked),
        [(key, *row) for key in ("a", None) for row in expected],
    )


@pytest.mark.parametrize("max_edges_in_task", [8, 10_000])
def test_connected_components_of_chain_and_star_graphs(spark, max_edges_in_task):
    nodes = random.Random(3).sample(range(-(2**40), 2**40), 160)
    chain, star = nodes[:100], nodes[100:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        (5, 5),
        (chain[1], chain[0]),
    ]
    result = connected_components(
        create_df(spark, edges, "a bigint, b bigint"), max_edges_in_task
    )
    assert collect_sorted_rows(result) == sorted(
        (node, min(component))
        for component in (chain, star)
        for node in component
        if node != min(component)
    )


@pytest.mark.parametrize("max_values_in_task", [2, 1000])
def test_single_task_and_distributed_trimming_match_brute_force(
    spark, max_values_in_task
):
    def compute_expected_stats(values):
        remaining, iterations = values, 0
        while True:
            mean = statistics.fmean(remaining)
            inliers = [
                value
                for value in remaining
                if abs(value - mean) <= 3 * statistics.pstdev(remaining) + 0.005
            ]
            if inliers == remaining:
                return (
                    iterations,
                    len(remaining),
                    len(values) - len(remaining),
                    mean,
                    min(remaining),
                    max(remaining),
                )
            remaining, iterations = inliers, iterations + 1

    groups = {
        None: [1.0, 2.0, 3.0] * 10 + [50.0, -1e4, 1e7],
        "equal": [0.1] * 5,
        "shrinks": [1.0, 2.0] * 10 + [99.0],
    }
    df = create_df(
        spark,
        [(key, value) for key in groups for value in [*groups[key], None]],
        "key string, value double",
    )
    trimmed = trim_outliers(df, "key", "value", 3, 0.005, max_values_in_task)
    assert_same_rows(
        collect_sorted_rows(trimmed),
        [(key, *compute_expected_stats(values)) for key, values in groups.items()],
    )
