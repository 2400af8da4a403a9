"""Skew-aware joins between a fact table and a dimension table (one row per key) of any size.

Adaptive query execution splits a skewed join only if both sides are plain shuffles, and never splits a
full outer join. Hot keys are therefore salted here: their fact rows are spread across tasks in proportion
to their volume, and only their dimension rows are replicated. Hot keys are detected by sampling, which
does not affect the join result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
)

from paystrata.functions.text import quoted
from paystrata.operators.sizes import is_broadcastable
from paystrata.session import parallelism

_SAMPLE_FRACTION = 0.01


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join on ``keys``, keeping the key columns of ``left``. With ``null_safe``, null matches null."""
    right_aliases = {key: f"_right_{i}" for i, key in enumerate(keys)}
    equality_op = "<=>" if null_safe else "="
    condition = expr(
        " AND ".join(
            f"{quoted(key)} {equality_op} {alias}"
            for key, alias in right_aliases.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    sample_from: DataFrame | None = None,
    unique: bool = False,
) -> DataFrame:
    """Perform a left, inner, left_semi or left_anti join, broadcasting the dimension if it is small enough.

    ``sample_from`` has the same keys as ``facts`` but is cheaper to sample, e.g. the input to an earlier join.
    ``unique`` declares that ``facts`` has no duplicate keys, which skips hot key detection.
    """
    if is_broadcastable(dimension):
        return join_on(facts, broadcast(dimension), keys, how, null_safe)
    num_salts = (
        None
        if unique
        else salts_per_key(facts if sample_from is None else sample_from, keys)
    )
    if num_salts is None:
        return join_on(facts, dimension, keys, how, null_safe)
    return _salted_join(facts, dimension, keys, how, null_safe, num_salts)


def outer_lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    *,
    null_safe: bool = False,
    unique: bool = False,
) -> DataFrame:
    """Perform a full outer join. Key columns come from ``facts``, so they are null for unmatched dimension rows."""
    num_salts = None if unique else salts_per_key(facts, keys)
    if num_salts is None:
        return join_on(facts, dimension, keys, "full", null_safe)
    fact_keys = facts.select(*map(quoted, keys)).distinct()
    unmatched = join_on(dimension, fact_keys, keys, "left_anti", null_safe).drop(*keys)
    joined = _salted_join(facts, dimension, keys, "left", null_safe, num_salts)
    return joined.unionByName(unmatched, allowMissingColumns=True)


def _salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool,
    num_salts: Column,
) -> DataFrame:
    if not null_safe:
        # Rows with a null key never match, and a dimension may have any number of them.
        dimension = dimension.dropna(subset=[quoted(key) for key in keys])
    # Unlike a random salt, the partition id is stable across task retries.
    salted = facts.withColumn("_salt", spark_partition_id() % num_salts)
    replicated = dimension.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return join_on(salted, replicated, [*keys, "_salt"], how, null_safe).drop("_salt")


def salts_per_key(facts: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return the number of salts for each row's key (1 unless hot in ``facts``), or None if no key is hot.

    A key is hot if its rows would fill at least half an average task. There are thus at most two hot keys
    per task, so the number of replicated dimension rows is bounded by cluster parallelism, not data size.
    """
    if is_broadcastable(facts):
        return None
    # The dimension's keys may have wider types, which would hash differently.
    typed_keys = (
        f"try_cast({quoted(key)} AS {facts.schema[key].dataType.simpleString()})"
        for key in keys
    )
    key_hash = f"xxhash64({', '.join(typed_keys)})"
    counts = (
        facts.selectExpr(f"{key_hash} AS key")
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy("key")
        .count()
    )
    estimated_tasks = (
        col("count")
        * parallelism(facts.sparkSession)
        / counts.agg(F.sum("count")).scalar()
    )
    hot_keys = (
        counts.withColumn("tasks", estimated_tasks)
        .filter("count > 1 AND tasks >= 0.5")
        .collect()
    )
    if not hot_keys:
        return None
    hashes_by_salt_count = defaultdict(list)
    for row in hot_keys:
        hashes_by_salt_count[1 << int(4 * row.tasks).bit_length()].append(f"{row.key}L")
    cases = (
        f"WHEN {key_hash} IN ({', '.join(hashes)}) THEN {count}"
        for count, hashes in hashes_by_salt_count.items()
    )
    return expr(f"CASE {' '.join(cases)} ELSE 1 END")
