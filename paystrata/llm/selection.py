"""Select documents using narrow metadata rows, then filter the corpus with minimal shuffling of text.

Each metadata row identifies its document by ``key``, the document's :func:`~paystrata.llm.columns.row_key`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    every,
    expr,
    lit,
    pmod,
    some,
    xxhash64,
)

from paystrata.llm.columns import row_key, row_struct
from paystrata.operators.joins import lookup_join
from paystrata.storage.scratch import materialize

# Maximum Bloom filter size in 64-bit words, to bound the broadcast. False positives are rare up to 30 million keys.
MAX_FILTER_WORDS = 2**22
_KEYS_PER_WORD = _BITS_PER_KEY = 4
_SATURATION_KEYS_PER_WORD = 32


def get_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one row of ``doc_id`` and ``good`` per labelled document, excluding null and conflicting labels."""
    non_null = labels.select(
        col("doc_id").cast("long"), col(label_col).cast("boolean").alias("good")
    ).dropna()
    doc_labels = non_null.groupBy("doc_id").agg(
        every("good").alias("good"), some("good").alias("ever_good")
    )
    return doc_labels.filter("good = ever_good").drop("ever_good")


def mark_survivors(members: DataFrame, group: str, survivor_agg: Column) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to ``members``, which must have ``key`` and ``n_rows`` columns.

    ``survivor_agg`` is an aggregate expression that selects one member's key per group. Partial aggregation
    before the shuffle and salting of large groups in the join keep skewed groups from overloading one task.
    """
    members = materialize(members)
    groups = members.groupBy(group).agg(
        survivor_agg.alias("keeper"), F.sum("n_rows").alias("group_size")
    )
    joined = lookup_join(members, materialize(groups.filter("group_size > 1")), [group])
    survivor = coalesce("keeper", "key")
    return joined.withColumns(
        {
            "keep_id": survivor["doc_id"],
            "group_size": coalesce("group_size", "n_rows"),
            "kept": survivor == col("key"),
        }
    ).drop("keeper")


def with_bloom_filter_flag(
    rows: DataFrame, lookup_keys: DataFrame, key_col: str
) -> DataFrame:
    """Add a ``suspect`` flag for rows whose ``key_col`` may be in ``lookup_keys``, without shuffling ``rows``.

    Uses a size-capped Bloom filter, so there are no false negatives. False positives are rare but increase
    as ``lookup_keys`` exceeds the filter's capacity. If the filter would be saturated, every row is flagged.
    """
    n_keys = lookup_keys.count()
    if n_keys > _SATURATION_KEYS_PER_WORD * MAX_FILTER_WORDS:
        return rows.withColumn("suspect", lit(True))
    word_index = pmod(
        xxhash64(key_col), lit(min(n_keys // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS))
    )
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, hash({seed}, {key_col}) & 63)"
            for seed in range(_BITS_PER_KEY)
        )
    )
    bloom_filter = lookup_keys.groupBy(word_index.alias("word")).agg(
        bit_or(bitmask).alias("bits")
    )
    joined = rows.join(broadcast(bloom_filter), word_index == col("word"), "left")
    return joined.select(
        *rows.columns,
        col("bits").bitwiseAND(bitmask).eqNullSafe(bitmask).alias("suspect"),
    )


def filter_survivors(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each member kept by :func:`mark_survivors`.

    Rows that the Bloom filter does not flag are kept without a shuffle.
    """
    affected_keys = materialize(
        decisions.filter("NOT kept OR n_rows > 1").select("key", "kept")
    )
    rows = with_bloom_filter_flag(
        docs.select(row_key().alias("key"), row_struct()), affected_keys, "key"
    )
    candidates = rows.filter("suspect")
    survivors = rows.filter("NOT suspect").union(
        candidates.join(affected_keys, "key", "left_anti")
    )
    duplicate_keys = affected_keys.filter("kept")
    if not duplicate_keys.isEmpty():
        survivors = survivors.union(
            candidates.join(duplicate_keys, "key", "left_semi").dropDuplicates(["key"])
        )
    return survivors.select("row.*")
