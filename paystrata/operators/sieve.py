"""Pre-filter rows against a large key set without shuffling them.

The keys are hashed into a Bloom filter, stored as a table of 64-bit words that is small enough to broadcast.
Its false positive rate grows as it fills up, so rows that pass still need an exact join.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from paystrata.functions.text import quoted
from paystrata.operators.sizes import get_broadcast_threshold
from paystrata.storage.scratch import cached

_BYTES_PER_WORD = 8
_KEYS_PER_WORD = 8
_BITS_PER_KEY = 3


@dataclass(frozen=True)
class BloomKeyFilter:
    """A Bloom filter on key columns, whose types must match those it was built from. Without ``words``, all rows pass."""

    words: DataFrame | None = None
    is_hit: Column | None = None

    def passed(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the key set, plus any false positives."""
        return (
            df
            if self.words is None
            else df.join(broadcast(self.words), self.is_hit, "left_semi")
        )

    def held_back(self, df: DataFrame) -> DataFrame:
        """Return the rejected rows, whose keys are definitely not in the key set."""
        return (
            df.limit(0)
            if self.words is None
            else df.join(broadcast(self.words), self.is_hit, "left_anti")
        )


@contextmanager
def sieve_of(
    wanted: DataFrame,
    keys: Sequence[str],
    key_count: int | None = None,
    *,
    also_in: DataFrame | None = None,
) -> Iterator[BloomKeyFilter]:
    """Yield a Bloom filter for the keys in ``wanted``, including nulls.

    Passing ``key_count``, or an upper bound on it, avoids a count job.

    With ``also_in``, the filter holds only keys present in both DataFrames, so its saturation depends on the
    size of the intersection rather than of either input. Computing it shuffles at most one 64-bit hash per row.
    """
    max_words = get_broadcast_threshold(wanted.sparkSession) // _BYTES_PER_WORD
    # Strings that are equal under a collation may have different hashes.
    if not max_words or any(
        " collate " in dtype for _, dtype in wanted.select(*map(quoted, keys)).dtypes
    ):
        yield BloomKeyFilter()
        return
    word_count = min(
        max_words,
        (wanted.count() if key_count is None else key_count) // _KEYS_PER_WORD + 1,
    )
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    hashes = wanted.selectExpr(f"{key_hash} AS _hash")
    with ExitStack() as stack:
        bloom_filter = stack.enter_context(_folded(hashes, key_hash, word_count))
        if also_in is not None:
            shared_hashes = _intersect_hashes(
                hashes, bloom_filter.passed(also_in).selectExpr(f"{key_hash} AS _hash")
            )
            bloom_filter = stack.enter_context(
                _folded(shared_hashes, key_hash, word_count)
            )
        yield bloom_filter


def _intersect_hashes(hashes: DataFrame, other_hashes: DataFrame) -> DataFrame:
    """Return the ``_hash`` values in both inputs. Unlike a join, aggregation reduces hot keys before the shuffle."""
    tagged = hashes.withColumn("_first", lit(True)).union(
        other_hashes.withColumn("_first", lit(False))
    )
    return (
        tagged.groupBy("_hash")
        .agg(expr("min(_first) != max(_first) AS _both"))
        .filter("_both")
        .select("_hash")
    )


@contextmanager
def _folded(
    hashes: DataFrame, key_hash: str, word_count: int
) -> Iterator[BloomKeyFilter]:
    """Yield a Bloom filter built from the ``_hash`` values and probed with the SQL expression ``key_hash``."""

    def build_word_index(hash_sql: str) -> str:
        return f"shiftrightunsigned({hash_sql}, {6 * _BITS_PER_KEY}) % {word_count}"

    def build_bit_mask(hash_sql: str) -> str:
        return " | ".join(
            f"shiftleft(1L, INT(shiftright({hash_sql}, {6 * i}) & 63))"
            for i in range(_BITS_PER_KEY)
        )

    by_word = hashes.groupBy(expr(build_word_index("_hash")).alias("_word"))
    with cached(
        by_word.agg(expr(f"bit_or({build_bit_mask('_hash')}) AS _bits"))
    ) as words:
        yield BloomKeyFilter(
            words,
            expr(
                f"{build_word_index(key_hash)} = _word AND (({build_bit_mask(key_hash)}) & ~_bits) = 0"
            ),
        )
