"""Near-duplicate detection using SimHash fingerprints and exact, tiled Hamming distance comparison.

A tile holds a bounded number of distinct fingerprints with the same popcount. Flipping a bit changes
the popcount by one, so tile pairs whose popcounts differ by more than the radius are pruned: the join
that pairs tiles never produces them. Each remaining pair is compared exhaustively using NumPy's XOR
and bit count, and emits a spanning forest instead of every matching edge.

Comparing all tiles takes quadratic time, so a corpus of more than about half a million fingerprints
is first split into blocking groups (see :func:`build_blocking_masks`). Blocking never drops a match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from paystrata.llm.batches import map_texts
from paystrata.llm.columns import row_key
from paystrata.llm.selection import filter_survivors, mark_survivors
from paystrata.operators.components import connected_components
from paystrata.operators.joins import lookup_join
from paystrata.storage.scratch import materialize

_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16
# Small enough for the XOR results to fit in the CPU cache.
_COMPARISON_BATCH_SIZE = 2**16
_MAX_PENDING_EDGES = 2**18
# More spare bits per mask would make tiles too small to amortize the NumPy call overhead.
_SPARE_BITS = 3


def simhash(text: bytes, shingle_words: int = 4) -> int:
    """Return the signed 64-bit SimHash of UTF-8 text, by strict bitwise majority of its shingles' XXH64 hashes.

    Only ASCII letters are lowercased. Text with too few words forms one shingle; text with no words returns 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def build_blocking_masks(
    num_fingerprints: int, radius: int, group_size: int
) -> list[int]:
    """Build bit masks such that any two fingerprints within ``radius`` match under at least one mask.

    Each mask partitions the fingerprints into groups of about ``group_size`` or fewer. The masks cover
    every way to omit ``radius`` blocks from a set of disjoint bit blocks, since the differing bits span
    at most that many. If blocking would save no comparisons, a single zero mask yields one group.

    Each mask costs a shuffle of all fingerprints, so the fewest blocks that satisfy ``group_size`` are used.
    Wider blocks add no shuffle cost, so spare bits are used to make the groups up to eight times smaller.
    """
    key_bits = max(num_fingerprints // group_size, 1).bit_length() - 1
    for num_blocks in range(radius + 1, _BITS + 1):
        blocks_per_mask, max_width = num_blocks - radius, _BITS // num_blocks
        min_width = math.ceil(key_bits / blocks_per_mask)
        if min_width <= max_width and math.comb(num_blocks, radius) < 2**key_bits:
            width = max(
                min_width, min((key_bits + _SPARE_BITS) // blocks_per_mask, max_width)
            )
            block_masks = [
                ((1 << width) - 1) << (block * width) for block in range(num_blocks)
            ]
            return [
                sum(selected) for selected in combinations(block_masks, blocks_per_mask)
            ]
    return [0]


def build_tile_pairs(
    fingerprints: DataFrame, radius: int, tile_size: int, group_size: int
) -> DataFrame:
    """Return each candidate tile pair once, as arrays ``one`` and ``other``; ``other`` is null for a self-pair.

    Fingerprints are bucketed by blocking group and popcount. Each bucket, however large, is hash-partitioned
    into tiles of about ``tile_size`` or fewer, and the pairs are distributed across the cluster by tile.
    """
    distinct = materialize(fingerprints.select("fingerprint").distinct())
    masks = np.array(
        build_blocking_masks(distinct.count(), radius, group_size), np.uint64
    ).view(np.int64)
    bucketed = distinct.withColumn("mask", explode(lit(masks))).withColumns(
        {"group": expr("fingerprint & mask"), "population": bit_count("fingerprint")}
    )
    bucket_keys = ["mask", "group", "population"]
    tile_counts = materialize(
        bucketed.groupBy(*bucket_keys).agg(ceil(count("*") / tile_size).alias("tiles"))
    )
    tiles = materialize(
        lookup_join(bucketed, tile_counts, bucket_keys, "inner")
        .groupBy(*bucket_keys, pmod(xxhash64("fingerprint"), "tiles").alias("tile"))
        .agg(collect_list("fingerprint").alias("one"))
    )
    within_radius = tiles.selectExpr(
        "mask",
        "group",
        f"explode(sequence(population, population + {radius})) AS reached",
        "struct(population, tile) AS origin",
        "one AS other",
    ).withColumnRenamed("reached", "population")
    candidates = (
        lookup_join(within_radius, tile_counts, bucket_keys, "inner")
        .withColumn("tile", explode(sequence(lit(0), col("tiles") - 1)))
        .filter("origin <= struct(population, tile)")
        .selectExpr(
            *bucket_keys,
            "tile",
            "IF(origin = struct(population, tile), NULL, other) AS other",
        )
    )
    return candidates.join(tiles, [*bucket_keys, "tile"]).select("one", "other")


def find_spanning_edges(
    left: np.ndarray, right: np.ndarray | None, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edge endpoints of a forest with the same connected components as all matches within ``radius``."""
    nodes = (left if right is None else np.concatenate([left, right])).view(np.uint64)
    parent = np.arange(len(nodes))
    rows_per_batch = max(
        1, _COMPARISON_BATCH_SIZE // len(left if right is None else right)
    )
    pending_edges, num_pending = [], 0
    for start in range(0, len(left), rows_per_batch):
        stop = min(start + rows_per_batch, len(left))
        column_offset = start if right is None else len(left)
        matches = np.flatnonzero(
            np.bitwise_count(nodes[start:stop, None] ^ nodes[column_offset:]) <= radius
        )
        if len(matches):
            rows, columns = np.divmod(matches, len(nodes) - column_offset)
            pending_edges.append(np.stack([start + rows, column_offset + columns]))
            num_pending += len(matches)
        if pending_edges and (num_pending > _MAX_PENDING_EDGES or stop == len(left)):
            parent = _union_edges(parent, *np.concatenate(pending_edges, axis=1))
            pending_edges, num_pending = [], 0
    non_roots = np.flatnonzero(parent != np.arange(len(nodes)))
    return nodes[non_roots].view(np.int64), nodes[parent[non_roots]].view(np.int64)


def _union_edges(parent: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge edges into a union-find forest in which every node points directly to its root."""
    while (roots_differ := parent[src] != parent[dst]).any():
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return parent


def find_fingerprint_components(
    fingerprints: DataFrame,
    *,
    radius: int = 4,
    tile_size: int = 8192,
    group_size: int = 65536,
) -> DataFrame:
    """Map each non-root ``fingerprint`` to its component's minimum, ``root``, linking pairs within ``radius`` bits.

    ``tile_size`` and ``group_size`` only affect how the work is partitioned.
    """

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(*batch.columns):
                right = right.values.to_numpy() if right.is_valid else None
                endpoints = find_spanning_edges(left.values.to_numpy(), right, radius)
                if len(endpoints[0]):
                    yield pa.record_batch(list(endpoints), names=["one", "other"])

    edges = build_tile_pairs(fingerprints, radius, tile_size, group_size).mapInArrow(
        compare_tiles, "one bigint, other bigint"
    )
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _mark_duplicates(docs: DataFrame, shingle_words: int, options: dict) -> DataFrame:
    def compute_fingerprints(texts: pa.LargeStringArray) -> list:
        return [
            [
                simhash(text, shingle_words)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        ]

    hashed_docs = map_texts(
        docs, compute_fingerprints, "fingerprint bigint", carry=[row_key().alias("key")]
    )
    fingerprints = materialize(
        hashed_docs.groupBy("key", "fingerprint").agg(count("*").alias("n_rows"))
    )
    members = lookup_join(
        fingerprints,
        find_fingerprint_components(fingerprints, **options),
        ["fingerprint"],
    )
    survivor_key = min_by("key", struct(isnull("key.doc_id"), "key"))
    return mark_survivors(
        members.withColumn("root", coalesce("root", "fingerprint")),
        "root",
        survivor_key,
    )


def find_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, **options
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (:func:`simhash`), ``component_id``, ``group_size`` and ``kept`` per document.

    Matching documents form connected components; see :func:`find_fingerprint_components` for the options.
    The smallest id identifies the component and is kept; a null id is chosen only if there is no other.
    Null and empty texts have fingerprint 0 and match normally. Rows with the same id and text produce one
    output row, but all count toward ``group_size``. Rows that share only the id are separate documents.
    """
    marked = _mark_duplicates(docs, shingle_words, options)
    return marked.select(
        "key.doc_id",
        "fingerprint",
        col("keep_id").alias("component_id"),
        "group_size",
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, **options
) -> DataFrame:
    """Keep one row per component, as selected by :func:`find_near_duplicates`, preserving all columns."""
    return filter_survivors(docs, _mark_duplicates(docs, shingle_words, options))
