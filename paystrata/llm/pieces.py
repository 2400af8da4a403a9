"""Shuffle-free SentencePiece encoding (using suffix-array matching) and decoding.

The words in a batch are deduplicated, concatenated and indexed with a suffix array. Two binary searches
find the range of all occurrences of a piece, and each occurrence becomes a lattice edge between two
positions. Edges are sorted by position and relaxed left to right, recording the last piece of the best
path to each position. Words are split at any boundary that no piece can span, not only at spaces, so
text without spaces, such as Chinese or Base64, is also indexed in bounded chunks.

For a unigram model, the best path has the highest total score. For a BPE model, it is the unique path
in which every pair of adjacent pieces would remain unmerged if encoded together. Applying the merges
gives the same segmentation, so the token IDs match those of the ``sentencepiece`` library.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from paystrata.llm.batches import (
    texts_to_code_points,
    bytes_to_texts,
    map_texts,
    sizes_to_offsets,
    concat_ranges,
    texts_to_bytes,
    iter_bounded_slices,
)
from paystrata.llm.piece_model import SPACE_MARK, PieceModel, pair_key

_BATCH_BYTES = 2**21
# Suffixes and edges take about 150 bytes per byte of indexed text.
_INDEX_BYTES = 2**17
_DECODE_BATCH_SIZE = 2**21
_CACHE_BITS = 20
# Number of 16-bit symbols that fit in a uint64.
_SYMBOLS_PER_PACK = 4

# Word separator. It is outside the Unicode range, so no piece can match across it.
_SEPARATOR = 0x110000


def encode(docs: DataFrame, model: PieceModel, *, verify: bool = False) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``token_ids`` and ``n_tokens``.

    Null or empty text produces no tokens, and control token names are treated as plain text. Duplicate
    rows and rows with a null ID are encoded individually.

    With ``verify``, a ``round_trip`` column reports whether the IDs decode to the original text. It is
    false when encoding is lossy due to normalization, unknown characters without byte fallback, or
    U+2581, which is treated as a space.
    """
    encoder = Encoder(model)

    def encode_batch(texts: pa.LargeStringArray) -> list:
        ids = encoder.encode(texts)
        columns = [ids, pc.list_value_length(ids)]
        return (
            [*columns, pc.equal(decode_ids(ids, model), texts)] if verify else columns
        )

    schema = "token_ids array<int>, n_tokens bigint" + (
        ", round_trip boolean" if verify else ""
    )
    return map_texts(docs, encode_batch, schema, slice_bytes=_BATCH_BYTES)


def decode(tokens: DataFrame, model: PieceModel) -> DataFrame:
    """Decode rows of ``doc_id`` and ``token_ids`` into ``doc_id`` and ``text``.

    Null lists are treated as empty and control tokens produce no text. Null or out-of-vocabulary IDs
    decode as the unknown token, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_bounded_slices(
                pc.list_value_length(batch["token_ids"]).to_numpy(), _DECODE_BATCH_SIZE
            ):
                doc_ids, ids = batch[row_slice].columns
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "text": decode_ids(ids, model).cast(pa.string()),
                    }
                )

    id_lists = tokens.select(
        col("doc_id").cast("long"), coalesce("token_ids", array()).alias("token_ids")
    )
    return id_lists.mapInArrow(decode_batches, "doc_id bigint, text string")


def decode_ids(id_lists: pa.ListArray, model: PieceModel) -> pa.LargeStringArray:
    """Decode each list of token IDs into text."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown_id)
    data, offsets = texts_to_bytes(model.surfaces.take(ids))
    text_offsets = offsets[sizes_to_offsets(pc.list_value_length(id_lists).to_numpy())]
    texts = (
        str(data[start:stop], "utf-8", "replace")
        for start, stop in pairwise(text_offsets)
    )
    return pa.array(
        [text.removeprefix(" " * model.adds_space) for text in texts], pa.large_string()
    )


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix start positions of ``symbols``, sorted by at least the first ``depth`` symbols.

    Uses a radix sort in which each digit packs as many symbols as fit in an int64 alongside a position.
    """
    size = len(symbols)
    ranks = np.cumsum(np.bincount(symbols) > 0)
    symbol_bits = int(ranks[-1]).bit_length()
    position_bits = size.bit_length()
    width = min(depth, (63 - position_bits) // symbol_bits)
    padded = np.concatenate([ranks[symbols], np.zeros(depth + width, np.int64)])
    digits = np.zeros(size + depth, np.int64)
    for shift in range(width):
        digits = digits << symbol_bits | padded[shift : shift + size + depth]
    order = positions = np.arange(size)
    for shift in reversed(range(0, depth, width)):
        order = order[
            np.sort(digits[order + shift] << position_bits | positions)
            & (2**position_bits - 1)
        ]
    return order


def find_occurrences(
    symbols: np.ndarray, patterns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find zero-padded ``patterns`` in ``symbols``, returning all start positions and per-pattern match counts.

    The binary searches compare four symbols at a time, packed into one integer. For longer patterns,
    each additional group of four narrows the suffix range until the pattern ends or the range is empty.
    """
    order = build_suffix_array(symbols, patterns.shape[1])
    patterns = np.pad(patterns, ((0, 0), (0, -patterns.shape[1] % _SYMBOLS_PER_PACK)))
    prefixes = _pack_symbols(
        sliding_window_view(np.pad(symbols, (0, patterns.shape[1])), _SYMBOLS_PER_PACK)
    )
    sorted_keys, (min_keys, max_keys) = prefixes[order], _packed_prefix_range(
        patterns[:, :_SYMBOLS_PER_PACK]
    )
    low = np.searchsorted(sorted_keys, min_keys)
    high = np.searchsorted(sorted_keys, max_keys, side="right")
    for shift in range(_SYMBOLS_PER_PACK, patterns.shape[1], _SYMBOLS_PER_PACK):
        active = np.flatnonzero((patterns[:, shift] > 0) & (low < high))
        min_keys, max_keys = _packed_prefix_range(
            patterns[active, shift : shift + _SYMBOLS_PER_PACK]
        )
        low[active] = _batch_upper_bound(
            min_keys - 1, prefixes[shift:], order, low[active], high[active]
        )
        high[active] = _batch_upper_bound(
            max_keys, prefixes[shift:], order, low[active], high[active]
        )
    return order.astype(np.int32)[concat_ranges(low, high - low)], high - low


def _pack_symbols(rows: np.ndarray) -> np.ndarray:
    """Pack each row of four symbols into a uint64, preserving lexicographic order."""
    return np.ascontiguousarray(rows, ">u2").view(">u8").ravel().astype(np.uint64)


def _packed_prefix_range(prefixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum packed keys that start with each zero-padded prefix."""
    return _pack_symbols(prefixes), _pack_symbols(
        np.where(prefixes > 0, prefixes, 2**16 - 1)
    )


def _batch_upper_bound(
    targets: np.ndarray,
    values: np.ndarray,
    order: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Binary-search each sorted ``[low, high)`` range of ``values[order]`` for the upper bound of its target."""
    while (is_active := low < high).any():
        middle = (low + high) // 2
        search_right = is_active & (values[order.take(middle, mode="clip")] <= targets)
        low = np.where(search_right, middle + 1, low)
        high = np.where(search_right, high, middle)
    return low


class Lattice:
    """All occurrences of pieces in a text, stored as edges sorted by position.

    A *cut point* is a position that no edge spans. The segments between cut points are independent, so
    edges are sorted by end offset within their segment and relaxation is vectorized across segments.
    """

    def __init__(self, symbols: np.ndarray, model: PieceModel):
        starts, counts = find_occurrences(symbols, model.spellings)
        pieces = np.repeat(model.spelled_ids, counts)
        ends = starts + model.lengths[pieces]
        positions = np.arange(len(symbols) + 1, dtype=np.int32)
        max_ends = positions.copy()
        np.maximum.at(max_ends[1:], starts, ends)
        self.is_cut = np.maximum.accumulate(max_ends) == positions

        last_cut = np.maximum.accumulate(positions * self.is_cut)
        segment_offsets = positions - np.concatenate([[0], last_cut[:-1]])
        order = np.argsort(
            segment_offsets.astype(np.min_scalar_type(segment_offsets.max())),
            kind="stable",
        )
        ranks = np.empty_like(order)
        ranks[order] = positions
        self._edges = pair_key(ranks[ends], pieces)
        self._edges.sort()
        self._bounds = np.searchsorted(
            self._edges, pair_key(np.cumsum(np.bincount(segment_offsets)), 0)
        )
        self._in_turn = order
        self._lengths = model.lengths

    def steps(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield edges as ``(starts, ends, pieces)``, in groups that depend only on earlier groups."""
        for low, high in pairwise(self._bounds):
            edges = self._edges[low:high]
            ends = self._in_turn[edges >> 32]
            pieces = edges & (2**32 - 1)
            yield ends - self._lengths[pieces], ends, pieces

    def path(self, last_piece: np.ndarray) -> np.ndarray:
        """Backtrack from the end of each segment and return the end positions of the pieces on the path."""
        on_path = np.zeros(len(last_piece), bool)
        ends = np.flatnonzero(self.is_cut)[1:]
        while len(ends):
            on_path[ends] = True
            ends = ends - self._lengths[last_piece[ends]]
            ends = ends[~self.is_cut[ends]]
        return np.flatnonzero(on_path)


class Encoder:
    """Batch encoder for a single task, with a fixed-size cache of merge checks for adjacent pieces."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._memo = self._normalizer = None

    def encode(self, texts: pa.LargeStringArray) -> pa.ListArray:
        """Return the token IDs for each text."""
        data, text_offsets = texts_to_bytes(self._normalized(texts))
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = self._model.breaks[data[:-1], data[1:]]
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = bytes_to_texts(data, word_offsets).dictionary_encode()

        slices = iter_bounded_slices(
            pc.binary_length(words.dictionary).to_numpy(), _INDEX_BYTES
        )
        encoded = pa.chunked_array(
            [self._encode_words(words.dictionary[s]) for s in slices],
            pa.list_(pa.int32()),
        )
        ids_by_word = encoded.combine_chunks().take(words.indices)
        offsets = ids_by_word.offsets.take(np.searchsorted(word_offsets, text_offsets))
        return pa.ListArray.from_arrays(offsets, ids_by_word.values)

    def _normalized(self, texts: pa.LargeStringArray) -> pa.LargeStringArray:
        model, strings = self._model, texts.to_pylist()
        if model.normalizer:
            if self._normalizer is None:
                self._normalizer = sentencepiece.SentencePieceProcessor(
                    model_proto=model.normalizer
                )
            strings = map(self._normalizer.normalize, strings)
        elif model.adds_space:
            strings = (text and f" {text}" for text in strings)
        return pa.array(
            [text.replace(SPACE_MARK, " ") for text in strings], pa.large_string()
        )

    def _encode_words(self, words: pa.LargeStringArray) -> pa.ListArray:
        code_points, offsets = texts_to_code_points(words)
        code_points = np.insert(code_points, offsets[1:], _SEPARATOR)
        offsets = offsets + np.arange(len(offsets))
        lattice = Lattice(
            self._model.symbol_of.take(code_points, mode="clip"), self._model
        )
        last_piece = np.full(len(code_points) + 1, self._model.unknown_id)
        (self._relax_by_score if self._model.merges is None else self._relax_by_merges)(
            lattice, last_piece
        )
        ends = lattice.path(last_piece)
        ids, counts = self._with_fallback(last_piece[ends], code_points[ends - 1])
        word_offsets = sizes_to_offsets(counts)[
            np.searchsorted(ends, offsets, side="right")
        ]
        return pa.ListArray.from_arrays(pa.array(word_offsets, pa.int32()), ids)

    def _relax_by_score(self, lattice: Lattice, last_piece: np.ndarray) -> None:
        best_scores = np.full(len(last_piece), -np.inf)
        for starts, ends, pieces in lattice.steps():
            scores = (
                np.where(lattice.is_cut[starts], 0, best_scores[starts])
                + self._model.scores[pieces]
            )
            np.maximum.at(best_scores, ends, scores)
            is_best = scores == best_scores[ends]
            last_piece[ends[is_best]] = pieces[is_best]

    def _relax_by_merges(self, lattice: Lattice, last_piece: np.ndarray) -> None:
        for starts, ends, pieces in lattice.steps():
            is_valid = self._stay_apart(last_piece[starts], pieces)
            last_piece[ends[is_valid]] = pieces[is_valid]

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check which pairs remain unmerged, using a hash table that caches each pair key plus a result bit."""
        if self._memo is None:
            self._memo = np.full(2**_CACHE_BITS, -1)
        keys = pair_key(left, right)
        slots = (left * 40_503 + right) & (2**_CACHE_BITS - 1)
        entries = self._memo[slots]
        (misses,) = (entries >> 1 != keys).nonzero()
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            entries[misses] = (
                new_keys << 1
                | self._model.merges.stay_apart(new_keys >> 32, new_keys & (2**32 - 1))
            )[inverse]
            self._memo[slots[misses]] = entries[misses]
        return entries & 1 == 1

    def _with_fallback(
        self, pieces: np.ndarray, last_code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Drop separators and apply byte fallback to unknown characters.

        Without byte fallback, each run of unknown characters collapses into one token. Returns the
        token IDs and the number of IDs emitted for each entry in ``pieces``.
        """
        model = self._model
        counts = (last_code_points != _SEPARATOR).astype(np.int64)
        is_unknown = (pieces == model.unknown_id) & (last_code_points != _SEPARATOR)
        if model.byte_ids is None:
            counts[1:][is_unknown[1:] & is_unknown[:-1]] = 0
            return np.repeat(pieces.astype(np.int32), counts), counts
        code_points = last_code_points[is_unknown]
        counts[is_unknown] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, side="right"
        )
        ids = np.repeat(pieces.astype(np.int32), counts)
        utf8 = code_points.tobytes().decode("utf-32-le").encode()
        ids[ids == model.unknown_id] = model.byte_ids[np.frombuffer(utf8, np.uint8)]
        return ids, counts
