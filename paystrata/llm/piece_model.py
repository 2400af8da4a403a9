"""Parse a SentencePiece model file into the arrays used by :mod:`paystrata.llm.pieces`."""

from __future__ import annotations

import functools
import math
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from paystrata.llm.batches import sizes_to_offsets, find_sorted_indices

# SentencePiece model files represent a space with this character.
SPACE_MARK = "▁"


@dataclass(frozen=True)
class MergeOrder:
    """The sequence of BPE merges that builds each piece from its characters. Lower ranks are merged first.

    A piece advances one state per merge, starting at ``first_state[id]``. Each state stores its ``first``
    and ``last`` symbols and the rank of the next merge, which is infinite for the final state.
    """

    first_state: np.ndarray
    first: np.ndarray
    last: np.ndarray
    next_rank: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check, for each pair of ids, whether encoding the concatenated pieces yields the same two tokens.

        Replays both merge histories together to detect whether a merge across the boundary ever takes priority.
        """
        is_valid = np.ones(len(left), bool)
        active_pairs = np.arange(len(left))
        left = self.first_state[left]
        right = self.first_state[right]
        while len(active_pairs):
            cross_rank = self.pair_ranks[
                find_sorted_indices(
                    self.pairs, pair_key(self.last[left], self.first[right])
                )
            ]
            left_rank = self.next_rank[left]
            right_rank = self.next_rank[right]
            # On equal ranks, the leftmost merge is applied first.
            merged = (cross_rank < left_rank) & (cross_rank <= right_rank)
            step_left = left_rank <= right_rank
            is_valid[active_pairs[merged]] = False
            pending = np.flatnonzero(
                ~merged & np.isfinite(np.minimum(left_rank, right_rank))
            )
            active_pairs = active_pairs[pending]
            left = (left + step_left)[pending]
            right = (right + ~step_left)[pending]
        return is_valid


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary. ``surfaces``, ``scores`` and ``lengths`` are indexed by piece id.

    ``symbol_of`` maps known code points to 1-based symbol ids. ``spellings`` holds the sorted, zero-padded symbol
    sequences of the pieces the encoder can produce, and ``spelled_ids`` holds their ids. ``merges`` is None for
    a unigram model, ``byte_ids`` is None without byte fallback, and ``normalizer`` is None without normalization.
    ``breaks[a, b]`` is true if no token can span the boundary between bytes ``a`` and ``b``.
    """

    surfaces: pa.LargeBinaryArray
    scores: np.ndarray
    lengths: np.ndarray
    symbol_of: np.ndarray
    spellings: np.ndarray
    spelled_ids: np.ndarray
    unknown_id: int
    byte_ids: np.ndarray | None
    merges: MergeOrder | None
    normalizer: bytes | None
    adds_space: bool
    breaks: np.ndarray


def pair_key(left, right):
    """Pack two ids into a single integer key. Works element-wise on arrays."""
    return left << 32 | right


def load_model(path: str | Path) -> PieceModel:
    """Load a model file. The path only needs to be accessible from the driver."""
    return parse_model(Path(path).read_bytes())


@functools.lru_cache(maxsize=2)
def parse_model(serialized: bytes) -> PieceModel:
    """Parse a serialized model. Raises ``ValueError`` if its encoding cannot be reproduced."""
    proto = ModelProto.FromString(serialized)
    piece_types = ModelProto.SentencePiece
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    texts = [piece.piece.replace(SPACE_MARK, " ") for piece in proto.pieces]
    vocab = {
        texts[i]: i
        for i, piece in enumerate(proto.pieces)
        if piece.type == piece_types.NORMAL
    }
    alphabet = sorted(set("".join(vocab)))
    if (
        trainer.model_type not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM)
        or trainer.treat_whitespace_as_suffix
    ):
        raise ValueError(
            "only BPE and unigram models that put spaces in front of words are supported"
        )
    if any(
        piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
        for piece in proto.pieces
    ):
        raise ValueError("models with user-defined or unused pieces are not supported")
    if len(alphabet) >= 2**16 - 1 or not all(
        character in vocab for character in alphabet
    ):
        raise ValueError(
            "every character of a piece must be a piece itself, and there must be under 65,535"
        )

    surfaces, byte_ids = [], np.zeros(256, np.int32)
    for i, (piece, text) in enumerate(zip(proto.pieces, texts)):
        if piece.type == piece_types.BYTE:
            byte_ids[int(text[1:-1], 16)] = i
            surfaces.append(bytes([int(text[1:-1], 16)]))
        else:
            surfaces.append(
                {piece_types.NORMAL: text, piece_types.UNKNOWN: trainer.unk_surface}
                .get(piece.type, "")
                .encode()
            )

    scores = [piece.score for piece in proto.pieces]
    merges, reachable = (
        _build_merge_order(vocab, scores)
        if trainer.model_type == TrainerSpec.BPE
        else (None, list(vocab))
    )
    reachable.sort()
    symbol_of = np.zeros(ord(alphabet[-1]) + 2, np.uint16)
    symbol_of[[ord(character) for character in alphabet]] = np.arange(
        1, len(alphabet) + 1
    )
    spellings = np.zeros((len(reachable), max(map(len, reachable))), np.uint16)
    for spelling, text in zip(spellings, reachable):
        spelling[: len(text)] = symbol_of[[ord(character) for character in text]]

    return PieceModel(
        surfaces=pa.array(surfaces, pa.large_binary()),
        scores=np.array(scores),
        lengths=np.array(
            [len(text) if vocab.get(text) == i else 1 for i, text in enumerate(texts)],
            np.int32,
        ),
        symbol_of=symbol_of,
        spellings=spellings,
        spelled_ids=np.array([vocab[text] for text in reachable], np.int32),
        unknown_id=next(
            i
            for i, piece in enumerate(proto.pieces)
            if piece.type == piece_types.UNKNOWN
        ),
        byte_ids=byte_ids if trainer.byte_fallback else None,
        merges=merges,
        normalizer=(
            serialized
            if normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
            else None
        ),
        adds_space=normalizer.add_dummy_prefix,
        breaks=_find_break_pairs(vocab, trainer.byte_fallback),
    )


def _find_break_pairs(vocab: dict[str, int], byte_fallback: bool) -> np.ndarray:
    """Return a mask of byte pairs that are never adjacent within a piece, a UTF-8 character or an unknown token."""
    joinable = np.zeros((256, 256), bool)
    for pair in {pair for text in vocab for pair in pairwise(text.encode())}:
        joinable[pair] = True
    joinable[:, 0x80:0xC0] = True
    if not byte_fallback:
        may_be_unknown = np.array(
            [byte >= 0x80 or chr(byte) not in vocab for byte in range(256)]
        )
        joinable |= np.outer(may_be_unknown, may_be_unknown)
    return ~joinable


def _build_merge_order(
    vocab: dict[str, int], scores: list[float]
) -> tuple[MergeOrder, list[str]]:
    """Build the merge order by encoding each piece in isolation.

    Also returns the pieces that encode to a single token, since the encoder never produces any others.
    """
    piece_ranks = {text: -scores[piece_id] for text, piece_id in vocab.items()}
    histories = [[(piece_id, piece_id, math.inf)] for piece_id in range(len(scores))]
    reachable = []
    pair_ranks = {}
    for text, piece_id in vocab.items():
        symbols, histories[piece_id] = list(text), []
        while True:
            candidates = [
                (piece_ranks.get(a + b, math.inf), pos)
                for pos, (a, b) in enumerate(pairwise(symbols))
            ]
            next_rank, pos = min(candidates, default=(math.inf, 0))
            histories[piece_id].append(
                (vocab[symbols[0]], vocab[symbols[-1]], next_rank)
            )
            if next_rank == math.inf:
                break
            pair_ranks[pair_key(vocab[symbols[pos]], vocab[symbols[pos + 1]])] = (
                next_rank
            )
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        if len(symbols) == 1:
            reachable.append(text)

    first, last, next_rank = map(
        np.array, zip(*(state for history in histories for state in history))
    )
    pairs = sorted(pair_ranks)
    ranks = np.array([*map(pair_ranks.get, pairs), math.inf])
    first_state = sizes_to_offsets(np.array([len(history) for history in histories]))
    return (
        MergeOrder(
            first_state, first, last, next_rank, np.array(pairs, np.int64), ranks
        ),
        reachable,
    )
