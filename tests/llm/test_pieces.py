"""Check encoding against the sentencepiece library and decoding against the original text."""

from __future__ import annotations

import base64
import os
import random
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from paystrata.llm import plans
from paystrata.llm.piece_model import parse_model
from paystrata.llm.pieces import Encoder, decode, decode_ids, encode, find_occurrences
from tests.llm.corpus import EDGE_CASE_TEXTS, create_corpus
from tests.support import create_df, physical_plan, collect_sorted_rows

PIECE = ModelProto.SentencePiece


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], plans.TOKENIZER_FILE))
    )


@pytest.fixture(scope="module")
def encoder():
    return Encoder(plans.load_tokenizer())


def encode_texts(encoder, texts):
    return encoder.encode(pa.array(texts, pa.large_string())).to_pylist()


def build_synthetic_model(model_type, scores, **normalizer):
    """Build a serialized SentencePiece model from a synthetic vocabulary."""
    pieces = [
        PIECE(piece="<unk>", type=PIECE.UNKNOWN),
        *(PIECE(piece=text, score=score) for text, score in scores.items()),
    ]
    model = ModelProto(
        pieces=pieces,
        trainer_spec={"model_type": model_type},
        normalizer_spec=normalizer,
    )
    return model.SerializeToString()


def test_plan_token_ids_match_sentencepiece(spark, sample_dir, sample_docs, library):
    expected = {
        doc_id: library.encode(doc["text"] or "") for doc_id, doc in sample_docs.items()
    }
    tokens = plans.piece_tokens(spark, sample_dir)
    assert collect_sorted_rows(tokens) == sorted(
        (doc_id, ids, len(ids), True) for doc_id, ids in expected.items()
    )
    assert "Exchange" not in physical_plan(tokens)


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text(st.characters(codec="utf-8", exclude_characters="▁")), min_size=1)
)
def test_arbitrary_text_round_trips(encoder, library, texts):
    ids = encoder.encode(pa.array(texts, pa.large_string()))
    assert ids.to_pylist() == library.encode(texts)
    assert decode_ids(ids, plans.load_tokenizer()).to_pylist() == texts


def test_concatenated_pieces_and_long_repeats_match_sentencepiece(encoder, library):
    rng = random.Random(1)
    pieces = [library.id_to_piece(piece_id) for piece_id in range(library.vocab_size())]
    texts = ["".join(rng.choices(pieces, k=12)) for _ in range(3000)]
    texts += [
        "a" * 20_001,
        "er" * 5000,
        *(" " * size + "x" + "-" * size for size in range(70)),
    ]
    assert encode_texts(encoder, texts) == library.encode(texts)


@pytest.mark.parametrize("kind", ["chinese", "base64"])
def test_long_text_without_spaces_uses_bounded_memory(encoder, library, kind):
    rng, size = random.Random(1), 1_200_000
    if kind == "chinese":
        text = "".join(map(chr, rng.choices(range(0x4E00, 0x6000), k=size // 3)))
    else:
        text = base64.b64encode(rng.randbytes(size * 3 // 4)).decode()
    tracemalloc.start()
    try:
        ids = encoder.encode(pa.array([text], pa.large_string()))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert ids.to_pylist() == library.encode([text])
    assert peak < 35 * size


@pytest.mark.parametrize("model_type", [TrainerSpec.BPE, TrainerSpec.UNIGRAM])
@pytest.mark.parametrize("seed", range(8))
def test_randomized_models_match_sentencepiece(model_type, seed):
    rng = random.Random(seed)
    letters = "abc▁" if seed & 1 else "abc"
    stems = ["".join(rng.choices(letters, k=rng.randint(1, 4))) for _ in range(60)]
    pieces = [*"abc▁", *("▁" * rng.randrange(2) + stem for stem in stems)]
    scores = {piece: -rng.randint(1, 12) for piece in pieces}
    serialized = build_synthetic_model(
        model_type,
        scores,
        add_dummy_prefix=seed & 2 > 0,
        remove_extra_whitespaces=seed & 4 > 0,
    )
    reference = SentencePieceProcessor(model_proto=serialized)
    texts = [
        "".join(rng.choices("aaabbbccc  ?", k=rng.randrange(40))) for _ in range(500)
    ]
    actual, expected = encode_texts(
        Encoder(parse_model(serialized)), texts
    ), reference.encode(texts)
    if model_type == TrainerSpec.UNIGRAM:
        # Several segmentations can tie for the best score, so compare decoded text and total score.
        assert reference.decode(actual) == reference.decode(expected)
        actual, expected = (
            [sum(map(reference.get_score, ids)) for ids in id_lists]
            for id_lists in (actual, expected)
        )
    assert actual == expected


def test_suffix_array_finds_every_occurrence():
    symbols = np.random.default_rng(0).choice(
        np.array([1, 256, 65534], np.uint16), 3000, p=[0.9, 0.05, 0.05]
    )
    patterns = [
        symbols[start : start + size] for start in (0, 500, 2960) for size in (1, 7, 40)
    ]
    starts, counts = find_occurrences(
        symbols,
        np.array([np.pad(pattern, (0, 40 - len(pattern))) for pattern in patterns]),
    )
    for pattern, offsets in zip(patterns, np.split(starts, np.cumsum(counts))):
        assert sorted(offsets) == [
            i
            for i in range(3000)
            if np.array_equal(symbols[i : i + len(pattern)], pattern)
        ]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([0, 1, 1, 1, 1, 65534]), min_size=1, max_size=60),
    st.lists(
        st.lists(st.sampled_from([1, 1, 1, 1, 2, 65534]), min_size=1, max_size=11),
        min_size=1,
    ),
)
def test_variable_length_pattern_search_matches_brute_force(symbols, patterns):
    max_length = max(map(len, patterns))
    padded_patterns = np.array(
        [pattern + [0] * (max_length - len(pattern)) for pattern in patterns], np.uint16
    )
    starts, counts = find_occurrences(np.array(symbols, np.uint16), padded_patterns)
    for pattern, offsets in zip(patterns, np.split(starts, np.cumsum(counts))):
        assert sorted(offsets) == [
            i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
        ]


def test_decoding_dataframe_restores_original_texts(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "<s>twice</s>"), (None, "<s>twice</s>")]
    texts = decode(
        encode(create_corpus(spark, rows), plans.load_tokenizer()),
        plans.load_tokenizer(),
    )
    assert collect_sorted_rows(texts) == [
        *rows[-2:],
        *((doc_id, text or "") for doc_id, text in rows[:-2]),
    ]


def test_handles_lossy_encoding_and_special_or_invalid_token_ids(spark, library):
    [(_, ids, _, round_trip)] = collect_sorted_rows(
        encode(create_corpus(spark, [(1, "a▁b")]), plans.load_tokenizer(), verify=True)
    )
    assert ids == library.encode("a b") and not round_trip
    id_lists = [
        None,
        [library.bos_id(), *ids, library.eos_id()],
        [*ids, None],
        [*ids, 10**6],
        [library["<0xC3>"]],
    ]
    texts = decode(
        create_df(spark, enumerate(id_lists), "doc_id bigint, token_ids array<int>"),
        plans.load_tokenizer(),
    )
    assert [text for _, text in collect_sorted_rows(texts)] == [
        "",
        "a b",
        "a b ⁇ ",
        "a b ⁇ ",
        "\ufffd",
    ]


def test_rejects_unsupported_model_types():
    with pytest.raises(ValueError, match="only BPE and unigram"):
        parse_model(build_synthetic_model(TrainerSpec.WORD, {"a": 0}))
