from __future__ import annotations

import unicodedata
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from paystrata.llm import plans
from paystrata.llm.language import fit_profiles, count_ngrams, identify_language
from tests.llm.corpus import create_corpus, generate_prose
from tests.support import collect_sorted_rows

# Synthetic sentences, keyed by language code.
SENTENCES = {
    "en": "The weather was nice, and they walked through the town together.",
    "de": "Das Wetter war schön, und sie gingen zusammen durch die Stadt.",
    "ru": "Погода была хорошая, и они вместе гуляли по городу.",
    "hi": "मौसम अच्छा था और वे साथ में शहर में घूमे।",
    "zh": "天气很好，他们一起在城里散步。",
}


def reference_ngram_counts(text):
    normalized = "".join(
        char if unicodedata.category(char)[0] in "LM" else " " for char in text.lower()
    )
    padded = [f" {word} " for word in normalized.split()]
    ngrams = (
        word[i : i + n]
        for word in padded
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


def reference_profile(text, size):
    counts = reference_ngram_counts(text)
    return {
        ngram: rank
        for rank, ngram in enumerate(
            sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]
        )
    }


def test_plan_is_accurate_on_held_out_documents(spark, sample_dir, sample_docs):
    rows = plans.language_id(spark, sample_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 0) for doc_id in sorted(sample_docs)
    ]
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [
        row.lang_pred == sample_docs[row.doc_id]["lang"]
        for row in rows
        if row.held_out and row.doc_id >= 0
    ]
    assert np.mean(is_correct) >= 0.98


def test_distances_match_python_reference(spark, sample_docs):
    rows = [
        (doc_id, sample_docs[doc_id]["text"], sample_docs[doc_id]["lang"])
        for doc_id in range(60)
    ]
    rows += [(100 + i, text, lang) for i, (lang, text) in enumerate(SENTENCES.items())]
    profiles = {
        lang: reference_profile(" ".join(row[1] for row in rows if row[2] == lang), 150)
        for *_, lang in rows
    }

    def find_nearest_language(text):
        doc_profile = reference_profile(text, 40)
        return min(
            (
                sum(
                    abs(ranks[ngram] - rank) if ngram in ranks else 150
                    for ngram, rank in doc_profile.items()
                )
                / len(doc_profile),
                lang,
            )
            for lang, ranks in profiles.items()
        )

    docs = create_corpus(spark, rows)
    expected = [
        (row[0], lang, pytest.approx(1 - mean_distance / 150))
        for row in rows
        for mean_distance, lang in [find_nearest_language(row[1])]
    ]
    assert (
        collect_sorted_rows(
            identify_language(docs, fit_profiles(docs, size=150), document_grams=40)
        )
        == expected
    )


def test_counts_all_ngrams_in_long_text():
    text = generate_prose(1, 1000) + " "
    _, ngrams, counts = count_ngrams(
        pa.array([text], pa.large_string()), np.zeros(1, int)
    )
    _, repeated_ngrams, repeated_counts = count_ngrams(
        pa.array([text * 1000], pa.large_string()), np.zeros(1, int)
    )
    assert list(ngrams) == list(repeated_ngrams) and list(1000 * counts) == list(
        repeated_counts
    )


def test_handles_non_alphabetic_text_ties_and_unlabeled_training_data(spark):
    training_docs = create_corpus(
        spark,
        [
            (1, "same", "b"),
            (2, "same", "a"),
            (3, "other", None),
            (4, None, "c"),
            (5, "42", "d"),
        ],
    )
    docs = create_corpus(
        spark,
        [
            (None, "SAME"),
            (None, "SAME"),
            (1, None),
            (2, ""),
            (3, "12 \u0301 \U0001f600"),
            (4, "я"),
        ],
    )
    undetermined = [(doc_id, "und", 0) for doc_id in (1, 2, 3)]
    assert collect_sorted_rows(
        identify_language(docs, fit_profiles(training_docs))
    ) == [*[(None, "a", 1)] * 2, *undetermined, (4, "a", 0)]
    assert set(
        collect_sorted_rows(
            identify_language(docs, fit_profiles(docs)), "lang_pred", "score"
        )
    ) == {("und", 0)}


def test_downsampling_preserves_rare_languages(spark):
    docs = create_corpus(
        spark,
        [
            *((doc_id, SENTENCES["en"], "en") for doc_id in range(500)),
            (500, SENTENCES["de"], "de"),
        ],
    )
    assert fit_profiles(docs, documents_per_language=20).by_language.keys() == {
        "en",
        "de",
    }
