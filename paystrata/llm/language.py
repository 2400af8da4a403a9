"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-gram-based text categorization", 1994).

A profile lists the most frequent n-grams of one to three characters, taken from lowercased words
padded with a space at each end. A text is assigned the language with the smallest *out-of-place*
distance: the sum of the rank differences between the text's n-grams and the language profile, with a
fixed penalty for each n-gram missing from the profile.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, row_number

from paystrata.llm.batches import (
    texts_to_code_points,
    map_texts,
    sizes_to_offsets,
    find_sorted_indices,
    iter_text_slices,
    valid_utf8_text,
)
from paystrata.llm.columns import row_key, uniform
from paystrata.storage.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_SLICE_BYTES = 2**18
_CODE_POINT_BITS = 21
# Symbol for all non-word characters. Symbol 0 is reserved for padding shorter n-grams.
_GAP = 1


@dataclass(frozen=True)
class LanguageProfiles:
    """The encoded n-grams of each language in ascending order, with their ranks (all below ``size``)."""

    size: int
    by_language: dict[str, tuple[np.ndarray, np.ndarray]]


def fit_profiles(
    docs: DataFrame,
    label: str = "lang",
    *,
    size: int = 1000,
    documents_per_language: int | None = 20_000,
) -> LanguageProfiles:
    """Fit a profile for each non-null value of ``label`` that has at least one text containing letters.

    Languages with more than ``documents_per_language`` documents are deterministically downsampled to
    about that many whole texts; ``None`` disables sampling. Frequency ties are broken by code point. Only
    the profiles are collected to the driver. Raises ``ValueError`` if there are more than
    :data:`MAX_LANGUAGES` distinct labels.
    """
    input_df = docs.select(
        col(label).cast("string").alias("lang"),
        uniform(row_key()).alias("lot"),
        valid_utf8_text(),
    )
    doc_counts_df = materialize(input_df.dropna(subset="lang").groupBy("lang").count())
    if doc_counts_df.count() > MAX_LANGUAGES:
        raise ValueError(f"{label} has more than {MAX_LANGUAGES} values")
    sample_df = input_df.join(broadcast(doc_counts_df), "lang")
    if documents_per_language is not None:
        sample_df = sample_df.where(col("lot") * col("count") <= documents_per_language)

    def count_batch_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for languages, texts in iter_text_slices(batches, 4 * _SLICE_BYTES):
            encoded_languages = languages.dictionary_encode()
            group_ids, ngrams, counts = count_ngrams(
                texts, encoded_languages.indices.to_numpy()
            )
            yield pa.record_batch(
                {
                    "lang": encoded_languages.dictionary.take(group_ids),
                    "gram": ngrams,
                    "n": counts,
                }
            )

    partial_df = sample_df.select("lang", "text").mapInArrow(
        count_batch_ngrams, "lang string, gram bigint, n bigint"
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "gram"))
    ranked_df = (
        partial_df.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", rank)
    )
    pdf = ranked_df.where(col("rank") <= size).toArrow().to_pandas().sort_values("gram")
    by_language = {
        lang: (rows["gram"].to_numpy(), rows["rank"].to_numpy() - 1)
        for lang, rows in pdf.groupby("lang")
    }
    return LanguageProfiles(size, by_language)


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, *, document_grams: int = 300
) -> DataFrame:
    """Predict the language of each row, returning ``doc_id``, ``lang_pred`` and ``score``.

    The score ranges from 0 (no shared n-grams) to 1 (all ranks match). N-grams are counted over the whole
    text, and the ``document_grams`` most frequent are compared with each profile. Ties are broken by
    language name. Texts that are null or have no letters get ``und`` with score 0, as do all texts if
    ``profiles`` is empty. Duplicate rows and rows with a null ID each get a prediction.
    """

    def predict(texts: pa.LargeStringArray) -> list:
        text_ids, ngrams, ranks = _top_ngrams(
            *count_ngrams(texts, np.arange(len(texts))), document_grams
        )
        ngrams, inverse = np.unique(ngrams, return_inverse=True)
        min_distance = np.full(len(texts), np.inf)
        predictions = np.full(len(texts), UNDETERMINED, object)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        for language, (profile_ngrams, profile_ranks) in sorted(
            profiles.by_language.items()
        ):
            expected_ranks = np.append(profile_ranks, np.inf)[
                find_sorted_indices(profile_ngrams, ngrams)
            ][inverse]
            distance = np.bincount(
                text_ids,
                np.minimum(np.abs(expected_ranks - ranks), profiles.size),
                len(texts),
            )
            is_closer = has_letter & (distance < min_distance)
            min_distance[is_closer], predictions[is_closer] = (
                distance[is_closer],
                language,
            )
        max_distance = (
            np.maximum(np.bincount(text_ids, minlength=len(texts)), 1) * profiles.size
        )
        return [predictions, np.maximum(1 - min_distance / max_distance, 0)]

    return map_texts(
        docs, predict, "lang_pred string, score double", slice_bytes=_SLICE_BYTES
    )


def count_ngrams(
    texts: pa.LargeStringArray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count n-grams per group of texts, returning group IDs, n-grams and counts sorted by group and n-gram.

    Group IDs must be below 4,096. Each n-gram is zero-padded to three code points and packed into one integer.
    """
    code_points, offsets = texts_to_code_points(pc.utf8_lower(texts))
    observed = np.flatnonzero(np.bincount(code_points, minlength=1))
    alphabet = np.array(
        [
            0,
            ord(" "),
            *(cp for cp in observed if unicodedata.category(chr(cp))[0] in "LM"),
        ]
    )
    bits = (len(alphabet) - 1).bit_length()
    key_dtype = (
        np.uint32 if 3 * bits + int(group_ids.max()).bit_length() <= 32 else np.uint64
    )
    symbol_lookup = np.full(code_points.max(initial=0) + 1, _GAP, key_dtype)
    symbol_lookup[alphabet[2:]] = np.arange(2, len(alphabet))
    symbols = np.insert(symbol_lookup[code_points], [*offsets, len(code_points)], _GAP)
    symbol_group_ids = np.repeat(group_ids.astype(key_dtype), np.diff(offsets) + 1)

    partial_keys, partial_counts = [], []
    for start in range(0, len(symbol_group_ids), 8 * _SLICE_BYTES):
        stop = min(start + 8 * _SLICE_BYTES, len(symbol_group_ids))
        first, second, third = (
            symbols[start + shift : stop + shift] for shift in range(3)
        )
        unigrams = (symbol_group_ids[start:stop] << bits | first) << 2 * bits
        bigrams = unigrams | second << bits
        keys = (
            unigrams[first > _GAP],
            bigrams[(first > _GAP) | (second > _GAP)],
            (bigrams | third)[second > _GAP],
        )
        unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        partial_keys.append(unique_keys)
        partial_counts.append(counts)
    if len(partial_keys) > 1:
        unique_keys, inverse = np.unique(
            np.concatenate(partial_keys), return_inverse=True
        )
        counts = np.bincount(inverse, np.concatenate(partial_counts)).astype(np.int64)

    ngrams = sum(
        alphabet[unique_keys >> pos * bits & 2**bits - 1] << pos * _CODE_POINT_BITS
        for pos in range(3)
    )
    return (unique_keys >> 3 * bits).astype(np.int64), ngrams, counts


def _top_ngrams(
    group_ids: np.ndarray, ngrams: np.ndarray, counts: np.ndarray, size: int
) -> tuple[np.ndarray, ...]:
    """Return the group IDs, n-grams and ranks of the ``size`` most frequent n-grams in each group."""
    order = np.argsort(group_ids * (counts.max(initial=0) + 1) - counts, kind="stable")
    ranks = np.arange(len(order)) - sizes_to_offsets(np.bincount(group_ids))[group_ids]
    top_mask = ranks < size
    return group_ids[top_mask], ngrams[order[top_mask]], ranks[top_mask]
