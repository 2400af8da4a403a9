"""Detect licence notices with a trained paragraph classifier and confirm them against templates. No shuffle.

A multinomial logistic regression on binary unigram and bigram features labels each paragraph with a licence
family, ``unknown`` (a licence of no known family) or ``none``. The temperature and the ``unknown`` bias
are calibrated on held-out examples, including licences not seen in training. A predicted family is
confirmed only if the paragraph also contains most of one of that family's templates.
"""

from __future__ import annotations

import random
import re
from collections.abc import Mapping, Sequence
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, length, make_valid_utf8, split, xxhash64

from paystrata.llm.batches import (
    bytes_to_texts,
    map_texts,
    sizes_to_offsets,
    find_sorted_indices,
    texts_to_bytes,
)
from paystrata.llm.columns import row_key, uniform, text_or_empty
from paystrata.llm.license_texts import (
    LICENSE_FAMILIES,
    GRANT_TEMPLATES,
    HARD_NEGATIVES,
    OTHER_LICENSES,
    LicenseFamily,
)

NONE, UNKNOWN = "none", "unknown"

# A line break ends a paragraph, unless the line stops mid-sentence as in hard-wrapped text.
_PARAGRAPH_BREAK = re.compile(r"\n(?<![\w,;]\n)(?<![\w,;][ \r]\n)")
_SEPARATORS = bytes(
    byte for byte in range(128) if not chr(byte).isalnum() and chr(byte) != ":"
)
_WORD_BYTES = np.frombuffer(
    bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS)), np.uint8
)
_MAX_BACKGROUND_CHARS = 4000
_EXAMPLES_PER_CLASS = 250
_EXCERPT_WORDS = 12
_EPOCHS, _LEARNING_RATE, _L2 = 5, 0.3, 1e-4

_FINDING_SCHEMA = "start: bigint, end: bigint, family: string, probability: double, similarity: double, confirmed: boolean"


def _words(paragraphs: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
    """Tokenize paragraphs into a flat array of lowercase words, with the paragraph index of each word.

    Numbers are normalized to 0. Colons are kept as tokens to distinguish the label "License:" from a mention in prose.
    """
    texts = pc.replace_substring(
        pc.utf8_lower(pa.array(paragraphs, pa.large_string())), ":", " : "
    )
    texts = pc.replace_substring_regex(texts, r"[\x{80}-\x{BF}\x{2000}-\x{206F}]", " ")
    data, offsets = texts_to_bytes(pc.replace_substring_regex(texts, "[0-9]+", "0"))
    tokens = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(bytes_to_texts(_WORD_BYTES[data], offsets))
    )
    return tokens.flatten(), pc.list_parent_indices(tokens).to_numpy()


class WordNgramVectorizer:
    """Map the word unigrams and bigrams of ``texts`` to feature indices. Out-of-vocabulary n-grams are ignored."""

    def __init__(self, texts: Sequence[str]):
        self._words = pa.array(
            sorted(set(_words(texts)[0].to_pylist()) - {""}), pa.large_string()
        )
        self._keys = np.unique(self._keyed(texts)[1])
        self.size = len(self._keys)

    def of(self, paragraphs: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each paragraph's distinct features in CSR form: the feature indices and the row offsets."""
        rows, keys = self._keyed(paragraphs)
        features = find_sorted_indices(self._keys, keys)
        flat_indices = np.sort((rows * self.size + features)[features < self.size])
        rows, features = np.divmod(
            flat_indices[np.diff(flat_indices, prepend=-1) > 0], self.size
        )
        return features, sizes_to_offsets(np.bincount(rows, minlength=len(paragraphs)))

    def _keyed(self, paragraphs: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        words, rows = _words(paragraphs)
        word_ids = pc.index_in(words, self._words).fill_null(-1).to_numpy()
        positions = np.flatnonzero(word_ids >= 0)
        word_ids = word_ids[positions].astype(np.int64)
        rows = rows[positions]
        bigram_starts = np.flatnonzero((np.diff(positions) == 1) & (np.diff(rows) == 0))
        bigram_keys = (word_ids[bigram_starts] + 1) * len(self._words) + word_ids[
            bigram_starts + 1
        ]
        return np.concatenate([rows, rows[bigram_starts]]), np.concatenate(
            [word_ids, bigram_keys]
        )


class LicenseModel:
    """Licence classifier with template matching. Training is deterministic and takes a few seconds in one process.

    ``background`` is a sample of ordinary paragraphs. Those that do not resemble a template are used as
    negative (``none``) examples and as the surrounding context for licence examples.
    """

    def __init__(
        self,
        background: Sequence[str] = (),
        families: Mapping[str, LicenseFamily] = LICENSE_FAMILIES,
    ):
        self.classes = [NONE, UNKNOWN, *families]
        templates = {UNKNOWN: LicenseFamily(OTHER_LICENSES).templates()}
        templates |= {name: family.templates() for name, family in families.items()}
        self._grams = WordNgramVectorizer(
            [*HARD_NEGATIVES, *(text for texts in templates.values() for text in texts)]
        )
        self._templates = {
            name: self._grams.of(texts) for name, texts in templates.items()
        }
        family_features = np.concatenate(
            [np.unique(features) for features, _ in self._templates.values()]
        )
        self._rarity = 1 / np.maximum(
            np.bincount(family_features, minlength=self._grams.size), 1
        )

        rng = random.Random(0)
        prose = [
            text
            for text, features in zip(background, self._rows(background))
            if self._is_prose(text, features)
        ]
        rng.shuffle(prose)
        # Hold out every third paragraph and unknown licence for calibration.
        train_split = [
            [item for i, item in enumerate(items) if i % 3]
            for items in (prose, OTHER_LICENSES)
        ]
        self._fit(*self._examples(templates, families, *train_split, rng), rng)
        self._calibrate(
            *self._examples(templates, families, prose[::3], OTHER_LICENSES[::3], rng)
        )

    def probabilities(self, paragraphs: Sequence[str]) -> np.ndarray:
        """Return class probabilities, with one row per paragraph and one column per entry in ``classes``."""
        return _softmax(self._logits(*self._grams.of(paragraphs)))

    def findings(
        self, paragraphs: Sequence[str], min_probability: float, min_similarity: float
    ) -> dict[int, dict]:
        """Return findings keyed by paragraph index. A family below ``min_probability`` is reported as ``unknown``."""
        features, offsets = self._grams.of(paragraphs)
        probabilities = _softmax(self._logits(features, offsets))
        results = {}
        for i in np.flatnonzero(probabilities[:, 0] < 0.5):
            top_class = 1 + probabilities[i, 1:].argmax()
            family = (
                self.classes[top_class]
                if probabilities[i, top_class] >= min_probability
                else UNKNOWN
            )
            similarity = self._similarity(features[offsets[i] : offsets[i + 1]], family)
            results[i] = {
                "family": family,
                "probability": float(probabilities[i, self.classes.index(family)]),
                "similarity": similarity,
                "confirmed": family != UNKNOWN and similarity >= min_similarity,
            }
        return results

    def _similarity(self, features: np.ndarray, family: str) -> float:
        """Return the highest n-gram coverage of any template in ``family``, downweighting n-grams shared by families."""
        ngrams, offsets = self._templates[family]
        present = np.zeros(self._grams.size)
        present[features] = self._rarity[features]
        matched, total = (
            np.add.reduceat(weights[ngrams], offsets[:-1])
            for weights in (present, self._rarity)
        )
        return float((matched / total).max())

    def _is_prose(self, text: str, features: np.ndarray) -> bool:
        return "licen" not in text.lower() and all(
            self._similarity(features, name) < 0.5 for name in self._templates
        )

    def _rows(self, paragraphs: Sequence[str]) -> list[np.ndarray]:
        features, offsets = self._grams.of(paragraphs)
        return [features[start:stop] for start, stop in pairwise(offsets)]

    def _examples(
        self,
        templates: Mapping[str, Sequence[str]],
        families: Mapping[str, LicenseFamily],
        prose: Sequence[str],
        other_licenses: Sequence[str],
        rng: random.Random,
    ) -> tuple[list[str], np.ndarray]:
        """Generate paragraphs and labels. Notices or excerpts appear alone, after a copyright line, or within prose."""

        def sample_negative() -> str:
            return rng.choice(prose if prose and rng.random() < 0.8 else HARD_NEGATIVES)

        def sample_notice(name: str) -> str:
            if name == UNKNOWN:
                # "Xyz" appears in no template, so it is a placeholder for any out-of-vocabulary name.
                placeholder = rng.choice(
                    ("Xyz License", "Xyz Public License", "Xyz Software License")
                )
                title = (
                    rng.choice(other_licenses) if rng.random() < 0.5 else placeholder
                )
                return rng.choice(GRANT_TEMPLATES).format(
                    title + rng.choice(("", " 1.0", ", version 2"))
                )
            passages = families[name].passages
            return (
                sample_span(rng.choice(passages))
                if passages and rng.random() < 0.3
                else rng.choice(templates[name])
            )

        def sample_span(passage: str) -> str:
            words = passage.split()
            start = rng.randint(0, max(len(words) - _EXCERPT_WORDS, 0))
            return " ".join(words[start : start + _EXCERPT_WORDS])

        def sample_positive(name: str) -> str:
            text, draw = sample_notice(name), rng.random()
            if draw < 0.2:
                return f"Copyright (c) 2020 Xyz. All rights reserved. {text}"
            return (
                f"{sample_negative()} {text} {sample_negative()}"
                if draw < 0.5
                else text
            )

        examples = [
            (sample_positive(name), name)
            for name in self.classes[1:]
            for _ in range(_EXAMPLES_PER_CLASS)
        ]
        examples += [
            (template, name) for name in families for template in templates[name]
        ]
        examples += [
            (" ".join(sample_negative() for _ in range(i % 4)), NONE)
            for i in range(10 * _EXAMPLES_PER_CLASS)
        ]
        return [text for text, _ in examples], np.array(
            [self.classes.index(name) for _, name in examples]
        )

    def _fit(
        self, paragraphs: Sequence[str], labels: np.ndarray, rng: random.Random
    ) -> None:
        """Minimize log loss by stochastic gradient descent. Each step updates only the active features' weights."""
        self._weights, self._bias = np.zeros(
            (self._grams.size, len(self.classes))
        ), np.zeros(len(self.classes))
        examples = list(zip(self._rows(paragraphs), labels))
        for epoch in range(_EPOCHS):
            rng.shuffle(examples)
            learning_rate = _LEARNING_RATE / (1 + epoch)
            for features, label in examples:
                weights = self._weights[features]
                error = _softmax(weights.sum(axis=0) + self._bias)
                error[label] -= 1
                self._weights[features] = weights - learning_rate * (
                    error + _L2 * weights
                )
                self._bias -= learning_rate * error

    def _calibrate(self, paragraphs: Sequence[str], labels: np.ndarray) -> None:
        """Grid-search a global logit scale and a shift of the ``unknown`` logit to minimize held-out log loss."""
        logits = self._logits(*self._grams.of(paragraphs))
        is_unknown = np.array(self.classes) == UNKNOWN

        def log_loss(scale_and_shift: tuple[float, float]) -> float:
            scale, shift = scale_and_shift
            label_probabilities = _softmax(scale * logits + shift * is_unknown)[
                np.arange(len(labels)), labels
            ]
            return -np.log(np.maximum(label_probabilities, 1e-300)).mean()

        scale, shift = min(
            product(np.geomspace(0.5, 2, 7), np.linspace(-2, 4, 13)), key=log_loss
        )
        self._weights, self._bias = (
            scale * self._weights,
            scale * self._bias + shift * is_unknown,
        )

    def _logits(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        logits = np.tile(self._bias, (len(offsets) - 1, 1))
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        logits[nonempty_rows] += np.add.reduceat(
            self._weights[features], offsets[nonempty_rows]
        )
        return logits


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def train_license_model(
    docs: DataFrame,
    families: Mapping[str, LicenseFamily] = LICENSE_FAMILIES,
    *,
    background_lines: int = 1500,
) -> LicenseModel:
    """Train a model on a deterministic background sample of up to ``background_lines`` length-filtered lines."""
    sampled_docs = docs.filter(uniform(row_key()) * docs.count() <= background_lines)
    lines = sampled_docs.select(
        explode(split(make_valid_utf8(text_or_empty()), "\n")).alias("line")
    )
    lines = lines.filter(length("line").between(1, _MAX_BACKGROUND_CHARS))
    sampled_lines = lines.orderBy(xxhash64("line"), "line").limit(background_lines)
    return LicenseModel([row.line for row in sampled_lines.collect()], families)


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    *,
    min_probability: float = 0.5,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Return each row's ``doc_id``, ``license``, confirmed ``families`` sorted by name, and ``findings`` in text order.

    A finding has its paragraph's ``start`` and ``end`` as zero-based code point offsets, the predicted ``family``
    and its ``probability``, the ``similarity`` to the nearest template, and a ``confirmed`` flag.
    ``license`` is the family of the most probable confirmed finding (the first on a tie), ``unknown`` if no
    finding is confirmed, or ``none`` if there are no findings, as for null or empty text. Duplicate rows and
    rows with a null id are each scanned.
    """

    def scan_batch(texts: pa.LargeStringArray) -> list:
        doc_paragraphs = [_PARAGRAPH_BREAK.split(text) for text in texts.to_pylist()]
        paragraphs = [paragraph for parts in doc_paragraphs for paragraph in parts]
        doc_offsets = sizes_to_offsets(np.fromiter(map(len, doc_paragraphs), np.int64))
        char_offsets = sizes_to_offsets(np.fromiter(map(len, paragraphs), np.int64) + 1)
        findings = [[] for _ in doc_paragraphs]
        for i, finding in model.findings(
            paragraphs, min_probability, min_similarity
        ).items():
            row = np.searchsorted(doc_offsets, i, side="right") - 1
            start = char_offsets[i] - char_offsets[doc_offsets[row]]
            findings[row].append(
                {"start": start, "end": start + len(paragraphs[i]), **finding}
            )
        families = [
            sorted({match["family"] for match in matches if match["confirmed"]})
            for matches in findings
        ]
        return [
            [_get_primary_license(matches) for matches in findings],
            families,
            findings,
        ]

    return map_texts(
        docs,
        scan_batch,
        f"license string, families array<string>, findings array<struct<{_FINDING_SCHEMA}>>",
    )


def _get_primary_license(findings: Sequence[dict]) -> str:
    confirmed = [finding for finding in findings if finding["confirmed"]]
    if confirmed:
        return max(confirmed, key=lambda finding: finding["probability"])["family"]
    return UNKNOWN if findings else NONE
