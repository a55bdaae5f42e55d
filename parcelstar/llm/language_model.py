"""A linear-chain conditional random field (CRF) for word-level language identification."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from parcelstar.llm.chains import expected_transitions, forward_backward
from parcelstar.llm.words import EncodedWords

UNDETERMINED = "und"
PREDICTION_TYPE = (
    "struct<lang_pred: string, score: double,"
    " spans: array<struct<lang: string, first_word: int, n_words: int>>>"
)

FEATURE_BITS = 17
NGRAM_LETTERS = 3
AFFIX_LETTERS = 4
LEXICON_MIN_COUNT = 3

PASSAGES_PER_CHAIN = 4
PASSAGES_PER_STEP = 256
TRAINING_STEPS = 160
LEARNING_RATE = 0.1
TRANSITION_LEARNING_RATE = 0.3
REGULARIZATION_STRENGTH = 0.5


@dataclass(frozen=True)
class _Features:
    """Sparse features of distinct words, stored as (word code, feature index) pairs."""

    codes: np.ndarray
    numbers: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum of feature weights for each word and language."""
        sums = [np.bincount(self.codes, row[self.numbers]) for row in weights]
        return np.array(sums, np.float32).T


@dataclass
class LanguageCRF:
    """A CRF with per-language weights for hashed features and transition weights between languages.

    A word's features are its prefixes, suffixes, character n-grams and lexicon memberships.
    Each lexicon holds the hashes of the frequent words in one language's training passages.
    """

    languages: list[str]
    lexicons: list[np.ndarray]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, passages: Sequence[bytes], passage_languages: Sequence[str]
    ) -> LanguageCRF:
        """Maximize the regularized conditional likelihood with AdaGrad. Training is deterministic.

        Labels are per passage, so several passages are concatenated into each training sequence.
        This gives the model examples of language switches at known positions.
        """
        languages = sorted(set(passage_languages))
        labels = np.array(
            [languages.index(language) for language in passage_languages], int
        )
        model = cls(
            languages,
            _build_lexicons(
                EncodedWords.of(passages, with_numbers=False), labels, len(languages)
            ),
            np.zeros((len(languages), 2**FEATURE_BITS + len(languages)), np.float32),
            np.zeros((len(languages), len(languages)), np.float32),
        )
        parameters = (model.weights, LEARNING_RATE), (
            model.transitions,
            TRANSITION_LEARNING_RATE,
        )
        accumulators = [np.full_like(values, 1e-6) for values, _ in parameters]
        rng = np.random.default_rng(0)
        for _ in range(TRAINING_STEPS if len(languages) > 1 else 0):
            batch_idx = rng.integers(len(passages), size=PASSAGES_PER_STEP)
            gradients = model.gradients(
                [passages[index] for index in batch_idx], labels[batch_idx]
            )
            for (values, learning_rate), accumulator, gradient in zip(
                parameters, accumulators, gradients
            ):
                gradient -= REGULARIZATION_STRENGTH * values * (gradient != 0)
                accumulator += gradient**2
                values += learning_rate * gradient / np.sqrt(accumulator)
        return model

    def gradients(
        self, passages: Sequence[bytes], labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return observed minus expected feature and transition counts for concatenated passages."""
        words = EncodedWords.of(passages, with_numbers=False)
        targets = np.eye(len(self.languages))[
            np.repeat(labels, np.diff(words.text_bounds))
        ]
        bounds = np.append(words.text_bounds[:-1:PASSAGES_PER_CHAIN], len(targets))
        features = self._features(words)
        scores = features.scores(self.weights)[words.codes]
        beliefs = forward_backward(scores, bounds, self.transitions)

        weight_gradients = np.zeros_like(self.weights)
        for row, residuals in zip(weight_gradients, (targets - beliefs.marginals).T):
            word_residuals = np.bincount(words.codes, residuals)
            row += np.bincount(
                features.numbers, word_residuals[features.codes], len(row)
            )
        successor_idx = np.setdiff1d(np.arange(len(targets)), bounds)
        observed = targets[successor_idx - 1].T @ targets[successor_idx]
        return weight_gradients, observed - expected_transitions(
            beliefs, successor_idx, self.transitions
        )

    def predict(self, texts: Sequence[bytes]) -> pa.StructArray | list[tuple]:
        """Return a `PREDICTION_TYPE` value for each text.

        The score is the expected fraction of words in the predicted language. A span is a run of
        consecutive words with the same most probable language. Ties are broken alphabetically.
        """
        words = EncodedWords.of(texts, with_numbers=False)
        if not self.languages or not len(words.codes):
            return [(UNDETERMINED, 0.0, [])] * len(texts)
        scores = (
            self._features(words).scores(self.weights).T.take(words.codes, axis=1).T
        )
        marginals = forward_backward(
            scores, words.text_bounds, self.transitions
        ).marginals

        n_words = np.diff(words.text_bounds)
        starts = words.text_bounds[:-1][n_words > 0]
        fractions = np.zeros((len(texts), len(self.languages)))
        fractions[n_words > 0] = (
            np.add.reduceat(marginals, starts, dtype=float) / n_words[n_words > 0, None]
        )
        label_names = pa.array([*self.languages, UNDETERMINED])
        predicted_labels = np.where(
            n_words > 0, fractions.argmax(axis=1), len(self.languages)
        )
        score = fractions.max(axis=1).clip(0, 1).round(5)
        spans = _build_language_spans(
            marginals.argmax(axis=1), words.text_bounds, label_names
        )
        return pa.StructArray.from_arrays(
            [label_names.take(predicted_labels), score, spans],
            ["lang_pred", "score", "spans"],
        )

    def _features(self, words: EncodedWords) -> _Features:
        features = list(_spelling_features(words))
        hashes = words.hashes()
        for feature_index, lexicon in enumerate(self.lexicons, 2**FEATURE_BITS):
            matched_codes = np.flatnonzero(np.isin(hashes, lexicon, assume_unique=True))
            features.append((matched_codes, np.full(len(matched_codes), feature_index)))
        return _Features(*map(np.concatenate, zip(*features)))


def _spelling_features(words: EncodedWords) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word codes and hashed feature indices for n-grams, prefixes and suffixes of each length."""
    starts = words.letter_bounds[:-1]
    ends = words.letter_bounds[1:]
    word_codes = np.repeat(np.arange(len(starts)), ends - starts)
    remaining_letters = ends[word_codes] - np.arange(len(word_codes))
    ngram_hashes = np.zeros(len(word_codes), np.uint32)

    def hash_features(hashes: np.ndarray, feature_type: int) -> np.ndarray:
        return (hashes + np.uint32(feature_type)) * np.uint32(
            0x9E3779B1
        ) >> 32 - FEATURE_BITS

    for size in range(1, AFFIX_LETTERS + 1):
        ngram_hashes = (ngram_hashes + np.roll(words.letters, 1 - size)) * np.uint32(
            0x85EBCA6B
        )
        if size <= NGRAM_LETTERS:
            yield word_codes[remaining_letters >= size], hash_features(
                ngram_hashes[remaining_letters >= size], 0
            )
        eligible_codes = np.flatnonzero(ends - starts >= size)
        yield eligible_codes, hash_features(ngram_hashes[starts[eligible_codes]], 1)
        yield eligible_codes, hash_features(
            ngram_hashes[ends[eligible_codes] - size], 2
        )


def _build_lexicons(
    words: EncodedWords, labels: np.ndarray, n_languages: int
) -> list[np.ndarray]:
    hashes = words.hashes()
    word_labels = np.repeat(labels, np.diff(words.text_bounds))
    counts = (
        np.bincount(words.codes[word_labels == label]) for label in range(n_languages)
    )
    return [
        np.unique(hashes[np.flatnonzero(count >= LEXICON_MIN_COUNT)])
        for count in counts
    ]


def _build_language_spans(
    labels: np.ndarray, text_bounds: np.ndarray, label_names: pa.Array
) -> pa.ListArray:
    span_bounds = np.union1d(np.flatnonzero(np.diff(labels)) + 1, text_bounds)
    span_offsets = np.searchsorted(span_bounds, text_bounds)
    first_word_idx = span_bounds[:-1] - np.repeat(
        text_bounds[:-1], np.diff(span_offsets)
    )
    spans = pa.StructArray.from_arrays(
        [
            label_names.take(labels[span_bounds[:-1]]),
            first_word_idx,
            np.diff(span_bounds),
        ],
        ["lang", "first_word", "n_words"],
    )
    return pa.ListArray.from_arrays(pa.array(span_offsets, pa.int32()), spans)
