"""A linear-chain conditional random field (CRF) for word labeling, vectorized over concatenated sequences.

See Lafferty, McCallum and Pereira, "Conditional random fields", ICML 2001, and King and Abney, "Labeling the
languages of words in mixed-language documents using weakly supervised methods", NAACL 2013.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockcast.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    mix,
    offsets_to_row_indices,
    concat_ranges,
)
from stockcast.llm.words import TokenizedTexts, to_code_points

FEATURE_BITS = 17
LONGEST_GRAM = 3
LONGEST_AFFIX = 4
# Minimum document frequency for a lexicon word. Rarer words would only memorize the training labels.
LEXICON_TEXTS = 3
LANE_WORDS = 64

STEPS = 100
SEGMENTS_PER_STEP = 400
MEAN_SEGMENT_WORDS = 16
LEARNING_RATE = 0.2
_SCRAMBLE = np.uint64(0x9E3779B97F4A7C15)


class SparseFeatures(NamedTuple):
    """Sparse features of ``count`` words in coordinate format: word ``words[i]`` has feature ``ids[i]``."""

    ids: np.ndarray
    words: np.ndarray
    count: int


@dataclass(frozen=True)
class WordCrf:
    """CRF parameters: emission ``weights`` (label x feature), ``transitions`` (label x next label) and a lexicon.

    In the lexicon, ``known_words`` holds sorted word hashes and ``known_entries`` encodes each word's label usage.
    """

    weights: np.ndarray
    transitions: np.ndarray
    known_words: np.ndarray
    known_entries: np.ndarray

    def features(self, vocabulary: pa.Array) -> SparseFeatures:
        """Extract hashed features: character n-grams, affixes, the lexicon entry and, if known, the word itself."""
        points, offsets = _add_boundary_markers(vocabulary)
        char_to_word = offsets_to_row_indices(offsets)
        all_word_indices = np.arange(len(vocabulary))
        remaining_chars = offsets[1:][char_to_word] - np.arange(len(points))
        hashes, word_indices = [], []
        ngram_hashes = np.zeros(len(points), np.uint64)
        for n in range(1, LONGEST_AFFIX + 2):
            ngram_hashes = (ngram_hashes + np.roll(points, 1 - n)) * _SCRAMBLE
            if n <= LONGEST_GRAM:
                starts = np.flatnonzero(remaining_chars >= n)
            else:
                is_long_enough = np.diff(offsets) >= n
                starts = np.concatenate(
                    [offsets[:-1][is_long_enough], offsets[1:][is_long_enough] - n]
                )
            hashes.append(ngram_hashes[starts])
            word_indices.append(char_to_word[starts])

        word_hashes = _hash_words(points, offsets)
        lexicon_indices = np.searchsorted(self.known_words, word_hashes)
        is_known = self.known_words.take(lexicon_indices, mode="clip") == word_hashes
        hashes += [
            word_hashes * is_known,
            self.known_entries.take(lexicon_indices, mode="clip") * is_known,
        ]
        ids = np.concatenate(hashes) >> np.uint64(64 - FEATURE_BITS)
        return SparseFeatures(
            ids.view(np.int64),
            np.concatenate([*word_indices, all_word_indices, all_word_indices]),
            len(vocabulary),
        )

    def marginals(self, texts: TokenizedTexts) -> np.ndarray:
        """Return the marginal probability of each label for each word, conditioned on its full text."""
        return self._posterior(
            self.features(texts.vocabulary), texts.codes, texts.bounds
        )[0]

    def gradients(
        self, texts: TokenizedTexts, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the labels' log-likelihood with respect to the weights and the transitions."""
        features = self.features(texts.vocabulary)
        n_labels = len(self.weights)
        marginals, alpha, beta = self._posterior(features, texts.codes, texts.bounds)
        residuals = (labels == np.arange(n_labels)[:, None]) - marginals
        word_grads = [
            np.bincount(texts.codes, row, features.count) for row in residuals
        ]
        weight_grads = np.stack(
            [
                np.bincount(features.ids, row[features.words], 2**FEATURE_BITS)
                for row in word_grads
            ]
        )

        non_start_indices = np.setdiff1d(np.arange(len(labels)), texts.bounds)
        potentials = np.exp(self.transitions)
        prev_alpha = alpha[:, non_start_indices - 1]
        next_beta = beta[:, non_start_indices]
        expected_counts = potentials * (
            prev_alpha
            @ (next_beta / ((potentials.T @ prev_alpha) * next_beta).sum(axis=0)).T
        )
        observed_counts = np.bincount(
            labels[non_start_indices - 1] * n_labels + labels[non_start_indices],
            minlength=n_labels**2,
        )
        return (
            weight_grads,
            observed_counts.reshape(n_labels, n_labels) - expected_counts,
        )

    def _posterior(
        self, features: SparseFeatures, token_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run forward-backward and return the marginals, alpha and beta. Both include the word's own emission."""
        scores = np.stack(
            [
                np.bincount(features.words, row[features.ids], features.count)
                for row in self.weights
            ]
        )
        # Clamp the scores so that products avoid denormal floats, which are very slow.
        emissions = (
            np.exp(np.maximum(scores - scores.max(axis=0), -40))
            .astype(np.float32)
            .take(token_ids, axis=1)
        )
        is_boundary = np.zeros(len(token_ids) + 1, bool)
        is_boundary[offsets] = True
        potentials = np.exp(self.transitions).astype(np.float32)
        forward = _forward_messages(emissions, is_boundary[:-1], potentials.T)
        backward = _forward_messages(
            emissions[:, ::-1], is_boundary[:0:-1], potentials
        )[:, ::-1]
        alpha = forward * emissions
        marginals = alpha * backward
        return marginals / marginals.sum(axis=0), alpha, emissions * backward


def fit_crf(
    texts: TokenizedTexts, labels: np.ndarray, n_labels: int, seed: int = 0
) -> WordCrf:
    """Fit by maximum likelihood with AdaGrad, on concatenated random segments of non-empty, single-label texts."""
    lexicon = _build_lexicon(texts, labels, n_labels)
    model = WordCrf(
        np.zeros((n_labels, 2**FEATURE_BITS)), np.zeros((n_labels, n_labels)), *lexicon
    )
    accumulators = [np.ones_like(model.weights), np.ones_like(model.transitions)]
    rng = np.random.default_rng(seed)
    for _ in range(STEPS):
        text_indices = rng.choice(
            np.flatnonzero(np.diff(texts.bounds)), SEGMENTS_PER_STEP
        )
        starts = rng.integers(
            texts.bounds[text_indices], texts.bounds[text_indices + 1]
        )
        lengths = np.minimum(
            rng.geometric(1 / MEAN_SEGMENT_WORDS, len(text_indices)),
            texts.bounds[text_indices + 1] - starts,
        )
        vocab_indices, token_ids = np.unique(
            texts.codes[concat_ranges(starts, lengths)], return_inverse=True
        )
        batch = TokenizedTexts(
            texts.vocabulary.take(vocab_indices),
            token_ids,
            np.array([0, len(token_ids)]),
        )
        gradients = model.gradients(batch, np.repeat(labels[text_indices], lengths))
        for params, gradient, accumulator in zip(
            (model.weights, model.transitions), gradients, accumulators
        ):
            accumulator += gradient**2
            params += LEARNING_RATE * gradient / np.sqrt(accumulator)
    return model


def _forward_messages(
    emissions: np.ndarray, reset_mask: np.ndarray, potentials: np.ndarray
) -> np.ndarray:
    """Compute the normalized forward message into each word from the preceding words in its sequence.

    Words are split into chunks of ``LANE_WORDS`` that are processed in parallel, so a long text takes no more steps
    than a short one. Each chunk is then rerun from the previous chunk's final message until the messages converge.
    """
    n_labels, n_words = emissions.shape
    padding = -n_words % LANE_WORDS
    emissions = np.pad(emissions, ((0, 0), (0, padding)), constant_values=1)
    emissions = emissions.reshape(n_labels, -1, LANE_WORDS).transpose(2, 0, 1).copy()
    reset_mask = (
        np.pad(reset_mask, (0, padding + 1))[1:].reshape(-1, LANE_WORDS).T.copy()
    )
    messages = np.full((LANE_WORDS + 1, *emissions.shape[1:]), 1 / n_labels, np.float32)
    while True:
        for step in range(LANE_WORDS):
            next_message = potentials @ (messages[step] * emissions[step])
            np.copyto(next_message, 1, where=reset_mask[step])
            np.divide(next_message, next_message.sum(axis=0), out=messages[step + 1])
        if np.allclose(messages[0, :, 1:], messages[-1, :, :-1], atol=0):
            return messages[:-1].transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_words]
        messages[0, :, 1:] = messages[-1, :, :-1]


def _add_boundary_markers(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each word in ``<`` and ``>``, and return the concatenated code points and the word offsets."""
    marked_words = pc.binary_join_element_wise(
        "<", vocabulary.cast(pa.string()), ">", ""
    )
    points = to_code_points(flatten_bytes(marked_words)[0].tobytes().decode())
    return points.astype(np.uint64), lengths_to_offsets(
        pc.utf8_length(marked_words).to_numpy()
    )


def _hash_words(points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    positions = concat_ranges(
        np.zeros(len(offsets) - 1, np.int64), np.diff(offsets)
    ).view(np.uint64)
    return np.add.reduceat(mix(positions << np.uint64(21) | points), offsets[:-1])


def _build_lexicon(
    texts: TokenizedTexts, labels: np.ndarray, n_labels: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted word hashes and entries that encode each word's top label and its share, bucketed in quarters."""
    vocab_size = len(texts.vocabulary)
    text_indices, word_indices = np.divmod(
        np.unique(offsets_to_row_indices(texts.bounds) * vocab_size + texts.codes),
        vocab_size,
    )
    doc_freqs = np.bincount(
        labels[text_indices] * vocab_size + word_indices,
        minlength=n_labels * vocab_size,
    ).reshape(n_labels, vocab_size)
    known_indices = np.flatnonzero(doc_freqs.sum(axis=0) >= LEXICON_TEXTS)
    rates = doc_freqs[:, known_indices] / np.maximum(
        doc_freqs.sum(axis=1, keepdims=True), 1
    )
    entries = mix(
        5 * rates.argmax(axis=0)
        + (4 * rates.max(axis=0) / rates.sum(axis=0)).astype(np.int64)
    )
    hashes = _hash_words(*_add_boundary_markers(texts.vocabulary))[known_indices]
    order = np.argsort(hashes)
    # Prepend a sentinel entry so that the lexicon is never empty.
    return np.insert(hashes[order], 0, 0), np.insert(entries[order], 0, 0)
