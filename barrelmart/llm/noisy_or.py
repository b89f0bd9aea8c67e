"""A noisy-or sentence classifier trained on document-level labels only.

A sentence is offensive with probability sigmoid(bias + its feature weights), and a document is
offensive if any sentence is: P = 1 - Π(1 - p). Features are words and their byte prefixes, so
inflected forms share evidence. Weights are non-negative, so other words cannot offset an insult.

Clean sentences also have a nonzero hazard, -log(1 - p), from the bias and chance matches of weak
features, which would accumulate with document length. A document is therefore scored by its
highest-scoring passage of any length: the bias counts once, and each additional sentence
contributes only its hazard in excess of a clean sentence's.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barrelmart.llm import arrays

_STEM_BYTES = (4, 5, 6, 7)
_IN_WORD = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_MAY_STOP = np.array([chr(byte) in ".!?\n" for byte in range(256)])

_START_BIAS, _LOWEST_BIAS = -6.0, -10.0
_STEPS, _STEP_SIZE = 400, 0.25


@dataclass(frozen=True)
class Sentences:
    """The sentences in a slice of texts, with their code point spans and hashed features."""

    n_texts: int
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray
    feature_sentence: np.ndarray


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts into sentences and extract their features.

    A sentence has at least one word, and ends at a line break or at terminal punctuation followed
    by whitespace.
    """
    normalised = pc.replace_substring_regex(pc.utf8_lower(texts), "[。！？]", "\n")
    data, offsets = arrays.concat_utf8(arrays.blank_non_ascii_non_letters(normalised))
    starts, ends = arrays.find_true_runs(_IN_WORD.take(data))
    boundaries = np.flatnonzero(_MAY_STOP.take(data))
    boundaries = boundaries[
        (data[boundaries] == 0x0A) | (data.take(boundaries + 1, mode="clip") <= 0x20)
    ]

    n_words = np.diff(np.searchsorted(starts, boundaries), prepend=0)
    boundaries = boundaries[n_words > 0]
    n_words = n_words[n_words > 0]
    sentence_idx = arrays.group_ids(n_words)
    stem_indices = [np.flatnonzero(ends - starts >= size) for size in _STEM_BYTES]
    word_idx = np.concatenate([np.arange(len(starts)), *stem_indices])
    feature_ends = np.concatenate(
        [ends, *(starts[idx] + size for idx, size in zip(stem_indices, _STEM_BYTES))]
    )
    features = arrays.hash_spans(data, starts[word_idx], feature_ends).view(np.int64)
    features[
        : len(starts)
    ] ^= 1  # Distinguish whole words from identical stems of longer words.

    text_idx = np.searchsorted(offsets, boundaries, "right") - 1
    span = np.stack(
        [offsets[text_idx], starts[arrays.group_offsets(n_words)[:-1]], boundaries]
    )
    span[2] += data[boundaries] != 0x0A
    span -= np.searchsorted(np.flatnonzero(data & 0xC0 == 0x80), span)
    return Sentences(
        len(texts), text_idx, *(span[1:] - span[0]), features, sentence_idx[word_idx]
    )


def find_features(
    sentences: Sentences, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sentence index and feature index of every match in the sorted ``vocabulary``."""
    prefilter = np.zeros(1 << 16, bool)
    prefilter[vocabulary & 0xFFFF] = True
    candidates = np.flatnonzero(prefilter.take(sentences.features & 0xFFFF))
    feature_idx = np.minimum(
        np.searchsorted(vocabulary, sentences.features[candidates]), len(vocabulary) - 1
    )
    found = vocabulary[feature_idx] == sentences.features[candidates]
    return sentences.feature_sentence[candidates[found]], feature_idx[found]


@dataclass(frozen=True)
class NoisyOr:
    """A fitted model: the sorted hashes of the selected features, their weights and the bias.

    ``background`` is the mean sentence hazard in clean texts.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float
    background: float = 0.0

    def probabilities(self, sentences: Sentences) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-text and per-sentence probabilities of being offensive."""
        sentence_idx, feature_idx = find_features(sentences, self.features)
        logits = self.bias + np.bincount(
            sentence_idx, self.weights[feature_idx], len(sentences.text)
        )
        hazards = np.logaddexp(0, logits)
        bias_hazard = np.logaddexp(0, self.bias)
        text_hazards = bias_hazard * (
            np.bincount(sentences.text, minlength=sentences.n_texts) > 0
        )
        matched = np.unique(sentence_idx)
        passage_hazard = 0.0
        prev_idx = 0
        prev_text_idx = -1
        for idx, text_idx, hazard in zip(
            matched, sentences.text[matched], hazards[matched]
        ):
            carry = (
                passage_hazard - bias_hazard - self.background * (idx - prev_idx)
                if text_idx == prev_text_idx
                else 0
            )
            passage_hazard = hazard + max(carry, 0)
            prev_idx = idx
            prev_text_idx = text_idx
            text_hazards[text_idx] = max(text_hazards[text_idx], passage_hazard)
        return 1 - np.exp(-text_hazards), 1 - np.exp(-hazards)


@dataclass(frozen=True)
class LabelledBags:
    """Labelled documents, represented by the locations of their candidate feature matches."""

    label: np.ndarray
    n_sentences: np.ndarray
    hit_document: np.ndarray
    hit_sentence: np.ndarray
    hit_feature: np.ndarray


def fit_noisy_or(
    bags: LabelledBags, features: np.ndarray, penalties: np.ndarray
) -> NoisyOr:
    """Fit the model with projected Adam, maximising log-likelihood with per-feature L1 penalties."""
    n_docs = len(bags.label)
    sentence_offsets = arrays.group_offsets(bags.n_sentences)
    matched, sentence_idx = np.unique(
        sentence_offsets[bags.hit_document] + bags.hit_sentence, return_inverse=True
    )
    doc_idx = np.searchsorted(sentence_offsets, matched, "right") - 1
    n_unmatched = bags.n_sentences - np.bincount(doc_idx, minlength=n_docs)

    def compute_gradient(weights: np.ndarray, bias: float) -> np.ndarray:
        logits = bias + np.bincount(
            sentence_idx, weights[bags.hit_feature], len(matched)
        )
        hazards = np.logaddexp(0, logits)
        bias_hazard = np.logaddexp(0, bias)
        doc_hazards = np.bincount(doc_idx, hazards, n_docs) + n_unmatched * bias_hazard
        hazard_grad = np.where(
            bags.label, -1 / np.expm1(np.clip(doc_hazards, 1e-9, 50)), 1.0
        )
        logit_grad = hazard_grad[doc_idx] * -np.expm1(-hazards)
        weight_grad = (
            np.bincount(bags.hit_feature, logit_grad[sentence_idx], len(features))
            + penalties
        )
        return np.append(
            weight_grad,
            logit_grad.sum() - hazard_grad @ n_unmatched * np.expm1(-bias_hazard),
        )

    params = np.append(np.zeros(len(features)), _START_BIAS)
    lower_bounds = np.append(np.zeros(len(features)), _LOWEST_BIAS)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(_STEPS):
        grad = compute_gradient(params[:-1], params[-1])
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.9 * second_moment + 0.1 * grad**2
        learning_rate = _STEP_SIZE * (1 - step / _STEPS)
        params = np.maximum(
            params - learning_rate * first_moment / (np.sqrt(second_moment) + 1e-9),
            lower_bounds,
        )
    weights = params[:-1]
    bias = float(params[-1])
    is_clean = np.logical_not(bags.label)
    logits = bias + np.bincount(sentence_idx, weights[bags.hit_feature], len(matched))
    clean_hazard = np.logaddexp(0, logits[is_clean[doc_idx]]).sum()
    clean_hazard += np.logaddexp(0, bias) * n_unmatched[is_clean].sum()
    background = float(clean_hazard / max(bags.n_sentences[is_clean].sum(), 1))
    return NoisyOr(features[weights > 0], weights[weights > 0], bias, background)
