"""A small convolutional text classifier (Kim, "Convolutional Neural Networks for Sentence Classification", 2014).

Each word is represented by the sum of its hashed word and stem embeddings. Convolutional filters of several widths
are followed by global max pooling and a logistic output layer. Max pooling means that an offending passage
contributes as much in a long text as in a short one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from wardlake.llm.learning import Example, iter_letter_chunks

STEM_LENGTH = 5
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_WINDOWS_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class TextCnnConfig:
    """Model and training hyperparameters.

    ``min_texts`` is the minimum document frequency for a hash to get an embedding. ``steps`` is the number of
    training steps, each using one example.
    """

    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    min_texts: int = 3
    steps: int = 10_000
    learning_rate: float = 0.05
    embedding_rate: float = 0.02


def hash_words(text: str) -> np.ndarray:
    """Return one row per word with 32-bit hashes of the lowercased word and its stem."""
    chunk_hashes = [np.empty((0, 2), np.uint32)]
    for codes in iter_letter_chunks(text):
        separators = np.flatnonzero(codes == 0)
        starts, ends = separators[:-1], separators[1:]
        # Compute each word's polynomial hash as the difference of two prefix sums.
        powers = np.cumprod(np.full(len(codes), _HASH_MULTIPLIER, np.uint64))
        sums = np.cumsum(codes * powers)
        inverse_powers = powers[::-1][starts] * np.uint64(
            pow(_HASH_MULTIPLIER, -len(codes), 1 << 64)
        )
        stem_ends = np.minimum(ends, starts + STEM_LENGTH)
        word_hashes = (sums[ends] - sums[starts]) * inverse_powers
        stem_hashes = ~((sums[stem_ends] - sums[starts]) * inverse_powers)
        chunk_hashes.append(
            (np.stack([word_hashes, stem_hashes], axis=1) >> 32).astype(np.uint32)
        )
    return np.concatenate(chunk_hashes)


@dataclass(frozen=True, eq=False)
class TextCnn:
    """The parameters and forward pass of the classifier.

    Row ``i + 1`` of ``embeddings`` corresponds to ``hashes[i]``; row 0 is a zero vector for unknown words and padding.
    ``filters`` has shape (filter, window position, embedding dimension) and is zero-padded beyond each filter's width.
    """

    hashes: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probability(self, text: str) -> float:
        return self.output(self.pool(self.rows(hash_words(text)))[0])

    def rows(self, word_hashes: np.ndarray) -> np.ndarray:
        """Map hashes to embedding indices, padded so that every word starts a window and even empty text has one."""
        indices = np.zeros((len(word_hashes) + self.filters.shape[1], 2), np.int32)
        if len(self.hashes):
            positions = self.hashes.searchsorted(word_hashes)
            indices[: len(word_hashes)] = (positions + 1) * (
                self.hashes.take(positions, mode="clip") == word_hashes
            )
        return indices

    def pool(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's max-pooled ReLU activation and the start position of the window that produced it."""
        n_filters, width, _ = self.filters.shape
        running_max = np.full(n_filters, -np.inf, np.float32)
        positions = np.zeros(n_filters, np.intp)
        for start in range(0, len(indices) - width + 1, _WINDOWS_PER_BATCH):
            word_vectors, stem_vectors = self.embeddings.take(
                indices[start : start + _WINDOWS_PER_BATCH + width - 1].T, axis=0
            )
            vectors, n_windows = (
                word_vectors + stem_vectors,
                len(word_vectors) - width + 1,
            )
            windows = np.hstack(
                [vectors[offset : offset + n_windows] for offset in range(width)]
            )
            feature_maps = self.filters.reshape(n_filters, -1) @ windows.T
            batch_argmax = feature_maps.argmax(axis=1)
            batch_max = feature_maps[np.arange(n_filters), batch_argmax]
            positions = np.where(
                batch_max > running_max, start + batch_argmax, positions
            )
            running_max = np.maximum(batch_max, running_max)
        return np.maximum(running_max + self.filter_biases, 0), positions

    def output(self, pooled: np.ndarray) -> float:
        return float(
            0.5 + 0.5 * np.tanh(float(pooled @ self.weights + self.bias[0]) / 2)
        )


def fit_text_cnn(
    examples: Sequence[Example], config: TextCnnConfig = TextCnnConfig()
) -> TextCnn:
    """Train a binary classifier with Adagrad and class-balanced sampling.

    If either class has no examples, training is skipped and the model predicts a probability near 0 for every text.
    """
    rng = np.random.default_rng(0)
    unique_examples = list(dict.fromkeys(examples))
    features, labels = [hash_words(text) for text, _ in unique_examples], np.array(
        [bool(label) for _, label in unique_examples], bool
    )
    model = _initialize_model(features, labels, config, rng)
    class_indices = np.flatnonzero(~labels), np.flatnonzero(labels)
    if not all(map(len, class_indices)):
        model.weights[:], model.bias[:] = 0, -10
        return model

    features = [model.rows(word_hashes) for word_hashes in features]
    filter_mask = model.filters != 0
    offsets = np.arange(model.filters.shape[1])
    params = model.filters, model.filter_biases, model.weights, model.bias
    accumulators = [np.full_like(param, 0.1) for param in params]
    for step in range(config.steps):
        label = step % 2
        indices = features[
            class_indices[label][rng.integers(len(class_indices[label]))]
        ]
        pooled, positions = model.pool(indices)
        error = np.float32(model.output(pooled) - label)
        grad_conv = error * model.weights * (pooled > 0)
        window_indices = indices[positions[:, None] + offsets]
        grad_filters = (
            grad_conv[:, None, None]
            * model.embeddings[window_indices].sum(axis=2)
            * filter_mask
        )
        grad_embeddings = grad_conv[:, None, None] * model.filters
        np.subtract.at(
            model.embeddings,
            window_indices,
            config.embedding_rate * grad_embeddings[:, :, None, :],
        )
        model.embeddings[0] = 0
        for param, accumulator, grad in zip(
            params, accumulators, (grad_filters, grad_conv, error * pooled, error)
        ):
            accumulator += grad**2
            param -= config.learning_rate * grad / np.sqrt(accumulator)
    return model


def _initialize_model(
    hashed_texts: list[np.ndarray],
    labels: np.ndarray,
    config: TextCnnConfig,
    rng: np.random.Generator,
) -> TextCnn:
    """Initialise small random weights, setting the first embedding dimension to each hash's shrunk log-odds ratio.

    Max pooling backpropagates through only one window per filter. With purely random initialisation that is rarely
    the offending window, so the network memorises the training examples instead.
    """
    doc_hashes = [np.unique(words) for words in hashed_texts]
    hashes, doc_freq = np.unique(
        np.concatenate([np.empty(0, np.uint32), *doc_hashes]), return_counts=True
    )
    hashes = hashes[doc_freq >= config.min_texts]
    doc_freq = doc_freq[doc_freq >= config.min_texts]
    positive_hashes = np.sort(
        np.concatenate(
            [hashes[:0], *(words for words, label in zip(doc_hashes, labels) if label)]
        )
    )
    n_positive = positive_hashes.searchsorted(
        hashes, "right"
    ) - positive_hashes.searchsorted(hashes, "left")
    prior = (len(positive_hashes) + 1) / (sum(map(len, doc_hashes)) + 2)

    embeddings = rng.normal(0, 0.05, (len(hashes) + 1, config.dimensions))
    embeddings[1:, 0], embeddings[0] = _shrunk_log_odds(n_positive, doc_freq, prior), 0
    widths = np.repeat(config.widths, config.filters_per_width)
    filters = rng.normal(0, 0.2, (len(widths), max(config.widths), config.dimensions))
    filters[:, :, 0] = np.abs(filters[:, :, 0])
    filters *= (np.arange(max(config.widths)) < widths[:, None])[:, :, None]
    params = (
        embeddings,
        filters,
        np.zeros(len(widths)),
        rng.normal(0.1, 0.1, len(widths)),
        [-1.0],
    )
    return TextCnn(hashes, *(np.array(param, np.float32) for param in params))


def _shrunk_log_odds(
    n_positive: np.ndarray, doc_freq: np.ndarray, prior: float
) -> np.ndarray:
    """Return each hash's log-odds ratio for label 1 relative to the prior, clipped at zero.

    Ratios that could arise by chance, given the number of hashes compared, are shrunk towards zero.
    """
    rate = (n_positive + prior) / (doc_freq + 1)
    log_odds = np.log(rate / prior) - np.log((1 - rate) / (1 - prior))
    log_likelihood_ratio = n_positive * np.log(rate / prior) + (
        doc_freq - n_positive
    ) * np.log((1 - rate) / (1 - prior))
    return np.maximum(log_odds, 0) * (
        0.5 + 0.5 * np.tanh((log_likelihood_ratio - np.log(len(doc_freq) + 1)) / 4)
    )
