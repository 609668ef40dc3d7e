"""Language identification by sparse multinomial logistic regression on character n-grams.

Features are hashed n-grams of one to three letters, weighted by TF-IDF. Document frequencies are counted over all
labelled documents. The weights are trained on a bounded sample using follow-the-regularised-leader (FTRL) with L1
and L2 penalties (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013). Probabilities are
calibrated by temperature scaling on held-out examples.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardlake.llm.corpus import doc_id, text_or_empty
from wardlake.llm.learning import (
    Example,
    SampleLimit,
    fit_temperature,
    iter_letter_chunks,
    softmax,
    collect_training_sample,
)
from wardlake.llm.workers import map_tuples

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
N_FEATURES = 1 << FEATURE_BITS

# Each example is augmented with excerpts of these lengths, because short texts are harder to classify.
_EXCERPT_LENGTHS = (24, 160)
_CALIBRATION_INTERVAL = 8
_GOLDEN_RATIO = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL settings: learning rate ``alpha / (beta + sqrt(squared gradients))``, penalties and training steps."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    steps: int = 16_000


class Features(NamedTuple):
    indices: np.ndarray
    values: np.ndarray


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A language classifier. ``rows`` maps each feature to its row of ``weights``; zero-weight features share row 0."""

    languages: list[str]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, features: Features) -> np.ndarray:
        return features.values @ self.weights.take(self.rows[features.indices], axis=0)

    def predict(self, text: str) -> tuple[str, float]:
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        probs = softmax(
            self.logits(tf_idf(text, self.idf)).astype(np.float64) / self.temperature
        )
        return self.languages[probs.argmax()], float(probs.max())


def ngram_counts(text: str) -> Features:
    """Count the hashed character n-grams in the text, ignoring case, digits and punctuation."""
    indices = np.empty(0, np.intp)
    counts = np.empty(0, np.intp)
    for codes in iter_letter_chunks(text):
        hashes = [codes * _GOLDEN_RATIO]
        for length in range(1, MAX_NGRAM_LENGTH):
            prefix_hashes = hashes[-1][:-1]
            hashes.append(
                ((prefix_hashes ^ prefix_hashes >> 15) + codes[length:] + length)
                * _GOLDEN_RATIO
            )
        new_indices, new_counts = np.unique(
            np.concatenate(hashes) >> (32 - FEATURE_BITS), return_counts=True
        )
        if len(indices):
            merged = np.bincount(
                np.concatenate([indices, new_indices]),
                np.concatenate([counts, new_counts]),
            )
            new_indices = np.flatnonzero(merged)
            new_counts = merged[merged > 0]
        indices = new_indices.astype(np.intp)
        counts = new_counts
    return Features(indices, counts)


def tf_idf(text: str, idf: np.ndarray) -> Features:
    """Return L2-normalised TF-IDF features, using logarithmic term frequency."""
    indices, counts = ngram_counts(text)
    values = (1 + np.log(counts.astype(np.float32))) * idf[indices]
    return Features(indices, values / (np.sqrt(values @ values) or 1))


def inverse_document_frequencies(documents: DataFrame) -> np.ndarray:
    """Compute smoothed IDF over all rows. Each task pre-aggregates its documents into one count per feature."""

    def count_partition(rows: Iterator[tuple[str]]) -> Iterator[tuple[int, int]]:
        counts = np.zeros(N_FEATURES, np.int64)
        for (text,) in rows:
            counts[ngram_counts(text).indices] += 1
        return zip(np.flatnonzero(counts).tolist(), counts[counts > 0].tolist())

    partial_counts = map_tuples(
        documents.select(text_or_empty()), count_partition, "feature int, n bigint"
    )
    totals = partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(N_FEATURES)
    frequencies[totals["feature"].to_numpy()] = totals["n"].to_numpy()
    return (np.log((1 + documents.count()) / (1 + frequencies)) + 1).astype(np.float32)


def train_language_model(
    documents: DataFrame,
    limit: SampleLimit = SampleLimit(max_rows=4000),
    config: FtrlConfig = FtrlConfig(),
) -> LanguageModel:
    """Train a classifier to predict ``lang``, using the rows where it is not null."""
    labelled = documents.where(col("lang").isNotNull())
    sample = collect_training_sample(
        labelled, labelled.select("doc_id", col("lang").alias("label")), limit
    )
    return fit_language_model(sample, inverse_document_frequencies(labelled), config)


def fit_language_model(
    sample: Sequence[Example], idf: np.ndarray, config: FtrlConfig = FtrlConfig()
) -> LanguageModel:
    languages = sorted({example.label for example in sample})
    rng = random.Random(0)
    training_set, calibration_set = [], []
    for label, language in enumerate(languages):
        for i, text in enumerate(
            (example.text for example in sample if example.label == language), start=1
        ):
            split = training_set if i % _CALIBRATION_INTERVAL else calibration_set
            split += [
                (tf_idf(excerpt, idf), label) for excerpt in _with_excerpts(text, rng)
            ]
    rows, weights = _fit_ftrl(training_set, len(languages), config)
    model = LanguageModel(languages, idf, rows, weights)
    logits = np.array([model.logits(features) for features, _ in calibration_set])
    return replace(
        model,
        temperature=fit_temperature(
            logits, np.array([label for _, label in calibration_set])
        ),
    )


def _with_excerpts(text: str, rng: random.Random) -> Iterator[str]:
    yield text
    for length in _EXCERPT_LENGTHS:
        if length < len(text):
            start = rng.randrange(len(text) - length)
            yield text[start : start + length]


def _fit_ftrl(
    examples: list[tuple[Features, int]], n_classes: int, config: FtrlConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a model's ``rows`` and ``weights`` with FTRL, pruning features that the L1 penalty leaves at zero."""
    seen = np.zeros(N_FEATURES, bool)
    for features, _ in examples:
        seen[features.indices] = True
    rows = np.cumsum(seen) * seen
    z_sums, grad_sq_sums = np.zeros((2, seen.sum() + 1, n_classes), np.float32)

    def compute_weights(z: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        return (z.clip(-config.l1, config.l1) - z) / (
            (config.beta + grad_norm) / config.alpha + config.l2
        )

    order = np.random.default_rng(0).permutation(
        max(config.steps, len(examples)) if examples else 0
    )
    for i in order:
        (indices, values), label = examples[i % len(examples)]
        active_rows = rows[indices]
        z, grad_sq_sum = z_sums.take(active_rows, axis=0), grad_sq_sums.take(
            active_rows, axis=0
        )
        weights = compute_weights(z, grad_norm := np.sqrt(grad_sq_sum))
        errors = softmax(values @ weights)
        errors[label] -= 1
        gradient = np.outer(values, errors)
        grad_sq_sums[active_rows] = grad_sq_sum = grad_sq_sum + gradient**2
        z_sums[active_rows] = (
            z + gradient - (np.sqrt(grad_sq_sum) - grad_norm) / config.alpha * weights
        )

    weights = compute_weights(z_sums, np.sqrt(grad_sq_sums))
    has_weight = weights.any(axis=1)
    return (np.cumsum(has_weight) * has_weight)[rows].astype(np.int32), np.vstack(
        [weights[:1], weights[has_weight]]
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its probability ``score`` for every row, including duplicates.

    Texts that are null or contain no letters are ``UNDETERMINED`` with score 0, as are all texts if the model had
    no training data. Ties are broken alphabetically by language. Long texts are not truncated.
    Null ids are kept, other columns are ignored, and empty input produces empty output.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return map_tuples(
        documents.select(doc_id(), text_or_empty()),
        lambda rows: (
            (key, *broadcast_model.value.predict(text)) for key, text in rows
        ),
        "doc_id bigint, lang_pred string, score double",
    )
