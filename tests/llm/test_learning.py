"""Tests for training data sampling, word hashing and temperature calibration."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.support import create_corpus_df, generate_text
from wardlake.llm import learning
from wardlake.llm.learning import (
    SampleLimit,
    fit_temperature,
    softmax,
    collect_training_sample,
)
from wardlake.llm.text_cnn import hash_words


def test_sample_is_bounded_deterministic_and_keeps_rare_labels(spark):
    rows = [
        (doc_id, f"{doc_id:010}", "rare" if doc_id < 10 else "common")
        for doc_id in range(2000)
    ] + [(-1, "x" * 5000, "rare")]
    documents = create_corpus_df(
        spark, rows, "doc_id bigint, text string, label string"
    )
    sample = collect_training_sample(documents, documents, SampleLimit(101, 4000))
    assert Counter(example.label for example in sample) == {"common": 90, "rare": 10}
    assert (
        collect_training_sample(
            documents.repartition(3), documents, SampleLimit(101, 505)
        )
        == sample[:50]
    )


def test_splits_long_texts_at_word_boundaries(monkeypatch):
    text = generate_text(1, 300) + " ÉCOLE école “école”"
    unsplit_hashes = hash_words(text)
    monkeypatch.setattr(learning, "_SECTION_CHARACTERS", 23)
    assert np.array_equal(hash_words(text), unsplit_hashes)
    assert len(unsplit_hashes) == 303
    assert len(np.unique(unsplit_hashes[:, 0])) == 301


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (5000, 3))
    labels = (rng.random((5000, 1)) > softmax(logits).cumsum(axis=1)).sum(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)
