"""Shared text classifier utilities: bounded training samples, letter encoding and calibration."""

from __future__ import annotations

import functools
import itertools
import unicodedata
from collections.abc import Hashable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from wardlake.llm.corpus import doc_id, text_or_empty
from wardlake.runtime import stage

_FIRST_IDEOGRAPHIC_PLANE = 0x20000
_SECTION_CHARACTERS = 1 << 18


@dataclass(frozen=True)
class SampleLimit:
    """Limits on the sample collected to the driver to fit a model. All other steps process every row."""

    max_rows: int = 8000
    max_bytes: int = 32 << 20


class Example(NamedTuple):
    text: str
    label: Hashable


def collect_training_sample(
    documents: DataFrame, labels: DataFrame, limit: SampleLimit
) -> list[Example]:
    """Collect a sample of full texts joined to their ``label`` on ``doc_id``, skipping rows with no id or label.

    Sampling is balanced across labels, so a rare label is exhausted before a frequent one gets more rows. Selection
    uses a hash of the id, so it is deterministic under any partitioning.
    """
    labels = labels.select(doc_id(), "label").dropna()
    hash_fraction = shiftrightunsigned(xxhash64("doc_id"), 11) / float(1 << 53)
    if not (label_counts := labels.groupBy("label").count().collect()):
        return []
    label_count = create_map(*map(lit, itertools.chain(*label_counts)))[col("label")]
    sampled_labels = (
        labels.withColumn("turn", hash_fraction * label_count)
        .where(col("turn") < limit.max_rows)
        .distinct()
        .orderBy("turn", "doc_id", "label")
        .limit(limit.max_rows)
    )
    texts = documents.select(doc_id(), text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    deduplicated = texts.groupBy("doc_id", "label", "turn").agg(
        F.min("text").alias("text")
    )
    candidates = stage(
        deduplicated.withColumn("size", octet_length("text")), "examples"
    )
    candidates = candidates.where(col("size") <= limit.max_bytes)
    sizes = sorted(candidates.select("turn", "size").collect())
    cumulative_bytes = itertools.accumulate(size for _, size in sizes)
    cutoff = next(
        (
            rank
            for (rank, _), total in zip(sizes, cumulative_bytes)
            if total > limit.max_bytes
        ),
        float("inf"),
    )
    sample = (
        candidates.where(col("turn") < cutoff).select("turn", "text", "label").collect()
    )
    return [Example(text, label) for _, text, label in sorted(sample)]


@functools.cache
def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters and marks to lower case and everything else to 0."""
    characters = map(chr, range(_FIRST_IDEOGRAPHIC_PLANE + 1))
    return np.array(
        [ord(c.lower()[0]) * (unicodedata.category(c)[0] in "LM") for c in characters],
        np.uint32,
    )


def iter_letter_chunks(text: str) -> Iterator[np.ndarray]:
    """Yield the text's letters as lower-case code points, with a single 0 before, between and after words.

    Long texts are split into several chunks, at word boundaries where possible.
    """
    start = 0
    while start < len(text):
        code_points = np.frombuffer(
            f" {text[start : start + _SECTION_CHARACTERS]} ".encode("utf-32-le"), "<u4"
        )
        codes = _build_letter_table().take(code_points, mode="clip")
        if start + _SECTION_CHARACTERS < len(text) and len(
            boundaries := np.flatnonzero(codes[2:-1] == 0)
        ):
            codes = codes[: boundaries[-1] + 3]
        start += len(codes) - 2
        keep_mask = np.ones(len(codes), bool)
        np.logical_or(codes[1:], codes[:-1], out=keep_mask[1:])
        yield codes.compress(keep_mask)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def calibration_loss(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return log loss with label smoothing, so that a perfectly classified sample does not cause overconfidence."""
    smoothing = 1 / (len(labels) + 2)
    losses = -np.log(np.maximum(softmax(logits.astype(np.float64)), 1e-300))
    return float(
        (1 - smoothing) * losses[np.arange(len(labels)), labels].mean()
        + smoothing * losses.mean()
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimises held-out loss (Guo et al., 2017), or 1 if there are no labels."""
    if not len(labels):
        return 1.0
    return float(
        min(
            np.geomspace(1 / 16, 16, 65),
            key=lambda value: calibration_loss(logits / value, labels),
        )
    )
