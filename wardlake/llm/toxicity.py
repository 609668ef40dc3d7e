"""Toxicity scoring with a convolutional classifier and per-language rejection thresholds.

The network is trained on a bounded sample, with text as its only input. Thresholds are then calibrated on the
scores of all labelled documents, because scores for low-resource languages are not comparable with the others.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    lead,
    least,
    lit,
    min_by,
    struct,
    try_element_at,
)

from wardlake.llm.corpus import doc_id, prepare_join_side, text_or_empty
from wardlake.llm.expressions import nested_literal
from wardlake.llm.learning import SampleLimit, collect_training_sample
from wardlake.llm.text_cnn import TextCnnConfig, TextCnn, fit_text_cnn
from wardlake.llm.workers import ship_library

DEFAULT_THRESHOLD = 0.5
THRESHOLD_STEPS = 100

# Minimum labelled documents per class required to calibrate a language-specific threshold.
MIN_CALIBRATION_ROWS = 20


@dataclass(frozen=True)
class ToxicityModel:
    network: TextCnn
    thresholds: Mapping[str, float] = field(default_factory=dict)

    def score(self, spark: SparkSession) -> Column:
        """Return the predicted toxicity probability for the ``text`` column."""
        ship_library(spark)
        broadcast_network = spark.sparkContext.broadcast(self.network)

        def predict_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                [broadcast_network.value.probability(text.as_py()) for text in texts],
                pa.float64(),
            )

        return arrow_udf(predict_batch, "double")(text_or_empty())

    def threshold(self, documents: DataFrame) -> Column:
        threshold_map = nested_literal(dict(self.thresholds), "map<string, double>")
        return coalesce(
            try_element_at(threshold_map, _language_column(documents)),
            lit(DEFAULT_THRESHOLD),
        )


def _language_column(documents: DataFrame) -> Column:
    return (col("lang") if "lang" in documents.columns else lit(None)).cast("string")


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_limit: SampleLimit = SampleLimit(),
    config: TextCnnConfig = TextCnnConfig(),
) -> ToxicityModel:
    """Train on ``labels`` with columns ``doc_id`` and ``toxic`` (0 or 1), ignoring null labels and unmatched ids.

    Languages are read from the documents' optional ``lang`` column. A model trained on a single class
    rejects nothing.
    """
    labels = labels.select(
        doc_id(), col("toxic").cast("boolean").alias("label")
    ).dropna()
    network = fit_text_cnn(
        collect_training_sample(documents, labels, sample_limit), config
    )
    labelled = documents.select(
        doc_id(), "text", _language_column(documents).alias("lang")
    ).join(prepare_join_side(labels), "doc_id")
    score = ToxicityModel(network).score(documents.sparkSession).alias("score")
    return ToxicityModel(
        network, calibrate_thresholds(labelled.select("lang", "label", score))
    )


def calibrate_thresholds(scored: DataFrame) -> dict[str, float]:
    """Return the ``score`` threshold for each ``lang`` that minimises classification errors against ``label``.

    Ties go to the threshold closest to ``DEFAULT_THRESHOLD``.
    """
    score_bin = least(
        floor(col("score") * THRESHOLD_STEPS), lit(THRESHOLD_STEPS - 1)
    ).alias("step")
    histogram = scored.groupBy("lang", score_bin).agg(
        count_if("label").alias("toxic"), count_if(~col("label")).alias("clean")
    )
    lang_window = Window.partitionBy("lang")
    running_window = lang_window.orderBy("step")
    errors = (
        F.sum("toxic").over(running_window)
        + F.sum("clean").over(lang_window)
        - F.sum("clean").over(running_window)
    )
    # All cutoffs between consecutive non-empty bins produce the same errors.
    default_cutoff = lit(round(DEFAULT_THRESHOLD * THRESHOLD_STEPS))
    cutoff = least(
        greatest(default_cutoff, col("step") + 1),
        lead("step", default=THRESHOLD_STEPS).over(running_window),
    )
    minority_count = least(
        F.sum("toxic").over(lang_window), F.sum("clean").over(lang_window)
    )
    candidates = histogram.select(
        "lang",
        cutoff.alias("cut"),
        errors.alias("errors"),
        minority_count.alias("rarer_class"),
    )
    best_threshold = (
        min_by("cut", struct("errors", F.abs(col("cut") - default_cutoff), "cut"))
        / THRESHOLD_STEPS
    )
    eligible = candidates.where(
        col("lang").isNotNull() & (col("rarer_class") >= MIN_CALIBRATION_ROWS)
    )
    return dict(eligible.groupBy("lang").agg(best_threshold).collect())


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the ``score``, language-specific ``threshold`` and ``rejected`` flag for every row, including duplicates.

    Scores at or above the threshold are rejected. Null texts are scored as empty strings, and null or unknown
    languages use ``DEFAULT_THRESHOLD``. Long texts are not truncated. Null ids are preserved, other columns
    are ignored, and empty input returns an empty DataFrame.
    """
    score = model.score(documents.sparkSession)
    threshold = model.threshold(documents)
    scored = documents.select(
        doc_id(), score.alias("score"), threshold.alias("threshold")
    )
    return scored.withColumn("rejected", col("score") >= col("threshold"))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out toxic rows without a shuffle, preserving all columns."""
    return documents.where(
        model.score(documents.sparkSession) < model.threshold(documents)
    )
