"""Test held-out accuracy, word order, thresholds and edge cases. The "toxic" phrases are harmless placeholders."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_corpus_df,
    create_edge_case_corpus,
    generate_text,
)
from tests.support import get_physical_plan, get_sample_data_dir, collect_sorted_tuples
from wardlake.llm import jobs
from wardlake.llm.learning import Example
from wardlake.llm.text_cnn import fit_text_cnn
from wardlake.llm.toxicity import (
    ToxicityModel,
    calibrate_thresholds,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)

FILLER = generate_text(0, 200).split()


def surround_with_filler(seed: int, phrase: str) -> str:
    rng = random.Random(seed)
    return " ".join([*rng.sample(FILLER, 8), phrase, *rng.sample(FILLER, 8)])


@pytest.fixture(scope="module")
def network():
    """Train a CNN on two classes with the same words, so only a kernel wider than one word can separate them."""
    phrases = ["turnip soggy", "soggy turnip"]
    return fit_text_cnn(
        [
            Example(surround_with_filler(seed, phrases[seed % 2]), seed % 2)
            for seed in range(600)
        ]
    )


def test_cnn_learns_word_order(network):
    assert all(
        network.probability(surround_with_filler(seed, "Soggy, TURNIP!")) > 0.9
        for seed in range(1000, 1050)
    )
    assert all(
        network.probability(surround_with_filler(seed, "turnip soggy")) < 0.1
        for seed in range(1000, 1050)
    )


def test_cnn_detects_phrase_at_any_position_in_long_text(network):
    for n_words in (0, 16_383, 16_384, 70_000):
        assert network.probability("word " * n_words + "soggy turnip") > 0.9


def test_toxicity_job_is_accurate_on_held_out_documents(spark):
    data_dir = get_sample_data_dir("sf0.1")
    rows = (
        jobs.toxicity_scores(spark, data_dir)
        .join(jobs.read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert np.mean([row.predicted for row in rows if row.held_out and row.toxic]) > 0.9
    assert (
        np.mean([row.predicted for row in rows if row.held_out and not row.toxic])
        < 0.015
    )


def test_calibrates_thresholds_per_language(spark):
    scores = {
        "clear": (0.1, 0.9),
        "harsh": (0.705, 0.95),
        "mild": (0.05, 0.305),
        None: (0.7, 0.9),
        "rare": (0.7, 0.9),
    }
    rows = [
        (lang, label, score)
        for lang, class_scores in scores.items()
        for label, score in zip((False, True), class_scores)
        for _ in range(5 if lang == "rare" else 30)
    ]
    thresholds = calibrate_thresholds(
        create_corpus_df(spark, rows, "lang string, label boolean, score double")
    )
    assert thresholds == {"clear": 0.5, "harsh": 0.71, "mild": 0.3}


def test_language_affects_threshold_but_not_score(spark, network):
    rows = [
        (doc_id, "turnip soggy", lang)
        for doc_id, lang in enumerate(["strict", "other", None])
    ]
    documents_df = create_corpus_df(spark, rows, "doc_id int, text string, lang string")
    scored_df = score_toxicity(documents_df, ToxicityModel(network, {"strict": 0}))
    assert collect_sorted_tuples(scored_df, "doc_id", "threshold", "rejected") == [
        (0, 0.0, True),
        (1, 0.5, False),
        (2, 0.5, False),
    ]
    assert len(set(collect_sorted_tuples(scored_df, "score"))) == 1


def test_toxicity_filter_handles_edge_case_rows(spark, network):
    toxic_df = create_corpus_df(
        spark, [(None, "soggy turnip"), (6, f"{LONG_TEXT} soggy turnip")]
    )
    documents_df = create_edge_case_corpus(spark).unionByName(
        toxic_df, allowMissingColumns=True
    )
    model = ToxicityModel(network)
    assert collect_sorted_tuples(
        drop_toxic(documents_df, model)
    ) == collect_sorted_tuples(create_edge_case_corpus(spark))
    assert "Exchange" not in get_physical_plan(drop_toxic(documents_df, model))
    assert score_toxicity(create_corpus_df(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "labels", [[], [(1, 1), (5, 1), (5, 1), (4, None), (None, 0), (99, 0)]]
)
def test_model_trained_without_both_classes_keeps_all_rows(spark, labels):
    documents_df = create_edge_case_corpus(spark).withColumn(
        "lang", lit(None).cast("string")
    )
    model = train_toxicity_model(
        documents_df, create_corpus_df(spark, labels, "doc_id bigint, toxic int")
    )
    assert drop_toxic(documents_df, model).count() == len(EDGE_CASE_ROWS)
