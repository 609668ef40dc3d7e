"""Tests for language identification: held-out accuracy, model sparsity and edge cases."""

import zlib

import numpy as np
from pyspark.sql.functions import col, when

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_corpus_df,
    create_edge_case_corpus,
    generate_text,
)
from tests.support import get_sample_data_dir, collect_sorted_tuples
from wardlake.llm import jobs
from wardlake.llm.language import (
    N_FEATURES,
    FtrlConfig,
    fit_language_model,
    identify_languages,
    inverse_document_frequencies,
    ngram_counts,
    train_language_model,
)
from wardlake.llm.learning import Example

# Synthetic languages. The first two differ only in the frequency of two letters.
ALPHABETS = {"aa": "aaaabcdefg", "gg": "abcdefgggg", "el": "αβγδεζηθ"}
TRAINING_SAMPLE = [
    Example(generate_text(seed, 60, alphabet), lang)
    for lang, alphabet in ALPHABETS.items()
    for seed in range(40)
]


def test_job_is_accurate_and_calibrated_on_held_out_documents(spark):
    data_dir = get_sample_data_dir("sf0.01")
    joined_df = jobs.language_id(spark, data_dir).join(
        jobs.read_table(spark, data_dir, "documents"), "doc_id"
    )
    rows = joined_df.drop("text").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    accuracy, confidence = np.mean(
        [(row.lang == row.lang_pred, row.score) for row in rows if row.held_out], axis=0
    )
    assert accuracy > 0.98
    assert abs(accuracy - confidence) < 0.02


def test_l1_model_is_sparse_and_predicts_from_full_text():
    idf = np.ones(N_FEATURES, np.float32)
    dense_model, sparse_model = (
        fit_language_model(TRAINING_SAMPLE, idf, FtrlConfig(l1=penalty, steps=2000))
        for penalty in (0.0, 1.0)
    )
    assert len(sparse_model.weights) < len(dense_model.weights) / 3
    assert [
        sparse_model.predict(generate_text(99, 60, alphabet))[0]
        for alphabet in ALPHABETS.values()
    ] == list(ALPHABETS)
    assert (
        sparse_model.predict(
            "1234 " * 100_000 + generate_text(98, 60, ALPHABETS["el"])
        )[0]
        == "el"
    )


def test_idf_counts_each_document_once(spark):
    texts = ["ab ab", "AB!", None, LONG_TEXT]
    counts = sum(
        np.bincount(ngram_counts(text or "").indices, minlength=N_FEATURES)
        for text in texts
    )
    assert counts.max() == 3
    assert np.allclose(
        inverse_document_frequencies(create_corpus_df(spark, enumerate(texts))),
        np.log(5 / (1 + counts)) + 1,
    )


def test_handles_edge_case_rows(spark):
    documents = create_edge_case_corpus(spark).withColumn(
        "lang", when(col("doc_id") != 6, "xx")
    )
    predictions = collect_sorted_tuples(
        identify_languages(documents, train_language_model(documents)),
        "lang_pred",
        "score",
    )
    assert predictions == [("und", 0.0)] * 4 + [("xx", 1.0)] * (len(EDGE_CASE_ROWS) - 4)
    untrained_model = train_language_model(documents.where("false"))
    assert set(
        collect_sorted_tuples(
            identify_languages(documents, untrained_model), "lang_pred", "score"
        )
    ) == {("und", 0.0)}
    assert identify_languages(create_corpus_df(spark, []), untrained_model).count() == 0
