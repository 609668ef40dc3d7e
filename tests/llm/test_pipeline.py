"""Tests that each pipeline stage removes exactly the rows it targets. All texts are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.support import (
    create_corpus_df,
    create_edge_case_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples
from wardlake.runtime import stage

BENCHMARK_ITEM = generate_text(500, 30)
REJECTED_ROWS_BY_STAGE = {
    "toxicity": [
        (doc_id, f"{generate_text(doc_id, 40)} soggy {generate_text(-doc_id, 40)}")
        for doc_id in range(200, 260)
    ],
    "exact_dedup": [(50, generate_text(100, 80))],
    "simhash_near_dedup": [(300, generate_text(101, 80).upper())],
    "benchmark_decontamination": [(301, f"{generate_text(301, 40)} {BENCHMARK_ITEM}")],
}
CLEAN_ROWS = [(doc_id, generate_text(doc_id, 80)) for doc_id in range(100, 160)]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, int(doc_id >= 200)) for doc_id in (*range(100, 140), *range(200, 240))
    ]
    documents = with_conflicting_columns(
        create_corpus_df(spark, sum(REJECTED_ROWS_BY_STAGE.values(), CLEAN_ROWS))
    )
    documents.write.parquet(f"{corpus_dir}/documents.parquet")
    create_corpus_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    create_corpus_df(
        spark, [(0, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def ids(df) -> list:
    return [doc_id for (doc_id,) in collect_sorted_tuples(df, "doc_id")]


@pytest.mark.parametrize("name", REJECTED_ROWS_BY_STAGE)
def test_stage_removes_only_targeted_rows(spark, data_dir, name):
    documents = with_conflicting_columns(
        create_corpus_df(spark, CLEAN_ROWS + REJECTED_ROWS_BY_STAGE[name])
    )
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, documents, data_dir)
    assert collect_sorted_tuples(filtered_df) == collect_sorted_tuples(
        with_conflicting_columns(create_corpus_df(spark, CLEAN_ROWS))
    )


def test_pipeline_packs_exactly_the_clean_documents(spark, data_dir):
    assert ids(corpus_pipeline.run(spark, data_dir)) == [
        doc_id for doc_id, _ in CLEAN_ROWS
    ]


@pytest.mark.parametrize(
    ("condition", "expected"),
    [("true", [None, None, -(2**63), 2, 4, 5, 6, 6]), ("false", [])],
)
def test_all_stages_handle_edge_case_rows_and_empty_input(
    spark, data_dir, condition, expected
):
    docs = create_edge_case_corpus(spark).where(condition)
    for name, transform in corpus_pipeline.STAGES:
        docs = stage(transform(spark, docs, data_dir), name)
    assert ids(docs.where("piece = 0")) == expected
