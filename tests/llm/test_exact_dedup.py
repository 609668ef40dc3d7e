"""Tests that deduplication by chunk recipe matches full-text comparison."""

import pytest
from pyspark.sql.functions import length

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_corpus_df,
    create_edge_case_corpus,
    generate_text,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    run_sql,
    get_sample_data_dir,
    collect_sorted_tuples,
)
from wardlake.llm import corpus as corpus_module
from wardlake.llm import jobs
from wardlake.llm.exact_dedup import (
    build_chunk_recipes,
    content_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
    group_recipes,
)


def collect_chunks(spark, *texts):
    return [
        chunks
        for _, chunks in collect_sorted_tuples(
            create_corpus_df(spark, enumerate(texts)).select(
                "doc_id", content_chunks("text")
            )
        )
    ]


def test_job_matches_reference_sql(spark):
    data_dir = get_sample_data_dir("sf0.01")
    query = f"WITH documents AS (FROM '{data_dir}/documents.parquet') {jobs.EXACT_DEDUP_SQL}"
    assert_same_rows(jobs.exact_dedup(spark, data_dir), run_sql(query, data_dir))


def test_chunks_reconstruct_text_and_respect_size_limit(spark):
    texts = [
        LONG_TEXT,
        "",
        "\n",
        "x" * 100_000,
        "same line\n" * 5000,
        "🚕" * 40_000 + "\r\n..",
    ]
    for text, chunks in zip(texts, collect_chunks(spark, *texts)):
        assert "".join(chunks) == text
        assert max(map(len, chunks), default=0) <= 64 * 256


def test_insertion_changes_only_nearby_chunks(spark):
    before, after = collect_chunks(spark, LONG_TEXT, "One more sentence. " + LONG_TEXT)
    assert len(before) > 100
    assert len(set(after) - set(before)) <= 3


@pytest.mark.usefixtures("large_table_plans")
def test_hash_collisions_and_reordered_chunks_cause_no_false_duplicates(spark):
    texts = ["a.b.", "b.a.", "a.b.", "a.c.", "A.b.", "a.b. ", "a.b.a.b."]
    recipes = build_chunk_recipes(
        create_corpus_df(spark, enumerate(texts)),
        1,
        fingerprint=lambda chunk: length(chunk) * 0,
    )
    assert collect_sorted_tuples(group_recipes(recipes), "doc_id", "keep_id") == [
        (0, 2),
        *((doc_id, doc_id) for doc_id in range(1, 7)),
    ]


def test_handles_edge_case_rows(spark):
    actual = collect_sorted_tuples(
        find_exact_duplicates(create_edge_case_corpus(spark)),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        "n_rows",
    )
    assert len(actual) == len(EDGE_CASE_ROWS) - 1
    assert {
        (1, 2, 2, False, 1),
        (2, 2, 2, True, 1),
        (5, 5, 1, True, 2),
        (None, None, 1, True, 1),
    } <= set(actual)
    assert find_exact_duplicates(create_corpus_df(spark, [])).count() == 0


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
def test_keeps_one_row_per_text_and_preserves_columns(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(corpus_module, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    duplicates_df = create_corpus_df(
        spark, [(doc_id, generate_text(1, 30)) for doc_id in range(100, 400)]
    )
    documents = create_edge_case_corpus(spark).unionByName(
        duplicates_df, allowMissingColumns=True
    )
    deduplicated_df = drop_exact_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert [
        doc_id for (doc_id,) in collect_sorted_tuples(deduplicated_df, "doc_id")
    ] == [None, -(2**63), 2, 3, 4, 5, 6, 6, 399]


def test_recipe_plan_has_no_python_udfs_and_one_hash_shuffle(spark):
    plan = get_physical_plan(
        build_chunk_recipes(
            spark.read.parquet(f"{get_sample_data_dir('sf0.001')}/documents.parquet")
        )
    )
    assert "Python" not in plan and "Arrow" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
