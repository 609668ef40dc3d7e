"""Tests that decontamination detects benchmark leaks and avoids false positives. All questions are synthetic."""

import re

import pytest
from pyspark.sql.functions import xxhash64

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_corpus_df,
    create_edge_case_corpus,
    generate_text,
)
from tests.support import get_physical_plan, get_sample_data_dir, collect_sorted_tuples
from wardlake.llm import decontamination, jobs
from wardlake.llm.decontamination import (
    flag_contaminated,
    drop_contaminated,
    find_leaks,
    apply_bloom_filter,
    with_templates,
)

QUESTION_TEMPLATE = "{a} walks {n} {u} to the mill and {b} walks {m} {u} to the farm. How much farther does {c} walk than {b}?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    a="Ada", b="Kim", c="Ada", n=12, m=7, u="miles"
)
SHORT_QUESTION = "name the longest river of the continent"


@pytest.fixture
def benchmark(spark):
    items = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, SHORT_QUESTION),
        (3, None),
        (4, "yes"),
        (None, generate_text(77, 60)),
    ]
    return create_corpus_df(spark, items, "item_id bigint, text string")


def test_template_has_typed_placeholders(spark):
    documents = create_corpus_df(
        spark, [(1, "If Émile buys 1,250.5 kg, he pays three Euros. USA 中文")]
    )
    expected = "IF <name> BUYS <number> <unit> <pronoun> PAYS <number> <unit> USA 中 文"
    assert with_templates(documents).first().template == expected.split()


@pytest.mark.usefixtures("large_table_plans")
@pytest.mark.parametrize("max_broadcast_bytes", [0, 10 << 20])
def test_detects_leaks_with_consistent_slot_values(
    spark, benchmark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    variant = QUESTION_TEMPLATE.format(
        a="Noor", b="Lee", c="Noor", n="3.5", m="two", u="km"
    )
    leaks = [
        (ORIGINAL_QUESTION, 1, False),
        (ORIGINAL_QUESTION.upper().replace(" ", " ***\n"), 1, False),
        (ORIGINAL_QUESTION.title(), 1, False),
        (variant, 1, True),
        (variant + " " + variant.replace("Noor", "Sam"), 1, True),
        (SHORT_QUESTION, 2, False),
        (" ".join(generate_text(77, 60).split()[20:33]), None, False),
    ]
    clean_texts = [
        QUESTION_TEMPLATE.format(a="Noor", b="Lee", c="Sam", n=3, m=2, u="km"),
        QUESTION_TEMPLATE.format(a="Noor", b="Noor", c="Noor", n=3, m=2, u="km"),
        variant.replace("km", "hours", 1),
        " ".join(generate_text(77, 60).split()[20:32]),
        "yes, name the longest river",
    ]
    texts = [
        f"{generate_text(8, 40)} {text} {generate_text(9, 40)}"
        for text in [*(leak[0] for leak in leaks), *clean_texts]
    ]
    leaks_df = find_leaks(create_corpus_df(spark, enumerate(texts)), benchmark)
    assert collect_sorted_tuples(leaks_df, "doc_id", "item_id", "reparameterised") == [
        (doc_id, *leak[1:]) for doc_id, leak in enumerate(leaks)
    ]
    assert "Python" not in get_physical_plan(leaks_df)


def test_multiword_value_fills_one_slot(spark):
    text = "If Mary-Ann O'Neil mows sixty-seven square yards at 1.5 million miles per hour, one tenant waits"
    expected = "IF <name> MOWS <number> <unit> AT <number> <unit> <number> TENANT WAITS"
    row = with_templates(create_corpus_df(spark, [(1, text)])).first()
    assert (row.template, row.words) == (
        expected.split(),
        re.findall(r"[A-Z0-9.]+", text.upper()),
    )


def test_matches_slot_values_with_different_word_counts(spark):
    multiword_question = QUESTION_TEMPLATE.format(
        a="Ada King",
        b="Kim Lee Park",
        c="Ada",
        n="twenty-five",
        m="two dozen",
        u="miles per day",
    )
    benchmark_df = create_corpus_df(
        spark,
        [(1, ORIGINAL_QUESTION), (2, multiword_question)],
        "item_id bigint, text string",
    )
    texts = [
        QUESTION_TEMPLATE.format(
            a="Mary Ann",
            b="Mary Lou",
            c="Mary Ann",
            n="forty two",
            m=3,
            u="km per hour",
        ),
        "Question "
        + QUESTION_TEMPLATE.format(a="Noor", b="Sam", c="Noor", n=3, m=2, u="km"),
        QUESTION_TEMPLATE.format(a="Mary Ann", b="Sam", c="Mary Lou", n=3, m=2, u="km"),
        QUESTION_TEMPLATE.format(
            a="Mary Ann", b="Mary", c="Mary Ann", n=3, m=2, u="km"
        ),
    ]
    leaks_df = find_leaks(create_corpus_df(spark, enumerate(texts)), benchmark_df)
    expected = [(doc_id, item_id, 1.0, True) for doc_id in (0, 1) for item_id in (1, 2)]
    assert (
        collect_sorted_tuples(
            leaks_df, "doc_id", "item_id", "coverage", "reparameterised"
        )
        == expected
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10 << 20])
def test_match_extends_across_consecutive_slots(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", max_broadcast_bytes)

    def build_questions(first_number):
        a, b, c = (
            ", ".join(map(str, range(start, start + 8)))
            for start in (first_number, first_number + 10, first_number + 20)
        )
        return [
            f"What is the mean of {a}?",
            f"{a}: which of these is prime?",
            f"add {a} plus {b} minus {c}",
        ]

    repeated_value_question = "name the most frequent value in 1, 2, 3, 4, 5, 6, 7, 7"
    benchmark_df = create_corpus_df(
        spark,
        enumerate([*build_questions(10), repeated_value_question]),
        "item_id bigint, text string",
    )
    clean_texts = [
        ", ".join(map(str, range(100, 140))),
        "What is the mean of 1, 2, 3, 4, 5?",
        "name the most frequent value in 9, 8, 7, 6, 5, 4, 3, 2",
    ]
    texts = [
        f"{generate_text(8, 40)} {text} {generate_text(9, 40)}"
        for text in [*build_questions(50), *clean_texts]
    ]
    leaks_df = find_leaks(
        create_corpus_df(spark, zip([None, 1, 2, 3, 4, 5], texts)), benchmark_df
    )
    expected = [(None, 0, 1.0, True), (1, 1, 1.0, True), (2, 2, 1.0, True)]
    assert (
        collect_sorted_tuples(
            leaks_df, "doc_id", "item_id", "coverage", "reparameterised"
        )
        == expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    windows = spark.range(100_000).withColumn("window_hash", xxhash64("id"))
    filtered_df = apply_bloom_filter(windows, windows.where("id < 5000"), blocks=1000)
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 5000)", "count_if(id >= 5000)"
    ).first()
    assert true_positives == 5000 and false_positives < 0.02 * 95_000


def test_handles_edge_case_rows(spark, benchmark):
    contaminated_df = create_corpus_df(
        spark,
        [
            (None, ORIGINAL_QUESTION),
            (6, f"{LONG_TEXT} {ORIGINAL_QUESTION}"),
            (7, SHORT_QUESTION),
            (7, SHORT_QUESTION),
        ],
    )
    documents = create_edge_case_corpus(spark).unionByName(
        contaminated_df, allowMissingColumns=True
    )
    actual = collect_sorted_tuples(
        flag_contaminated(documents, benchmark),
        "contaminated",
        "doc_id",
        "item_ids",
        "coverage",
    )
    assert [row[1:] for row in actual if row[0]] == [
        (None, [1], 1.0),
        (6, [1], 1.0),
        (7, [2], 1.0),
        (7, [2], 1.0),
    ]
    assert [row[2:] for row in actual if not row[0]] == [([], 0.0)] * len(
        EDGE_CASE_ROWS
    )
    assert collect_sorted_tuples(
        drop_contaminated(documents, benchmark)
    ) == collect_sorted_tuples(create_edge_case_corpus(spark))
    assert drop_contaminated(contaminated_df, benchmark.where("false")).count() == 4
    assert flag_contaminated(create_corpus_df(spark, []), benchmark).count() == 0


def test_job_flags_documents_with_13_gram_overlap(spark):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.upper())
        return set(zip(*(words[start:] for start in range(13))))

    data_dir = get_sample_data_dir("sf0.01")
    benchmark_ngrams = set().union(
        *(
            extract_ngrams(text)
            for (text,) in collect_sorted_tuples(
                jobs.read_table(spark, data_dir, "benchmark"), "text"
            )
        )
    )
    rows = collect_sorted_tuples(
        jobs.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, bool(extract_ngrams(text) & benchmark_ngrams)) for doc_id, text in rows
    ]
    assert (
        collect_sorted_tuples(
            jobs.benchmark_decontamination(spark, data_dir), "doc_id", "contaminated"
        )
        == expected
    )
    assert any(is_contaminated for _, is_contaminated in expected)
