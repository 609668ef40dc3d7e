"""Tests for the licence classifier, including notices not seen in training. The paragraphs are synthetic."""

from unittest.mock import Mock

import pytest

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_corpus_df,
    create_edge_case_corpus,
    generate_text,
)
from tests.support import get_physical_plan, get_sample_data_dir, collect_sorted_tuples
from wardlake.llm import jobs, licences
from wardlake.llm.licence_templates import FAMILIES
from wardlake.llm.licences import UNKNOWN, scan_licences, train_licence_model

UNSEEN_NOTICES = {
    "The code in this folder may be used under the MIT license, see the notice.": "mit",
    "# LICENSED UNDER THE APACHE LICENSE,\n# VERSION 2.0": "apache",
    "You may copy it under the terms of the GNU General\nPublic License, version 2 or later.": "gpl",
    "Our parser is offered under the GNU Lesser General Public License v2.1.": "lgpl",
    "Photo by Ada Example, CC BY-SA 2.0": "cc-by-sa",
    "Shared under a Creative Commons Attribution-NonCommercial 3.0 licence.": "cc-by-nc",
    "Figures: CC BY 4.0": "cc-by",
    "© 1999 Example Press, all rights reserved": "proprietary",
    "Licensed under the Lighthouse License, version 3.": UNKNOWN,
    "The general public needs a license to park here.": UNKNOWN,
    "Rights are reserved for all members.": UNKNOWN,
}


@pytest.fixture(scope="module")
def documents(spark):
    return jobs.read_table(spark, get_sample_data_dir("sf0.01"), "documents")


@pytest.fixture(scope="module")
def model(documents):
    return train_licence_model(documents)


def test_classifies_unseen_notices_by_family_or_as_unknown(spark, model):
    texts = [
        f"{generate_text(1, 50)}.\n{paragraph}\n\n{generate_text(2, 50)}"
        for paragraph in UNSEEN_NOTICES
    ]
    predictions = collect_sorted_tuples(
        scan_licences(create_corpus_df(spark, enumerate(texts)), model),
        "doc_id",
        "licence",
    )
    assert (
        dict(zip(UNSEEN_NOTICES, (licence for _, licence in predictions)))
        == UNSEEN_NOTICES
    )


def test_recognises_all_known_notices_and_tags(spark, model):
    expected = {
        text: name
        for name, family in FAMILIES.items()
        for text in (*family.notices, *family.tags)
    }
    predictions = collect_sorted_tuples(
        scan_licences(create_corpus_df(spark, enumerate(expected)), model),
        "doc_id",
        "licence",
    )
    assert dict(zip(expected, (licence for _, licence in predictions))) == expected


@pytest.mark.parametrize(
    ("options", "expected"), [({}, 2500), ({"max_paragraphs": 100}, 100)]
)
def test_trains_on_all_sampled_paragraphs_unless_limited(
    spark, monkeypatch, options, expected
):
    monkeypatch.setattr(
        licences, "_examples", examples_spy := Mock(wraps=licences._examples)
    )
    texts = [
        "\n".join(f"Plain remark {line} on page {page}." for line in range(50))
        for page in range(50)
    ]
    train_licence_model(create_corpus_df(spark, enumerate(texts)), **options)
    assert len(set(examples_spy.call_args.args[0])) == expected


def test_prediction_is_unconfirmed_without_template_match(spark, model):
    (row,) = scan_licences(
        create_corpus_df(spark, [(1, "Mozilla, MPL: Source Code Form")]), model
    ).collect()
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("mpl", False)
    ]
    assert row.licence == UNKNOWN


def test_classifies_sample_corpus_without_shuffles_or_python_udfs(documents, model):
    phrases = {
        "gpl": "GNU GENERAL",
        "mit": "MIT LICENSE",
        "apache": "APACHE",
        "cc-by-nc": "BY-NC",
    }
    phrases["proprietary"] = "RIGHTS RESERVED"
    rows = collect_sorted_tuples(documents, "doc_id", "text")
    expected = [
        (
            doc_id,
            sorted(
                family for family, phrase in phrases.items() if phrase in text.upper()
            ),
        )
        for doc_id, text in rows
    ]
    licences_df = scan_licences(documents, model)
    assert collect_sorted_tuples(licences_df, "doc_id", "families") == expected
    assert not any(
        node in get_physical_plan(licences_df)
        for node in ("Exchange", "Python", "Arrow")
    )


def test_handles_edge_case_rows(spark):
    multi_licence_text = (
        f"Released under the MIT License.\n{LONG_TEXT}.\nAll rights reserved."
    )
    documents = create_edge_case_corpus(spark).unionByName(
        create_corpus_df(spark, [(9, multi_licence_text)]), allowMissingColumns=True
    )
    licences_df = scan_licences(documents, train_licence_model(documents))
    *no_licence_rows, multi_licence_row = collect_sorted_tuples(
        licences_df, "doc_id", "probability", "families"
    )
    assert [row[1:] for row in no_licence_rows] == [(None, [])] * len(EDGE_CASE_ROWS)
    assert multi_licence_row[2] == ["mit", "proprietary"]
    assert (
        scan_licences(
            create_corpus_df(spark, []),
            train_licence_model(create_corpus_df(spark, [])),
        ).count()
        == 0
    )
