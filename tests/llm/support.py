"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardlake.runtime import create_literal_df

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMN_NAMES = """chunk corpus count fingerprint findings group_size ids keep_id kept label length listed n_rows
    offset piece score shard size slot spans start template text_hash threshold words""".split()


def generate_text(
    seed: int, n_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    """Generate deterministic text from random words, with a few sentences per line."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(4, 8))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0] for word in words
    ).strip()


LONG_TEXT = generate_text(0, 60_000)

# Nulls, blanks, a very long text, a duplicate row, an ID with two different texts and a text without letters.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (None, generate_text(1, 30)),
    (None, generate_text(2, 30)),
    (4, LONG_TEXT),
    (5, generate_text(3, 30)),
    (5, generate_text(3, 30)),
    (6, generate_text(4, 30)),
    (6, generate_text(5, 30)),
    (-(2**63), "🚕 12 — ?"),
]


def create_corpus_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    return create_literal_df(spark, list(rows), schema)


def with_conflicting_columns(documents: DataFrame) -> DataFrame:
    return documents.withColumns(
        {name: lit("untouched") for name in CONFLICTING_COLUMN_NAMES}
    )


def create_edge_case_corpus(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(create_corpus_df(spark, EDGE_CASE_ROWS))
