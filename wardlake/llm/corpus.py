"""Helpers for building document keys and filtering the corpus by key."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from wardlake.runtime import has_rows, stage

KEY_COLUMNS = ("doc_id", "text_hash")

# Narrow tables are broadcast up to this many rows, about 100 MB in memory. Larger ones are shuffled.
MAX_BROADCAST_ROWS = 1_000_000


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def select_key_and_text(documents: DataFrame) -> DataFrame:
    """Select the ``KEY_COLUMNS`` and text of each row."""
    return documents.select(
        doc_id(),
        xxhash64(text_or_empty()).alias("text_hash"),
        text_or_empty().alias("text"),
    )


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def prepare_join_side(narrow_df: DataFrame) -> DataFrame:
    """Add a join hint to a narrow, materialized DataFrame to avoid sorting and, if possible, shuffling the texts."""
    return narrow_df.hint(
        "broadcast" if narrow_df.count() <= MAX_BROADCAST_ROWS else "shuffle_hash"
    )


def exclude_documents(documents: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Drop rows whose ``KEY_COLUMNS`` appear in ``excluded_keys``, preserving all columns."""
    return _join_on_document_key(documents, excluded_keys, "left_anti")


def deduplicate_kept_documents(
    documents: DataFrame, dedup_results: DataFrame
) -> DataFrame:
    """Return one row for each document marked ``kept``.

    ``dedup_results`` has one row per key (``KEY_COLUMNS``), with ``n_rows`` counting the input rows that share it.
    """
    affected = stage(
        dedup_results.where("NOT kept OR n_rows > 1").select(*KEY_COLUMNS, "kept"),
        "affected",
    )
    unaffected = _join_on_document_key(documents, affected, "left_anti")
    duplicate_keys = affected.where("kept")
    if not has_rows(duplicate_keys):
        return unaffected
    hash_col = temp_column_name()
    duplicates = _join_on_document_key(
        documents, duplicate_keys, "left_semi"
    ).withColumn(hash_col, xxhash64(text_or_empty()))
    return unaffected.union(
        duplicates.dropDuplicates(["doc_id", hash_col]).drop(hash_col)
    )


def _join_on_document_key(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    same_id = col("corpus.doc_id").eqNullSafe(col("listed.doc_id"))
    same_text = xxhash64(text_or_empty("corpus.text")) == col("listed.text_hash")
    staged_keys = prepare_join_side(
        stage(keys.select(*KEY_COLUMNS), "listed").alias("listed")
    )
    return documents.alias("corpus").join(staged_keys, same_id & same_text, how)
