"""Exact deduplication with content-defined chunking, using only DataFrame functions.

Chunk boundaries depend on content, so a shared passage produces the same chunks in every document.
Each distinct chunk gets an identifier that is verified against its bytes, and a text's recipe is the ordered
list of its chunk identifiers. Two texts are equal if and only if their recipes are. Chunk contents are shuffled
once, for verification; later steps shuffle only a few bytes per chunk.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    flatten,
    get,
    least,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from wardlake.llm.corpus import (
    KEY_COLUMNS,
    deduplicate_kept_documents,
    select_key_and_text,
)
from wardlake.llm.expressions import let_bind, map_adjacent_pairs
from wardlake.operators.joins import Dimension, join_dimensions
from wardlake.runtime import stage

# A phrase ends at a newline or period, or after 256 characters.
_PHRASE = r"(?s)(?=.)[^\n.]{0,255}+.?"
PHRASES_PER_CHUNK = 16


def content_chunks(text: Column, phrases_per_chunk: int = PHRASES_PER_CHUNK) -> Column:
    """Split text into content-defined chunks that concatenate back to the original.

    A chunk ends after a phrase whose hash is a multiple of ``phrases_per_chunk``, or at four times that many phrases.
    """
    max_phrases = 4 * phrases_per_chunk

    def build_chunks(phrases: Column) -> Column:
        def is_boundary(offset: Column) -> Column:
            previous_hash = xxhash64(get(phrases, offset - 1))
            return (
                (offset == 0)
                | (offset == size(phrases))
                | (previous_hash % phrases_per_chunk == 0)
            )

        def split_range(start: Column, end: Column) -> Column:
            return transform(
                sequence(start, end - 1, lit(max_phrases)),
                lambda offset: concat_ws(
                    "",
                    F.slice(phrases, offset + 1, least(end - offset, lit(max_phrases))),
                ),
            )

        boundaries = F.filter(sequence(lit(0), size(phrases)), is_boundary)
        return let_bind(
            boundaries, lambda bounds: flatten(map_adjacent_pairs(bounds, split_range))
        )

    return let_bind(regexp_extract_all(text, lit(_PHRASE), 0), build_chunks)


def build_chunk_recipes(
    documents: DataFrame,
    phrases_per_chunk: int = PHRASES_PER_CHUNK,
    fingerprint: Callable[[Column], Column] = xxhash64,
) -> DataFrame:
    """Compute each document's ``recipe``, ``text_sha256`` and input row count (``n_rows``).

    A chunk is identified by its ``fingerprint`` and a ``variant`` index that resolves hash collisions.
    A weak fingerprint therefore hurts performance but never produces false duplicates.
    """
    chunks = (
        select_key_and_text(documents)
        .withColumn("text_sha256", sha2("text", 256))
        .select(
            *KEY_COLUMNS,
            "text_sha256",
            posexplode_outer(content_chunks(col("text"), phrases_per_chunk)),
        )
        .fillna({"pos": 0, "col": ""})
        .withColumnsRenamed({"pos": "position", "col": "chunk"})
        .withColumn("fingerprint", fingerprint(col("chunk")))
    )
    chunks_by_fingerprint = chunks.groupBy("fingerprint").agg(
        sort_array(collect_set("chunk")).alias("variants")
    )
    collisions = stage(chunks_by_fingerprint.where(size("variants") > 1), "collisions")
    variant = coalesce(array_position("variants", col("chunk")), lit(1)).alias(
        "variant"
    )
    return (
        join_dimensions(
            chunks,
            Dimension(collisions, ["fingerprint"]),
            spread_by=["doc_id", "position"],
        )
        .groupBy(*KEY_COLUMNS, "text_sha256")
        .agg(
            sort_array(collect_set(struct("position", "fingerprint", variant))).alias(
                "recipe"
            ),
            count_if(col("position") == 0).alias("n_rows"),
        )
    )


def group_recipes(recipes: DataFrame) -> DataFrame:
    """Group documents by recipe, adding ``keep_id`` (the group's largest id), ``group_size`` and a ``kept`` flag."""
    recipes = stage(recipes, "recipes")
    groups = recipes.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    keep_id = coalesce("keep_id", "doc_id")
    return join_dimensions(
        recipes,
        Dimension(groups.where("group_size > 1"), ["recipe"]),
        spread_by=["doc_id"],
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        "text_sha256",
        "text_hash",
        "n_rows",
    )


def find_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return one row per document, marking which one to keep among those with identical text.

    The largest id is kept, with null ids ranked lowest. Null and empty texts are treated as equal. Rows with the
    same id and text form one document and are counted in ``n_rows``. Long texts are compared in full.
    Other columns are ignored, and empty input produces an empty result.
    """
    return group_recipes(build_chunk_recipes(documents))


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return exactly one row per distinct text, preserving all columns."""
    return deduplicate_kept_documents(documents, find_exact_duplicates(documents))
