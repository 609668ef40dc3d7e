"""Corpus pipeline: filter out toxic, duplicate and contaminated documents, then pack the rest into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the documents, labels and benchmark tables.
All stages but the last filter rows and leave columns unchanged. See ``wardlake.llm`` for how null, empty,
duplicate and very long rows are handled. No duplicate rows remain after exact deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake.llm import jobs
from wardlake.llm.decontamination import drop_contaminated
from wardlake.llm.exact_dedup import drop_exact_duplicates
from wardlake.llm.simhash import drop_near_duplicates
from wardlake.llm.toxicity import drop_toxic
from wardlake.runtime import stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score at or above the toxicity threshold for their language."""
    return drop_toxic(docs, jobs.toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the largest ID in each group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each SimHash near-duplicate cluster (3-word shingles, Hamming distance <= 3 per link)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build a manifest that assigns each document chunk to a 4,096-token sequence."""
    return jobs.build_packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared scratch storage."""
    docs = jobs.read_documents(spark, sf_dir)
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
