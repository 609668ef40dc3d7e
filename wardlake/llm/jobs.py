"""Jobs that run the operators on a directory of ``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    transform,
)

from wardlake.llm.decontamination import flag_contaminated
from wardlake.llm.exact_dedup import find_exact_duplicates
from wardlake.llm.language import identify_languages, train_language_model
from wardlake.llm.licences import scan_licences, train_licence_model
from wardlake.llm.packing import SEQUENCE_TOKENS, pack_pieces
from wardlake.llm.personal_data import RECOGNISERS, find_personal_data
from wardlake.llm.sharding import assign_shards
from wardlake.llm.simhash import find_near_duplicates
from wardlake.llm.tokens import Vocabulary, token_count, tokenize_into_chunks
from wardlake.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from wardlake.llm.training_order import write_training_order
from wardlake.runtime import scratch_folder, repartition_small_input

# DuckDB reference query used to test ``exact_dedup``. It compares full texts rather than hashes.
EXACT_DEDUP_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = max(doc_id) OVER same_text AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "documents"), "doc_id")


def _in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a document is in the given fold, based only on a hash of its id."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy to keep: the one with the largest id among those with identical text."""
    return find_exact_duplicates(read_documents(spark, data_dir)).drop(
        "text_hash", "n_rows"
    )


def training_shards(
    spark: SparkSession, data_dir: str, output: str | None = None, key: str = "epoch-0"
) -> DataFrame:
    """Write all tokens as shuffled binary shards and return the sequence index with each stored record's checksum."""
    output_dir = output or scratch_folder(spark, "shards")
    shards, index = write_training_order(
        read_documents(spark, data_dir), Vocabulary(), output_dir, key
    )
    return index.join(
        shards.to_frame(spark)
        .select("slot", crc32("ids").alias("ids_crc32"))
        .hint("merge"),
        "slot",
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licence family and report the matching paragraphs."""
    documents = read_documents(spark, data_dir)
    return scan_licences(documents, train_licence_model(documents))


def build_packing_manifest(
    documents: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return each chunk's sequence and offset. Token ids are replaced by a checksum to avoid shuffling them."""
    chunks = (
        tokenize_into_chunks(documents, Vocabulary(), capacity)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
    packed_chunks = pack_pieces(chunks, capacity)
    return packed_chunks.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few 4,096-token sequences as possible, splitting only longer documents."""
    return build_packing_manifest(read_documents(spark, data_dir))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, either verbatim or with names and numbers changed."""
    return flag_contaminated(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, holding out 20% for evaluation."""
    labels = read_table(spark, data_dir, "labels").where(~_in_fold(5, 0))
    return train_toxicity_model(read_documents(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. ``predicted`` uses a threshold of 0.5; ``rejected`` uses a per-language one."""
    return score_toxicity(
        read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        _in_fold(5, 0).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its connected component of near duplicates."""
    components = find_near_duplicates(read_documents(spark, data_dir))
    return components.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 40
) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, keeping identical texts in the same shard.

    ``law`` names the balancing guarantee. Changing the shard count reassigns all documents, so ``grown_shard`` is null.
    """
    return assign_shards(
        read_documents(spark, data_dir), n_shards, token_count(spark, Vocabulary())
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "n_tokens",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of them; the rest are flagged ``held_out``."""
    documents = read_documents(spark, data_dir)
    held_out = _in_fold(4, 2)
    predictions = identify_languages(
        documents, train_language_model(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII as ``kind:start:end``, with counts and a digest of the four high-confidence kinds."""
    high_confidence_kinds = [
        recogniser.kind for recogniser in RECOGNISERS if recogniser.certain
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ),
        sha2(format_spans(filter_spans(*high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )
