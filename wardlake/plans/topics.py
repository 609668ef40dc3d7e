"""Message-level inspection and diagnostics for the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlake.hospital import TABLES
from wardlake.operators import topics
from wardlake.operators.envelopes import (
    find_dead_letters,
    parse_events,
    unwrap_payloads,
)
from wardlake.operators.offsets import find_offset_gaps
from wardlake.plans.inputs import (
    change_log,
    read_messages,
    open_output_lake,
    open_output_log,
)
from wardlake.runtime import run_concurrently, stage
from wardlake.spec import get_topics


def topic_message_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each envelope in one readable line: table, operation and four identifying fields.

    Deletes use the before image. Tombstones and malformed values are skipped.
    """
    return topics.summarize_messages(read_messages(spark, data_dir), TABLES)


def topic_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per topic, including empty subscribed topics and topics with no subscription."""
    return topics.count_messages_by_topic(read_messages(spark, data_dir), TABLES)


def first_message_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first message of each topic and whether it looks like a change envelope.

    A smoke test for producer configuration. The first message has the lowest offset in the lowest partition.
    """
    return topics.get_first_messages(read_messages(spark, data_dir)).drop("n_messages")


def envelope_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every message in the subscribed topics is valid JSON with an operation.

    Each topic's messages are counted as tombstones, malformed, missing an operation, or by their operation.
    """
    return topics.audit_envelopes(read_messages(spark, data_dir), TABLES)


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges that are missing from the stored log.

    Each gap is a run of skipped messages. The timestamps on either side identify the period to backfill.
    """
    return find_offset_gaps(read_messages(spark, data_dir))


def hot_message_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find hot keys that account for more than ``share`` of a topic's messages and will skew keyed processing."""
    return topics.find_hot_keys(read_messages(spark, data_dir), TABLES, share)


def keys_across_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that appear in multiple partitions, for which consumers cannot rely on offset order."""
    return topics.find_multi_partition_keys(read_messages(spark, data_dir), TABLES)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fields that the fixed schemas silently drop or parse as null.

    Each unknown, missing or wrongly typed field is listed with its occurrence count and when it was first seen.
    """
    return topics.detect_schema_drift(read_messages(spark, data_dir), TABLES)


def dead_letter_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine every message that cannot be applied as a change, and record the reason.

    The reason is the first of malformed, no_op, unknown_op, no_row_id and no_position that applies.
    """
    quarantine = open_output_lake(spark, output).table("quarantine", "dead_letters")
    return quarantine.replace(
        find_dead_letters(read_messages(spark, data_dir), TABLES).hint("rebalance")
    )


def recover_wrapped_envelopes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Unwrap and republish events that were invalid only because of a ``payload`` wrapper."""
    unwrapped = unwrap_payloads(change_log(spark, data_dir).read(get_topics(TABLES)))
    recovered = parse_events(stage(unwrapped, "unwrapped"), TABLES)
    output_log = open_output_log(open_output_lake(spark, output))
    run_concurrently(
        spark,
        lambda topic: output_log.publish(topic, recovered.where(col("topic") == topic)),
        get_topics(TABLES),
    )
    return recovered.select(
        "table_name", "partition_no", "offset_no", "row_id", "lsn", "op"
    )
