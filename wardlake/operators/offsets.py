"""Represent sets of messages as offset bitmaps.

Offsets are nearly consecutive, so one 64-bit word represents up to 64 messages. The words are built by
map-side aggregation, before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_or,
    bitwise_not,
    call_function,
    col,
    explode,
    getbit,
    inline,
    lit,
    max_by,
    min_by,
    sequence,
    shiftleft,
    shiftrightunsigned,
    transform,
)

from wardlake.operators.ordered import OrderedGroups, preceding
from wardlake.runtime import stage_for_join, stage
from wardlake.sources.logs import MESSAGE_ID

WORD_BITS = 64

_TOPIC_PARTITION_COLUMNS = ["topic", "partition_no"]


def find_offset_gaps(messages_df: DataFrame) -> DataFrame:
    """Find the missing offset ranges in each partition, with the timestamps of the messages on either side."""
    before, after = col("before"), col("after")
    gaps_df = (
        OrderedGroups.of(
            stage(
                _extract_offset_ranges(_build_offset_bitmaps(messages_df)),
                "offset-runs",
            ),
            _TOPIC_PARTITION_COLUMNS,
            ["first"],
        )
        .scan(before=preceding(col("last")))
        .rows.select(*_TOPIC_PARTITION_COLUMNS, before, col("first").alias("after"))
        .where(after > before + 1)
    )
    boundaries_df = stage_for_join(gaps_df, "gaps").withColumn(
        "offset_no", explode(array(before, after))
    )
    missing_range = [
        (before + 1).alias("first_missing"),
        (after - 1).alias("last_missing"),
    ]
    return (
        messages_df.join(boundaries_df, MESSAGE_ID)
        .groupBy(
            *_TOPIC_PARTITION_COLUMNS,
            *missing_range,
            (after - before - 1).alias("n_missing"),
        )
        .agg(
            min_by("msg_time", "offset_no").alias("time_before"),
            max_by("msg_time", "offset_no").alias("time_after"),
        )
    )


def select_messages_by_id(messages_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the messages whose ``MESSAGE_ID`` appears in ``ids_df``.

    Encoded as bitmaps, tens of millions of IDs fit within the broadcast threshold, which avoids shuffling
    the messages. Above the threshold, the messages are shuffled once.
    """
    bitmaps_df = stage(_build_offset_bitmaps(ids_df), "wanted-offsets")
    return (
        messages_df.withColumn("base", _word_base())
        .join(bitmaps_df, [*_TOPIC_PARTITION_COLUMNS, "base"])
        .where(getbit("bits", _bit_index()) == 1)
        .select(messages_df.columns)
    )


def _word_base() -> Column:
    return col("offset_no").bitwiseAND(-WORD_BITS)


def _bit_index() -> Column:
    return col("offset_no").bitwiseAND(WORD_BITS - 1).cast("int")


def _build_offset_bitmaps(messages_df: DataFrame) -> DataFrame:
    """Build per-partition bitmaps, where bit n of ``bits`` is set if a message exists at offset ``base`` + n."""
    mask = call_function("shiftleft", lit(1).cast("bigint"), _bit_index())
    return messages_df.groupBy(
        *_TOPIC_PARTITION_COLUMNS, _word_base().alias("base")
    ).agg(bit_or(mask).alias("bits"))


def _extract_offset_ranges(bitmaps_df: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` offset of each run of consecutive set bits within a word."""
    bits, base = col("bits"), col("base")

    def find_run_boundaries(neighbour_bits: Column) -> Column:
        boundary_bits = bits.bitwiseAND(bitwise_not(neighbour_bits))
        bit_indices = F.filter(
            sequence(lit(0), lit(WORD_BITS - 1)),
            lambda i: getbit(boundary_bits, i) == 1,
        )
        return transform(bit_indices, lambda i: base + i)

    starts = find_run_boundaries(shiftleft(bits, 1))
    ends = find_run_boundaries(shiftrightunsigned(bits, 1))
    return bitmaps_df.select(
        *_TOPIC_PARTITION_COLUMNS,
        inline(arrays_zip(starts, ends)).alias("first", "last"),
    )
