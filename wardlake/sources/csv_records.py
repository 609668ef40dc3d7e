"""Parallel CSV record parsing with support for newlines in quoted cells.

Spark's multi-line reader uses one task per file. This module reads files as lines, using regular file splits. The
quote state at the end of a given line or split depends only on the quote state at its start. A first pass therefore
aggregates each split of the larger files into one summary row to determine every split's initial state. A second
pass joins lines within each split, so only fragments of records that cross a split boundary are shuffled.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Mapping
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from wardlake.runtime import estimated_bytes

# A cell that starts with a quote extends to the next quote that is not escaped by doubling. Other quotes are literal.
_QUOTED = r'(?:[^"]++|"")*+'
_OPEN_LAST_CELL = rf'(?:(?:"{_QUOTED}"|(?!"))[^,]*+,)*+"{_QUOTED}'
_OPENS = rf"\A{_OPEN_LAST_CELL}\z"
_STAYS_OPEN = rf'\A{_QUOTED}(?:"[^,]*+,{_OPEN_LAST_CELL})?\z'


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each non-empty ``record`` as text, with ``is_header`` marking the first record of each file."""
    text_df = spark.read.text(path, lineSep="\n")
    line = col("value")
    lines_df = text_df.select(
        "value",
        (line.contains('"') & line.rlike(_OPENS)).alias("opens"),
        (~line.contains('"') | line.rlike(_STAYS_OPEN)).alias("stays_open"),
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
        "_metadata.file_size",
    )
    sql_conf = spark._jsparkSession.sessionState().conf()
    min_split_bytes = min(
        sql_conf.filesMaxPartitionBytes(), sql_conf.filesOpenCostInBytes()
    )
    may_be_split = col("file_size") > min_split_bytes
    origins = (
        _find_record_start_splits(lines_df.where(may_be_split))
        if estimated_bytes(text_df) > min_split_bytes
        else {}
    )

    records_df = (
        _assemble_records(lines_df, origins)
        .where("origin IS NULL")
        .select("record", "is_header")
    )
    if origins:
        sorted_fragments = sort_array(collect_list(struct("start", "record")))["record"]
        grouped_fragments = (
            _assemble_records(lines_df.where(may_be_split), origins)
            .where("origin IS NOT NULL")
            .groupBy("file", "origin")
        )
        cross_split_df = grouped_fragments.agg(
            array_join(sorted_fragments, "\n").alias("record"),
            bool_or("is_header").alias("is_header"),
        )
        records_df = records_df.unionByName(cross_split_df.select(records_df.columns))
    record = col("record")
    trimmed_record = when(
        record.endswith("\r"), left(record, length(record) - 1)
    ).otherwise(record)
    return records_df.withColumn("record", trimmed_record).where("record != ''")


def split_cells(record: Column) -> Column:
    """Split a record into unquoted cell values. A cell with text after its closing quote keeps its quotes."""

    def unquote(cell: Column) -> Column:
        is_quoted = cell.startswith('"') & cell.rlike(rf'\A"{_QUOTED}"?\z')
        return when(
            is_quoted, regexp_replace(substr(cell, lit(2)), '"("?)', "$1")
        ).otherwise(cell)

    raw_cells = regexp_extract_all(
        concat(lit(","), record), lit(rf',((?:"{_QUOTED})?[^,]*+)'), 1
    )
    return when(record.contains('"'), transform(raw_cells, unquote)).otherwise(
        F.split(record, ",")
    )


def _find_record_start_splits(lines_df: DataFrame) -> dict[tuple[int, int], int]:
    """Map each split that starts mid-record to the start offset of the split where that record begins."""
    opens = col("opens")
    stays_open = col("stays_open")
    # A line either preserves the quote state, toggles it, or resets it to a value independent of the initial state.
    last_reset_expr = F.max(
        when(opens == stays_open, 2 * col("number") + opens.cast("int"))
    )
    summaries_df = (
        lines_df.withColumn("number", monotonically_increasing_id())
        .groupBy("file", "start")
        .agg(
            coalesce(last_reset_expr, lit(-1)).alias("decisive"),
            collect_list(when(opens & ~stays_open, col("number"))).alias("flips"),
            bool_and(stays_open).alias("never_closes"),
        )
        .withColumn(
            "flips",
            size(F.filter("flips", lambda line_id: 2 * line_id > col("decisive"))),
        )
    )
    origins = {}
    for file_id, splits in itertools.groupby(
        sorted(summaries_df.collect()), itemgetter(0)
    ):
        origin = None
        for _, start_offset, last_reset, toggle_count, never_closes in splits:
            if starts_in_quotes := origin is not None:
                origins[file_id, start_offset] = origin
            ends_in_quotes = (
                (starts_in_quotes if last_reset < 0 else last_reset) + toggle_count
            ) % 2
            if not (starts_in_quotes and never_closes):
                origin = start_offset if ends_in_quotes else None
    return origins


def _assemble_records(
    lines_df: DataFrame, origins: Mapping[tuple[int, int], int]
) -> DataFrame:
    """Join lines into records. Records that span splits are returned as fragments with the same ``origin``."""
    origin_splits = {(file_id, origin) for (file_id, _), origin in origins.items()}

    def slice_by_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        for batch in batches:
            file_ids = batch["file"].to_numpy()
            offsets = batch["start"].to_numpy()
            boundaries = (
                np.flatnonzero(
                    (file_ids[1:] != file_ids[:-1]) | (offsets[1:] != offsets[:-1])
                )
                + 1
            )
            for start, end in itertools.pairwise([0, *boundaries, len(batch)]):
                yield (int(file_ids[start]), int(offsets[start])), batch[start:end]

    def compute_quote_states(
        chunk: pa.RecordBatch, starts_in_quotes: bool
    ) -> np.ndarray:
        opens, stays_open = (
            np.append(starts_in_quotes, chunk[name]) for name in ("opens", "stays_open")
        )
        last_reset = np.maximum.accumulate(
            np.arange(len(opens)) * (opens == stays_open)
        )
        toggle_counts = np.cumsum(opens & ~stays_open)
        return (opens[last_reset] + toggle_counts - toggle_counts[last_reset])[
            1:
        ] % 2 == 1

    def build_batch(
        split: tuple[int, int], records: pa.Array, origin: int | None, is_first: bool
    ) -> pa.RecordBatch:
        metadata = *split, pa.scalar(origin, pa.int64()), is_first and split[1] == 0
        columns = [records, *(pa.repeat(value, len(records)) for value in metadata)]
        return pa.record_batch(
            columns, names=["record", "file", "start", "origin", "is_header"]
        )

    def join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split, chunks in itertools.groupby(slice_by_split(batches), itemgetter(0)):
            origin = origins.get(split)
            is_first = True
            buffer = pa.array([], pa.string())
            for _, chunk in chunks:
                ends_in_quotes = compute_quote_states(
                    chunk, len(buffer) > 0 or origin is not None
                )
                bounds = np.append(0, np.flatnonzero(~ends_in_quotes) + len(buffer) + 1)
                lines = pa.concat_arrays([buffer, chunk["value"].cast(pa.string())])
                records = pc.binary_join(pa.ListArray.from_arrays(bounds, lines), "\n")
                buffer = lines[bounds[-1] :]
                if is_first and len(records):
                    yield build_batch(split, records[:1], origin, True)
                    records = records[1:]
                    origin = None
                    is_first = False
                yield build_batch(split, records, None, False)
            if len(buffer):
                origin = (
                    split[1] if origin is None and split in origin_splits else origin
                )
                yield build_batch(
                    split, pa.array(["\n".join(buffer.to_pylist())]), origin, is_first
                )

    schema = (
        "record string, file bigint, start bigint, origin bigint, is_header boolean"
    )
    return lines_df.drop("file_size").mapInArrow(join_lines, schema)
