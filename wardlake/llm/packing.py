"""Pack documents into as few fixed-size sequences as possible, without splitting those that fit.

Chunks of equal length are interchangeable, so the whole corpus is one bin-packing instance over a histogram of
at most ``capacity`` lengths. The dominance reduction of Martello and Toth ("Lower bounds and reduction
procedures for the bin packing problem", 1990) is applied first, and best-fit decreasing packs the rest.
The plan's size depends only on the capacity. Chunks are joined to the plan by length and rank within that length.
"""

from __future__ import annotations

import bisect
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from wardlake.llm.corpus import KEY_COLUMNS, temp_column_name
from wardlake.llm.ranks import with_salted_row_number
from wardlake.runtime import create_literal_df, stage

SEQUENCE_TOKENS = 4096


class PackingPattern(NamedTuple):
    """A layout shared by ``bins`` sequences, given as ``runs`` of (chunk length, chunk count)."""

    runs: tuple[tuple[int, int], ...]
    bins: int

    @property
    def load(self) -> int:
        return sum(length * count for length, count in self.runs)


def pack_pieces(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of ``tokenize_into_chunks``, replacing them if present.

    Other columns are passed through, so drop ``ids`` if only the placements are needed. Every row is placed,
    including duplicates. Chunks of equal length are ordered by a hash of their key, independent of partitioning.
    Empty input produces no sequences.
    """
    chunks = stage(chunks, "pieces")
    histogram = dict(chunks.groupBy("length").count().collect())
    runs = list(_iter_run_placements(plan_packing(histogram, capacity)))
    schema = "length bigint, first_rank bigint, end_rank bigint, per_bin bigint, first_bin bigint, offset bigint"
    rank_col = temp_column_name()
    run_col = temp_column_name()
    plan = create_literal_df(chunks.sparkSession, runs, schema).select(
        struct("*").alias(run_col)
    )
    in_run = col(rank_col).between(plan[run_col].first_rank, plan[run_col].end_rank - 1)
    index_in_run = col(rank_col) - plan[run_col].first_rank
    return (
        with_salted_row_number(
            chunks, "length", struct(*KEY_COLUMNS, "piece"), rank_col
        )
        .join(broadcast(plan), (col("length") == plan[run_col].length) & in_run)
        .withColumn(
            "sequence_id",
            plan[run_col].first_bin
            + call_function("div", index_in_run, plan[run_col].per_bin),
        )
        .withColumn(
            "offset",
            plan[run_col].offset + index_in_run % plan[run_col].per_bin * col("length"),
        )
        .drop(rank_col, run_col)
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, and its chunks' ``doc_ids`` and ``offsets`` for attention masks."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts)
        .select(
            "sequence_id",
            "length",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that together hold ``histogram[length]`` chunks of each length, at most three per length."""
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Pieces must be 1 to {capacity} tokens long")
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    fixed_patterns, remaining_counts = reduce_by_dominance(counts)
    return fixed_patterns + pack_best_fit_decreasing(remaining_counts)


def reduce_by_dominance(counts: np.ndarray) -> tuple[list[PackingPattern], np.ndarray]:
    """Return the patterns guaranteed to be part of some optimal packing, and the remaining counts by length.

    Removing chunks only removes alternatives, so a dominant set is fixed as many times as its chunk counts allow.
    """
    counts, fixed_patterns, prev_n_fixed = counts.copy(), [], -1
    while len(fixed_patterns) > prev_n_fixed:
        prev_n_fixed = len(fixed_patterns)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while (
                counts[length]
                and (dominant_lengths := _find_dominant_pieces(counts, length))
                is not None
            ):
                bin_contents = Counter([length, *dominant_lengths])
                n_bins = int(
                    min(
                        counts[chunk_length] // per_bin
                        for chunk_length, per_bin in bin_contents.items()
                    )
                )
                for chunk_length, per_bin in bin_contents.items():
                    counts[chunk_length] -= n_bins * per_bin
                fixed_patterns.append(
                    PackingPattern(tuple(bin_contents.items()), n_bins)
                )
    return fixed_patterns, counts


def _find_dominant_pieces(counts: np.ndarray, length: int) -> list[int] | None:
    """Return up to two chunk lengths that dominate all other ways to fill a bin holding ``length``, or None."""
    space = len(counts) - 1 - length
    other_counts = counts[: space + 1] - (np.arange(space + 1) == length)
    candidates = np.repeat(np.arange(space + 1), np.minimum(other_counts, 3))
    if len(candidates) < 2 or candidates[-1] == space or candidates[:2].sum() > space:
        return candidates[-1:].tolist()
    if len(candidates) > 2 and candidates[:3].sum() <= space:
        return None
    # Two more chunks fit, but not three. Pair each candidate with the longest preceding one that still fits.
    pair_indices = (
        np.minimum(
            np.searchsorted(candidates, space - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    if (candidates + candidates[pair_indices])[pair_indices >= 0].max() <= candidates[
        -1
    ]:
        return candidates[-1:].tolist()
    if (
        pair_indices[-1] >= 0
        and candidates[pair_indices[-1]] == candidates[pair_indices.max()]
    ):
        return candidates[[-1, pair_indices[-1]]].tolist()
    return None


def pack_best_fit_decreasing(counts: np.ndarray) -> list[PackingPattern]:
    """Pack chunks with best-fit decreasing, processing identically filled bins as a batch."""
    capacity = len(counts) - 1
    bins_by_space: list[tuple[int, PackingPattern]] = []
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            best_idx = bisect.bisect_left(
                bins_by_space, length, key=lambda entry: entry[0]
            )
            space, (runs, n_bins) = (
                bins_by_space.pop(best_idx)
                if best_idx < len(bins_by_space)
                else (capacity, PackingPattern((), remaining))
            )
            # A bin remains the best fit after receiving a chunk, so add as many chunks as fit.
            per_bin = min(space // length, remaining)
            n_filled = min(n_bins, remaining // per_bin)
            remaining -= n_filled * per_bin
            bisect.insort(
                bins_by_space,
                (
                    space - per_bin * length,
                    PackingPattern((*runs, (length, per_bin)), n_filled),
                ),
            )
            if runs and n_filled < n_bins:
                bisect.insort(
                    bins_by_space, (space, PackingPattern(runs, n_bins - n_filled))
                )
    return [pattern for _, pattern in bins_by_space]


def _iter_run_placements(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the chunk rank range and the starting bin and offset for each run of each pattern."""
    next_rank, first_bin = Counter(), 0
    for runs, n_bins in patterns:
        offset = 0
        for length, per_bin in runs:
            yield length, next_rank[length], next_rank[
                length
            ] + n_bins * per_bin, per_bin, first_bin, offset
            next_rank[length] += n_bins * per_bin
            offset += length * per_bin
        first_bin += n_bins
