"""Tests for sequence packing: dominance reduction against exhaustive search, best fit against the textbook algorithm."""

import functools
import itertools
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    create_edge_case_corpus,
    generate_text,
)
from tests.support import assert_same_rows, get_sample_data_dir, collect_sorted_tuples
from wardlake.llm import jobs
from wardlake.llm.packing import (
    assemble_sequences,
    pack_best_fit_decreasing,
    pack_pieces,
    plan_packing,
    reduce_by_dominance,
)
from wardlake.llm.tokens import Vocabulary, tokenize_into_chunks

CAPACITY = 30
piece_length_lists = st.lists(st.integers(4, CAPACITY), max_size=10)


@functools.cache
def fewest_bins(lengths: tuple[int, ...], rooms: tuple[int, ...] = ()) -> int:
    if not lengths:
        return len(rooms)
    candidates = {(*rooms, CAPACITY - lengths[0])}
    candidates |= {
        (*rooms[:i], free_capacity - lengths[0], *rooms[i + 1 :])
        for i, free_capacity in enumerate(rooms)
    }
    return min(
        fewest_bins(lengths[1:], tuple(sorted(candidate)))
        for candidate in candidates
        if min(candidate) >= 0
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(piece_length_lists)
def test_dominance_reduction_preserves_optimal_bin_count(lengths):
    fixed_patterns, remaining_counts = reduce_by_dominance(
        np.bincount(np.array(lengths, int), minlength=CAPACITY + 1)
    )
    remaining_lengths = tuple(
        np.repeat(np.arange(CAPACITY + 1), remaining_counts)[::-1].tolist()
    )
    assert sum(pattern.bins for pattern in fixed_patterns) + fewest_bins(
        remaining_lengths
    ) == fewest_bins(tuple(sorted(lengths)[::-1]))


def test_dominance_reduction_finds_patterns_of_one_to_three_pieces():
    fixed_patterns, remaining_counts = reduce_by_dominance(
        np.bincount([29, 29, 20, 10, 14, 8, 7], minlength=CAPACITY + 1)
    )
    assert fixed_patterns == [
        (((29, 1),), 2),
        (((20, 1), (10, 1)), 1),
        (((14, 1), (8, 1), (7, 1)), 1),
    ]
    assert not remaining_counts.any()


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, CAPACITY), max_size=80))
def test_histogram_best_fit_matches_reference_implementation(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= CAPACITY), default=0
        )
        loads = [
            *(Counter(loads) - Counter([best_fit_load])).elements(),
            best_fit_load + length,
        ]
    patterns = pack_best_fit_decreasing(
        np.bincount(np.array(lengths, int), minlength=CAPACITY + 1)
    )
    assert sorted(
        pattern.load for pattern in patterns for _ in range(pattern.bins)
    ) == sorted(loads)


def test_plan_is_compact_and_complete_for_trillions_of_pieces():
    rng = random.Random(1)
    histogram = {length: rng.randrange(1, 10**9) for length in range(1, 4097)}
    patterns = plan_packing(histogram, 4096)
    packed_counts = Counter()
    for runs, bins in patterns:
        packed_counts.update({length: count * bins for length, count in runs})
    assert packed_counts == histogram
    assert len(patterns) <= 3 * 4096
    assert max(pattern.load for pattern in patterns) <= 4096
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        plan_packing({9: 1}, 8)


@pytest.mark.usefixtures("large_table_plans")
def test_edge_case_rows_round_trip_through_sequences(spark):
    tokenizer = Tokenizer.from_file(Vocabulary().path)
    packed_df = pack_pieces(
        tokenize_into_chunks(create_edge_case_corpus(spark), Vocabulary(), 100), 100
    )
    sequences = dict(
        collect_sorted_tuples(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    actual = Counter(
        (
            row.doc_id,
            row.start,
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in packed_df.collect()
    )
    expected = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        expected.update(
            (doc_id, start, token_ids[start : start + 100].tobytes())
            for start in range(0, len(token_ids), 100)
        )
    assert actual == expected
    assert max(map(len, sequences.values())) == 400
    assert jobs.build_packing_manifest(create_corpus_df(spark, [])).count() == 0


def test_manifest_is_independent_of_partitioning(spark):
    documents = create_corpus_df(
        spark, [(doc_id, generate_text(doc_id % 7, 10)) for doc_id in range(200)]
    )
    assert_same_rows(
        jobs.build_packing_manifest(documents.coalesce(1), 64),
        jobs.build_packing_manifest(documents, 64),
    )


def test_job_packs_sequences_without_gaps(spark):
    manifest = jobs.best_fit_packing(spark, get_sample_data_dir("sf0.01"))
    placements = collect_sorted_tuples(manifest, "sequence_id", "offset", "length")
    for _, sequence_rows in itertools.groupby(placements, lambda row: row[0]):
        _, offsets, lengths = zip(*sequence_rows)
        assert [*offsets, sum(lengths)] == list(
            itertools.accumulate(lengths, initial=0)
        )
        assert sum(lengths) <= 4096
    assert (
        len({row[0] for row in placements})
        <= sum(row[2] for row in placements) // 4096 + 2
    )

    text = (
        jobs.read_table(spark, get_sample_data_dir("sf0.01"), "documents")
        .where("doc_id = 0")
        .first()
        .text
    )
    token_ids = [
        *Tokenizer.from_file(Vocabulary().path)
        .encode(text, add_special_tokens=False)
        .ids,
        1,
    ]
    assert manifest.where("doc_id = 0 AND piece = 0").first().ids_crc32 == zlib.crc32(
        np.array(token_ids[:4096], "<u4")
    )
