"""Test SimHash fingerprints, the Gray-code index and connected components against brute-force implementations."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    LONG_TEXT,
    create_corpus_df,
    create_edge_case_corpus,
    generate_text,
)
from tests.support import get_sample_data_dir, collect_sorted_tuples
from wardlake.llm import gray_index, jobs
from wardlake.llm.gray_index import GrayIndex, gray_rank
from wardlake.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicates,
    simhash,
)


def reference_simhash(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints: list[int]) -> list[int]:
    labels = list(range(len(fingerprints)))
    for (i, left), (j, right) in itertools.combinations(enumerate(fingerprints), 2):
        if (left ^ right).bit_count() <= 3 and labels[i] != labels[j]:
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def generate_similar_fingerprints(seed: int, count: int) -> list[int]:
    """Generate chains and dense clusters of fingerprints by flipping up to five bits of earlier ones."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        )
    return fingerprints


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \x0b",
        "One",
        "ÉCOLE two",
        "a b a b a b",
        "no\xa0break\x1cat\x85all x",
        None,
    ],
)
def test_simhash_matches_reference_implementation(text):
    text = LONG_TEXT + " " + generate_text(9, 8000) if text is None else text
    assert simhash(text.encode()) % 2**64 == reference_simhash(text)


def test_adjacent_gray_codes_differ_by_one_bit():
    codes = np.arange(1024, dtype=np.uint64) << 54
    sorted_codes = codes[gray_rank(codes).argsort()]
    assert set(np.bitwise_count(sorted_codes[1:] ^ sorted_codes[:-1])) == {1}


@pytest.mark.parametrize(
    ("count", "max_distance"), [(3, 3), (301, 0), (301, 3), (512, 6)]
)
def test_gray_index_finds_pairs_within_hamming_distance_per_bucket(
    monkeypatch, count, max_distance
):
    monkeypatch.setattr(gray_index, "PAIRS_PER_STEP", 64)
    fingerprints = np.array(generate_similar_fingerprints(count, count), np.uint64)
    index = GrayIndex(fingerprints, fingerprints % 3)
    pairs = sorted(
        pair
        for left, right in index.near_pairs(max_distance)
        for pair in zip(left, right)
    )
    candidates = itertools.combinations(enumerate(index.fingerprints.tolist()), 2)
    assert pairs == [
        (i, j)
        for (i, a), (j, b) in candidates
        if (a ^ b).bit_count() <= max_distance and a % 3 == b % 3
    ]


@pytest.mark.usefixtures("large_table_plans")
def test_splitting_oversized_buckets_preserves_connected_components(spark):
    fingerprints = generate_similar_fingerprints(5, 600)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = create_corpus_df(
        spark,
        zip(range(600), [0] * 600, signed),
        "doc_id bigint, text_hash bigint, fingerprint bigint",
    )
    components_df = cluster_fingerprints(df, max_bucket_rows=16)
    assert collect_sorted_tuples(components_df, "doc_id", "component_id") == list(
        enumerate(reference_connected_components(fingerprints))
    )


def test_near_dedup_job_matches_brute_force(spark):
    texts = collect_sorted_tuples(
        jobs.read_table(spark, get_sample_data_dir("sf0.001"), "documents"),
        "doc_id",
        "text",
    )
    fingerprints = [reference_simhash(text) for _, text in texts]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", label)
        for doc_id, label in enumerate(reference_connected_components(fingerprints))
    ]
    assert (
        collect_sorted_tuples(
            jobs.simhash_near_dedup(spark, get_sample_data_dir("sf0.001"))
        )
        == expected
    )


def test_near_dedup_handles_edge_case_rows(spark):
    near_duplicates_df = create_corpus_df(
        spark, [(7, LONG_TEXT + " more"), (8, generate_text(1, 30).upper())]
    )
    documents_df = create_edge_case_corpus(spark).unionByName(
        near_duplicates_df, allowMissingColumns=True
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert [
        doc_id for (doc_id,) in collect_sorted_tuples(deduplicated_df, "doc_id")
    ] == [None, -(2**63), 1, 4, 5, 6, 6, 8]
    assert find_near_duplicates(create_corpus_df(spark, [])).count() == 0
