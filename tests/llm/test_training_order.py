"""Test the training-order permutation and the round trip of documents through shard files."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import explode
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    create_edge_case_corpus,
    generate_text,
)
from tests.support import get_sample_data_dir, collect_sorted_tuples
from wardlake.llm import jobs, training_order
from wardlake.llm.tokens import Vocabulary
from wardlake.llm.training_order import Permutation, Shards, write_training_order


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 65_537])
def test_permutation_is_bijective(size):
    permutation = Permutation(size, "key")
    slots = permutation.forward(np.arange(size))
    assert sorted(slots) == list(range(size))
    assert permutation.backward(slots).tolist() == list(range(size))


def test_permutation_is_pseudorandom_and_key_dependent():
    indices = np.arange(20_000)
    slots_a, slots_b = (Permutation(len(indices), key).forward(indices) for key in "ab")
    for left, right in [
        (indices, slots_a),
        (slots_a, slots_b),
        (slots_a[1:], slots_a[:-1]),
    ]:
        assert abs(np.corrcoef(left, right)[0, 1]) < 0.03
    large_permutation = Permutation(10**15, "a")
    assert (
        large_permutation.backward(large_permutation.forward(indices)) == indices
    ).all()
    with pytest.raises(ValueError):
        Permutation(5, "a").forward([5])


def test_edge_case_rows_round_trip_through_shards(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(training_order, "DOCUMENTS_PER_STREAM", 4)
    output_dir = tmp_path / "two words"
    _, index_df = write_training_order(
        create_edge_case_corpus(spark), Vocabulary(), str(output_dir), "key", 512, 100
    )
    shards = Shards.open(str(output_dir))
    sequences = list(shards.read())
    unshuffled = [
        sequences[slot][:n_tokens]
        for _, slot, n_tokens in collect_sorted_tuples(
            index_df, "sequence_id", "slot", "n_tokens"
        )
    ]
    stream = np.concatenate(unshuffled)

    tokenizer = Tokenizer.from_file(Vocabulary().path)
    expected = Counter(
        (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        for _, text in EDGE_CASE_ROWS
    )
    assert (
        Counter(
            tuple(ids) for ids in np.split(stream, np.flatnonzero(stream == 1)[:-1] + 1)
        )
        == expected
    )
    assert {file.stat().st_size for file in sorted(output_dir.glob("*.bin"))[:-1]} == {
        100 * 512 * 2
    }
    for slot in (1, 100, 137, len(sequences)):
        assert np.array_equal(list(shards.read(slot)), sequences[slot:])


def test_rerun_writes_only_missing_shards_and_rejects_different_key(
    spark, tmp_path, monkeypatch
):
    documents_df = create_corpus_df(
        spark, [(doc_id, generate_text(doc_id, 40)) for doc_id in range(40)]
    )
    original_write = training_order._write_shards

    def run_job(df, dir_name, key="key"):
        write_training_order(df, Vocabulary(), str(tmp_path / dir_name), key, 64, 16)

    def fail_after_first_pass(*args):
        original_write(*args)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(training_order, "_write_shards", fail_after_first_pass)
        run_job(documents_df, "resumed")
    initial_mtimes = {
        file: file.stat().st_mtime_ns for file in (tmp_path / "resumed").glob("*.bin")
    }
    run_job(documents_df, "resumed")
    run_job(documents_df.repartition(3), "whole")

    resumed_shards, expected_shards = (
        [file.read_bytes() for file in sorted(tmp_path.glob(f"{pattern}/*.bin"))]
        for pattern in ("r*", "w*")
    )
    assert resumed_shards == expected_shards
    assert 0 < len(initial_mtimes) < len(expected_shards)
    assert all(
        file.stat().st_mtime_ns == mtime for file, mtime in initial_mtimes.items()
    )
    with pytest.raises(FileExistsError):
        run_job(documents_df, "whole", key="another")


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    shards, index_df = write_training_order(
        create_corpus_df(spark, []), Vocabulary(), str(tmp_path), "key"
    )
    assert (list(shards.read()), index_df.count(), shards.to_frame(spark).count()) == (
        [],
        0,
        0,
    )


def test_training_shards_job_indexes_every_document(spark):
    index_df = jobs.training_shards(spark, get_sample_data_dir("sf0.001"))
    assert (
        collect_sorted_tuples(index_df, "slot")
        == collect_sorted_tuples(index_df, "sequence_id")
        == [(slot,) for slot in range(index_df.count())]
    )
    assert index_df.select(explode("doc_ids")).distinct().count() == 200
