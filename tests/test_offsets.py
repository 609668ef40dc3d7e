"""Tests that offset bitmap operations match the results computed from plain offset lists."""

import itertools
import random
from datetime import timedelta

import pytest

from tests.support import START, assert_same_rows, create_df, collect_sorted_tuples
from wardlake.operators.offsets import find_offset_gaps, select_messages_by_id
from wardlake.sources.logs import MESSAGE_SCHEMA

pytestmark = pytest.mark.usefixtures("large_table_plans")

OFFSETS = {
    0: list(range(200)),
    1: [0, 62, 63, 64, 127, 129, 191, 256, 2**40, 2**63 - 1],
    2: sorted(random.Random(5).sample(range(-200, 400), 450)),
    3: [7],
}


@pytest.fixture
def log(spark):
    rows = [
        {
            "topic": "t",
            "partition_no": partition,
            "offset_no": offset,
            "msg_time": timestamp_for_offset(offset),
        }
        for partition, offsets in OFFSETS.items()
        for offset in offsets
    ]
    return create_df(spark, MESSAGE_SCHEMA, rows)


def timestamp_for_offset(offset: int):
    return START - timedelta(seconds=offset % 97)


def test_finds_offset_gaps_within_and_across_bitmap_words(log):
    expected = [
        (
            "t",
            partition,
            before + 1,
            after - 1,
            after - before - 1,
            timestamp_for_offset(before),
            timestamp_for_offset(after),
        )
        for partition, offsets in OFFSETS.items()
        for before, after in itertools.pairwise(offsets)
        if after > before + 1
    ]
    assert collect_sorted_tuples(find_offset_gaps(log)) == expected


def test_select_messages_by_id_returns_each_requested_message_once(log):
    requested_df = log.where("pmod(offset_no, 3) = partition_no")
    assert_same_rows(
        select_messages_by_id(log, requested_df.union(requested_df)), requested_df
    )
