"""Tests for column expressions, using Python's arithmetic and formatting as the reference."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.support import create_df
from wardlake.functions import temporal
from wardlake.functions.cells import format_cell, parse_cell, plain_decimal
from wardlake.functions.values import outside_range
from wardlake.hospital import DATE, FLAG, ID, NUMBER, TEXT, TIME
from wardlake.spec import record

EPOCH = datetime(1970, 1, 1)
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)

few_examples = settings(max_examples=15, deadline=None, derandomize=True, database=None)


def evaluate(spark, data_type, values, expression):
    df = create_df(
        spark, record(value=data_type), [{"value": value} for value in values]
    )
    return df.select(expression(col("value"))).toArrow().column(0).to_pylist()


@few_examples
@given(st.lists(st.datetimes(), max_size=50))
@example(
    [datetime.min, datetime.max, DST_GAP_TIMESTAMP, EPOCH - timedelta(microseconds=1)]
)
def test_timestamps_round_trip_through_epoch_micros(spark, timestamps):
    micros = [(ts - EPOCH) // timedelta(microseconds=1) for ts in timestamps]
    assert evaluate(spark, TIME, timestamps, temporal.epoch_micros) == micros
    assert evaluate(spark, ID, micros, temporal.from_epoch_micros) == timestamps


def test_out_of_range_epoch_values_decode_as_null(spark):
    out_of_range = [-(2**63), -62135596800000001, 253402300800000000, 2**63 - 1]
    assert evaluate(spark, ID, out_of_range, temporal.from_epoch_micros) == [None] * 4
    assert evaluate(spark, ID, out_of_range, temporal.from_epoch_millis) == [None] * 4
    dates = evaluate(
        spark,
        ID,
        [-719163, -622, 2932897],
        lambda n: temporal.from_epoch_days(n.cast("int")),
    )
    assert dates == [None, date(1968, 4, 19), None]


def test_floor_div_is_exact_and_rounds_down(spark):
    numbers = [-2001, -2000, -1, 0, 999, 1000, 2**63 - 1, -(2**63)]
    assert evaluate(spark, ID, numbers, lambda n: temporal.floor_div(n, 1000)) == [
        n // 1000 for n in numbers
    ]


@pytest.mark.parametrize(
    ("data_type", "accepted", "refused"),
    [
        (
            ID,
            {"007": 7, "-0": 0, "9" * 18: 10**18 - 1},
            ["+7", " 7", "7\n", "12.0", "1" * 19, "٧", "-"],
        ),
        (
            NUMBER,
            {"5": 5.0, "-0.25": -0.25},
            ["5,4", ".5", "5.", "1e3", "NaN", "<0.05"],
        ),
        (
            DATE,
            {"2024-02-29": date(2024, 2, 29)},
            ["1991-02-29", "2024-2-9", "0000-01-01", "2024-02-29 00:00:00"],
        ),
        (
            TIME,
            {"2025-03-09 02:30:00": DST_GAP_TIMESTAMP},
            ["2025-03-09", "2025-03-09 24:00:00"],
        ),
        (FLAG, {"True": True, "False": False}, ["true", "yes", "1", "TrueFalse"]),
        (TEXT, {" null ": " null "}, []),
    ],
)
def test_parse_cell_accepts_only_one_format_per_type(
    spark, data_type, accepted, refused
):
    expected = accepted | dict.fromkeys([*refused, "", None])
    assert evaluate(
        spark, TEXT, expected, lambda cell: parse_cell(cell, data_type)
    ) == list(expected.values())


@few_examples
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), max_size=100))
@example([70.0, 5.83, -0.0, 1e7, 12345678.9, -0.00012, 2e23, 1e23, 5e-324, 0.1 + 0.2])
def test_numbers_are_exported_as_shortest_plain_decimal(spark, numbers):
    decimals = [format(Decimal(repr(number)), "f") for number in numbers]
    assert evaluate(spark, NUMBER, numbers, plain_decimal) == [
        text if "." in text else f"{text}.0" for text in decimals
    ]


def test_export_drops_non_finite_numbers_and_fractional_seconds(spark):
    assert (
        evaluate(spark, NUMBER, [math.nan, math.inf, -math.inf, None], plain_decimal)
        == [None] * 4
    )
    timestamps = [DST_GAP_TIMESTAMP.replace(microsecond=999999), datetime.min]
    cells = evaluate(spark, TIME, timestamps, lambda ts: format_cell(ts, TIME))
    assert cells == ["2025-03-09 02:30:00", "0001-01-01 00:00:00"]


def test_outside_range_uses_inclusive_bounds_and_returns_null_for_null_bound(spark):
    values = [0.69, 0.7, 1.3, 1.31, math.nan, None]
    flags = evaluate(
        spark, NUMBER, values, lambda value: outside_range(value, lit(0.7), lit(1.3))
    )
    assert flags == [True, False, False, True, None, None]
    assert evaluate(
        spark, NUMBER, [None], lambda high: outside_range(lit(0.1), lit(0.7), high)
    ) == [None]
