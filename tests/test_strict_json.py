"""Fuzz test the strict JSON parser against Python's json module, using randomly corrupted synthetic envelopes."""

import json
import random

from pyspark.sql.functions import col
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType

from tests.support import create_df
from wardlake.functions.strict_json import with_json_object
from wardlake.spec import record

IMAGE_SCHEMA = record(id=LongType(), level=DoubleType(), on=BooleanType())
VALID_JSON = [
    '{"before":null,"after":{"id":12,"note":"a\\"b\\u00e9","level":-2.5e1,"on":true},"source":{"lsn":[1,{}]}}',
    '{ "after": {"on": {"id": 1}, "level": [1, 2], "id": 3}, "x": "}" }',
    '{"after":{"id":"7","level":4,"on":false}}',
]
FRAGMENTS = [
    *'{}[]",:\\ \n\t0-.e1',
    "null",
    "true",
    "NaN",
    '""',
    "{}",
    "[]",
    "9" * 20,
    "\x00",
    '],"_values":[',
]


def corrupted_json(rng: random.Random) -> str:
    text = rng.choice(VALID_JSON)
    for _ in range(rng.randint(1, 2)):
        position = rng.randint(0, len(text))
        fragment = rng.choice(["", *FRAGMENTS])
        n_removed = rng.choice([0, 0, 1, 2, 4, len(text)])
        text = text[:position] + fragment + text[position + n_removed :]
    return text


def reference_parse(text: str) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    if not isinstance(value, dict):
        return None
    if not isinstance(after := value.get("after"), dict):
        return {"after": None}
    key, level, flag = (after.get(name) for name in IMAGE_SCHEMA.fieldNames())
    return {
        "after": {
            "id": key if type(key) is int and -(2**63) <= key < 2**63 else None,
            "level": float(level) if type(level) in (int, float) else None,
            "on": flag if type(flag) is bool else None,
        }
    }


def test_matches_reference_parser_on_fuzzed_json(spark):
    rng = random.Random(6)
    samples = {corrupted_json(rng) for _ in range(30_000)} | {
        f"{VALID_JSON[0]}{separator}{VALID_JSON[2]}" for separator in FRAGMENTS
    }
    df = create_df(
        spark, record(text=StringType()), [{"text": text} for text in samples]
    )
    parsed = (
        with_json_object(df, "value", col("text"), record(after=IMAGE_SCHEMA))
        .toArrow()
        .to_pylist()
    )
    assert sum(row["value"] is not None for row in parsed) > 1000
    assert [row for row in parsed if row["value"] != reference_parse(row["text"])] == []
