"""Test erasure of patient data from the raw, bronze and silver layers. All messages are synthetic."""

import pytest

from tests.support import (
    make_cdc_envelope,
    make_log_rows,
    collect_sorted_tuples,
    write_parquet,
)
from wardlake.hospital import APPOINTMENTS, PATIENTS
from wardlake.operators.erasure import erase_data_subjects
from wardlake.sources.lake import Lake
from wardlake.sources.logs import MESSAGE_SCHEMA, FileLog
from wardlake.sources.store import TableStore
from wardlake.streaming.layers import start_layers, start_raw
from wardlake.streaming.runner import StreamRunner, await_streams


def make_appointment_event(op, key, patient_id):
    return make_cdc_envelope(
        op, {"appointment_id": key, "patient_id": patient_id, "status": "completed"}, 1
    )


# Message (key, value) pairs, grouped by the expected outcome of an erasure request for patient 7.
ERASED_MESSAGES = [
    (None, make_appointment_event("c", 1, 7)),
    (None, make_appointment_event("u", 1, 8)),
    (None, make_appointment_event("c", None, 7)),
    (None, make_appointment_event("d", 2, 7)),
    (None, make_appointment_event("c", 2, None)),
    (b'{"appointment_id":2}', None),
    (b'{"appointment_id":1}', '{"cut off'),
]
RETAINED_MESSAGES = [
    (None, make_appointment_event("c", 3, 8)),
    (None, make_appointment_event("c", 3, 8)),
    (None, make_appointment_event("c", 7, "7")),
    (None, make_appointment_event("c", None, None)),
    (b'{"appointment_id":"1","patient_id":7}', None),
]


@pytest.mark.usefixtures("large_table_plans")
@pytest.mark.parametrize("failing_layer", ["bronze", "raw"])
def test_erasure_resumes_after_failure_and_is_idempotent(
    spark, tmp_path, monkeypatch, failing_layer
):
    keys, values = zip(*ERASED_MESSAGES, *RETAINED_MESSAGES)
    rows = [
        row | {"msg_key": key}
        for row, key in zip(make_log_rows(APPOINTMENTS, values), keys)
    ]
    write_parquet(tmp_path / "log/0.parquet", MESSAGE_SCHEMA, rows)
    lake = Lake(spark, f"{tmp_path}/lake")
    original_commit = TableStore.commit
    runner = StreamRunner(FileLog(spark, f"{tmp_path}/log"), lake)
    await_streams(
        [
            start_raw(runner, APPOINTMENTS),
            start_layers(runner, [APPOINTMENTS], None, "arrival_day"),
        ]
    )

    def run_erasure():
        erase_data_subjects(
            lake,
            [PATIENTS, APPOINTMENTS],
            PATIENTS,
            spark.sql("VALUES (7), (7), (NULL) AS listed(patient_id)"),
        )
        return set(tmp_path.rglob("*.parquet"))

    def commit_with_injected_failure(store, swaps):
        if store.root.path.endswith(failing_layer):
            raise OSError("power cut")
        original_commit(store, swaps)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(TableStore, "commit", commit_with_injected_failure)
        run_erasure()
    assert run_erasure() == run_erasure()

    raw_df, bronze_df, silver_df = (
        spark.read.parquet(lake.path(layer, "appointments"))
        for layer in ("raw", "bronze", "silver")
    )
    assert collect_sorted_tuples(raw_df, "offset_no") == [
        (offset,) for offset in range(len(ERASED_MESSAGES), len(rows))
    ]
    for layer_df in (bronze_df, silver_df):
        assert collect_sorted_tuples(layer_df, "appointment_id", "patient_id") == [
            (None, None),
            (3, 8),
            (3, 8),
            (7, None),
        ]
