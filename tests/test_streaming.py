"""Tests for stream restarts, crash recovery and out-of-order events. All messages are synthetic."""

import itertools
import time
from dataclasses import replace
from datetime import datetime, timedelta
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    START,
    assert_same_rows,
    make_cdc_envelope,
    make_log_rows,
    get_physical_plan,
    session_settings,
    collect_sorted_tuples,
    write_parquet,
)
from wardlake.hospital import APPOINTMENTS, LAB_RESULTS, PATIENTS, TABLES
from wardlake.plans import streams as jobs
from wardlake.plans.inputs import read_input
from wardlake.sources.lake import FileTable, Lake
from wardlake.sources.logs import MESSAGE_SCHEMA, FileLog
from wardlake.sources.store import TableStore
from wardlake.streaming import evolution, replay
from wardlake.streaming.alerts import AbnormalAlerts
from wardlake.streaming.current import CurrentCounts, CurrentTable, View
from wardlake.streaming.evolution import added_column_fill_counts, start_evolving_bronze
from wardlake.streaming.layers import read_layer, run_layers, start_layer, start_layers
from wardlake.streaming.monitors import BurstDetector, ChangeDeduplicator
from wardlake.streaming.pairs import LabVisitPairs
from wardlake.streaming.progress import ProgressRecorder, build_batch_report
from wardlake.streaming.runner import StreamRunner, await_streams, every
from wardlake.streaming.visits import GoldVisits


@pytest.fixture
def streams(spark, tmp_path):
    (tmp_path / "log").mkdir()
    return StreamRunner(
        FileLog(spark, str(tmp_path / "log")), Lake(spark, str(tmp_path / "lake"))
    )


@pytest.fixture
def send(tmp_path):
    """Return a function that appends a message file to the log; its keyword arguments override column values."""
    start_offsets = itertools.count(step=10)

    def append_messages(table, *values, **overrides):
        start_offset = next(start_offsets)
        staging_path = tmp_path / "draft.parquet"
        write_parquet(
            staging_path,
            MESSAGE_SCHEMA,
            [row | overrides for row in make_log_rows(table, values, start_offset)],
        )
        staging_path.rename(tmp_path / "log" / f"{start_offset}.parquet")

    return append_messages


def make_appointment_event(op, key, lsn, status="completed", **fields):
    return make_cdc_envelope(
        op, {"appointment_id": key, "status": status, **fields}, lsn
    )


def test_restart_reads_only_new_messages_and_silver_is_append_only(streams, send):
    silver = streams.lake.table("silver", "appointments")
    for lsn, status in enumerate(["completed", "cancelled", "completed"]):
        send(APPOINTMENTS, make_appointment_event("u", 1, lsn, status), None)
        run_layers(streams, [APPOINTMENTS])
    run_layers(streams, [APPOINTMENTS])
    assert read_layer(streams.lake, "bronze", APPOINTMENTS).count() == 3
    assert (silver.read().count(), silver.store.latest().number) == (2, 2)


def test_processing_time_trigger_keeps_consuming_topic(streams, send):
    query = start_layers(
        replace(streams, trigger_seconds=0.2),
        [APPOINTMENTS],
        partition_by="arrival_day",
    )
    try:
        for key in (1, 2):
            send(APPOINTMENTS, make_appointment_event("c", key, key))
            deadline = time.monotonic() + 60
            while (
                read_layer(streams.lake, "silver", APPOINTMENTS).count() < key
                and time.monotonic() < deadline
            ):
                query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    stored_df = read_layer(streams.lake, "silver", APPOINTMENTS)
    assert collect_sorted_tuples(stored_df, "appointment_id", "arrival_day") == [
        (1, START.date()),
        (2, START.date()),
    ]


def test_single_sink_failure_stops_all_streams(spark, streams, send, monkeypatch):
    original_append = FileTable.append

    def append_or_fail(table, *args):
        if table.location.path.endswith("silver/appointments"):
            raise OSError("disk full")
        return original_append(table, *args)

    monkeypatch.setattr(FileTable, "append", append_or_fail)
    send(APPOINTMENTS, make_appointment_event("c", 1, 1))
    with pytest.raises(StreamingQueryException, match="disk full"):
        run_layers(replace(streams, trigger_seconds=15), TABLES)
    assert not spark.streams.active


def test_late_changes_do_not_overwrite_newer_state(spark, streams, send):
    current = CurrentCounts(
        streams.lake, "visits", View.of_columns(APPOINTMENTS, ["status"])
    )
    steps = [
        (
            [
                make_appointment_event("c", 1, 1, "scheduled"),
                make_appointment_event("d", 2, 5),
                make_appointment_event("c", 3, 9, None),
            ],
            [(None, 1), ("scheduled", 1)],
        ),
        (
            [
                make_appointment_event("u", 2, 4),
                make_appointment_event("d", 3, 8),
                make_appointment_event("c", 1, 1, "scheduled"),
            ],
            [(None, 1), ("scheduled", 1)],
        ),
        (
            [
                make_appointment_event("u", 1, 11),
                make_appointment_event("u", 1, 10, "cancelled"),
                make_appointment_event("c", 2, 12),
            ],
            [(None, 1), ("completed", 2)],
        ),
        (
            [
                make_appointment_event("d", 3, 13),
                make_appointment_event("u", 1, 2, "no_show"),
            ],
            [("completed", 2)],
        ),
    ]
    for events, expected_counts in steps:
        send(APPOINTMENTS, *events)
        await_streams([current.start(streams)])
        stored_df = spark.read.parquet(streams.lake.path("current", "visits"))
        assert (
            collect_sorted_tuples(current.counts())
            == collect_sorted_tuples(stored_df.groupBy("status").count())
            == expected_counts
        )
    assert collect_sorted_tuples(current.read()) == [
        (1, "completed", 11),
        (2, "completed", 12),
    ]


@pytest.mark.parametrize("failing_table", ["appointments", "appointments_removed"])
def test_recovers_from_crash_between_row_and_tombstone_commits(
    streams, send, monkeypatch, failing_table
):
    current = CurrentTable.of(streams.lake, APPOINTMENTS)
    original_commit = TableStore.commit

    def commit_or_fail(store, swaps, batch):
        if failing_table in swaps:
            raise RuntimeError("power cut")
        original_commit(store, swaps, batch)

    send(
        APPOINTMENTS,
        make_appointment_event("c", 1, 1),
        make_appointment_event("d", 2, 1),
    )
    await_streams([current.start(streams)])
    send(
        APPOINTMENTS,
        make_appointment_event("d", 1, 5),
        make_appointment_event("c", 2, 5),
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(TableStore, "commit", commit_or_fail)
        await_streams([current.start(streams)])
    await_streams([current.start(streams)])
    assert collect_sorted_tuples(current.read(), "appointment_id", "lsn") == [(2, 5)]
    assert collect_sorted_tuples(current.removed.read(), "appointment_id", "lsn") == [
        (1, 5)
    ]


@pytest.mark.parametrize(
    "make_job",
    [
        lambda lake: CurrentTable.of(lake, APPOINTMENTS),
        lambda _: ChangeDeduplicator(TABLES),
        lambda _: BurstDetector(TABLES),
        lambda _: LabVisitPairs(),
    ],
)
def test_batch_reads_and_rewrites_only_affected_partitions(
    streams, send, tmp_path, monkeypatch, make_job
):
    original_load, loaded_files = TableStore._load, []

    def send_event(partition_index):
        time_sent = START + timedelta(days=30 * partition_index)
        send(
            APPOINTMENTS,
            make_appointment_event("u", partition_index << 20, partition_index << 40),
            msg_key=b"k",
            msg_time=time_sent,
        )

    def record_loaded_files(store, folder, layout, files):
        loaded_files.extend(folder.names("*/part-*") if files is None else files)
        return original_load(store, folder, layout, files)

    for partition_index in range(6):
        send_event(partition_index)
    await_streams([make_job(streams.lake).start(streams)])
    original_files = set(tmp_path.glob("lake/*/*/*=*/*.parquet"))
    monkeypatch.setattr(TableStore, "_load", record_loaded_files)
    send_event(2)
    await_streams([make_job(streams.lake).start(streams)])
    assert (len(original_files), len(set(loaded_files))) == (6, 1)
    assert sum(file.exists() for file in original_files) >= 5


@pytest.mark.usefixtures("large_table_plans")
def test_gold_visits_reflect_independent_patient_and_result_changes(
    spark, streams, send
):
    def make_result_event(op, lsn, appointment_id, is_abnormal=True):
        return make_cdc_envelope(
            op,
            {
                "result_id": 7,
                "appointment_id": appointment_id,
                "is_abnormal": is_abnormal,
            },
            lsn,
        )

    def make_patient_event(op, lsn, last_name):
        return make_cdc_envelope(op, {"patient_id": 50, "last_name": last_name}, lsn)

    steps = [
        (
            {
                APPOINTMENTS: [make_appointment_event("c", 1, 1, patient_id=50)],
                LAB_RESULTS: [make_result_event("c", 2, 100)],
            },
            [(1, False, None, 0, 0)],
        ),
        (
            {
                APPOINTMENTS: [make_appointment_event("c", 100, 1, patient_id=50)],
                PATIENTS: [make_patient_event("u", 4, "New")],
            },
            [(1, True, "New", 0, 0), (100, True, "New", 1, 1)],
        ),
        (
            {
                LAB_RESULTS: [make_result_event("u", 5, 1, False)],
                PATIENTS: [
                    make_patient_event("c", 3, "Old"),
                    make_patient_event("d", 6, None),
                ],
            },
            [(1, False, None, 1, 0), (100, False, None, 0, 0)],
        ),
    ]
    for events_by_table, expected in steps:
        for table, events in events_by_table.items():
            send(table, *events)
        await_streams([GoldVisits().start(streams)])
        stored_df = spark.read.parquet(streams.lake.path(*GoldVisits.PLACE))
        assert (
            collect_sorted_tuples(
                stored_df,
                "appointment_id",
                "patient_found",
                "last_name",
                "n_results",
                "n_abnormal",
            )
            == expected
        )


def test_deduplicates_changes_across_restarts(streams, send):
    job = ChangeDeduplicator(TABLES)
    send(
        APPOINTMENTS,
        make_appointment_event("r", 1, 1),
        make_appointment_event("r", 2, 1),
        make_appointment_event("r", 1, 1),
    )
    await_streams([job.start(streams)])
    send(
        APPOINTMENTS,
        make_appointment_event("r", 2, 1),
        make_appointment_event("u", 2, 2),
        msg_time=START + timedelta(days=12),
    )
    await_streams([job.start(streams)])
    assert collect_sorted_tuples(job.read(streams.lake), "row_id", "lsn") == [
        (1, 1),
        (2, 1),
        (2, 2),
    ]


def test_alerts_push_down_key_filters_to_source_tables(
    spark, awkward_dir, streams, send, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        FileTable, "append", lambda _, df, batch: plans.append(get_physical_plan(df))
    )
    send(
        LAB_RESULTS,
        make_cdc_envelope(
            "c", {"patient_id": 3, "appointment_id": 5, "is_abnormal": True}, 1
        ),
    )
    await_streams(
        [
            AbnormalAlerts(
                lambda table: read_input(spark, awkward_dir, table.name)
            ).start(streams)
        ]
    )
    assert "GreaterThanOrEqual(patient_id,3)" in plans[0]
    assert "GreaterThanOrEqual(appointment_id,5)" in plans[0]


def test_burst_spans_batches_until_gap_is_exceeded(streams, send):
    job = BurstDetector([PATIENTS], period=timedelta(minutes=20))
    for minutes, microseconds, count in [
        (0, 0, 2),
        (30, 0, 1),
        (60, 1, 2),
        (300, 0, 3),
    ]:
        time_sent = START + timedelta(minutes=minutes, microseconds=microseconds)
        send(PATIENTS, *[None] * count, msg_key=b"k", msg_time=time_sent)
        await_streams([job.start(streams)])
    assert collect_sorted_tuples(
        job.read(streams.lake), "first_time", "n_messages"
    ) == [(START, 3), (time_sent, 3)]


def test_message_arriving_days_late_completes_burst(streams, send):
    job = BurstDetector([PATIENTS])
    for minutes in (100, 150, 10_000, 125):
        send(PATIENTS, None, msg_key=b"k", msg_time=START + timedelta(minutes=minutes))
        await_streams([job.start(streams)])
    assert collect_sorted_tuples(
        job.read(streams.lake), "first_time", "n_messages"
    ) == [(START + timedelta(minutes=100), 3)]


def test_joins_messages_arriving_days_late(streams, send):
    job = LabVisitPairs()
    result_event = make_cdc_envelope("c", {"result_id": 5, "appointment_id": 1}, 2)
    for visit_hour, result_hour in [(0, 48), (200, 300), (900, 1000), (252, 152)]:
        send(
            APPOINTMENTS,
            make_appointment_event("u", 1, 1),
            msg_time=START + timedelta(hours=visit_hour),
        )
        send(LAB_RESULTS, result_event, msg_time=START + timedelta(hours=result_hour))
        await_streams([job.start(streams)])
    pairs = collect_sorted_tuples(job.read(streams.lake), "visit_time", "lab_time")
    assert [
        [(timestamp - START) // timedelta(hours=1) for timestamp in pair]
        for pair in pairs
    ] == [
        [0, 48],
        [200, 152],
        [252, 300],
    ]


@pytest.mark.usefixtures("large_table_plans")
def test_newly_skewed_join_key_is_distributed_across_tasks(spark, streams, send):
    result_event = make_cdc_envelope("c", {"result_id": 5, "appointment_id": 1}, 2)
    await_streams([LabVisitPairs().start(streams)])
    send(APPOINTMENTS, *[make_appointment_event("u", 1, 1)] * 10)
    send(LAB_RESULTS, result_event, result_event)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        await_streams([LabVisitPairs().start(streams)])
    pairs = LabVisitPairs().read(streams.lake)
    assert collect_sorted_tuples(pairs, "visit_offset", "lab_offset") == list(
        itertools.product(range(10), (10, 11))
    )
    assert len(pairs.inputFiles()) > 2


def test_joins_messages_with_unset_broker_timestamp(streams, send):
    unset_timestamp = datetime(1969, 12, 31, 23, 59, 59, 999000)
    send(APPOINTMENTS, make_appointment_event("u", 1, 1), msg_time=unset_timestamp)
    send(
        LAB_RESULTS,
        make_cdc_envelope("c", {"result_id": 5, "appointment_id": 1}, 2),
        msg_time=unset_timestamp,
    )
    await_streams([LabVisitPairs().start(streams)])
    assert collect_sorted_tuples(
        LabVisitPairs().read(streams.lake), "result_id", "lab_time"
    ) == [(5, unset_timestamp)]


def test_schema_evolution_survives_restart_and_allows_any_column_name(streams, send):
    for fields in [{}, {"room": 4, "a.b`": {"x": 1}}, {"Room": "B", "": None}]:
        send(APPOINTMENTS, make_appointment_event("c", len(fields), 1, **fields))
        await_streams([start_evolving_bronze(streams, APPOINTMENTS)])
    bronze = streams.lake.table("bronze", "appointments")
    assert collect_sorted_tuples(bronze.read(), "room") == [(None,), (None,), ("4",)]
    fill_counts = collect_sorted_tuples(
        added_column_fill_counts(bronze, APPOINTMENTS),
        "column_name",
        "n_filled",
        "n_rows",
    )
    assert fill_counts == [("", 0, 3), ("Room", 1, 3), ("a.b`", 1, 3), ("room", 1, 3)]


def test_schema_evolution_preserves_field_names_and_overflow_fields(
    streams, send, monkeypatch
):
    monkeypatch.setattr(evolution, "MAX_ADDED_COLUMNS", 2)
    for fields in [{"insuranceId": "x"}, {"Status": 1, "b": 2, "c": None}, {"b": 3}]:
        send(APPOINTMENTS, make_appointment_event("c", 1, 1, **fields))
        await_streams([start_evolving_bronze(streams, APPOINTMENTS)])
    bronze = streams.lake.table("bronze", "appointments")
    assert bronze.read().columns[-3:] == [
        "insuranceId",
        "Status_2",
        evolution.EXTRA_FIELDS,
    ]
    fill_counts = collect_sorted_tuples(
        added_column_fill_counts(bronze, APPOINTMENTS), "column_name", "n_filled"
    )
    assert fill_counts == [("Status", 1), ("b", 2), ("c", 0), ("insuranceId", 1)]


def test_single_stream_run_replays_archive_in_order(spark, awkward_dir, tmp_path):
    archive = FileLog(spark, f"{awkward_dir}/change_log.parquet")
    lake = Lake(spark, str(tmp_path))
    batches = []
    log = replay.split_into_batches(archive, [PATIENTS], lake, min_batches=6)
    timestamps_df = log.stream([PATIENTS.topic]).select("msg_time")
    query = StreamRunner(log, lake).start(
        timestamps_df,
        "order",
        f"{tmp_path}/at",
        lambda batch_df, _: batches.append(collect_sorted_tuples(batch_df)),
    )
    await_streams([query])
    assert len(batches) == 6
    assert sum(batches, []) == collect_sorted_tuples(
        archive.read([PATIENTS.topic]), "msg_time"
    )


def test_interrupted_batch_split_is_rebuilt_on_retry(
    spark, awkward_dir, tmp_path, monkeypatch
):
    archive = FileLog(spark, f"{awkward_dir}/change_log.parquet")
    lake = Lake(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(TableStore, "commit", Mock(side_effect=OSError("power cut")))
        replay.split_into_batches(archive, [PATIENTS], lake, min_batches=3)
    log = replay.split_into_batches(archive, [PATIENTS], lake, min_batches=3)
    assert_same_rows(log.read(), archive.read([PATIENTS.topic]))


@pytest.mark.parametrize("files", [1, 3])
def test_replay_jobs_ingest_new_archive_files_exactly_once(spark, tmp_path, files):
    def add_file(file_index):
        rows = make_log_rows(
            APPOINTMENTS,
            [make_appointment_event("u", 1, 1)] * 3,
            first_offset=3 * file_index,
        )
        path = tmp_path / "change_log.parquet" / f"part {file_index}.parquet"
        write_parquet(path, MESSAGE_SCHEMA, [row | {"msg_key": b"k"} for row in rows])

    for file_indices, n_batches in [(range(files), 3), (range(files, files + 3), 2)]:
        for file_index in file_indices:
            add_file(file_index)
        hourly_counts = jobs.stream_hourly_operation_counts(
            spark, str(tmp_path), f"{tmp_path}/hourly", n_batches
        )
        bursts = jobs.stream_message_bursts(
            spark, str(tmp_path), f"{tmp_path}/bursts", n_batches
        )
        assert (
            collect_sorted_tuples(hourly_counts, "n_events")
            == collect_sorted_tuples(bursts, "n_messages")
            == [(3 * file_indices.stop,)]
        )


def test_batch_exceeding_trigger_interval_is_recorded_and_logged(streams, send, caplog):
    send(
        APPOINTMENTS,
        make_appointment_event("c", 1, 1),
        make_appointment_event("c", 2, 2, "scheduled"),
        None,
    )
    recorder = ProgressRecorder(streams.lake, budget_seconds=0.001)
    await_streams(
        [start_layer(streams, APPOINTMENTS, "silver")], every(60, recorder.record)
    )
    progress_rows = collect_sorted_tuples(
        recorder.read(), "stream_name", "rows_read", "rows_written", "overran"
    )
    assert progress_rows == [("appointments_completed", 3, 1, True)]
    assert "Batch 0 of appointments_completed took" in caplog.text


def test_kafka_consumer_lag_is_computed_from_offsets():
    offsets = {"endOffset": {"t": {"0": 4}}, "latestOffset": {"t": {"0": 9, "1": 2}}}
    progress = {
        "name": "bronze_patients@lake",
        "batchId": 3,
        "timestamp": "2026-01-01T00:00:00.000Z",
        "durationMs": {"triggerExecution": 15_000},
        "sources": [
            {"description": "KafkaV2[Subscribe[t]]", "numInputRows": 4, **offsets}
        ],
    }
    assert build_batch_report(progress, budget_seconds=15) == (
        "bronze_patients",
        3,
        START,
        4,
        None,
        15_000,
        7,
        False,
    )
