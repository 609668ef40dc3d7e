"""Tests for reading and writing CDC messages. The corrupt messages are synthetic."""

import json
from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest

from tests.support import (
    START,
    START_MS,
    assert_same_rows,
    make_cdc_envelope,
    create_df,
    create_log_df,
    collect_sorted_tuples,
)
from wardlake.hospital import (
    APPOINTMENTS,
    ID,
    LAB_RESULTS,
    NUMBER,
    PATIENTS,
    REPORT_DATE,
    TABLES,
    TEXT,
)
from wardlake.operators import capture, changes, topics
from wardlake.operators.envelopes import (
    classify_messages,
    image_schema,
    prefilter_messages,
)
from wardlake.operators.layers import (
    build_bronze_rows,
    raw_to_messages,
    build_raw_rows,
    build_silver_rows,
)
from wardlake.plans.capture import snapshot_diff_events, snapshot_to_topics
from wardlake.plans.changes import repair_log_from_source
from wardlake.plans.inputs import (
    change_log,
    read_messages,
    read_input,
    read_source_tables,
)
from wardlake.sources.logs import FileLog
from wardlake.spec import TableSpec, record, get_topics

GAUGES = TableSpec(
    "gauges", record(id=ID, level=NUMBER, label=TEXT), key="id", topic_prefix="plant"
)
SOURCE_JSON = '"source":{"lsn":1,"ts_ms":2}'

# Each case is (message value, expected bronze row or None, expected fault or None for a valid event).
CASES = [
    (
        '{"op":"r","after":{"id":1,"level":2.5},' + SOURCE_JSON + "}",
        ("r", 1, 2.5, None),
        None,
    ),
    (
        ' {"after" : {"level":3, "x":[{}], "id":1}, "\\u006fp":"u",'
        + SOURCE_JSON
        + "}\n",
        ("u", 1, 3.0, None),
        None,
    ),
    ('{"op":"d","before":{"id":1},"after":null,' + SOURCE_JSON + "}", None, None),
    (
        '{"op":"u","before":{"id":"x"},"after":{"id":4,"label":{"a": 1}},'
        + SOURCE_JSON
        + "}",
        ("u", 4, None, '{"a":1}'),
        None,
    ),
    (
        '{"op":"u","after":{"id":4,"level":"NaN","label":true},' + SOURCE_JSON + "}",
        ("u", 4, None, "true"),
        None,
    ),
    (
        '{"op":"u","after":{"id":4,"level":1e999},' + SOURCE_JSON + "}",
        ("u", 4, None, None),
        None,
    ),
    (None, None, "tombstone"),
    *(
        (text, None, "malformed")
        for text in [
            "",
            " ",
            "{bad",
            "null",
            "42",
            '"{}"',
            '[{"op":"c"}]',
            "{'op':'c'}",
        ]
    ),
    ('{"op":"c","after":{"id":3},"source":{', None, "malformed"),
    ('{"op":"c","after":{"id":3}', None, "malformed"),
    ('{"op":"c","after":{"id":3}} and more', None, "malformed"),
    ('{"op":"c","after":{"id":3}}{"op":"c"}', None, "malformed"),
    ('{"op":"c","after":{"id":3}},{"op":"c"}', None, "malformed"),
    ('{"op":"c","after":{"id":3}}]}', None, "malformed"),
    ('{"op":"c","after":{"id":3}}],"next":[{}', None, "malformed"),
    ('{"op":"c","after":{"id":3,,"level":1}}', None, "malformed"),
    ('{"op":"c","after":{"id":3,"level":NaN}}', None, "malformed"),
    ('{"op":"c","after":{"id":3},}', None, "malformed"),
    ('{"after":{"id":2}}', (None, 2, None, None), "no_op"),
    ('{"payload":{"op":"c","after":{"id":1}}}', None, "no_op"),
    ('{"op":"C","after":{"id":2}}', ("C", 2, None, None), "unknown_op"),
    ('{"op":"u","after":{"id":"2","level":1.5}}', ("u", None, 1.5, None), "no_row_id"),
    ('{"op":"u","after":{"id":2.0}}', ("u", None, None, None), "no_row_id"),
    ('{"op":"u","after":{"ID":2}}', ("u", None, None, None), "no_row_id"),
    (
        '{"op":"u","after":{"id":9223372036854775808}}',
        ("u", None, None, None),
        "no_row_id",
    ),
    ('{"op":"c","after":{}}', ("c", None, None, None), "no_row_id"),
    ('{"op":"c","after":5}', None, "no_row_id"),
    ('{"op":"c","after":[{"id":1}]}', None, "no_row_id"),
    (
        '{"op":"c","after":{"id":1},"source":{"lsn":"1","ts_ms":2}}',
        ("c", 1, None, None),
        "no_position",
    ),
]


def test_bronze_keeps_only_messages_with_after_image(spark):
    log_df = create_log_df(spark, GAUGES, [text for text, _, _ in CASES])
    rows_by_offset = {
        row[-1]: row[:-1]
        for row in collect_sorted_tuples(
            build_bronze_rows(log_df, GAUGES, extra=["offset_no"])
        )
    }
    assert rows_by_offset == {
        offset: row for offset, (_, row, _) in enumerate(CASES) if row
    }


def test_classify_messages_reports_first_matching_fault(spark):
    log_df = create_log_df(spark, GAUGES, [text for text, _, _ in CASES])
    assert collect_sorted_tuples(
        classify_messages(log_df, [GAUGES]), "offset_no", "fault"
    ) == [(n, case[2]) for n, case in enumerate(CASES)]


def test_adult_age_threshold_is_18_times_365_days(spark):
    birth_dates = {1: date(2008, 6, 5), 2: date(2008, 6, 6), 3: date(1968, 4, 19)}
    images = [
        {"patient_id": key, "date_of_birth": (dob - date(1970, 1, 1)).days}
        for key, dob in birth_dates.items()
    ]
    log_df = create_log_df(
        spark,
        PATIENTS,
        [make_cdc_envelope("c", image, 1) for image in [*images, {"patient_id": 4}]],
    )
    assert collect_sorted_tuples(
        build_silver_rows(log_df, PATIENTS, REPORT_DATE), "patient_id", "age"
    ) == [(1, 18), (3, 58)]
    assert (3,) in collect_sorted_tuples(
        build_silver_rows(log_df, PATIENTS), "patient_id"
    )


def test_summary_falls_back_to_before_image(spark):
    table = replace(GAUGES, summary_columns=("id", "label"))
    values = [
        '{"op":"d","before":{"id":1},"after":{}}',
        '{"before":{"id":2},"after":{"x":1}}',
        '{"op":"t"}',
        "{bad",
    ]
    summary_df = topics.summarize_messages(create_log_df(spark, table, values), [table])
    assert collect_sorted_tuples(summary_df, "offset_no", "op_label", "value_1") == [
        (0, "DELETE", "1"),
        (1, "?", None),
        (2, "t", None),
    ]


def test_redelivery_with_different_commit_time_does_not_replace_original_event(spark):
    duplicates = [
        make_cdc_envelope("u", {"id": 1}, 9),
        make_cdc_envelope("u", {"id": 1}, 9, ts_ms=START_MS),
    ]
    assert changes.rebuild_table_state(
        create_log_df(spark, GAUGES, duplicates), GAUGES, START + timedelta(seconds=5)
    ).isEmpty()


def test_image_schema_rejects_conflicting_column_types():
    conflicting_table = TableSpec(
        "others", record(id=ID, level=TEXT), key="id", topic_prefix="plant"
    )
    with pytest.raises(ValueError, match="level"):
        image_schema([GAUGES, conflicting_table], ["id", "level"])


def test_snapshot_message_matches_wire_format(spark):
    row = {
        "patient_id": 7,
        "date_of_birth": date(1968, 4, 19),
        "registered_at": datetime(2025, 3, 9, 2, 30),
    }
    snapshot_df = capture.to_row_changes(
        create_df(spark, PATIENTS.schema, [row]), PATIENTS, "r"
    )
    ((key, value),) = collect_sorted_tuples(
        capture.encode_changes(snapshot_df, PATIENTS, position=5, commit_ms=6)
    )
    message = json.loads(value)
    assert key == b'{"patient_id":7}'
    assert (message["op"], message["before"]) == ("r", None)
    assert (
        message["source"].items()
        >= {"schema": "public", "table": "patients", "lsn": 5, "ts_ms": 6}.items()
    )
    non_null_fields = {
        "patient_id": 7,
        "date_of_birth": -622,
        "registered_at": 1741487400000000,
    }
    assert message["after"] == dict.fromkeys(PATIENTS.columns) | non_null_fields


def test_snapshot_round_trips_included_tables(spark, awkward_dir, tmp_path):
    result_df = snapshot_to_topics(
        spark,
        awkward_dir,
        str(tmp_path),
        "clinic",
        include=["patients", "appointments"],
    )
    log_df = FileLog(spark, str(tmp_path / "topics")).read()
    assert collect_sorted_tuples(
        result_df.groupBy("topic", "op", "n_fields").count()
    ) == [
        ("clinic.public.appointments", "r", 7, 34),
        ("clinic.public.patients", "r", 9, 34),
    ]
    assert log_df.count() == 68
    for table in (PATIENTS, APPOINTMENTS):
        state_df = changes.rebuild_table_state(
            log_df, replace(table, topic_prefix="clinic")
        ).select(table.columns)
        assert_same_rows(state_df, read_input(spark, awkward_dir, table.name))


def test_applying_diff_events_to_old_snapshot_yields_new_snapshot(
    spark, awkward_dir, tmp_path
):
    old_df, new_df = (
        read_input(spark, awkward_dir, name)
        for name in ("appointments_backup", "appointments")
    )
    assert {
        op
        for (op,) in collect_sorted_tuples(
            snapshot_diff_events(spark, awkward_dir, str(tmp_path)), "op"
        )
    } == set("cud")
    replayed_df = changes.roll_forward(
        old_df,
        FileLog(spark, str(tmp_path / "topics")).read(),
        APPOINTMENTS,
        datetime.min,
    )
    assert_same_rows(replayed_df.drop("action"), new_df)
    assert capture.diff_versions(new_df, new_df, APPOINTMENTS).isEmpty()


def test_repaired_log_reconciles_with_source(spark, awkward_dir, tmp_path):
    repair_log_from_source(spark, awkward_dir, str(tmp_path))
    repaired_df = read_messages(spark, awkward_dir).unionByName(
        FileLog(spark, str(tmp_path / "topics")).read()
    )
    sources = read_source_tables(spark, awkward_dir)
    assert all(
        changes.reconcile(sources[table], repaired_df, table).isEmpty()
        for table in (PATIENTS, APPOINTMENTS)
    )
    remaining_repairs = changes.repair_log(
        sources, repaired_df, FileLog(spark, str(tmp_path / "further"))
    )
    assert all(df.isEmpty() for df in remaining_repairs.values())


def test_log_compaction_preserves_current_state_and_is_idempotent(spark):
    operations = [
        ("c", 1),
        ("u", 1),
        ("c", 2),
        ("d", 2),
        ("c", 3),
        ("u", 1),
        ("d", 3),
        ("c", 4),
        ("u", 4),
    ]
    values = [
        make_cdc_envelope(op, {"id": key, "level": lsn}, lsn)
        for lsn, (op, key) in enumerate(operations)
    ]
    log_df = create_log_df(spark, GAUGES, [*values, *values, None])
    cutoff = START + timedelta(seconds=6)
    compacted_df = changes.compact_log(log_df, [GAUGES], cutoff)
    assert collect_sorted_tuples(compacted_df, "offset_no") == [
        (4,),
        (5,),
        (6,),
        (7,),
        (8,),
    ]
    assert_same_rows(changes.compact_log(compacted_df, [GAUGES], cutoff), compacted_df)
    assert_same_rows(
        changes.rebuild_table_state(compacted_df, GAUGES),
        changes.rebuild_table_state(log_df, GAUGES),
    )


def test_raw_layer_can_be_replayed_as_log(spark, awkward_dir):
    log_df = change_log(spark, awkward_dir).read(get_topics(TABLES))
    assert_same_rows(raw_to_messages(build_raw_rows(log_df, TABLES)), log_df)


def test_file_log_offsets_are_unique_and_increase_across_batches(spark, tmp_path):
    log = FileLog(spark, str(tmp_path))
    for num_partitions in (2, 3):
        df = spark.range(0, 10, 1, num_partitions)
        log.publish(
            "t",
            df.selectExpr(
                "binary(NULL) msg_key", f"binary('{num_partitions}') msg_value"
            ),
        )
    assert log.read().select("partition_no", "offset_no").distinct().count() == 20
    assert [
        value
        for _, value in collect_sorted_tuples(log.read(), "offset_no", "msg_value")
    ] == [b"2"] * 10 + [b"3"] * 10


def test_prefilter_keeps_all_json_encodings_of_matching_value(spark):
    statuses = [
        '"completed"',
        '"\\u0063ompleted"',
        '"comp\\u006Ceted"',
        '"scheduled","notes":"completed"',
        '"no_show"',
    ]
    flags = ["true", " \n\ttrue ", '"true"', 'false,"checked":true', "false"]
    cases = [
        (APPOINTMENTS, "status", statuses, 3),
        (LAB_RESULTS, "is_abnormal", flags, 2),
    ]
    for table, field, values, match_count in cases:
        log_df = create_log_df(
            spark, table, [f'{{"after":{{"{field}":{value}}}}}' for value in values]
        )
        assert collect_sorted_tuples(
            build_silver_rows(log_df, table, extra=["offset_no"]), "offset_no"
        ) == [(n,) for n in range(match_count)]
        assert prefilter_messages(log_df, table.rule.marker).count() == match_count + 1
