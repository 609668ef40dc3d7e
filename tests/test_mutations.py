"""Tests that inserts, updates and deletes keep stored tables consistent with published CDC events."""

import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_same_rows,
    get_sample_data_dir,
    collect_sorted_tuples,
    write_inputs,
)
from wardlake.hospital import ID, TABLES
from wardlake.operators.capture import diff_versions, publish_snapshot, to_row_changes
from wardlake.operators.changes import rebuild_table_state
from wardlake.operators.envelopes import parse_events
from wardlake.operators.loading import store_tables
from wardlake.operators.mutations import build_update_changes
from wardlake.operators.transactions import StoreTransaction
from wardlake.plans import mutations
from wardlake.plans.inputs import open_output_log, read_source_tables
from wardlake.sources.lake import Lake
from wardlake.sources.logs import FileLog
from wardlake.sources.store import WriteConflict
from wardlake.spec import TableSpec, record

COUNTERS = TableSpec("counters", record(id=ID, n=ID), key="id", topic_prefix="test")


@pytest.mark.parametrize(
    "job",
    [
        mutations.insert_patients,
        mutations.insert_appointments,
        mutations.insert_lab_results,
        mutations.update_by_key_lists,
        mutations.update_sampled_rows,
        mutations.delete_patients_cascade,
    ],
)
def test_snapshot_plus_one_event_per_changed_row_rebuilds_stored_tables(
    spark, tmp_path, job
):
    data_dir = get_sample_data_dir("sf0.001")
    lake = Lake(spark, str(tmp_path))
    log = open_output_log(lake)
    originals = read_source_tables(spark, data_dir)
    publish_snapshot(log, originals)
    snapshot_size = log.read().count()
    job(spark, data_dir, lake.root)

    changed_count = 0
    for table in TABLES:
        stored_df = lake.store("source").read(table.name)
        assert_same_rows(
            rebuild_table_state(log.read(), table).select(table.columns), stored_df
        )
        changed_count += diff_versions(originals[table], stored_df, table).count()
    assert 0 < changed_count == log.read().count() - snapshot_size


@pytest.mark.parametrize(("existing", "assigned"), [([], [1, 2]), ([1, 5], [6, 7])])
def test_new_keys_start_after_max_existing_key(spark, tmp_path, existing, assigned):
    requests = [
        {"request_id": request_id, "target": "patients"} for request_id in (30, 4, 30)
    ]
    data_dir = write_inputs(
        tmp_path,
        patients=[{"patient_id": key} for key in existing],
        insert_requests=requests,
    )
    inserted_df = mutations.insert_patients(spark, data_dir)
    assert collect_sorted_tuples(inserted_df, "request_id", "patient_id") == list(
        zip((4, 30), assigned)
    )


def test_rejected_lab_results_are_quarantined_with_reason(spark, tmp_path):
    requests = [
        {
            "request_id": request_id,
            "target": "lab_results",
            "appointment_id": request_id,
        }
        for request_id in (1, 2)
    ]
    data_dir = write_inputs(
        tmp_path / "in", appointments=[{"appointment_id": 1}], insert_requests=requests
    )
    assert mutations.insert_lab_results(
        spark, data_dir, str(tmp_path / "out")
    ).isEmpty()
    rejected_df = (
        Lake(spark, str(tmp_path / "out"))
        .table("quarantine", "refused_lab_results")
        .read()
    )
    assert collect_sorted_tuples(rejected_df, "request_id", "refusal") == [
        (1, "unknown_test"),
        (2, "unknown_appointment"),
    ]


def test_sampled_updates_are_applied_sequentially(spark, tmp_path):
    statuses = ["scheduled"] * 22 + ["Scheduled", "completed", None]
    tables = {
        "appointments": [
            {"appointment_id": key, "status": status}
            for key, status in enumerate(statuses)
        ],
        "lab_results": [
            {"result_id": key, "is_abnormal": flag}
            for key, flag in enumerate([True, False, None])
        ],
        "patients": [
            {"patient_id": key, "is_active": flag}
            for key, flag in enumerate([True] * 8 + [False, None])
        ],
    }
    result_df = mutations.update_sampled_rows(
        spark, write_inputs(tmp_path / "a", **tables)
    )
    assert collect_sorted_tuples(
        result_df.groupBy("statement", "n_eligible", "old_value", "new_value").count()
    ) == [
        ("cancel", 2, "scheduled", "cancelled", 2),
        ("complete", 22, "scheduled", "completed", 20),
        ("deactivate", 8, "true", "false", 5),
        ("toggle_flag", 3, None, None, 1),
        ("toggle_flag", 3, "false", "true", 1),
        ("toggle_flag", 3, "true", "false", 1),
    ]
    assert len(set(collect_sorted_tuples(result_df, "table_name", "row_id"))) == 30
    reordered_dir = write_inputs(
        tmp_path / "b", **{name: rows[::-1] for name, rows in tables.items()}
    )
    assert_same_rows(mutations.update_sampled_rows(spark, reordered_dir), result_df)


def test_cascade_delete_is_idempotent(spark, awkward_dir, tmp_path):
    assert not mutations.delete_patients_cascade(
        spark, awkward_dir, str(tmp_path)
    ).isEmpty()
    assert mutations.delete_patients_cascade(
        spark, awkward_dir, str(tmp_path)
    ).isEmpty()


@pytest.mark.usefixtures("large_table_plans")
def test_commit_rewrites_only_affected_key_ranges(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    store, expected = lake.store("source"), dict.fromkeys(range(100), 0)
    store_tables(store, {COUNTERS: spark.range(100).selectExpr("id", "0L AS n")})

    for updated_ids, deleted_ids, rewritten_count in [
        ([3], [95], 2),
        ([4], [], 1),
        ([], [96, 97, 98, 99], 1),
        ([], [], 0),
    ]:
        files_before = set(store.files("counters"))
        transaction = StoreTransaction(store, open_output_log(lake))
        df = transaction.read(COUNTERS)
        updates_df = build_update_changes(
            df.where(col("id").isin(updated_ids)), COUNTERS, {"n": col("n") + 1}
        )
        transaction.commit(
            {
                COUNTERS: updates_df.union(
                    to_row_changes(df.where(col("id").isin(deleted_ids)), COUNTERS, "d")
                )
            }
        )
        expected = {
            key: n + (key in updated_ids)
            for key, n in expected.items()
            if key not in deleted_ids
        }
        assert collect_sorted_tuples(lake.store("source").read("counters")) == list(
            expected.items()
        )
        assert len(files_before - set(store.files("counters"))) == rewritten_count


def test_failed_publish_is_retried_before_next_mutation(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def raise_connection_error(*_, **__):
        raise ConnectionError("the broker is down")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(FileLog, "publish", raise_connection_error)
        mutations.delete_patients_cascade(spark, awkward_dir, str(tmp_path))
    assert mutations.delete_patients_cascade(
        spark, awkward_dir, str(tmp_path)
    ).isEmpty()
    published_df = parse_events(
        open_output_log(Lake(spark, str(tmp_path))).read(), TABLES
    )
    deleted_df = mutations.delete_patients_cascade(spark, awkward_dir)
    assert collect_sorted_tuples(
        published_df, "table_name", "row_id"
    ) == collect_sorted_tuples(deleted_df, "table_name", "row_id")


def test_publish_partitions_keys_consistently_without_reading_existing_messages(
    spark, tmp_path
):
    log = FileLog(spark, str(tmp_path))
    messages_df = spark.range(50).selectExpr(
        "binary(string(id)) AS msg_key", "binary('{}') AS msg_value"
    )
    log.publish("t", messages_df.coalesce(1))
    (first_file,) = tmp_path.glob("t/*.parquet")
    original_bytes = first_file.read_bytes()
    first_file.write_bytes(b"corrupted for the test")
    for _ in range(2):
        log.publish("t", messages_df.repartition(5), delivery_id="second")
    first_file.write_bytes(original_bytes)
    assert set(
        collect_sorted_tuples(
            log.read().groupBy("msg_key", "partition_no").count(), "count"
        )
    ) == {(2,)}
    assert log.read().select("offset_no").distinct().count() == 100


def test_conflicting_transaction_writes_and_publishes_nothing(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    df = spark.range(3).selectExpr("id", "0L AS n")
    lake.store("source").replace({"counters": df.where("id = 0")})
    first_txn, conflicting_txn = (
        StoreTransaction(lake.store("source"), open_output_log(lake)) for _ in range(2)
    )
    first_txn.commit_inserts(COUNTERS, df.where("id = 1"))
    with pytest.raises(WriteConflict):
        conflicting_txn.commit_inserts(COUNTERS, df.where("id = 2"))
    assert collect_sorted_tuples(lake.store("source").read("counters"), "id") == [
        (0,),
        (1,),
    ]
    assert collect_sorted_tuples(
        parse_events(open_output_log(lake).read(), [COUNTERS]), "row_id"
    ) == [(1,)]
