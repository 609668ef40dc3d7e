"""Tests for table storage, table maintenance and scratch directories."""

import contextlib
import itertools
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, xxhash64

from tests.support import (
    make_cdc_envelope,
    create_df,
    make_log_rows,
    get_physical_plan,
    collect_sorted_tuples,
)
from wardlake import runtime
from wardlake.hospital import APPOINTMENTS, TABLES
from wardlake.operators import maintenance
from wardlake.operators.layers import ARRIVAL_DAY, build_silver_rows
from wardlake.session import lake_settings
from wardlake.sources import table_files
from wardlake.sources.lake import FileTable, Lake
from wardlake.sources.location import Location
from wardlake.sources.logs import MESSAGE_SCHEMA
from wardlake.sources.ranges import (
    KEY_RANGE,
    partition_by_key_range,
    build_key_pruning_filter,
)
from wardlake.sources.store import Batch, FileSwap, TableStore, WriteConflict


def test_failed_write_leaves_all_tables_unchanged(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace({"a": spark.range(1), "b": spark.range(2)})
    failing_df = spark.range(20).where("assert_true(id < 19, 'out of order') IS NULL")
    with pytest.raises(Exception, match="out of order"):
        store.replace({"a": spark.range(10), "b": failing_df})
    reopened = TableStore(spark, str(tmp_path))
    assert (reopened.read("a").count(), reopened.read("b").count()) == (1, 2)


def read_parquet_without_spark(folder) -> list[tuple]:
    """Return the sorted rows of all Parquet files under the folder, without using Spark or wardlake."""
    return sorted(
        row
        for file in Path(folder).rglob("*.parquet")
        for row in collect_sorted_tuples(pq.ParquetFile(file).read())
    )


@contextlib.contextmanager
def power_cut_after(monkeypatch, n_moves: int):
    original_move = Location.move_to
    move_counter = itertools.count()

    def move_or_fail(*locations):
        if next(move_counter) >= n_moves:
            raise OSError("power cut")
        original_move(*locations)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Location, "move_to", move_or_fail)
        yield


@pytest.mark.parametrize("n_moves", [0, 1, 3, 6])
def test_next_run_completes_interrupted_commit(spark, tmp_path, monkeypatch, n_moves):
    TableStore(spark, str(tmp_path)).replace(
        dict.fromkeys("ab", spark.range(0, 2, 1, 2))
    )
    monkeypatch.setattr(table_files, "RUN_ID", "second")
    with power_cut_after(monkeypatch, n_moves):
        TableStore(spark, str(tmp_path)).replace(
            dict.fromkeys("ab", spark.range(5, 7, 1, 2))
        )
    monkeypatch.setattr(table_files, "RUN_ID", "third")
    assert (
        collect_sorted_tuples(TableStore(spark, str(tmp_path)).read("b"))
        == read_parquet_without_spark(tmp_path / "a")
        == [(5,), (6,)]
    )


def test_deletes_only_files_written_by_current_run(spark, tmp_path, monkeypatch):
    lake = Lake(spark, str(tmp_path))
    lake.table("gold", "t").replace(spark.range(1))
    monkeypatch.setattr(table_files, "RUN_ID", "later")
    for start_id in (10, 20):
        lake.table("gold", "t").replace(spark.range(start_id, start_id + 1))
    lake.table("gold", "t").store.write(spark.range(30, 31))
    assert (
        read_parquet_without_spark(tmp_path / "gold/t"),
        read_parquet_without_spark(tmp_path),
    ) == ([(20,)], [(0,), (20,), (30,)])
    assert [read_parquet_without_spark(folder) for folder in lake.unused_folders()] == [
        [(0,)],
        [(30,)],
        [],
    ]


def test_table_supports_external_readers_and_partition_pruning(spark, tmp_path):
    table = FileTable(spark, f"{tmp_path}/t")
    for batch_id in (0, 1, 1, 2):
        df = spark.range(4).selectExpr(
            "id", "date_add('2026-03-01', int(id % 2)) AS arrival_day"
        )
        table.append(df, Batch("stream", batch_id), ARRIVAL_DAY)
    maintenance.compact(table)
    external_df = spark.read.parquet(f"{tmp_path}/t")
    assert collect_sorted_tuples(external_df) == sorted(collect_sorted_tuples(df) * 3)
    assert (
        len(read_parquet_without_spark(tmp_path / "t")),
        len(external_df.inputFiles()),
    ) == (12, 2)
    for stored_df in (external_df, table.read()):
        assert "PartitionFilters: [isnotnull(arrival_day" in get_physical_plan(
            stored_df.where("arrival_day = '2026-03-02'")
        )


def test_query_can_combine_snapshots_before_and_after_append(spark, tmp_path):
    table = FileTable(spark, f"{tmp_path}/t")
    counts = []
    for _ in range(2):
        table.append(spark.range(3))
        counts.append(table.read().groupBy().count())
    assert collect_sorted_tuples(runtime.union_all(counts)) == [(3,), (6,)]


def test_commit_metadata_size_stays_constant(spark, tmp_path):
    table = FileTable(spark, f"{tmp_path}/t")
    sizes = set()
    for batch_id in range(6):
        table.append(spark.range(0, 2, 1, 2), Batch("stream", batch_id))
        sizes.add(
            sum(
                file.stat().st_size
                for file in (tmp_path / "_work").rglob("*")
                if file.is_file()
            )
        )
    assert len(sizes) == 1


def test_append_rejects_externally_written_table(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/t")
    with pytest.raises(WriteConflict, match="another program"):
        FileTable(spark, f"{tmp_path}/t").append(spark.range(1))


def test_commit_rejects_stale_base_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    base_version = store.latest()
    TableStore(spark, str(tmp_path)).replace({"a": spark.range(1)})
    with pytest.raises(WriteConflict):
        store.commit(
            {"a": FileSwap(store.write(spark.range(2)))}, based_on=base_version
        )


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_batch_append_is_idempotent_and_rejects_other_streams(
    spark, tmp_path, file_format
):
    for batch_id in (0, 0, 1, 1):
        FileTable(spark, str(tmp_path), file_format).append(
            spark.range(2), Batch("stream", batch_id)
        )
    table = FileTable(spark, str(tmp_path), file_format)
    assert table.read().count() == 4
    with pytest.raises(WriteConflict):
        table.append(spark.range(2), Batch("stream with a new checkpoint", 2))


def test_append_rejects_different_file_format(spark, tmp_path):
    FileTable(spark, str(tmp_path), "orc").append(spark.range(2))
    with pytest.raises(ValueError, match="holds orc files"):
        FileTable(spark, str(tmp_path)).append(spark.range(2))


def test_empty_batch_leaves_no_files(spark, tmp_path):
    FileTable(spark, f"{tmp_path}/t").append(
        spark.range(5).where("id < 0"), Batch("stream", 0)
    )
    assert not [path for path in tmp_path.rglob("*") if path.is_file()]


def test_append_allows_new_columns_but_rejects_type_changes(spark, tmp_path):
    table = FileTable(spark, str(tmp_path))
    table.append(spark.range(1))
    table.append(spark.range(1, 2).withColumn("note", lit("new")))
    with pytest.raises(ValueError, match="id:string"):
        table.append(spark.range(1).selectExpr("string(id) AS id"))
    assert collect_sorted_tuples(table.read()) == [(0, None), (1, "new")]


def test_compaction_preserves_all_rows_during_concurrent_append(
    spark, tmp_path, monkeypatch
):
    table = FileTable(spark, str(tmp_path))
    df = spark.range(40).selectExpr("id % 5 AS id", "id % 2 AS half")
    for batch_id in range(3):
        table.append(df, Batch("stream", batch_id), partition_by="half")
    original_commit = table.store.commit

    def commit_after_concurrent_append(swaps):
        FileTable(spark, str(tmp_path)).append(
            df, Batch("stream", 3), partition_by="half"
        )
        original_commit(swaps)

    monkeypatch.setattr(table.store, "commit", commit_after_concurrent_append)
    maintenance.compact(table)
    assert collect_sorted_tuples(
        maintenance.profile_partitions(table, "half", "id")
    ) == [(0, 80, 5, 2), (1, 80, 5, 2)]
    assert collect_sorted_tuples(table.read()) == sorted(collect_sorted_tuples(df) * 4)
    assert table.contains(Batch("stream", 3))


def test_compacts_table_partitioned_by_key_range(spark, tmp_path):
    table = FileTable(spark, f"{tmp_path}/t")
    for _ in range(2):
        table.append(
            partition_by_key_range(spark.range(3), "id"), partition_by=KEY_RANGE
        )
    maintenance.compact(table)
    assert (collect_sorted_tuples(table.read()), len(table.read().inputFiles())) == (
        sorted([(0,), (1,), (2,)] * 2),
        1,
    )


def test_compaction_uses_target_file_size_and_is_idempotent(spark, tmp_path):
    table = FileTable(spark, str(tmp_path))
    table.append(spark.range(0, 40_000, 1, 16).select(xxhash64("id").alias("noise")))
    maintenance.compact(table, target_bytes=100_000)
    compacted_version = table.store.latest()
    maintenance.compact(table, target_bytes=100_000)
    assert len(table.read().inputFiles()) == 4
    assert table.store.latest() == compacted_version


def test_backfill_overwrites_only_partitions_in_date_range(spark, tmp_path):
    event = make_cdc_envelope("u", {"appointment_id": 1, "status": "completed"}, 1)

    def make_log_df(*days):
        arrivals = zip(make_log_rows(APPOINTMENTS, [event] * len(days)), days)
        return create_df(
            spark,
            MESSAGE_SCHEMA,
            [row | {"msg_time": datetime(2026, 3, day)} for row, day in arrivals],
        )

    lake = Lake(spark, str(tmp_path))
    table = lake.table("silver", "appointments")
    original_files = table.replace(
        build_silver_rows(
            make_log_df(1, 2, 2, 4, 5), APPOINTMENTS, extra=[ARRIVAL_DAY]
        ),
        ARRIVAL_DAY,
    ).inputFiles()
    messages = make_log_df(1, 1, 2, 3, 5, 5)
    for _ in range(2):
        maintenance.backfill_days(
            lake, "silver", APPOINTMENTS, messages, date(2026, 3, 2), date(2026, 3, 4)
        )
    with pytest.raises(ValueError, match="does not reach back to 2026-03-01"):
        maintenance.backfill_days(
            lake,
            "silver",
            APPOINTMENTS,
            make_log_df(3, 5),
            date(2026, 2, 1),
            date(2026, 3, 4),
        )
    assert [day.day for (day,) in collect_sorted_tuples(table.read(), ARRIVAL_DAY)] == [
        1,
        2,
        3,
        5,
    ]
    unchanged_files = set(original_files) & set(table.read().inputFiles())
    assert {Path(file).parent.name for file in unchanged_files} == {
        "arrival_day=2026-03-01",
        "arrival_day=2026-03-05",
    }


def test_replace_partitions_rejects_unpartitioned_table(spark, tmp_path):
    table = FileTable(spark, f"{tmp_path}/t")
    table.append(spark.range(1))
    with pytest.raises(ValueError, match="not partitioned"):
        table.replace_partitions(spark.range(1), ARRIVAL_DAY, ["2026-03-01"])


def test_audit_reports_failure_reasons_without_modifying_lake(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    df = spark.range(0, 6, 1, 2)
    lake.table("bronze", "patients").append(df)
    lake.table("bronze", "patients").store.write(df)
    no_marker_writer = df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    no_marker_writer.parquet(lake.path("bronze", "appointments"))
    lake.table("bronze", "lab_results").append(df)
    next(tmp_path.glob("bronze/lab_results/*.parquet")).write_text(
        "corrupted for the test"
    )
    paths_before = sorted(tmp_path.rglob("*"))
    assert collect_sorted_tuples(maintenance.audit_lake(lake, TABLES))[:4] == [
        ("bronze", "appointments", False, "no_commit_marker", None, 2),
        ("bronze", "lab_results", False, "unreadable", None, None),
        ("bronze", "patients", True, None, 6, 2),
        ("silver", "appointments", False, "no_data_files", None, 0),
    ]
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_audit_accepts_tables_committed_by_other_spark_jobs(spark, tmp_path):
    spark.range(0, 6, 1, 2).write.parquet(f"{tmp_path}/bronze/patients")
    writer = (
        spark.readStream.schema("id bigint")
        .parquet(f"{tmp_path}/bronze/patients")
        .writeStream
    )
    query = writer.trigger(availableNow=True).start(
        f"{tmp_path}/silver/patients", checkpointLocation=f"{tmp_path}/at"
    )
    query.awaitTermination()
    passed_df = maintenance.audit_lake(Lake(spark, str(tmp_path)), TABLES).where(
        "passed"
    )
    assert collect_sorted_tuples(passed_df, "layer", "table_name", "n_rows") == [
        ("bronze", "patients", 6),
        ("silver", "patients", 6),
    ]


def test_key_pruning_filter_matches_all_keys_and_excludes_largest_gaps(spark):
    keys_df = (
        spark.range(900)
        .selectExpr("id * id * 7 AS id")
        .union(spark.sql(f"VALUES ({-(2**63)}L), (NULL)"))
    )
    condition = build_key_pruning_filter(keys_df, "id")
    assert keys_df.where(condition).count() == 901
    assert spark.range(5_700_000).where(condition).count() < 1_100_000
    assert keys_df.where(
        build_key_pruning_filter(keys_df.where("false"), "id")
    ).isEmpty()


def test_session_default_stays_set_until_last_context_exits(spark):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    with contextlib.ExitStack() as outer_stack:
        with runtime.session_defaults(spark, {config_key: "9"}):
            outer_stack.enter_context(
                runtime.session_defaults(spark, {config_key: "9"})
            )
        assert spark.conf.get(config_key, None) is not None
    assert spark.conf.get(config_key, None) is None


def test_scratch_folder_is_under_configured_checkpoint_dir(spark):
    assert runtime.scratch_folder(spark, "rows").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[3,2,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "rows")


def test_lake_settings_include_only_requested_options():
    assert lake_settings() == {}
    # The endpoint and credentials are dummy values.
    settings = lake_settings(
        "delta", "https://objects.invalid", ("example-key", "example-secret")
    )
    assert "Delta" in settings["spark.sql.extensions"]
    assert settings["spark.hadoop.fs.s3a.endpoint"] == "https://objects.invalid"
    assert settings["spark.hadoop.fs.s3a.secret.key"] == "example-secret"
