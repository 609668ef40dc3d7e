"""Tests for CSV ingestion and database loads. All personal data and invalid records are synthetic."""

import csv
import json
import random

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    assert_same_rows,
    create_df,
    session_settings,
    collect_sorted_tuples,
    write_inputs,
)
from wardlake.hospital import APPOINTMENTS, ID, LAB_RESULTS, PATIENTS, TABLES, TEXT
from wardlake.operators import loading
from wardlake.plans.loading import (
    csv_scan,
    csv_schema_resolve,
    load_all_or_nothing,
    upsert_patients_from_csv,
)
from wardlake.sources.deliveries import CsvFolder
from wardlake.sources.store import TableStore
from wardlake.spec import TableSpec, sort_by_dependency, record

WARDS = TableSpec(
    "wards", record(ward_id=ID, name=TEXT), key="ward_id", topic_prefix="site"
)
BEDS = TableSpec(
    "beds",
    record(bed_id=ID, in_ward=ID),
    key="bed_id",
    topic_prefix="site",
    parents={"in_ward": WARDS},
)


def test_table_specs_are_validated_and_sorted_by_dependency():
    assert sort_by_dependency([LAB_RESULTS, PATIENTS, APPOINTMENTS]) == list(TABLES)
    with pytest.raises(ValueError, match="no column id"):
        TableSpec("wards", WARDS.schema, key="id", topic_prefix="site")


def test_load_folder_quarantines_all_rejected_rows(spark, tmp_path):
    ward_lines = [
        '1,"East, ""A"""',
        '001,"East, ""A"""',
        "2,West",
        "2,west",
        ",Nameless",
        "tbd,New",
        "3,a,b",
    ]
    (tmp_path / "wards.csv").write_bytes(
        "\r\n".join(["ward_id,name", *ward_lines]).encode("utf-8-sig")
    )
    (tmp_path / "beds.csv").write_text("bed_id,in_ward\n10,1\n11,2\n11,2\n12,\n")
    store = TableStore(spark, str(tmp_path / "store"))
    loading.load_folder(CsvFolder(spark, str(tmp_path)), store, [BEDS, WARDS])

    assert collect_sorted_tuples(store.read("wards")) == [(1, 'East, "A"')]
    assert collect_sorted_tuples(store.read("beds")) == [(10, 1), (12, None)]
    rejected_beds = collect_sorted_tuples(
        store.read("beds_quarantine"), "outcome", "bed_id", "n_rows"
    )
    assert rejected_beds == [("orphan", 11, 1), ("repeat", 11, 1)]
    rejected_wards = collect_sorted_tuples(
        store.read("wards_quarantine"), "outcome", "name", "raw_record"
    )
    assert [row[:2] for row in rejected_wards] == [
        ("bad_cell", "New"),
        ("bad_cell", "a"),
        ("key_conflict", "West"),
        ("key_conflict", "west"),
        ("null_key", "Nameless"),
        ("repeat", 'East, "A"'),
    ]
    assert json.loads(rejected_wards[0][2]) == {"ward_id": "tbd", "name": "New"}


def test_load_folder_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "wards.csv").write_text("name,ward_id\nEast,1\n")
    store = TableStore(spark, str(tmp_path / "store"))
    with pytest.raises(Exception, match="header"):
        loading.load_folder(CsvFolder(spark, str(tmp_path)), store, [WARDS])
    assert not store.has("wards")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_csv_is_split_across_partitions(spark, tmp_path, line_end):
    rng = random.Random(5)
    records = [
        (str(key), "".join(rng.choices('ab ,"\n\r', k=rng.randint(1, 30))))
        for key in range(600)
    ]
    records.insert(300, ("600", '7,"looks like a record"\n' * 200))
    with (tmp_path / "wards.csv").open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=line_end).writerows([WARDS.columns, *records])
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "700",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, small_split_conf):
        raw_df = CsvFolder(spark, str(tmp_path)).read(WARDS)
        assert raw_df.select(spark_partition_id()).distinct().count() > 15
        assert collect_sorted_tuples(raw_df) == sorted(
            (*pair, None) for pair in records
        )


@pytest.mark.parametrize("split_bytes", ["9", "128m"])
def test_unbalanced_quotes_and_blank_lines_parse_consistently_across_split_sizes(
    spark, tmp_path, split_bytes
):
    (tmp_path / "notes.csv").write_text(
        'id,who,a,b\n2,Dr O"Neil,"a\nb",cut 5" long\n   \n\n3,x,y,"never closed\nz'
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert collect_sorted_tuples(
            CsvFolder(spark, str(tmp_path)).read_by_header("notes")
        ) == [
            ("   ", None, None, None, "   "),
            ("2", 'Dr O"Neil', "a\nb", 'cut 5" long', None),
            ("3", "x", "y", "never closed\nz", None),
        ]


def test_load_with_inferred_schema_uses_header_columns(spark, tmp_path):
    (tmp_path / "wards.csv").write_text(
        "opened,no. of beds,ward_id\n2020-01-31,4,1\nsoon,5,2\n"
    )
    (tmp_path / "beds.csv").write_text(
        "bed_id,in_ward,price\n10,1,1.5\n10,01,1.50\n11,2,7\n12,1\n"
    )
    store = TableStore(spark, str(tmp_path / "store"))
    schema_hints = (
        {"beds": "bed_id", "wards": "ward_id"},
        {"beds": {"in_ward": "wards"}},
        {"wards": {"opened": "DATE"}},
    )
    loading.load_with_inferred_schema(
        CsvFolder(spark, str(tmp_path)), store, *schema_hints
    )
    assert store.read("wards").dtypes == [
        ("opened", "date"),
        ("no. of beds", "int"),
        ("ward_id", "bigint"),
    ]
    assert collect_sorted_tuples(store.read("beds")) == [(10, 1, 1.5)]
    rejected = collect_sorted_tuples(store.read("beds_quarantine"), "bed_id", "outcome")
    assert rejected == [(10, "repeat"), (11, "orphan"), (12, "bad_cell")]


cell_texts = st.text(
    st.sampled_from(' \t\r\n",\\#\x00\ufeff \uffffa🚕'), min_size=1, max_size=6
)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(cell_texts, cell_texts), min_size=30, max_size=100))
@example(
    [
        ("\r\n", '""'),
        ("null", "NaN"),
        ("\ufeffx", "\\"),
        ("\x00", "x\x00"),
        ("#", " "),
        ("ward_id", "name"),
    ]
)
def test_arbitrary_text_round_trips_through_csv(spark, tmp_path_factory, records):
    folder = CsvFolder(spark, str(tmp_path_factory.mktemp("csv")))
    folder.write(
        {
            "wards": create_df(
                spark,
                WARDS.text_schema,
                [dict(zip(WARDS.columns, pair)) for pair in records],
            )
        }
    )
    assert collect_sorted_tuples(folder.read(WARDS)) == sorted(
        (*pair, None) for pair in records
    )


def test_export_writes_standard_csv_and_overwrites_previous_export(spark, tmp_path):
    folder = CsvFolder(spark, str(tmp_path))
    (tmp_path / "wards").mkdir()
    (tmp_path / "wards/README").touch()
    for name in ("old", ' "new",\nline '):
        folder.export(
            {WARDS: create_df(spark, WARDS.schema, [{"ward_id": 1, "name": name}])}
        )
    assert (tmp_path / "wards/README").exists()
    (csv_path,) = (tmp_path / "wards").rglob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as file:
        assert list(csv.reader(file)) == [["ward_id", "name"], ["1", ' "new",\nline ']]


@pytest.mark.parametrize(("parent", "committed"), [("01", True), ("3", False)])
def test_strict_load_replaces_tables_atomically(spark, tmp_path, parent, committed):
    data_dir = write_inputs(
        tmp_path / "in",
        patients=[{"patient_id": 9}],
        lab_results=[{"result_id": 9}],
        patients_csv=[{"patient_id": "1", "is_active": "yes"}, {"patient_id": "2"}],
        appointments_csv=[{"appointment_id": "5", "patient_id": parent}],
    )
    report_df = load_all_or_nothing(spark, data_dir, str(tmp_path / "out"))
    store = TableStore(spark, str(tmp_path / "out/source"))
    keys = [
        [key for (key,) in collect_sorted_tuples(store.read(table.name), table.key)]
        for table in TABLES
    ]
    assert keys == ([[1, 2], [5], []] if committed else [[9], [], [9]])
    assert store.read("patients").columns == PATIENTS.columns
    assert set(collect_sorted_tuples(report_df, "committed", "rows_after")) == {
        (committed, len(table_keys)) for table_keys in keys
    }


def test_csv_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    first_run_df, second_run_df = (
        upsert_patients_from_csv(spark, awkward_dir, str(tmp_path)) for _ in range(2)
    )
    store = TableStore(spark, str(tmp_path / "source"))
    assert set(collect_sorted_tuples(second_run_df, "action")) == {
        ("kept",),
        ("unchanged",),
    }
    assert_same_rows(store.read("patients"), first_run_df.drop("action"))
    assert not store.read("patients_quarantine").isEmpty()


def test_schema_resolution_creates_only_missing_tables(spark, tmp_path):
    records = [
        {
            "result_id": "2147483648",
            "patient_id": "-2147483648",
            "result_value": "1",
            "unit": "1",
        }
    ]
    data_dir = write_inputs(
        tmp_path / "in",
        lab_results_csv=[*records, {"result_value": "1.5", "unit": "%"}],
    )
    store = TableStore(spark, str(tmp_path / "out/source"))
    store.replace({"patients": spark.range(3)})
    csv_schema_resolve(spark, data_dir, str(tmp_path / "out"))

    types = [
        "bigint",
        "int",
        "string",
        "string",
        "double",
        "string",
        "string",
        "string",
        "boolean",
        "timestamp_ntz",
    ]
    scanned_df = csv_scan(spark, data_dir)
    assert (
        store.read("lab_results").dtypes
        == scanned_df.dtypes
        == list(zip(LAB_RESULTS.columns, types))
    )
    assert (store.read("lab_results").count(), store.read("patients").count()) == (0, 3)
    assert collect_sorted_tuples(scanned_df, "result_id", "result_value", "unit") == [
        (None, 1.5, "%"),
        (2**31, 1.0, "1"),
    ]
