"""Tests for physical plan properties that determine performance on large tables."""

import pytest

from tests.support import get_physical_plan, session_settings
from wardlake.hospital import TABLES
from wardlake.operators.loading import load_tables
from wardlake.plans.catalog import discover_jobs
from wardlake.sources.store import TableStore

JOBS = discover_jobs()


@pytest.mark.parametrize(
    "name",
    ["bronze_patients", "silver_appointments_completed", "topic_message_summaries"],
)
def test_stateless_jobs_push_down_filters_and_do_not_shuffle(spark, awkward_dir, name):
    plan = get_physical_plan(JOBS[name](spark, awkward_dir))
    assert "Exchange" not in plan
    assert "hospital.public." in plan.partition("PushedFilters")[2]
    assert "msg_key" not in plan.partition("ReadSchema")[2]


@pytest.mark.parametrize(
    "name", ["silver_patients_adults", "stale_silver_rows", "transaction_summary"]
)
def test_valid_messages_are_parsed_once_in_jvm(spark, awkward_dir, name):
    plan = get_physical_plan(JOBS[name](spark, awkward_dir))
    assert plan.count("from_json(StructField(_values") == 1
    assert "Python" not in plan


def test_silver_parses_only_fields_required_by_rule(spark, awkward_dir):
    assert "notes" not in get_physical_plan(
        JOBS["silver_appointments_completed"](spark, awkward_dir)
    )


def test_latest_change_uses_partial_aggregation_before_single_shuffle(
    spark, awkward_dir
):
    plan = get_physical_plan(JOBS["newly_adult_patients"](spark, awkward_dir))
    assert plan.count("Exchange") == 1
    assert "partial_min_by" in plan.partition("Exchange")[2]


@pytest.mark.usefixtures("large_table_plans")
@pytest.mark.parametrize(
    "name",
    [
        "abnormal_findings_for_adults",
        "lab_range_lookup",
        "patient_summary",
        "csv_key_violations",
        "fk_orphans",
    ],
)
def test_tables_above_broadcast_threshold_are_not_broadcast(spark, awkward_dir, name):
    plan = get_physical_plan(JOBS[name](spark, awkward_dir))
    assert "Broadcast" not in plan
    assert "CartesianProduct" not in plan


def test_loading_valid_input_shuffles_only_by_key_range(spark, tmp_path, monkeypatch):
    def make_input_df(table):
        values = dict.fromkeys(table.columns, "NULL") | dict.fromkeys(
            [table.key, *table.parents], "id"
        )
        return spark.range(50_000).selectExpr(
            *(f"string({value}) AS {name}" for name, value in values.items())
        )

    plans, original_write = [], TableStore.write

    def record_plan(store, rows, partition_by):
        if partition_by:
            plans.append(get_physical_plan(rows))
        return original_write(store, rows, partition_by)

    monkeypatch.setattr(TableStore, "write", record_plan)
    store = TableStore(spark, str(tmp_path))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2000"}):
        load_tables(store, {table: make_input_df(table) for table in TABLES})
    assert store.read("lab_results").count() == 50_000
    assert len(plans) == len(TABLES)
    for plan in plans:
        main_path = plan.partition("/records-")[0]
        assert (
            main_path.count("hashpartitioning(")
            == main_path.count("hashpartitioning(key_range")
            == 1
        ), main_path
