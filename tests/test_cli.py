"""Test running a deployment from the command line. All patient data is synthetic."""

import shlex

import pytest

from tests.support import collect_sorted_tuples, write_parquet
from wardlake.hospital import TABLES
from wardlake.operators.changes import reconcile
from wardlake.plans.quality import dataset_profile, health_check_verdict

RECORDS = {
    "patients": [
        "1,Ada,Example,1980-01-01,F,ada@mail.example,555 000 001,2025-01-01 08:00:00,True",
        "2,Kim,Example,2020-01-01,M,,555 000 001,2025-01-01 08:05:00,True",
    ],
    "appointments": ["10,1,Dr. Sample,cardiology,2026-01-05 09:00:00,completed,"],
    "lab_results": ["20,1,10,glucose,130.5,mg/dL,70.0,100.0,True,2026-01-05 12:00:00"],
}


def test_health_check_handles_missing_change_log(spark, tmp_path):
    write_parquet(tmp_path / "patients.parquet", TABLES[0].schema, [{"patient_id": 1}])
    results_df = health_check_verdict(
        spark, str(tmp_path), expected_rows={"patients": 1}
    )
    pass_counts = dict(collect_sorted_tuples(results_df, "check_name", "n_passed"))
    assert pass_counts == {
        "row_counts": 1,
        "topics_present": 0,
        "silver_layer": 0,
        "overall": 0,
    }
