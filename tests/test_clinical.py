"""Test clinical estimates and models against brute-force results or held-out data. All patient data is synthetic."""

import bisect
import itertools
import math
import random
import statistics
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.awkward import CATALOG
from tests.support import (
    START_MS,
    assert_same_rows,
    make_cdc_envelope,
    make_log_rows,
    run_sql,
    get_sample_data_dir,
    collect_sorted_tuples,
    write_inputs,
)
from wardlake.clinical import identity
from wardlake.clinical.identity import DETAIL_WEIGHTS, NAME_WEIGHT
from wardlake.clinical.star_schema import DIMENSION_KEYS
from wardlake.hospital import PATIENTS
from wardlake.plans import reports
from wardlake.plans.changes import capture_lag_quantiles
from wardlake.runtime import stage
from wardlake.sources.lake import Lake


def assert_is_quantile(estimate, values, quantile):
    values = sorted(values)
    min_rank = bisect.bisect_left(values, estimate) + 1
    max_rank = bisect.bisect_right(values, estimate)
    tolerance = 0.001 * len(values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance


def test_lab_quantiles_are_within_rank_tolerance(spark, tmp_path):
    rng = random.Random(1)
    groups = {
        (None, None): [1.0, 1.0, 4.0],
        ("TSH", "mIU/L"): [rng.lognormvariate(0, 1) for _ in range(30_000)],
    }
    rows = [
        {"test_name": name, "unit": unit, "result_value": value}
        for (name, unit), values in groups.items()
        for value in [*values, None, math.nan, -math.inf]
    ]
    result = collect_sorted_tuples(
        reports.lab_value_quantiles(spark, write_inputs(tmp_path, lab_results=rows))
    )
    assert [row[:2] for row in result] == list(groups)
    for (_, _, count, min_value, *estimates, max_value), values in zip(
        result, groups.values()
    ):
        assert (count, min_value, max_value) == (len(values), min(values), max(values))
        for estimate, quantile in zip(estimates, (0.025, 0.5, 0.975), strict=True):
            assert_is_quantile(estimate, values, quantile)


def test_capture_lag_excludes_snapshot_events_and_keeps_negative_lags(spark, tmp_path):
    commit_times = [
        START_MS + random.Random(seed).randrange(80_000_000) for seed in range(400)
    ]
    events = [
        make_cdc_envelope("u", {"patient_id": 1}, 1, ts_ms=commit_ms)
        for commit_ms in commit_times
    ]
    log = make_log_rows(
        PATIENTS,
        [
            *events,
            make_cdc_envelope("r", {"patient_id": 1}, 1),
            make_cdc_envelope("u", {}, 1),
            None,
        ],
    )
    lags = [
        START_MS + 60_000 * offset - commit_ms
        for offset, commit_ms in enumerate(commit_times)
    ]
    ((*group, p50, p95, p99, max_lag),) = collect_sorted_tuples(
        capture_lag_quantiles(spark, write_inputs(tmp_path, change_log=log))
    )
    assert (*group, max_lag) == ("patients", date(2026, 1, 1), 400, max(lags))
    for estimate, quantile in [(p50, 0.5), (p95, 0.95), (p99, 0.99)]:
        assert_is_quantile(estimate, lags, quantile)


def test_sketches_estimate_distinct_patients_at_every_grain(spark, tmp_path):
    rng = random.Random(2)
    rows = []
    patients_by_group = defaultdict(list)
    for _ in range(40_000):
        patient_id = rng.choice([1, None, rng.randrange(9000)])
        department = rng.choice(["a", "A", None])
        month = date(2026, rng.randint(1, 3), 1)
        status = rng.choice(["completed"] * 5 + ["Completed"])
        scheduled_at = datetime(2026, month.month, rng.randint(1, 28))
        rows.append(
            {
                "patient_id": patient_id,
                "department": department,
                "scheduled_at": scheduled_at,
                "status": status,
            }
        )
        if patient_id is not None and department and status == "completed":
            group_keys = [
                (department, month),
                (department, None),
                (None, month),
                (None, None),
            ]
            for grain, group_key in zip(
                ["department_month", "department", "month", "total"], group_keys
            ):
                patients_by_group[grain, *group_key].append(patient_id)
    result = collect_sorted_tuples(
        reports.distinct_patients_estimate(
            spark, write_inputs(tmp_path, appointments=rows)
        )
    )
    assert {row[:3]: row[3:] for row in result} == {
        group_key: (len(patient_ids), pytest.approx(len(set(patient_ids)), rel=0.03))
        for group_key, patient_ids in patients_by_group.items()
    }


@pytest.mark.parametrize(
    "values",
    [
        [round(random.Random(seed).lognormvariate(4, 0.6), 1) for seed in range(3000)]
        + [-900.0, 1e9],
        [0.1] * 30 + [1e6],
        [5.0, 5.1] * 500 + [1e8, 2e8, 3e8, 1e200],
        [0.0] * 9 + [10.0],
        [1e9 + i / 8 for i in range(50)],
    ],
)
def test_outliers_are_trimmed_until_convergence(spark, tmp_path, values):
    rows = [
        {"test_name": "glucose", "unit": "mg/dL", "result_value": value}
        for value in [*values, None, math.inf]
    ]
    rows.append({"test_name": "glucose", "unit": "mmol/L", "result_value": 5.0})
    inliers, iterations = values, 0
    while True:
        mean, stddev = statistics.mean(inliers), statistics.pstdev(inliers)
        next_inliers = [value for value in inliers if abs(value - mean) <= 3 * stddev]
        if next_inliers == inliers:
            break
        inliers, iterations = next_inliers, iterations + 1
    (actual,) = collect_sorted_tuples(
        reports.lab_ranges_from_data(
            spark, write_inputs(tmp_path, lab_results=rows, lab_tests=CATALOG)
        )
    )
    assert actual[:4] == ("glucose", len(values), len(inliers), iterations)
    expected_range = (mean - 1.96 * stddev, mean + 1.96 * stddev)
    assert actual[4:] == pytest.approx(
        (mean, stddev, *expected_range, 70, 100), rel=1e-9
    )


@pytest.mark.usefixtures("large_table_plans")
def test_star_schema_preserves_visits_and_has_stable_unique_keys(
    spark, awkward_dir, tmp_path
):
    visits_df = reports.build_star_schema(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        visits_df.drop("doctor_key"), run_sql(reports.STAR_VISITS_SQL, awkward_dir)
    )
    doctors = set(
        collect_sorted_tuples(visits_df, "doctor_key", "doctor_name", "department")
    )
    assert (
        len(doctors)
        == len({row[0] for row in doctors} - {None})
        == len({row[1:] for row in doctors})
    )
    for dimension, key_column in DIMENSION_KEYS.items():
        keys = collect_sorted_tuples(
            Lake(spark, str(tmp_path)).store("gold", "star").read(dimension), key_column
        )
        assert len(keys) == len(set(keys))
    assert_same_rows(reports.build_star_schema(spark, awkward_dir), visits_df)


@pytest.mark.usefixtures("large_table_plans")
def test_fuzzy_matching_links_name_variants_but_not_relatives(spark, tmp_path):
    rng = random.Random(3)

    def make_patient(patient_id):
        first, last = (
            "".join(rng.sample("abcdefghiklmnoprstuvöł", 7)) for _ in range(2)
        )
        birth_date = date(1980, 1, 1) + timedelta(days=rng.randrange(40))
        contact = {
            "email": f"p{patient_id}@mail.example",
            "phone": f"555 000 {patient_id:03}",
        }
        return {
            "patient_id": patient_id,
            "first_name": first,
            "last_name": last,
            "date_of_birth": birth_date,
            **contact,
        }

    patients = [make_patient(patient_id) for patient_id in range(300)]
    placeholder_contact = {"email": None, "phone": "000 000 000"}
    mutations = [
        lambda first, last: {"last_name": last[:3] + last[4:], **placeholder_contact},
        lambda first, last: {"last_name": "x" + last, **placeholder_contact},
        lambda first, last: {"first_name": first[:-1] + "x", **placeholder_contact},
        lambda first, last: {
            "first_name": first[1] + first[0] + first[2:],
            **placeholder_contact,
        },
        lambda first, last: {
            "first_name": last,
            "last_name": first,
            **placeholder_contact,
        },
        lambda first, last: {
            "first_name": f" {first.upper()} ",
            "date_of_birth": None,
            "email": "",
        },
        lambda first, last: {"last_name": "Newlywed"},
    ]
    duplicates = [
        row
        | mutate(row["first_name"], row["last_name"])
        | {"patient_id": 1000 + row["patient_id"]}
        for row, mutate in zip(patients, mutations * 5)
    ]
    relatives = [
        make_patient(2000 + row["patient_id"]) | {"last_name": row["last_name"]}
        for row in patients[:40]
    ]
    unnamed_patients = [
        {
            "patient_id": 3000 + i,
            "date_of_birth": date(1900, 1, 1),
            **placeholder_contact,
        }
        for i in range(5)
    ]
    matches_df = reports.fuzzy_patient_matching(
        spark,
        write_inputs(
            tmp_path, patients=patients + duplicates + relatives + unnamed_patients
        ),
    )
    assert collect_sorted_tuples(matches_df, "patient_id", "match_id") == [
        (1000 + patient_id, patient_id) for patient_id in range(35)
    ]


def test_unrelated_patient_with_same_attributes_does_not_suppress_match(
    spark, tmp_path
):
    names = [("Bob", "Wu"), ("Katherine", "Johansson"), ("Katharine", "Johanson")]
    shared_fields = {"date_of_birth": date(1980, 1, 1), "phone": "555 000 001"}
    patients = [
        shared_fields
        | {"patient_id": patient_id, "first_name": first, "last_name": last}
        for patient_id, (first, last) in enumerate(names)
    ]
    matches_df = reports.fuzzy_patient_matching(
        spark, write_inputs(tmp_path, patients=patients)
    )
    assert collect_sorted_tuples(matches_df, "patient_id", "match_id") == [(2, 1)]


def test_unrelated_patients_covering_all_shared_bigrams_do_not_suppress_match(
    spark, tmp_path
):
    names = [
        "Kathy Wu",
        "Corinne Jones",
        "Rohan Benson",
        "Katherine Johansson",
        "Katharine Johanson",
    ]
    shared_fields = {"date_of_birth": date(1900, 1, 1), "phone": "555 000 001"}
    patients = [
        shared_fields
        | {"patient_id": patient_id, "first_name": first, "last_name": last}
        for patient_id, (first, last) in enumerate(map(str.split, names))
    ]
    matches_df = reports.fuzzy_patient_matching(
        spark, write_inputs(tmp_path, patients=patients)
    )
    assert (4, 3, 0.75) in collect_sorted_tuples(
        matches_df, "patient_id", "match_id", "score"
    )


def reference_match_score(patient, candidate) -> float:
    def levenshtein_similarity(left, right):
        row = list(range(len(right) + 1))
        for i, left_char in enumerate(left, start=1):
            prev_row, row = row, [i]
            for j, right_char in enumerate(right):
                row.append(
                    min(
                        row[-1] + 1,
                        prev_row[j + 1] + 1,
                        prev_row[j] + (left_char != right_char),
                    )
                )
        return 1 - row[-1] / max(len(left), len(right)) if left or right else 0

    name_variants = (
        patient["first_name"] + patient["last_name"],
        patient["last_name"] + patient["first_name"],
    )
    name_similarity = max(
        levenshtein_similarity(name, candidate["first_name"] + candidate["last_name"])
        for name in name_variants
    )
    matched_weights = [
        weight
        for field, weight in DETAIL_WEIGHTS.items()
        if patient[field] and patient[field] == candidate[field]
    ]
    return float(
        Decimal(str(NAME_WEIGHT * name_similarity + sum(matched_weights))).quantize(
            Decimal("0.0001"), ROUND_HALF_UP
        )
    )


def find_connected_components(edges) -> set[frozenset]:
    components = set()
    for edge in edges:
        overlapping = {
            component for component in components if component.intersection(edge)
        }
        components = (components - overlapping) | {frozenset(edge).union(*overlapping)}
    return components


@pytest.mark.parametrize("min_score", [0.35, 0.5, 0.7])
def test_fuzzy_matching_agrees_with_brute_force(spark, tmp_path, min_score):
    rng = random.Random(5)
    base_records = [
        {
            "first_name": "".join(rng.choices("abcö", k=rng.randrange(6))),
            "last_name": "".join(rng.choices("abcö", k=rng.randrange(7))),
            "date_of_birth": rng.choice(
                [None, *(date(1980, 1, day) for day in range(1, 5))]
            ),
            "email": rng.choice([None, None, "a@mail.example", "b@mail.example"]),
            "phone": rng.choice([None, None, "555 000 001", "555 000 002"]),
        }
        for _ in range(150)
    ]
    patients = [
        row | {"patient_id": patient_id}
        for patient_id, row in enumerate(rng.choices(base_records, k=200))
    ]
    scores = {
        (b, a): reference_match_score(patients[b], patients[a])
        for a, b in itertools.combinations(range(200), 2)
    }
    reference_matches = {
        pair: score for pair, score in scores.items() if score >= min_score
    }
    matches_df = reports.fuzzy_patient_matching(
        spark, write_inputs(tmp_path, patients=patients), min_score
    )
    rows = collect_sorted_tuples(matches_df, "patient_id", "match_id", "score")
    actual_matches = {
        (patient_id, match_id): score for patient_id, match_id, score in rows
    }

    def get_best_scores(matches):
        return dict(
            sorted((patient_id, score) for (patient_id, _), score in matches.items())
        )

    assert (
        len(rows) == len(actual_matches)
        and actual_matches.items() <= reference_matches.items()
    )
    assert get_best_scores(actual_matches) == get_best_scores(reference_matches)
    assert find_connected_components(actual_matches) == find_connected_components(
        reference_matches
    )


def test_exact_duplicates_produce_linear_number_of_pairs(spark, tmp_path):
    shared_fields = {
        "first_name": "Unknown",
        "last_name": "Walk-in",
        "date_of_birth": date(1900, 1, 1),
    }
    data_dir = write_inputs(
        tmp_path,
        patients=[
            shared_fields | {"patient_id": patient_id} for patient_id in range(500)
        ],
    )
    assert collect_sorted_tuples(
        reports.fuzzy_patient_matching(spark, data_dir), "patient_id", "match_id"
    ) == [(patient_id, 0) for patient_id in range(1, 500)]


def test_near_duplicates_are_matched_without_materializing_all_pairs(
    spark, tmp_path, monkeypatch
):
    row_counts = []

    def stage_and_count(df, label):
        staged_df = stage(df, label)
        row_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(identity, "stage", stage_and_count)
    shared_fields = {"first_name": "Unknown", "date_of_birth": date(1900, 1, 1)}
    patients = [
        shared_fields | {"patient_id": patient_id, "last_name": f"Walk-in {patient_id}"}
        for patient_id in range(300)
    ]
    matches_df = reports.fuzzy_patient_matching(
        spark, write_inputs(tmp_path, patients=patients)
    )
    assert collect_sorted_tuples(matches_df, "patient_id") == [
        (patient_id,) for patient_id in range(1, 300)
    ]
    assert max(row_counts) <= len(patients)


@pytest.mark.usefixtures("large_table_plans")
def test_keeps_only_best_match_per_record_and_component_pair(spark, tmp_path):
    rng = random.Random(6)
    base_records = [
        {
            "first_name": "".join(rng.choices("avö𠮷", k=rng.randrange(5))),
            "last_name": "".join(rng.choices("avö𠮷", k=rng.randrange(7))),
            "date_of_birth": date(1980, 1, rng.randint(1, 3)),
            "email": rng.choice([None, None, None, "a@mail.example"]),
            "phone": rng.choice([None, None, "555 000 001"]),
        }
        for _ in range(120)
    ]
    patient_ids = sorted(rng.randrange(-(2**63), 2**63) for _ in range(200))
    patients = {
        patient_id: rng.choice(base_records) | {"patient_id": patient_id}
        for patient_id in patient_ids
    }
    duplicate_groups = defaultdict(list)
    for patient_id, row in patients.items():
        name_variants = (
            row["first_name"] + row["last_name"],
            row["last_name"] + row["first_name"],
        )
        duplicate_groups[*name_variants, *map(row.get, DETAIL_WEIGHTS)].append(
            patient_id
        )
    candidate_pairs = [
        (patient_id, first_id)
        for first_id, *duplicate_ids in duplicate_groups.values()
        for patient_id in duplicate_ids
    ] + [
        (left_ids[0] if left_ids[0] > right_ids[0] else left_ids[-1], right_ids[0])
        for left_ids, right_ids in itertools.permutations(duplicate_groups.values(), 2)
        if left_ids[-1] > right_ids[0]
    ]
    scored_pairs = [
        (b, a, reference_match_score(patients[b], patients[a]))
        for b, a in candidate_pairs
    ]
    matches_ascending = sorted(
        (row for row in scored_pairs if row[2] >= 0.5),
        key=lambda row: (row[2], -row[1], -row[0]),
    )
    best_matches = {row[0]: row for row in matches_ascending}
    component_ids = dict(zip(patient_ids, patient_ids))
    component_ids |= {
        patient_id: min(members)
        for members in find_connected_components(
            row[:2] for row in best_matches.values()
        )
        for patient_id in members
    }
    cross_component_matches = {
        frozenset(map(component_ids.get, row[:2])): row
        for row in matches_ascending
        if component_ids[row[0]] != component_ids[row[1]]
    }

    matches_df = reports.fuzzy_patient_matching(
        spark, write_inputs(tmp_path, patients=list(patients.values()))
    )
    assert cross_component_matches
    assert collect_sorted_tuples(
        matches_df, "patient_id", "match_id", "score"
    ) == sorted([*best_matches.values(), *cross_component_matches.values()])


def compute_auc(labeled_scores) -> float:
    negative_scores = sorted(score for label, score in labeled_scores if label is False)
    ranks = [
        bisect.bisect_left(negative_scores, score)
        + bisect.bisect_right(negative_scores, score)
        for label, score in labeled_scores
        if label
    ]
    return statistics.mean(ranks) / (2 * len(negative_scores))


def test_no_show_model_learns_from_history_without_label_leakage(spark, tmp_path):
    rng, visits = random.Random(4), []
    for appointment_id in range(3000):
        department = rng.choice(["a", "b", None])
        status = (
            "no_show"
            if rng.random() < (0.6 if department == "a" else 0.05)
            else "completed"
        )
        scheduled_at = datetime(2026, 1, 1) + timedelta(hours=rng.randrange(2400))
        visits.append(
            {
                "appointment_id": appointment_id,
                "department": department,
                "scheduled_at": scheduled_at,
                "status": status,
            }
        )
    held_out_mask = [visit["scheduled_at"] >= datetime(2026, 3, 1) for visit in visits]
    overrides = {"status": None, "notes": "edited"}
    modified_visits = [
        visit | overrides if is_held_out else visit
        for visit, is_held_out in zip(visits, held_out_mask)
    ]
    undated_visit = {"appointment_id": -1}

    scored_df = reports.no_show_risk_model(
        spark, write_inputs(tmp_path / "a", appointments=[*visits, undated_visit])
    )
    rescored_df = reports.no_show_risk_model(
        spark, write_inputs(tmp_path / "b", appointments=modified_visits[::-1])
    )
    assert (
        scored_df.where("risk BETWEEN 0 AND 1").count()
        == scored_df.count()
        == sum(held_out_mask)
    )
    assert compute_auc(collect_sorted_tuples(scored_df, "missed", "risk")) > 0.75
    assert_same_rows(rescored_df.drop("missed"), scored_df.drop("missed"))


def test_no_show_risk_defaults_to_half_without_training_data(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        appointments=[{"appointment_id": 1, "scheduled_at": datetime(2026, 3, 1)}],
    )
    assert collect_sorted_tuples(reports.no_show_risk_model(spark, data_dir)) == [
        (1, None, 0.5)
    ]


def test_forecast_captures_weekly_seasonality_without_data_leakage(spark, tmp_path):
    days = [datetime(2026, 5, 4) + timedelta(days=offset) for offset in range(-140, 28)]
    visits = [
        {"department": "a", "scheduled_at": day}
        for day in days
        for _ in range(20 if day.weekday() < 5 else 0)
    ]
    training_visits = [visit for visit in visits if visit["scheduled_at"] < days[140]]
    ignored_visits = [
        {"department": "new", "scheduled_at": days[140]},
        {"department": "a"},
        {"scheduled_at": days[0]},
    ]
    forecast_df = reports.department_demand_forecast(
        spark, write_inputs(tmp_path / "a", appointments=visits + ignored_visits)
    )
    history_only_forecast_df = reports.department_demand_forecast(
        spark, write_inputs(tmp_path / "b", appointments=training_visits)
    )
    assert collect_sorted_tuples(forecast_df) == [
        (
            "a",
            day.date(),
            actual,
            pytest.approx(100 / 7),
            pytest.approx(actual, abs=0.1),
        )
        for day, actual in zip(days[140:], ([20] * 5 + [0] * 2) * 4)
    ]
    assert_same_rows(
        history_only_forecast_df.drop("actual"), forecast_df.drop("actual")
    )


def test_models_meet_accuracy_thresholds_on_sample_data(spark):
    data_dir = get_sample_data_dir("sf0.1")
    assert (
        compute_auc(
            collect_sorted_tuples(
                reports.no_show_risk_model(spark, data_dir), "missed", "risk"
            )
        )
        >= 0.65
    )
    relative_mae_expr = "sum(abs(forecast - actual)) / sum(abs(baseline - actual))"
    assert (
        reports.department_demand_forecast(spark, data_dir)
        .selectExpr(relative_mae_expr)
        .first()[0]
        <= 0.7
    )


def test_records_with_identical_attributes_match_regardless_of_name(spark, tmp_path):
    shared_fields = {
        "date_of_birth": date(1980, 5, 17),
        "email": "home@example.org",
        "phone": "555-0142",
    }
    names = [("Bob", "Wu"), ("Karl", "Steiner"), (None, None)]
    patients = [
        {
            "patient_id": patient_id,
            "first_name": first,
            "last_name": last,
            **shared_fields,
        }
        for patient_id, (first, last) in enumerate(names, start=1)
    ]
    matches_df = reports.fuzzy_patient_matching(
        spark, write_inputs(tmp_path, patients=patients)
    )
    assert collect_sorted_tuples(matches_df, "patient_id", "match_id") == [
        (2, 1),
        (3, 1),
    ]
