"""Reporting table of current appointments, their patients and lab results, updated incrementally from three topics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from wardlake.hospital import (
    APPOINTMENTS,
    DATE,
    FLAG,
    ID,
    LAB_RESULTS,
    PATIENTS,
    TEXT,
    TIME,
)
from wardlake.operators.joins import Dimension, join_dimensions
from wardlake.runtime import run_concurrently, persisted, stage, union_all
from wardlake.sources.lake import GOLD, Lake, LakeTable
from wardlake.sources.ranges import (
    KEY_RANGE,
    partition_by_key_range,
    collect_key_ranges,
)
from wardlake.sources.store import Batch
from wardlake.spec import TableSpec, record, get_topics
from wardlake.streaming.current import CURRENT, CurrentTable, PendingMerge, View
from wardlake.streaming.runner import StreamRunner

VISIT, PATIENT = "appointment_id", "patient_id"
_VISIT_COLUMNS = {PATIENT: ID, "department": TEXT, "scheduled_at": TIME, "status": TEXT}
_PATIENT_COLUMNS = {"last_name": TEXT, "date_of_birth": DATE, "is_active": FLAG}
_COUNT_COLUMNS = {"n_results": ID, "n_abnormal": ID}
_COUNTS = record(appointment_id=ID, **_COUNT_COLUMNS)
_LINKS = record(patient_id=ID, appointment_id=ID)


@dataclass(frozen=True)
class GoldVisits:
    """Maintains one row per current appointment, applying changes from all three sources however late they arrive.

    State tables hold the required columns of each source, the lab result counts per appointment, and an index of
    the appointments each patient has had. Each batch uses them to find the affected appointments, rebuilds
    their rows and overwrites only their key-range partitions.
    """

    patients: TableSpec = PATIENTS
    appointments: TableSpec = APPOINTMENTS
    results: TableSpec = LAB_RESULTS

    PLACE = (GOLD, "visits")
    SCHEMA = record(
        appointment_id=ID,
        **_VISIT_COLUMNS,
        patient_found=FLAG,
        **_PATIENT_COLUMNS,
        **_COUNT_COLUMNS,
    )

    def start(self, runner: StreamRunner) -> StreamingQuery:
        lake = runner.lake
        tables = _Tables(
            CurrentTable(
                lake,
                "visit_patients",
                View.of_columns(self.patients, list(_PATIENT_COLUMNS)),
            ),
            CurrentTable(
                lake,
                "visit_appointments",
                View.of_columns(self.appointments, list(_VISIT_COLUMNS)),
            ),
            CurrentTable(
                lake,
                "visit_results",
                View.of_columns(self.results, [VISIT, "is_abnormal"]),
            ),
            counts=lake.table(CURRENT, "visit_result_counts"),
            links=lake.table(CURRENT, "visits_by_patient"),
            gold=lake.table(*self.PLACE),
        )
        messages = runner.log.stream(
            get_topics([self.patients, self.appointments, self.results])
        ).drop("msg_key")
        return runner.start(
            messages,
            "_".join(self.PLACE),
            lake.checkpoint(*self.PLACE),
            tables.merge,
            [tables.links],
        )

    def read(self, lake: Lake) -> DataFrame:
        return lake.table(*self.PLACE).read(self.SCHEMA)


@dataclass(frozen=True)
class _Tables:
    patients: CurrentTable
    appointments: CurrentTable
    results: CurrentTable
    counts: LakeTable
    links: LakeTable
    gold: LakeTable

    def merge(self, messages: DataFrame, batch: Batch) -> None:
        """Merge a micro-batch, committing the source tables last so that a replayed batch still detects its changes."""
        spark = messages.sparkSession
        sources = (self.patients, self.appointments, self.results)
        with persisted(messages):
            merges = run_concurrently(
                spark, lambda source: source.compare(source.entries(messages)), sources
            )
        patient_merge, appointment_merge, result_merge = merges
        if not self.gold.contains(batch):
            steps = (self._link, appointment_merge), (self._count, result_merge)
            run_concurrently(spark, lambda step: step[0](step[1], batch), steps)
            self._rebuild(
                self._concerned(patient_merge, appointment_merge, result_merge),
                patient_merge,
                appointment_merge,
                batch,
            )
        run_concurrently(
            spark, lambda pair: pair[0].store(pair[1], batch), zip(sources, merges)
        )

    def _link(self, appointment_merge: PendingMerge, batch: Batch) -> None:
        """Append new patient-to-appointment links. Stale links are kept, as they only cause redundant row rebuilds."""
        relinked = appointment_merge.moves.where(
            ~col("row")[PATIENT].eqNullSafe(col("old")[PATIENT])
        )
        self.links.append(
            partition_by_key_range(
                relinked.select(f"row.{PATIENT}", VISIT).dropna(), PATIENT
            ),
            batch,
            KEY_RANGE,
        )

    def _count(self, result_merge: PendingMerge, batch: Batch) -> None:
        abnormal_delta = when(col("is_abnormal"), col("sign")).otherwise(0)
        deltas = (
            result_merge.signed_rows()
            .where(col(VISIT).isNotNull())
            .select(VISIT, "sign", abnormal_delta)
        )
        key_ranges = collect_key_ranges(deltas, VISIT)
        counts_and_deltas = self.counts.read_partitions(
            KEY_RANGE, key_ranges, _COUNTS
        ).union(deltas)
        totals = counts_and_deltas.groupBy(VISIT).agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )
        self.counts.replace_partitions(
            partition_by_key_range(totals.where("n_results > 0"), VISIT),
            KEY_RANGE,
            key_ranges,
            batch,
        )

    def _concerned(
        self,
        patient_merge: PendingMerge,
        appointment_merge: PendingMerge,
        result_merge: PendingMerge,
    ) -> DataFrame:
        """Return the IDs of appointments whose row may change, ignoring updates that modify no tracked column."""
        patient_merge, appointment_merge, result_merge = (
            merge._replace(moves=merge.moves.where("NOT old <=> row"))
            for merge in (patient_merge, appointment_merge, result_merge)
        )
        links = self.links.read_partitions(KEY_RANGE, patient_merge.ranges, _LINKS)
        changed_patients = Dimension(
            patient_merge.moves.select(PATIENT), [PATIENT], "left_semi"
        )
        affected_links = join_dimensions(links, changed_patients, spread_by=[VISIT])
        affected_ids = union_all(
            df.select(VISIT)
            for df in (
                affected_links,
                appointment_merge.moves,
                result_merge.signed_rows(),
            )
        )
        return stage(affected_ids.dropna().distinct(), "concerned")

    def _rebuild(
        self,
        affected_ids: DataFrame,
        patient_merge: PendingMerge,
        appointment_merge: PendingMerge,
        batch: Batch,
    ) -> None:
        key_ranges = collect_key_ranges(affected_ids, VISIT)
        visits = stage(
            _preview_merged_rows(self.appointments, appointment_merge, key_ranges).join(
                affected_ids, VISIT, "left_semi"
            ),
            "visits",
        )
        patients = _preview_merged_rows(
            self.patients, patient_merge, collect_key_ranges(visits, PATIENT)
        ).withColumn("patient_found", lit(True))
        rebuilt = (
            join_dimensions(visits, Dimension(patients, [PATIENT]), spread_by=[VISIT])
            .join(
                self.counts.read_partitions(KEY_RANGE, key_ranges, _COUNTS),
                VISIT,
                "left",
            )
            .fillna({"patient_found": False, **dict.fromkeys(_COUNT_COLUMNS, 0)})
        )
        unchanged = self.gold.read_partitions(
            KEY_RANGE, key_ranges, GoldVisits.SCHEMA
        ).join(affected_ids, VISIT, "left_anti")
        self.gold.replace_partitions(
            partition_by_key_range(unchanged.unionByName(rebuilt), VISIT),
            KEY_RANGE,
            key_ranges,
            batch,
        )


def _preview_merged_rows(
    source: CurrentTable, merge: PendingMerge, key_ranges: Sequence[str]
) -> DataFrame:
    """Return the rows in ``key_ranges`` with the pending merge applied. May include rows from other ranges."""
    unchanged = (
        source.read(key_ranges).drop("lsn").join(merge.moves, source.key, "left_anti")
    )
    return unchanged.unionByName(merge.moves.where("row IS NOT NULL").select("row.*"))
