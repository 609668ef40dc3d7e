"""Stream-stream interval join of new lab results and completed visits."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType

from wardlake.functions.strict_json import may_contain_value
from wardlake.functions.temporal import epoch_micros, floor_div, duration_to_micros
from wardlake.hospital import APPOINTMENTS, COMPLETED, ID, LAB_RESULTS, TEXT, TIME
from wardlake.operators.envelopes import CREATE, image_schema, value_text, with_envelope
from wardlake.operators.joins import join_many_to_many
from wardlake.runtime import persisted
from wardlake.sources.lake import GOLD, Lake, LakeTable
from wardlake.sources.store import Batch
from wardlake.spec import TableSpec, record, get_topics
from wardlake.streaming.runner import StreamRunner

PAIR_SCHEMA = record(
    lab_partition=IntegerType(),
    lab_offset=LongType(),
    visit_partition=IntegerType(),
    visit_offset=LongType(),
    appointment_id=ID,
    result_id=ID,
    test_name=TEXT,
    department=TEXT,
    lab_time=TIME,
    visit_time=TIME,
)

_PERIOD = "period"
_FIELDS = ("appointment_id", "result_id", "test_name", "department")


@dataclass(frozen=True)
class LabVisitPairs:
    """Joins each new lab result to every completed-visit message for its appointment at most ``within`` away.

    The columns needed from both sides are stored in ``gold/lab_visit_messages``, partitioned into arrival-time periods
    of ``2 * within``. Each batch is joined with itself and with the periods that overlap its join window, so its cost
    does not grow with the history. Unlike a watermarked join, this never drops late messages.
    """

    within: timedelta = timedelta(hours=48)
    results: TableSpec = LAB_RESULTS
    appointments: TableSpec = APPOINTMENTS

    PLACE = (GOLD, "lab_visit_pairs")

    def start(self, runner: StreamRunner) -> StreamingQuery:
        lake = runner.lake
        tables = lake.table(*self.PLACE), lake.table(GOLD, "lab_visit_messages")
        events = self._sides(
            runner.log.stream(get_topics([self.results, self.appointments]))
        )
        checkpoint = lake.checkpoint(*self.PLACE)
        return runner.start(
            events,
            "_".join(self.PLACE),
            checkpoint,
            lambda *args: self._extend(*tables, *args),
            tables,
        )

    def read(self, lake: Lake) -> DataFrame:
        return lake.table(*self.PLACE).read(PAIR_SCHEMA)

    def _sides(self, messages: DataFrame) -> DataFrame:
        is_lab = col("topic") == self.results.topic
        after_image = col("envelope.after")
        schema = image_schema([self.results, self.appointments], [*_FIELDS, "status"])
        is_eligible = when(is_lab, col("envelope.op") == CREATE).otherwise(
            after_image["status"] == COMPLETED
        )
        return (
            with_envelope(
                messages.where(is_lab | may_contain_value(value_text(), COMPLETED)),
                after=schema,
            )
            .where(is_eligible & after_image["appointment_id"].isNotNull())
            .withColumns(
                {
                    "is_lab": is_lab,
                    **{name: after_image[name] for name in _FIELDS},
                    _PERIOD: self._period(),
                }
            )
            .select(
                "is_lab", "partition_no", "offset_no", "msg_time", *_FIELDS, _PERIOD
            )
        )

    def _extend(
        self,
        pairs_table: LakeTable,
        history_table: LakeTable,
        new_events: DataFrame,
        batch: Batch,
    ) -> None:
        """Append the batch's pairs, then its events. The join requires that the history not contain the batch yet."""
        if history_table.contains(batch):
            return
        with persisted(new_events):
            periods = [
                str(period)
                for (period,) in new_events.select(self._periods_in_reach())
                .distinct()
                .collect()
            ]
            stored_events = history_table.read_partitions(
                _PERIOD, periods, new_events.schema
            )
            pairs_table.append(self._pair(new_events, stored_events), batch)
            history_table.append(new_events, batch, _PERIOD)

    def _pair(self, new_events: DataFrame, stored_events: DataFrame) -> DataFrame:
        """Join new events to the opposite side. Same-batch pairs match only from the lab side, to avoid duplicates."""
        probes = new_events.select(
            "appointment_id",
            (~col("is_lab")).alias("is_lab"),
            self._periods_in_reach().alias(_PERIOD),
            struct("*").alias("seeker"),
        )
        candidate_events = stored_events.unionByName(new_events.where("NOT is_lab"))
        candidates = candidate_events.select(
            "appointment_id",
            "is_lab",
            _PERIOD,
            struct(*new_events.columns).alias("partner"),
        )
        joined = join_many_to_many(
            probes,
            candidates,
            ["appointment_id", "is_lab", _PERIOD],
            "seeker",
            "partner",
        )
        probe = col("seeker")
        candidate = col("partner")
        sides = {"lab": when(col("is_lab"), candidate).otherwise(probe)}
        sides["visit"] = when(col("is_lab"), probe).otherwise(candidate)
        time_diff_micros = F.abs(
            epoch_micros(probe["msg_time"]) - epoch_micros(candidate["msg_time"])
        )
        return (
            joined.where(time_diff_micros <= duration_to_micros(self.within))
            .withColumns(sides)
            .select(
                *(
                    f"{side}.{name}"
                    for side in sides
                    for name in ("partition_no", "offset_no")
                ),
                *(
                    "appointment_id",
                    "lab.result_id",
                    "lab.test_name",
                    "visit.department",
                ),
                *(f"{side}.msg_time" for side in sides),
            )
            .toDF(*PAIR_SCHEMA.fieldNames())
        )

    def _period(self, shift: timedelta = timedelta(0)) -> Column:
        return floor_div(
            epoch_micros(col("msg_time")) + duration_to_micros(shift),
            2 * duration_to_micros(self.within),
        )

    def _periods_in_reach(self) -> Column:
        return explode(array(self._period(-self.within), self._period(self.within)))
