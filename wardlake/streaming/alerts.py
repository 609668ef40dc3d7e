"""Alerts for abnormal lab results, enriched from the source tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wardlake.hospital import APPOINTMENTS, LAB_RESULTS, PATIENTS
from wardlake.operators.changes import decode_image_columns
from wardlake.operators.envelopes import prefilter_messages
from wardlake.operators.joins import Dimension, join_dimensions
from wardlake.operators.layers import extract_after_images
from wardlake.runtime import run_concurrently, fits_broadcast, persisted
from wardlake.sources.lake import GOLD, Lake
from wardlake.sources.logs import empty_messages
from wardlake.sources.ranges import build_key_pruning_filter
from wardlake.sources.store import Batch
from wardlake.spec import TableSpec
from wardlake.streaming.runner import StreamRunner


@dataclass(frozen=True)
class AbnormalAlerts:
    """Emits an alert for each abnormal result message, with the patient's contact details and treating doctor.

    ``read_source`` is called for every micro-batch, so alerts reflect the source tables at processing time.
    """

    read_source: Callable[[TableSpec], DataFrame]
    results: TableSpec = LAB_RESULTS

    PLACE = (GOLD, "abnormal_alerts")
    RESULT_COLUMNS = (
        "result_id",
        "patient_id",
        "appointment_id",
        "test_name",
        "result_value",
    )
    DETAILS = (
        (PATIENTS, ("last_name", "phone")),
        (APPOINTMENTS, ("doctor_name", "department")),
    )

    def start(self, runner: StreamRunner) -> StreamingQuery:
        target = runner.lake.table(*self.PLACE)

        def write_batch(batch_df: DataFrame, batch: Batch) -> None:
            with persisted(batch_df):
                target.append(self._with_details(batch_df), batch)

        abnormal_df = self._findings(runner.log.stream([self.results.topic]))
        return runner.start(
            abnormal_df,
            "_".join(self.PLACE),
            runner.lake.checkpoint(*self.PLACE),
            write_batch,
            [target],
        )

    def read(self, lake: Lake) -> DataFrame:
        result_schema = self._findings(empty_messages(lake.spark)).schema
        dimension_fields = [
            table.schema[name] for table, columns in self.DETAILS for name in columns
        ]
        return lake.table(*self.PLACE).read(
            StructType([*result_schema, *dimension_fields])
        )

    def _findings(self, messages_df: DataFrame) -> DataFrame:
        images_df = extract_after_images(
            prefilter_messages(messages_df, True),
            self.results,
            [*self.RESULT_COLUMNS, "is_abnormal"],
        )
        abnormal_df = images_df.where("image.is_abnormal")
        return abnormal_df.select(
            "partition_no",
            "offset_no",
            *decode_image_columns(self.results, self.RESULT_COLUMNS),
        )

    def _with_details(self, abnormal_df: DataFrame) -> DataFrame:
        """Join patient and appointment details, pruning the source tables to the batch's key ranges."""

        def load_dimension(
            dimension_spec: tuple[TableSpec, tuple[str, ...]],
        ) -> Dimension:
            table, columns = dimension_spec
            dimension_df = self.read_source(table).where(
                build_key_pruning_filter(abnormal_df, table.key)
            )
            if fits_broadcast(keys_df := abnormal_df.select(table.key)):
                dimension_df = dimension_df.join(
                    broadcast(keys_df), table.key, "left_semi"
                )
            return Dimension(dimension_df.select(table.key, *columns), [table.key])

        enriched_df = join_dimensions(
            abnormal_df,
            *run_concurrently(abnormal_df.sparkSession, load_dimension, self.DETAILS),
            spread_by=["offset_no"],
        )
        return enriched_df.select(
            *abnormal_df.columns,
            *(name for _, columns in self.DETAILS for name in columns),
        )
