"""Lab result analytics: abnormal flag audits, reference ranges and visit enrichment."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnan,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from wardlake.functions.temporal import MICROS_PER_HOUR, epoch_micros
from wardlake.functions.values import any_of, is_finite, is_true, outside_range
from wardlake.hospital import COMPLETED
from wardlake.operators.joins import Dimension, join_dimensions
from wardlake.runtime import has_rows, stage, union_all

CATALOG_COLUMNS = ("unit", "reference_min", "reference_max")

OUTLIER_Z_SCORE = 3
REFERENCE_RANGE_Z_SCORE = 1.96

# Tolerance that keeps values exactly on the outlier threshold despite floating-point error.
_TIE_MARGIN = 1 + 1e-12


def audit_abnormal_flags(results: DataFrame) -> DataFrame:
    """Compare each stored abnormal flag with the flag computed from the result's reference range."""
    stored_flag = col("stored_flag")
    range_flag = col("range_flag")
    verdict = (
        when(range_flag.isNull(), "undecidable")
        .when(stored_flag.isNull(), "unflagged")
        .when(stored_flag == range_flag, "agrees")
        .when(range_flag, "missed")
        .otherwise("false_alarm")
    )
    return results.select(
        "result_id",
        "test_name",
        col("is_abnormal").alias("stored_flag"),
        outside_range(
            col("result_value"), col("reference_min"), col("reference_max")
        ).alias("range_flag"),
    ).withColumn("verdict", verdict)


def with_completed_visit(results: DataFrame, appointments: DataFrame) -> DataFrame:
    """Join results to completed appointments, flagging whether the patient matches and turnaround is 1 to 48 hours."""
    visit_columns = [
        "appointment_id",
        "patient_id",
        "doctor_name",
        "department",
        "scheduled_at",
    ]
    visits_df = appointments.where(col("status") == COMPLETED).select(visit_columns)
    renamed_df = results.withColumnRenamed("patient_id", "own_patient_id")
    hours_after = (
        epoch_micros(col("recorded_at")) - epoch_micros(col("scheduled_at"))
    ) / MICROS_PER_HOUR
    return join_dimensions(
        renamed_df,
        Dimension(visits_df, ["appointment_id"], "inner"),
        spread_by=["result_id"],
    ).select(
        "result_id",
        "test_name",
        *visit_columns,
        (col("own_patient_id") == col("patient_id")).alias("same_patient"),
        hours_after.alias("hours_after"),
        hours_after.between(1, 48).alias("in_window"),
    )


def fill_from_catalog(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fill missing units and bounds from the catalog, and min-max scale each value by its reference range."""
    lookup_df = catalog.select("test_name", struct(*CATALOG_COLUMNS).alias("listed"))
    catalog_entry = col("listed")
    filled_df = join_dimensions(
        results, Dimension(lookup_df, ["test_name"]), spread_by=["result_id"]
    ).select(
        "result_id",
        "test_name",
        "result_value",
        catalog_entry.isNotNull().alias("in_catalog"),
        *(coalesce(name, catalog_entry[name]).alias(name) for name in CATALOG_COLUMNS),
        is_true(
            any_of(col(name) != catalog_entry[name] for name in CATALOG_COLUMNS)
        ).alias("differs_from_catalog"),
    )
    value = col("result_value")
    low = col("reference_min")
    high = col("reference_max")
    can_scale = is_finite(value) & is_finite(low) & is_finite(high) & (high > low)
    return filled_df.withColumn(
        "range_position", when(can_scale, (value - low) / (high - low))
    )


def estimate_reference_ranges(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate each catalog test's reference range by sigma clipping until no outliers remain.

    The results are scanned once and aggregated to counts per test and value. A test's retained values always
    form an interval, so each iteration only aggregates those counts, for all unconverged tests at once.
    """
    finite_df = results.where(is_finite(col("result_value")))
    counts_df = finite_df.groupBy(
        "test_name", "unit", col("result_value").alias("value")
    ).count()
    counts_df = join_dimensions(
        counts_df,
        Dimension(catalog, ["test_name", "unit"], "left_semi"),
        spread_by=["value"],
    )
    counts_df = stage(counts_df, "value-counts")

    initial_bounds = {"low": lit(-math.inf), "high": lit(math.inf)}
    bounds_df = (
        counts_df.groupBy("test_name")
        .agg(F.sum("count").alias("n_values"))
        .withColumns(initial_bounds)
    )
    converged_dfs = []
    mean = col("mean_value")
    stddev = col("sd_value")
    low, high = (
        mean + sign * OUTLIER_Z_SCORE * stddev * _TIE_MARGIN for sign in (-1, 1)
    )
    has_outliers = ~isnan(low) & ((col("lowest") < low) | (col("highest") > high))
    while True:
        stats_df = stage(_compute_trimmed_statistics(counts_df, bounds_df), "trimming")
        converged_dfs.append(
            stats_df.where(~has_outliers).withColumn(
                "n_rounds", lit(len(converged_dfs))
            )
        )
        next_bounds = greatest("lowest", low).alias("low"), least(
            "highest", high
        ).alias("high")
        bounds_df = stats_df.where(has_outliers).select(
            "test_name", "n_values", *next_bounds
        )
        if not has_rows(bounds_df):
            break

    half_width = REFERENCE_RANGE_Z_SCORE * stddev
    return (
        union_all(converged_dfs)
        .select("test_name", "n_values", "n_kept", "n_rounds", "mean_value", "sd_value")
        .withColumns({"usual_min": mean - half_width, "usual_max": mean + half_width})
        .join(
            catalog.select("test_name", "reference_min", "reference_max"), "test_name"
        )
    )


def _compute_trimmed_statistics(
    counts_df: DataFrame, bounds_df: DataFrame
) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of the values within each test's bounds.

    Values are centered on the mean and scaled by the range, so that an extreme outlier causes neither
    a loss of floating-point precision for the other values nor an overflow when it is squared.
    """
    trimmed_df = counts_df.join(bounds_df, "test_name").where(
        "value BETWEEN low AND high"
    )
    count = col("count")
    value = col("value")
    min_value = col("lowest")
    stats_df = trimmed_df.groupBy("test_name").agg(
        F.sum(count).alias("n_kept"),
        (F.sum(count * value) / F.sum(count)).alias("mean_value"),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
    )
    value_range = col("highest") - min_value
    sum_of_squares = F.sum(
        count * try_divide(value - col("mean_value"), value_range) ** 2
    )
    return (
        trimmed_df.join(stats_df, "test_name")
        .groupBy("n_values", *stats_df.columns)
        .agg(
            zeroifnull(value_range * sqrt(sum_of_squares / col("n_kept"))).alias(
                "sd_value"
            )
        )
        .withColumn(
            "mean_value", when(value_range == 0, min_value).otherwise(col("mean_value"))
        )
    )
