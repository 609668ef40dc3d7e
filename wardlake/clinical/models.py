"""Planning models: no-show prediction and appointment demand forecasting."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    floor,
    get,
    greatest,
    hour,
    least,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from wardlake.functions.temporal import age_on
from wardlake.functions.values import switch
from wardlake.hospital import COMPLETED, NO_SHOW
from wardlake.operators.joins import Dimension, join_dimensions
from wardlake.runtime import create_literal_df

_FEATURES = ["department", "weekday", "time_of_day", "age_decade", "gender"]

FORECAST_DAYS = 28
BASELINE_DAYS = 28
LEVEL_DAYS = 56
SEASONALITY_DAYS = 364


def build_visit_features(appointments: DataFrame, patients: DataFrame) -> DataFrame:
    """Return each appointment's ``missed`` label and the categorical features known at booking time."""
    patient_dim = Dimension(
        patients.select("patient_id", "date_of_birth", "gender"), ["patient_id"]
    )
    scheduled_at = col("scheduled_at")
    return join_dimensions(
        appointments, patient_dim, spread_by=["appointment_id"]
    ).select(
        "appointment_id",
        switch(col("status"), {NO_SHOW: lit(True), COMPLETED: lit(False)}).alias(
            "missed"
        ),
        "department",
        F.weekday(scheduled_at.cast("date")).alias("weekday"),
        floor(hour(scheduled_at) / 2).alias("time_of_day"),
        floor(age_on(scheduled_at.cast("date"), col("date_of_birth")) / 10).alias(
            "age_decade"
        ),
        "gender",
    )


def train_no_show_model(features_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression to the labeled visits.

    All features are categorical, so visits are pre-aggregated per combination and the optimizer iterates
    over weighted rows instead of the full table. A pseudocount of 0.5 per class is added as a prior, which
    keeps the fit defined when the training data has only one class or is empty.
    """
    counts_df = (
        features_df.dropna(subset="missed")
        .groupBy(*_FEATURES, col("missed").cast("double").alias("label"))
        .count()
    )
    prior_df = create_literal_df(
        features_df.sparkSession, [(0.0, 0.5), (1.0, 0.5)], "label double, count double"
    )
    stages = [
        FeatureHasher(
            inputCols=_FEATURES,
            categoricalCols=_FEATURES,
            outputCol="features",
            numFeatures=1 << 12,
        ),
        LogisticRegression(weightCol="count", regParam=0.001, tol=1e-4),
    ]
    # Sort so that floating-point sums, and therefore the model, do not depend on input partitioning or row order.
    training_df = counts_df.unionByName(prior_df, allowMissingColumns=True).orderBy(
        *_FEATURES, "label", "count"
    )
    return Pipeline(stages=stages).fit(training_df)


def score_no_show(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Predict each appointment's no-show ``risk``, rounded to six decimals to remove summation-order noise."""
    risk = F.round(vector_to_array(col("probability"))[1], 6)
    return model.transform(features_df).select(
        "appointment_id", "missed", risk.alias("risk")
    )


def forecast_demand(appointments: DataFrame, start_date: date) -> DataFrame:
    """Forecast daily appointments per department for four weeks from ``start_date``, using only earlier data.

    The forecast is the daily mean of the last eight weeks, scaled by the department's day-of-week seasonality
    over the last year. ``baseline`` is the simple mean of the last four weeks, and ``actual`` is the
    appointment count recorded for the day.
    """
    day_offset, count = col("day"), col("count")

    def count_visits(lookback_days: int, weekday: int | None = None) -> Column:
        in_period = day_offset.between(-lookback_days, -1)
        condition = (
            in_period
            if weekday is None
            else in_period & (pmod(day_offset, 7) == weekday)
        )
        return F.sum(when(condition, count).otherwise(0))

    department_stats_df = (
        appointments.dropna(subset=["department", "scheduled_at"])
        .groupBy(
            "department",
            datediff(col("scheduled_at").cast("date"), lit(start_date)).alias("day"),
        )
        .count()
        .groupBy("department")
        .agg(
            (-F.min(day_offset)).alias("days_known"),
            (count_visits(BASELINE_DAYS) / BASELINE_DAYS).alias("baseline"),
            count_visits(LEVEL_DAYS).alias("recent"),
            count_visits(SEASONALITY_DAYS).alias("past_year"),
            array(
                *(count_visits(SEASONALITY_DAYS, weekday) for weekday in range(7))
            ).alias("by_weekday"),
            collect_list(
                when(
                    day_offset.between(0, FORECAST_DAYS - 1), struct(day_offset, count)
                )
            ).alias("ahead"),
        )
        .where(col("days_known") > 0)
    )
    level = col("recent") / least(greatest("days_known", lit(7)), lit(LEVEL_DAYS))
    seasonal_index = (
        7 * (get("by_weekday", day_offset % 7) + 1) / (col("past_year") + 7)
    )
    return department_stats_df.withColumn(
        "day", explode(sequence(lit(0), lit(FORECAST_DAYS - 1)))
    ).select(
        "department",
        date_add(lit(start_date), day_offset).alias("visit_day"),
        zeroifnull(try_element_at(map_from_entries("ahead"), day_offset)).alias(
            "actual"
        ),
        "baseline",
        (level * seasonal_index).alias("forecast"),
    )
