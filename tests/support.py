"""Shared test helpers for Spark session setup, building test tables and messages, and comparing results."""

from __future__ import annotations

import contextlib
import json
import math
import os
import threading
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlake.plans.inputs import INPUT_SCHEMAS
from wardlake.session import JOB_SETTINGS
from wardlake.sources.logs import MESSAGE_SCHEMA
from wardlake.spec import TableSpec

START = datetime(2026, 1, 1)
START_MS = 1_767_225_600_000

# Threads share the session config, so one could restore maxMetadataStringLength while another renders its plan.
_plan_lock = threading.Lock()


def start_session(base_dir: Path) -> SparkSession:
    """Start a local Spark session in a time zone with daylight saving time to expose time zone dependencies."""
    settings = {
        **JOB_SETTINGS,
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
    }
    spark = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextlib.contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_sample_data_dir(scale_factor: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def create_df(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_parquet(path: Path, schema: StructType, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def write_inputs(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet and return the directory path. Unspecified tables are empty."""
    for name, schema in INPUT_SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(data_dir)


def make_cdc_envelope(op: str, row_image: dict, lsn: int, **source) -> str:
    """Build a JSON CDC event committed ``lsn`` seconds after ``START``, unless overridden by ``ts_ms``."""
    images = (
        {"before": row_image, "after": None}
        if op == "d"
        else {"before": None, "after": row_image}
    )
    return json.dumps(
        {
            **images,
            "source": {"lsn": lsn, "ts_ms": START_MS + 1000 * lsn, **source},
            "op": op,
        }
    )


def make_log_rows(
    table: TableSpec, values: list[str | None], first_offset: int = 0
) -> list[dict]:
    """Build messages for the table's topic with consecutive offsets and timestamps one minute apart."""
    return [
        {
            "msg_value": None if value is None else value.encode(),
            "topic": table.topic,
            "partition_no": 0,
            "offset_no": offset,
            "msg_time": START + timedelta(minutes=offset),
        }
        for offset, value in enumerate(values, start=first_offset)
    ]


def create_log_df(
    spark: SparkSession, table: TableSpec, values: list[str | None]
) -> DataFrame:
    return create_df(spark, MESSAGE_SCHEMA, make_log_rows(table, values))


def collect_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic sort order, with nulls first."""
    table = (
        data
        if isinstance(data, pa.Table)
        else (data.select(*columns) if columns else data).toArrow()
    )
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(row: tuple) -> list:
    def get_value_key(value) -> tuple:
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, float(f"{value:.9g}"))
        return (0,) if value is None else (1, value)

    return [get_value_key(value) for value in row]


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            conn.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(conn.sql(query))


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    left = actual.toArrow()
    right = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert (
        left.schema.names == right.schema.names
    ), f"{left.schema.names} != {right.schema.names}"
    assert (
        left.schema.types == right.schema.types
    ), f"{left.schema.types} != {right.schema.types}"
    assert (
        left.num_rows == right.num_rows
    ), f"{left.num_rows} rows instead of {right.num_rows}"
    for actual_row, expected_row in zip(
        collect_sorted_tuples(left), collect_sorted_tuples(right)
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def get_physical_plan(df: DataFrame) -> str:
    with _plan_lock, session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()
