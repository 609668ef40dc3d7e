"""Schema inference for tables created from CSV data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_distinct, posexplode, struct
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from wardlake.functions.cells import parse_cell
from wardlake.functions.values import named
from wardlake.runtime import create_literal_df, repartition_small_input
from wardlake.spec import TableSpec, record

# Maps SQL type names to the Spark types used to store them.
SQL_TYPES = {
    "INTEGER": IntegerType(),
    "BIGINT": LongType(),
    "FLOAT": DoubleType(),
    "TEXT": StringType(),
    "BOOLEAN": BooleanType(),
    "DATE": DateType(),
    "TIMESTAMP": TimestampNTZType(),
}

# Inferable types, narrowest first. Each can represent all values of the preceding types.
_INFERABLE_TYPES = ("INTEGER", "BIGINT", "FLOAT", "TEXT")


class ResolvedColumn(NamedTuple):
    column_name: str
    ordinal: int
    resolved_type: str
    missing_cells: int
    misfit_cells: int


def resolve_types(
    raw_df: DataFrame, overrides: Mapping[str, str]
) -> list[ResolvedColumn]:
    """Resolve each column's type in one scan, using its override or else the narrowest type that fits all values."""

    def count_parseable(name: str) -> Column:
        """Count the cells that parse as each candidate type. Every non-missing cell parses as TEXT."""
        types = dict.fromkeys(
            (overrides[name], "TEXT") if name in overrides else _INFERABLE_TYPES
        )
        return struct(
            *(
                count(parse_cell(named(name), SQL_TYPES[sql_type])).alias(sql_type)
                for sql_type in types
            )
        )

    n_rows, *column_stats = (
        repartition_small_input(raw_df)
        .select(count("*"), *map(count_parseable, raw_df.columns))
        .first()
    )
    resolved = []
    for ordinal, (name, type_counts) in enumerate(
        zip(raw_df.columns, column_stats), start=1
    ):
        n_present = type_counts["TEXT"]
        compatible_types = (
            sql_type
            for sql_type in _INFERABLE_TYPES
            if n_present and type_counts[sql_type] == n_present
        )
        sql_type = overrides.get(name) or next(compatible_types, "TEXT")
        resolved.append(
            ResolvedColumn(
                name,
                ordinal,
                sql_type,
                n_rows - n_present,
                n_present - type_counts[sql_type],
            )
        )
    return resolved


def with_resolved_types(
    raw_df: DataFrame, columns: Sequence[ResolvedColumn]
) -> DataFrame:
    """Parse each column as its resolved type. Parsing can fail only for overridden types, and yields null."""
    schema = resolved_schema(columns)
    return raw_df.select(
        [
            parse_cell(named(field.name), field.dataType).alias(field.name)
            for field in schema
        ]
    )


def declared_overrides(table: TableSpec) -> dict[str, str]:
    """Return type overrides for the table's date, timestamp and boolean columns. These types are never inferred."""
    sql_names = {
        data_type: name
        for name, data_type in SQL_TYPES.items()
        if name not in _INFERABLE_TYPES
    }
    return {
        field.name: sql_names[field.dataType]
        for field in table.schema
        if field.dataType in sql_names
    }


def resolved_schema(columns: Sequence[ResolvedColumn]) -> StructType:
    return record(
        **{column.column_name: SQL_TYPES[column.resolved_type] for column in columns}
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Profile each column: its name, position, SQL type, and total, non-null and distinct counts."""
    sql_names = {data_type: name for name, data_type in SQL_TYPES.items()}
    metadata = [
        (column.name, ordinal, sql_names[column.dataType])
        for ordinal, column in enumerate(df.schema, 1)
    ]
    # Adding zero normalizes -0.0 to 0.0, so these equal values cast to the same string.
    values = [
        (named(name) + 0 if dtype == "double" else named(name)).cast("string")
        for name, dtype in df.dtypes
    ]
    counts = (
        df.select(posexplode(array(*values)))
        .groupBy(col("pos") + 1)
        .agg(count("*"), count("col"), count_distinct("col"))
        .toDF("ordinal", "n_rows", "n_filled", "n_distinct")
    )
    metadata_df = create_literal_df(
        df.sparkSession, metadata, "column_name string, ordinal int, stored_type string"
    )
    return (
        metadata_df.join(counts, "ordinal", "left")
        .fillna(0)
        .select(*metadata_df.columns, *counts.columns[1:])
    )
