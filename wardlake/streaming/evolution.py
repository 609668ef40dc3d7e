"""Schema evolution for bronze tables: each new source field is added as a string column."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    from_json,
    lit,
    map_entries,
    map_from_arrays,
    transform,
    try_element_at,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wardlake.functions.values import named
from wardlake.operators.envelopes import UNTYPED_IMAGE, value_text
from wardlake.operators.layers import (
    ARRIVAL_DAY,
    ARRIVAL_MONTH,
    extract_after_images,
    bronze_columns,
    bronze_schema,
)
from wardlake.runtime import persisted
from wardlake.sources.lake import BRONZE, LakeTable
from wardlake.sources.ranges import KEY_RANGE
from wardlake.sources.store import Batch
from wardlake.spec import TableSpec, record
from wardlake.streaming.layers import resolve_checkpoint, output_name
from wardlake.streaming.runner import StreamRunner

# A source that exceeds this limit is assumed to use data values as field names. Further fields go in ``EXTRA_FIELDS``.
MAX_ADDED_COLUMNS = 1000
EXTRA_FIELDS = "surplus_fields"

_FIELD_NAME, _UNKNOWN = "field_name", "_unknown"
_RESERVED = (ARRIVAL_DAY, ARRIVAL_MONTH, KEY_RANGE, EXTRA_FIELDS, _UNKNOWN)


def start_evolving_bronze(
    runner: StreamRunner, table: TableSpec, partition_by: str | None = None
) -> StreamingQuery:
    """Start a bronze stream that adds unknown fields as columns. New columns read as null in older files.

    Each column is named after its source field, with a numeric suffix if the name is empty or already in use
    (case-insensitive). The original field name is always stored in the column metadata.
    """
    all_fields = from_json(value_text(), record(after=UNTYPED_IMAGE))["after"]
    rows = extract_after_images(
        runner.log.stream([table.topic]), table, table.columns
    ).select(
        "op",
        *bronze_columns(col("image"), table, table.columns),
        *([partition_by] if partition_by else []),
        F.filter(
            map_entries(all_fields), lambda entry: ~entry["key"].isin(table.columns)
        ).alias(_UNKNOWN),
    )
    target = runner.lake.table(BRONZE, table.name)
    checkpoint = resolve_checkpoint(runner.lake, BRONZE, table.name, target)
    write_batch = functools.partial(_append_with_schema_evolution, target, partition_by)
    return runner.start(
        rows, output_name(BRONZE, table), checkpoint, write_batch, [target]
    )


def _append_with_schema_evolution(
    target: LakeTable, partition_by: str | None, rows: DataFrame, batch: Batch
) -> None:
    def get_field_value(field: Column | str) -> Column:
        return try_element_at(
            F.filter(_UNKNOWN, lambda entry: entry["key"] == field)["value"], lit(-1)
        )

    field_to_column = _added_field_mapping(target.read(rows.schema).schema)
    with persisted(rows):
        unmapped_df = rows.select(explode(f"{_UNKNOWN}.key").alias("name")).where(
            ~col("name").isin(list(field_to_column))
        )
        max_new_columns = max(0, MAX_ADDED_COLUMNS - len(field_to_column))
        new_fields = [
            name
            for (name,) in unmapped_df.distinct()
            .orderBy("name")
            .take(max_new_columns + 1)
        ]
        for field in new_fields[:max_new_columns]:
            field_to_column[field] = _unique_column_name(
                field, [*rows.columns, *_RESERVED, *field_to_column.values()]
            )
        added_columns = [
            get_field_value(field).alias(name, metadata={_FIELD_NAME: field})
            for field, name in field_to_column.items()
        ]
        if len(new_fields) > max_new_columns:
            extra_keys = F.filter(
                array_distinct(f"{_UNKNOWN}.key"),
                lambda name: ~name.isin(list(field_to_column)),
            )
            added_columns.append(
                map_from_arrays(
                    extra_keys, transform(extra_keys, get_field_value)
                ).alias(EXTRA_FIELDS)
            )
        target.append(
            rows.select("*", *added_columns).drop(_UNKNOWN), batch, partition_by
        )


def _added_field_mapping(schema: StructType) -> dict[str, str]:
    """Map source field names to the columns added for them by schema evolution."""
    return {
        column.metadata[_FIELD_NAME]: column.name
        for column in schema
        if _FIELD_NAME in column.metadata
    }


def _unique_column_name(field: str, used_names: Iterable[str]) -> str:
    used_names = {"", *map(str.lower, used_names)}
    suffixed_names = (f"{field}_{suffix}" for suffix in itertools.count(2))
    return next(
        name
        for name in itertools.chain([field], suffixed_names)
        if name.lower() not in used_names
    )


def added_column_fill_counts(bronze_table: LakeTable, table: TableSpec) -> DataFrame:
    """Return the non-null count of each added field, along with the table's total row count."""
    bronze_df = bronze_table.read(bronze_schema(table))
    field_to_column = _added_field_mapping(bronze_df.schema)
    non_null_counts = array(*(count(named(name)) for name in field_to_column.values()))
    count_map_df = bronze_df.select(
        map_from_arrays(lit(list(field_to_column)), non_null_counts)
        .cast("map<string, bigint>")
        .alias("filled")
    )
    counts_df = count_map_df.select(explode("filled").alias("column_name", "n_filled"))
    if EXTRA_FIELDS in bronze_df.columns:
        counts_df = counts_df.union(
            bronze_df.select(explode(EXTRA_FIELDS)).groupBy("key").agg(count("value"))
        )
    n_rows = bronze_df.select(count("*")).scalar().alias("n_rows")
    return counts_df.select(
        lit(table.name).alias("table_name"), "column_name", "n_filled", n_rows
    )
