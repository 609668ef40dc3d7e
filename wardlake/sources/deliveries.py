"""CSV deliveries: UTF-8 files with a header row and RFC 4180 quoting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    get,
    lit,
    lower,
    nullif,
    raise_error,
    size,
    transform,
    when,
)

from wardlake.functions.cells import format_cell
from wardlake.runtime import repartition_small_input
from wardlake.sources.csv_records import read_records, split_cells
from wardlake.sources.store import TableStore
from wardlake.spec import TableSpec

# Column holding the raw text of a record with too few or too many cells; null otherwise.
RAGGED_RECORD = "ragged_record"

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "multiLine": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class CsvFolder:
    """A directory with one delivery per table: either a ``<table>.csv`` file or a ``<table>`` subdirectory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._store = TableStore(spark, path, "csv", CSV_OPTIONS, group="exports")

    def path_of(self, table_name: str) -> str:
        csv_file = self._store.root / f"{table_name}.csv"
        is_single_file = not self._store.has(table_name) and csv_file.exists()
        return (
            csv_file.path if is_single_file else f"{self._store.root.path}/{table_name}"
        )

    def header(self, table_name: str) -> list[str]:
        return self.spark.read.load(
            self.path_of(table_name), "csv", **CSV_OPTIONS
        ).columns

    def read_by_header(self, table_name: str) -> DataFrame:
        """Like ``read``, but infer the column names from the header."""
        return self._read(table_name, self.header(table_name))

    def read(self, table: TableSpec) -> DataFrame:
        """Read all columns as strings and add ``RAGGED_RECORD``. A header mismatch raises an error."""
        return self._read(table.name, table.columns)

    def write(self, deliveries: Mapping[str, DataFrame]) -> None:
        """Write each table to ``<folder>/<table>``, overwriting the output of previous calls."""
        self._store.replace(
            {
                table_name: repartition_small_input(df)
                for table_name, df in deliveries.items()
            }
        )

    def export(self, tables: Mapping[TableSpec, DataFrame]) -> None:
        """Write typed rows in the format the loader expects."""
        self.write(
            {table.name: _format_cells(df, table) for table, df in tables.items()}
        )

    def _read(self, table_name: str, columns: Sequence[str]) -> DataFrame:
        record, cells = col("record"), col("cells")
        header_matches = transform(
            split_cells(record), lambda cell: lower(cell)
        ) == lit([*map(str.lower, columns)])
        error_message = concat(
            lit(
                f"Expected the header {','.join(columns)} for {table_name}, but found "
            ),
            record,
        )
        is_data = (
            when(~col("is_header"), True)
            .when(header_matches, False)
            .otherwise(raise_error(error_message))
        )
        records_df = read_records(self.spark, self.path_of(table_name)).where(is_data)
        return records_df.select(record, split_cells(record).alias("cells")).select(
            *(
                nullif(get(cells, index), lit("")).alias(column)
                for index, column in enumerate(columns)
            ),
            when(size(cells) != len(columns), record).alias(RAGGED_RECORD),
        )


def _format_cells(df: DataFrame, table: TableSpec) -> DataFrame:
    return df.select(
        [
            format_cell(col(field.name), field.dataType).alias(field.name)
            for field in table.schema
        ]
    )
