"""Data lake storage: tables at ``<root>/<layer>/<table>`` and streaming checkpoints at ``<root>/checkpoints``."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from wardlake.runtime import has_rows, create_literal_df
from wardlake.sources.location import Location
from wardlake.sources.ranges import KEY_RANGE
from wardlake.sources.store import Batch, StagedWrite, FileSwap, TableStore

RAW = "raw"
BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"

# Layers that exist for every replicated table.
LAYERS = (BRONZE, SILVER)


class FileTable:
    """A lake table stored as plain Parquet or ORC files."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        parent, self.name = posixpath.split(path.rstrip("/"))
        self.store = TableStore(spark, parent or ".", file_format, group=self.name)
        self.location = self.store.root / self.name
        self.file_format = file_format

    def exists(self) -> bool:
        return self.store.has(self.name)

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the table. If it does not exist and ``schema`` is given, return an empty DataFrame."""
        return self.store.read(self.name, schema)

    def read_partitions(
        self, partition_by: str, values: Sequence[str], schema: StructType
    ) -> DataFrame:
        """Read the given partitions without listing files in the others."""
        return self.store.read(self.name, schema, self._files(partition_by, values))

    def contains(self, batch: Batch) -> bool:
        return self.store.latest().contains(batch)

    def append(
        self, df: DataFrame, batch: Batch | None = None, partition_by: str | None = None
    ) -> None:
        """Append rows, skipping the commit if ``df`` is empty or the batch is already committed."""
        if batch and self.contains(batch):
            return
        staged_write = self._write(df, partition_by)
        if self.store.is_empty(staged_write):
            self.store.abandon(staged_write)
        else:
            self.store.commit(
                {self.name: FileSwap(staged_write, retired=())}, batch=batch
            )

    def replace(
        self, df: DataFrame, partition_by: str | None = None, batch: Batch | None = None
    ) -> DataFrame:
        """Overwrite the table unless the batch is already committed, and return the stored table."""
        if not (batch and self.contains(batch)):
            self.store.commit(
                {self.name: FileSwap(self._write(df, partition_by))}, batch=batch
            )
        return self.read()

    def stored_partitions(self, partition_by: str, values: Sequence[str]) -> set[str]:
        """Return the subset of ``values`` whose partitions contain rows."""
        return set(map(_partition_value, self._files(partition_by, values)))

    def replace_partitions(
        self,
        df: DataFrame,
        partition_by: str,
        values: Sequence[str],
        batch: Batch | None = None,
    ) -> None:
        """Overwrite the given partitions, clearing any with no rows in ``df``. Other partitions are untouched."""
        if not values or (batch and self.contains(batch)):
            return
        replaced_files = self._files(partition_by, values)
        staged_write = self._write(df, partition_by)
        if unexpected_partitions := {
            _partition_value(file.path) for file in self.store.draft_files(staged_write)
        } - set(values):
            raise ValueError(
                f"Rows lie outside the replaced partitions: {sorted(unexpected_partitions)}"
            )
        self.store.commit(
            {self.name: FileSwap(staged_write, replaced_files)}, batch=batch
        )

    def _files(self, partition_by: str, values: Sequence[str]) -> list[str]:
        if self.exists() and self.store.layout(self.name).partition_by != partition_by:
            raise ValueError(
                f"{self.location.path} is not partitioned by {partition_by}"
            )
        return self.store.files(self.name, values)

    def _write(self, df: DataFrame, partition_by: str | None) -> StagedWrite:
        """Stage a write, rebalancing by partition column where needed to avoid small files and split skewed data."""
        skip_rebalance = partition_by in (None, KEY_RANGE)
        return self.store.write(
            df if skip_rebalance else df.hint("rebalance", partition_by), partition_by
        )


def _partition_value(file: str) -> str:
    return file.split("/")[-2].partition("=")[2]


class DeltaTable:
    """A lake table in Delta format. The cluster must provide the Delta Lake package."""

    file_format = "parquet"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = Location(spark, path)

    def exists(self) -> bool:
        return (self.location / "_delta_log").exists()

    def read(self, schema: StructType | None = None) -> DataFrame:
        if schema is not None and not self.exists():
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.load(self.location.path, "delta").drop(KEY_RANGE)

    def read_partitions(
        self, partition_by: str, values: Sequence[str], schema: StructType
    ) -> DataFrame:
        if not self.exists():
            return create_literal_df(self.spark, [], schema)
        df = self.spark.read.load(self.location.path, "delta")
        return df.where(col(partition_by).isin(*values)).drop(KEY_RANGE)

    def contains(self, batch: Batch) -> bool:
        """Always return False, since Delta's idempotent writes already skip replayed batches."""
        return False

    def append(
        self, df: DataFrame, batch: Batch | None = None, partition_by: str | None = None
    ) -> None:
        if has_rows(df):
            df.write.save(
                self.location.path,
                "delta",
                "append",
                partition_by,
                mergeSchema=True,
                **_idempotent_write_options(batch),
            )

    def replace(
        self, df: DataFrame, partition_by: str | None = None, batch: Batch | None = None
    ) -> DataFrame:
        df.write.save(
            self.location.path,
            "delta",
            "overwrite",
            partition_by,
            overwriteSchema=True,
            **_idempotent_write_options(batch),
        )
        return self.read()

    def stored_partitions(self, partition_by: str, values: Sequence[str]) -> set[str]:
        if not self.exists():
            return set()
        partitions_df = (
            self.read()
            .where(col(partition_by).isin(*values))
            .select(col(partition_by).cast("string"))
        )
        return {value for (value,) in partitions_df.distinct().collect()}

    def replace_partitions(
        self,
        df: DataFrame,
        partition_by: str,
        values: Sequence[str],
        batch: Batch | None = None,
    ) -> None:
        if values:
            predicate = f"`{partition_by}` IN ({', '.join(map(repr, values))})"
            df.write.save(
                self.location.path,
                "delta",
                "overwrite",
                partition_by,
                replaceWhere=predicate,
                **_idempotent_write_options(batch),
            )


def _idempotent_write_options(batch: Batch | None) -> dict[str, object]:
    return {"txnAppId": batch.stream_id, "txnVersion": batch.number} if batch else {}


LakeTable = FileTable | DeltaTable


class Lake:
    """A data lake defined by a root directory and a table format: ``parquet``, ``orc`` or ``delta``."""

    def __init__(self, spark: SparkSession, root: str, table_format: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table_format = table_format

    def path(self, *parts: str) -> str:
        return "/".join((self.root, *parts))

    def table(self, layer: str, name: str) -> LakeTable:
        if self.table_format == "delta":
            return DeltaTable(self.spark, self.path(layer, name))
        return FileTable(self.spark, self.path(layer, name), self.table_format)

    def store(self, *parts: str) -> TableStore:
        """Return a store for multi-table commits. It always uses Parquet, as Delta commits one table at a time."""
        return TableStore(self.spark, self.path(*parts))

    def checkpoint(self, layer: str, name: str) -> str:
        return self.path("checkpoints", layer, name)

    def unused_folders(self) -> list[str]:
        """List ``TableStore.unused_folders`` for all tables. Safe to delete once no job is writing to the lake."""
        root = Location(self.spark, self.root)
        work_dirs = [
            work_dir
            for depth in range(3)
            for work_dir in root.names("*/" * depth + "_work/*")
        ]
        store_groups = [
            self.path(work_dir).rsplit("/_work/", 1) for work_dir in work_dirs
        ]
        return [
            folder
            for path, group in store_groups
            for folder in TableStore(self.spark, path, group=group).unused_folders()
        ]
