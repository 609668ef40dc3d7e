"""Erase data subjects from the append-only layers, where source deletes do not remove any data."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from wardlake.functions.strict_json import with_json_object
from wardlake.operators.envelopes import image_schema
from wardlake.operators.joins import Dimension, join_dimensions
from wardlake.runtime import run_concurrently, stage, union_all
from wardlake.sources.lake import BRONZE, RAW, SILVER, FileTable, Lake
from wardlake.sources.logs import MESSAGE_ID
from wardlake.sources.store import FILE, FileSwap
from wardlake.spec import TableSpec, record

_OWNER = "owner"
_ROW = "row"
_IDENTITY = "_identity"
_ROW_LOCATOR_COLUMNS = [FILE, _IDENTITY]
_ERASURE_ORDER = (SILVER, BRONZE, RAW)


def erase_data_subjects(
    lake: Lake,
    tables: Sequence[TableSpec],
    subject_table: TableSpec,
    subjects: DataFrame,
) -> None:
    """Remove all versions of the ``subjects`` rows of ``subject_table``, and of any row that ever referenced them.

    ``subjects`` and each table must contain the key column of ``subject_table``. Messages that reference an
    erased row only by their key, such as tombstones, are also removed. Only affected files are rewritten. The raw
    layer has the most complete ownership history and is rewritten last, so a rerun can finish an interrupted run.

    Files written by an earlier run end up in ``Lake.unused_folders``, which the caller must then delete.
    """
    if lake.table_format == "delta":
        raise ValueError(
            "Delta tables are erased with Delta's own DELETE and VACUUM commands"
        )
    owner_ids = stage(
        subjects.select(col(subject_table.key).cast("bigint").alias("id"))
        .dropna()
        .distinct(),
        "listed",
    )
    run_concurrently(
        lake.spark,
        lambda table: _erase_table(lake, table, subject_table.key, owner_ids),
        tables,
    )


def _erase_table(
    lake: Lake, table: TableSpec, owner_column: str, owner_ids: DataFrame
) -> None:
    all_layers = (
        _Layer(lake.table(name, table.name), name == RAW, table, owner_column)
        for name in _ERASURE_ORDER
    )
    if not (layers := [layer for layer in all_layers if layer.stored.exists()]):
        return
    layer_refs = run_concurrently(
        lake.spark, lambda layer: stage(layer.mentions(), "mentions"), layers
    )
    row_ids = owner_ids
    if table.key != owner_column:
        ownership = (
            union_all(refs.select(_OWNER, _ROW) for refs in layer_refs)
            .dropna()
            .distinct()
        )
        owned_rows = join_dimensions(
            ownership,
            Dimension(owner_ids.toDF(_OWNER), [_OWNER], "left_semi"),
            spread_by=[_ROW],
        )
        row_ids = owned_rows.select(col(_ROW).alias("id")).distinct()
    tagged_ids = owner_ids.withColumn("kind", lit(_OWNER)), row_ids.withColumn(
        "kind", lit(_ROW)
    )
    ids_to_erase = Dimension(
        stage(union_all(tagged_ids), "erased"), ["kind", "id"], "left_semi"
    )

    def locate_rows_to_erase(refs: DataFrame) -> DataFrame:
        ids = refs.unpivot(_ROW_LOCATOR_COLUMNS, [_OWNER, _ROW], "kind", "id").dropna(
            subset="id"
        )
        return stage(
            join_dimensions(ids, ids_to_erase, spread_by=_ROW_LOCATOR_COLUMNS)
            .select(_ROW_LOCATOR_COLUMNS)
            .distinct(),
            "doomed",
        )

    for layer, locators in zip(
        layers, run_concurrently(lake.spark, locate_rows_to_erase, layer_refs)
    ):
        layer.rewrite_without(locators)


class _Layer(NamedTuple):
    stored: FileTable
    is_raw: bool
    table: TableSpec
    owner_column: str

    def mentions(self) -> DataFrame:
        """Return the owner and row IDs referenced by each image or message key, with the row locator columns."""
        df, key = self._rows(), self.table.key
        id_pairs = [(col(self.owner_column), col(key))]
        if self.is_raw:
            schema = image_schema([self.table], [key, self.owner_column])
            df = with_json_object(
                df, "envelope", col("raw_value"), record(before=schema, after=schema)
            )
            df = with_json_object(df, "key", col("raw_key"), schema)
            images = col("envelope.before"), col("envelope.after")
            id_pairs = [
                *((image[self.owner_column], image[key]) for image in images),
                (lit(None), col("key")[key]),
            ]
        ids = [
            struct(owner.cast("bigint").alias(_OWNER), row.cast("bigint").alias(_ROW))
            for owner, row in id_pairs
        ]
        return df.select(*_ROW_LOCATOR_COLUMNS, inline(array(*ids)))

    def rewrite_without(self, locators: DataFrame) -> None:
        """Rewrite the affected files without the rows matching ``locators``.

        The join key includes the file, so even the versions of a frequently updated row are spread over many tasks.
        """
        store, name = self.stored.store, self.stored.name
        if files := [file for (file,) in locators.select(FILE).distinct().collect()]:
            retained = (
                self._rows(files)
                .join(locators, _ROW_LOCATOR_COLUMNS, "left_anti")
                .hint("rebalance", FILE)
                .drop(*_ROW_LOCATOR_COLUMNS)
            )
            store.commit(
                {
                    name: FileSwap(
                        store.write(retained, store.layout(name).partition_by), files
                    )
                }
            )

    def _rows(self, files: Sequence[str] | None = None) -> DataFrame:
        """Read rows with their locator columns. Rows that share a locator are erased or retained together."""
        id_columns = (
            MESSAGE_ID
            if self.is_raw
            else dict.fromkeys([self.table.key, self.owner_column])
        )
        return self.stored.store.read_for_rewrite(self.stored.name, files).withColumn(
            _IDENTITY, struct(*id_columns)
        )
