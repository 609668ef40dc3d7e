"""Tables in Spark's native file layout, with multi-table commits and exactly-once micro-batch writes.

A table is a plain directory that any reader can open, and it contains only the current rows:

    <root>/<table>/[<column>=<value>/]part-*.parquet

New rows are written to a staging directory outside the table. A small manifest then records the files to add and
remove, and the files are moved. A job that fails before the manifest is written leaves the tables unchanged. If it
fails afterwards, the next process to open the tables completes the pending moves.

A replaced file is deleted only if the current run wrote it. Files from earlier runs are archived in ``<root>/_retired``.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import input_file_name, substring_index
from pyspark.sql.types import StructType

from wardlake.runtime import run_concurrently, has_rows, create_literal_df
from wardlake.sources import table_files
from wardlake.sources.location import Location
from wardlake.sources.ranges import KEY_RANGE
from wardlake.sources.table_files import list_data_files, discard, replace_files

RETIRED, _SPENT = "_retired", "spent"
FILE = "_file"

_locks: dict[str, threading.RLock] = defaultdict(threading.RLock)


class WriteConflict(RuntimeError):
    """Raised when a write conflicts with another writer. No changes were applied."""


class Batch(NamedTuple):
    """A micro-batch, identified by its stream's checkpointed ID and its batch number."""

    stream_id: str
    number: int


class TableLayout(NamedTuple):
    schema: StructType
    partition_by: str | None = None

    def plus(self, other: TableLayout) -> TableLayout:
        """Merge in the layout of appended data. New columns are added last and read as null in older files."""
        if other.partition_by != self.partition_by:
            raise ValueError(
                f"The table is partitioned by {self.partition_by}, not by {other.partition_by}"
            )
        fields = {field.name: field for field in self.schema}
        for field in other.schema:
            if (
                fields.setdefault(field.name, field).simpleString()
                != field.simpleString()
            ):
                raise ValueError(
                    f"Cannot append {field.simpleString()} to {fields[field.name].simpleString()}"
                )
        return TableLayout(StructType(list(fields.values())), self.partition_by)


class StagedWrite(NamedTuple):
    """Data written to a staging directory but not yet committed to a table."""

    folder: str
    layout: TableLayout


class FileSwap(NamedTuple):
    """A change that adds the files staged in ``draft`` and removes ``retired`` (all existing files if None)."""

    draft: StagedWrite
    retired: Sequence[str] | None = None


class Version(NamedTuple):
    """A commit manifest. ``moves`` maps each table in the commit to its staging directory and files to remove."""

    number: int = 0
    layouts: Mapping[str, TableLayout] = {}
    moves: Mapping[str, tuple[str, Sequence[str]]] = {}
    batch: Batch | None = None
    file_format: str | None = None
    run_id: str | None = None

    def contains(self, batch: Batch) -> bool:
        """Return whether the batch is committed. Reject a different checkpoint, which would duplicate rows."""
        if self.batch and self.batch.stream_id != batch.stream_id:
            raise WriteConflict(
                "This table is fed by a stream with a different checkpoint"
            )
        return self.batch is not None and self.batch.number >= batch.number

    @classmethod
    def parse(cls, text: str) -> Version:
        parsed = cls(**json.loads(text))
        layouts = {
            name: TableLayout(StructType.fromJson(schema), partition_by)
            for name, (schema, partition_by) in parsed.layouts.items()
        }
        return parsed._replace(
            layouts=layouts, batch=parsed.batch and Batch(*parsed.batch)
        )


class TableStore:
    """The tables under ``root`` that share the manifest for ``group``. Supports one writer process at a time."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        group: str = "tables",
    ):
        self.spark = spark
        self.root = Location(spark, root)
        self.file_format = file_format
        self.options = dict(options or {})
        self._work = self.root / f"_work/{group}"
        self._lock = _locks[self._work.uri]
        self._seen = Version()

    def latest(self) -> Version:
        """Return the current version, first completing any file moves its writer left pending."""
        with self._lock:
            if (version := self._pointer()) is not self._seen:
                if version.file_format not in (None, self.file_format):
                    raise ValueError(
                        f"{self.root.path} holds {version.file_format} files, not {self.file_format}"
                    )
                self._finish(version)
            return self._seen

    def is_settled(self) -> bool:
        """Return whether the latest commit is fully applied. Unlike ``latest``, this never modifies files."""
        return not any(
            (self._work / folder).exists()
            for folder, _ in self._pointer().moves.values()
        )

    def has(self, name: str) -> bool:
        return name in self.latest().layouts

    def layout(self, name: str) -> TableLayout:
        if layout := self.latest().layouts.get(name):
            return layout
        raise FileNotFoundError(f"There is no table at {self.root.path}/{name}")

    def files(self, name: str, partitions: Iterable[str] | None = None) -> list[str]:
        """List a table's data files relative to its directory, optionally limited to ``partitions``."""
        if not (layout := self.latest().layouts.get(name)):
            return []
        if partitions is None:
            return list_data_files(self.root / name)
        return [
            file
            for value in partitions
            for file in list_data_files(
                self.root / name, f"{layout.partition_by}={value}"
            )
        ]

    def read(
        self,
        name: str,
        schema: StructType | None = None,
        files: Collection[str] | None = None,
    ) -> DataFrame:
        """Read a table, optionally limited to ``files``. If ``schema`` is given, a missing table reads as empty."""
        if schema is not None and not self.has(name):
            return create_literal_df(self.spark, [], schema)
        return self._load(self.root / name, self.layout(name), files).drop(KEY_RANGE)

    def read_for_rewrite(
        self, name: str, files: Collection[str] | None = None
    ) -> DataFrame:
        """Read rows exactly as stored, adding each row's source file in the ``FILE`` column."""
        return self._load(self.root / name, self.layout(name), files).withColumn(
            FILE, self.file_name(name)
        )

    def file_name(self, name: str, path: Column | None = None) -> Column:
        """Convert a full path (the input file by default) to the table-relative form returned by ``files``."""
        depth = 2 if self.layout(name).partition_by else 1
        return substring_index(input_file_name() if path is None else path, "/", -depth)

    def scan(self, staged: StagedWrite) -> DataFrame:
        """Read a staged write. The result is only readable until the write is committed."""
        return self._load(self._work / staged.folder, staged.layout, None).drop(
            KEY_RANGE
        )

    def draft_files(self, staged: StagedWrite) -> list[Location]:
        staging_dir = self._work / staged.folder
        return [staging_dir / file for file in list_data_files(staging_dir)]

    def write(self, df: DataFrame, partition_by: str | None = None) -> StagedWrite:
        staged = StagedWrite(_staging_name(), TableLayout(df.schema, partition_by))
        df.write.save(
            (self._work / staged.folder).path,
            self.file_format,
            partitionBy=partition_by,
            **self.options,
        )
        return staged

    def write_all(
        self, tables: Mapping[str, DataFrame], partition_by: str | None = None
    ) -> dict[str, StagedWrite]:
        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark, lambda df: self.write(df, partition_by), tables.values()
                ),
            )
        )

    def is_empty(self, staged: StagedWrite) -> bool:
        """Return whether a staged write has no rows.

        For an empty DataFrame, Spark writes one schema-only file, or no files if the output is partitioned.
        """
        n_files = len(list_data_files(self._work / staged.folder))
        return n_files == 0 or (
            n_files == 1
            and not staged.layout.partition_by
            and not has_rows(self.scan(staged))
        )

    def abandon(self, staged: StagedWrite) -> None:
        (self._work / staged.folder).remove()

    def commit(
        self,
        swaps: Mapping[str, FileSwap],
        batch: Batch | None = None,
        based_on: Version | None = None,
    ) -> None:
        """Update multiple tables in a single commit. Raise ``WriteConflict`` if ``based_on`` is a stale version."""
        with self._lock:
            current = self.latest()
            layouts, moves = dict(current.layouts), {}
            for name, (staged, retired) in swaps.items():
                replaces_layout = retired is None or name not in layouts
                if (
                    name not in layouts
                    and retired is not None
                    and list_data_files(self.root / name)
                ):
                    raise WriteConflict(
                        f"{self.root.path}/{name} holds files that another program wrote"
                    )
                layouts[name] = (
                    staged.layout
                    if replaces_layout
                    else layouts[name].plus(staged.layout)
                )
                moves[name] = staged.folder, (
                    list_data_files(self.root / name)
                    if retired is None
                    else list(retired)
                )
            batch = batch or current.batch
            version = Version(
                current.number + 1,
                layouts,
                moves,
                batch,
                self.file_format,
                table_files.RUN_ID,
            )
            is_current = (based_on or current).number == current.number and all(
                (self.root / f"{name}/{file}").exists()
                for name, swap in swaps.items()
                for file in swap.retired or ()
            )
            manifest_json = json.dumps(version._asdict(), default=StructType.jsonValue)
            if not (
                is_current
                and self._work.publish_text(_pointer_name(version), manifest_json)
            ):
                raise WriteConflict(
                    f"The tables in {self.root.path} changed while this job ran"
                )
            self._finish(version)
            if current.number:
                discard(
                    self._work,
                    _pointer_name(current),
                    current.run_id,
                    self._work / _SPENT,
                )

    def replace(
        self, tables: Mapping[str, DataFrame], partition_by: str | None = None
    ) -> None:
        """Overwrite multiple tables in a single commit."""
        self.commit(
            {
                name: FileSwap(staged)
                for name, staged in self.write_all(tables, partition_by).items()
            }
        )

    def clear(self, names: Iterable[str]) -> None:
        """Truncate the tables by removing all their data files."""
        swaps = {
            name: FileSwap(StagedWrite(_staging_name(), self.layout(name)))
            for name in names
        }
        for swap in swaps.values():
            (self._work / swap.draft.folder).make_folder()
        self.commit(swaps)

    def create_absent(self, schemas: Mapping[str, StructType]) -> None:
        """Create any missing tables as empty tables, leaving existing ones unchanged."""
        if missing := {
            name: schema for name, schema in schemas.items() if not self.has(name)
        }:
            self.replace(
                {
                    name: create_literal_df(self.spark, [], schema)
                    for name, schema in missing.items()
                }
            )

    def unused_folders(self) -> list[str]:
        """List leftover archive and staging directories. Staging directories may still be in use if a job is running."""
        in_use = {folder for folder, _ in self._pointer().moves.values()}
        work_dirs = [
            self._work / name
            for name in (*self._work.names("draft-*"), _SPENT)
            if name not in in_use
        ]
        archive_dirs = [
            self.root / f"{RETIRED}/{name}" for name in self._pointer().layouts
        ]
        return [
            folder.path for folder in (*archive_dirs, *work_dirs) if folder.exists()
        ]

    def _load(
        self, folder: Location, layout: TableLayout, files: Collection[str] | None
    ) -> DataFrame:
        if files is not None and not files:
            return create_literal_df(self.spark, [], layout.schema)
        paths = (
            [folder.path]
            if files is None
            else [f"{folder.path}/{file}" for file in files]
        )
        # Tag the read with the version, or Spark would treat reads of one path as identical and reuse a stale shuffle.
        options = {
            "basePath": folder.path,
            "openedAtVersion": self._seen.number,
            **self.options,
        }
        return self.spark.read.load(paths, self.file_format, layout.schema, **options)

    def _pointer(self) -> Version:
        manifest_names = self._work.names("*.json")
        if not manifest_names or manifest_names[-1] == _pointer_name(self._seen):
            return self._seen
        return Version.parse((self._work / manifest_names[-1]).read_text())

    def _finish(self, version: Version) -> None:
        """Complete the version's pending file moves. A move is pending while its staging directory exists."""
        for name, (folder, retired) in version.moves.items():
            if (staging_dir := self._work / folder).exists():
                replace_files(
                    self.root / name,
                    staging_dir,
                    version.run_id,
                    retired,
                    self.root / f"{RETIRED}/{name}/{folder}",
                )
                discard(self._work, folder, version.run_id, self._work / _SPENT)
        self._seen = version


def _staging_name() -> str:
    return f"draft-{uuid.uuid4().hex}"


def _pointer_name(version: Version) -> str:
    return f"{version.number:012d}.json"
