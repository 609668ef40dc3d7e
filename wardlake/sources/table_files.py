"""Utilities for listing and replacing the data files in a table directory.

Each file name includes the ID of the run that wrote it. Only that run may delete the file; later runs archive it.
"""

from __future__ import annotations

import posixpath
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping

from py4j.protocol import Py4JJavaError

from wardlake.sources.location import Location

RUN_ID = uuid.uuid4().hex[:12]
COMMIT_MARKER = "_SUCCESS"


def list_data_files(folder: Location, partition: str | None = None) -> list[str]:
    """List the Spark part files in ``folder``, optionally limited to one ``partition`` (``<column>=<value>``)."""
    if partition:
        return folder.names(f"{partition}/part-*")
    return folder.names("part-*") + folder.names("*=*/part-*")


def replace_files(
    table: Location,
    staging_dir: Location,
    run_id: str,
    retired: Iterable[str],
    archive_dir: Location,
) -> None:
    """Replace the table's ``retired`` files with those that run ``run_id`` wrote to ``staging_dir``.

    Partitions are processed one at a time, so a reader sees at most one incomplete partition. File names are never
    reused, so the operation is idempotent: it is safe to retry or to run concurrently from another process.
    """
    to_remove = _group_by_partition(retired)
    to_add = _group_by_partition(list_data_files(staging_dir))
    for partition in {*to_remove, *to_add}:
        move_files(
            table,
            archive_dir,
            {
                file: file
                for file in to_remove[partition]
                if not _is_from_current_run(file)
            },
        )
        for file in filter(_is_from_current_run, to_remove[partition]):
            (table / file).remove()
        move_files(
            staging_dir,
            table,
            {
                file: f"part-{run_id}-".join(file.rsplit("part-", 1))
                for file in to_add[partition]
            },
        )
    if not (table / COMMIT_MARKER).exists():
        (table / COMMIT_MARKER).write_bytes(b"")


def discard(folder: Location, name: str, run_id: str, archive_dir: Location) -> None:
    """Delete a file or directory if its writer, ``run_id``, is the current run; otherwise archive it."""
    if run_id == RUN_ID:
        (folder / name).remove()
    else:
        move_files(folder, archive_dir, {name: name})


def move_files(
    source: Location, target: Location, path_mapping: Mapping[str, str]
) -> None:
    """Move files from ``source`` to ``target``, skipping any that are no longer in ``source``."""
    for folder in _group_by_partition(path_mapping.values()):
        (target / folder).make_folder()
    for old_path, new_path in path_mapping.items():
        try:
            (source / old_path).move_to(target / new_path)
        except (OSError, Py4JJavaError):
            if (source / old_path).exists():
                raise


def _group_by_partition(files: Iterable[str]) -> dict[str, list[str]]:
    grouped = defaultdict(list)
    for file in files:
        grouped[posixpath.dirname(file)].append(file)
    return grouped


def _is_from_current_run(file: str) -> bool:
    return posixpath.basename(file).startswith(f"part-{RUN_ID}-")
