"""Path operations for Hadoop-compatible file systems."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed through the Hadoop FileSystem API with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str, parent: Location | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self._to_path = (
            parent._to_path
            if parent
            else getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        )
        self._path = self._to_path(self.path or "/")
        self._files = (
            parent._files
            if parent
            else self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        )

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}", self)

    @property
    def uri(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def make_temporary_child(self, prefix: str) -> Location:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        temp_dir.make_folder()
        self._files.deleteOnExit(temp_dir._path)
        return temp_dir

    def remove(self) -> None:
        """Delete this path recursively. Use only for uniquely named paths created by the current run."""
        self._files.delete(self._path, True)

    def move_to(self, target: Location) -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def set_modified(self, epoch_millis: int) -> None:
        self._files.setTimes(self._path, epoch_millis, -1)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this directory that match a glob pattern."""
        matches = self._files.globStatus(self._to_path(self._path, pattern)) or []
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in matches
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to this file, which must not already exist."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Atomically create a text file in this directory. Return False if it already exists."""
        temp_file = self / f".draft-{uuid.uuid4().hex}"
        target = self / name
        temp_file.write_bytes(text.encode())
        return not target.exists() and self._files.rename(temp_file._path, target._path)
