"""Paths on any Hadoop-compatible file system, for marker files and other small metadata."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

# Snappy, Spark's default, has no entropy coding, so it barely compresses IDs and timestamps.
COMPRESSION = "zstd"


class SharedPath:
    """A file or folder path in any form Spark accepts (``hdfs://``, ``s3a://``, a mount)."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return self._beside(f"{self}/{name}")

    def _beside(self, path: str) -> SharedPath:
        """Return another path on the same file system, reusing the handle to avoid a lookup."""
        other = SharedPath(self.spark, path)
        other._fs = self._fs
        return other

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def name(self) -> str:
        """The final path component."""
        return self._text.rpartition("/")[2]

    @property
    def parent(self) -> SharedPath:
        """The parent folder."""
        return self._beside(self._fs.makeQualified(self._path).getParent().toString())

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI for libraries other than Spark."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._fs.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes of this file or folder, or 0 if it does not exist."""
        return (
            self._fs.getContentSummary(self._path).getLength() if self.exists() else 0
        )

    def glob(self, pattern: str) -> list[SharedPath]:
        """Return the paths under this folder that match ``pattern``, sorted by name."""
        return [
            self._beside(status.getPath().toString())
            for status in self._matches(pattern)
        ]

    def last(self, pattern: str) -> SharedPath | None:
        """Return the last ``glob`` match, if any, without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return self._beside(matches[-1].getPath().toString()) if len(matches) else None

    def _matches(self, pattern: str) -> Sequence:
        return self._fs.globStatus((self / pattern)._path) or []

    def make_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_once(self, text: str = "") -> None:
        """Create a small file atomically. Raise ``FileExistsError`` if it already exists."""
        if self.exists():
            raise FileExistsError(self._text)
        temp_path = self.parent / f".draft-{uuid.uuid4().hex}"
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.rename(self.name)

    def rename(self, name: str) -> None:
        """Rename this file within its folder."""
        self.move_to(self.parent / name)

    def move_to(self, target: SharedPath) -> None:
        """Move this file to an unused path on the same file system."""
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")


class ManagedFolder(SharedPath):
    """A folder created by the current run. This is the only kind of path the library deletes."""

    @classmethod
    def within(cls, parent: SharedPath, prefix: str) -> ManagedFolder:
        """Create an empty, uniquely named folder under ``parent``."""
        folder = cls(parent.spark, parent / f"{prefix}-{uuid.uuid4().hex}")
        folder._fs = parent._fs
        folder.make_folder()
        return folder

    @classmethod
    def written(cls, path: SharedPath, df: DataFrame) -> ManagedFolder:
        """Write ``df`` as a staging table at a fixed path, overwriting any existing data."""
        df.write.mode("overwrite").parquet(str(path), compression=COMPRESSION)
        return cls(path.spark, path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Delete the folder when the Spark application ends."""
        self._fs.deleteOnExit(self._path)


def run_once(marker: SharedPath, action: Callable[[], object]) -> None:
    """Run an idempotent action unless ``marker`` shows that an earlier run completed it."""
    if not marker.exists():
        action()
        marker.write_once()
