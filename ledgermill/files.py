"""Path utilities for Hadoop-compatible file systems, limited to metadata and small marker files."""

from __future__ import annotations

import copy
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from urllib.parse import unquote
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Write option that skips the _SUCCESS marker, for directories where no consumer waits for it.
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
# Hidden directory where jobs archive the data they replace.
REPLACED_DIR = "_replaced"


@dataclass(frozen=True)
class FileEntry:
    """A file or directory, with a name relative to the listed directory."""

    name: str
    is_folder: bool
    size: int
    modified: int

    @property
    def is_hidden(self) -> bool:
        """Whether Spark readers ignore this entry, as they do marker and checksum files."""
        return self.name.rpartition("/")[2].startswith(("_", "."))


class SharedPath:
    """A location on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        if not str(location).strip():
            raise ValueError("a path must not be empty")
        self.spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(str(location))
        self._system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._system.makeQualified(path).toString()

    @classmethod
    def of_uri(cls, spark: SparkSession, uri: str) -> SharedPath:
        """Create a path from a percent-encoded file URI, as reported by Spark."""
        return cls(spark, unquote(uri))

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        child = copy.copy(self)
        child._location = f"{self._location.rstrip('/')}/{name}"
        return child

    @property
    def _path(self) -> JavaObject:
        return self._new_path(self._location)

    @property
    def name(self) -> str:
        return self._location.rpartition("/")[2]

    @property
    def parent(self) -> SharedPath:
        return SharedPath(self.spark, self._path.getParent().toString())

    @property
    def uri(self) -> str:
        return self._path.toUri().toASCIIString()

    @property
    def pattern(self) -> str:
        """The location with glob characters escaped, so Spark readers treat it literally."""
        return re.sub(r"([\\*?\[\]{},])", r"\\\1", self._location)

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def usage(self) -> tuple[int, int]:
        """Return the recursive file count and size in bytes, or (0, 0) if the path is missing."""
        if not self.exists():
            return 0, 0
        summary = self._system.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def entries(self) -> list[FileEntry]:
        """List the direct children sorted by name. A missing directory gives an empty list."""
        if not self.exists():
            return []
        children = [
            FileEntry(
                s.getPath().getName(),
                s.isDirectory(),
                s.getLen(),
                s.getModificationTime(),
            )
            for s in self._system.listStatus(self._path)
        ]
        return sorted(children, key=lambda entry: entry.name)

    def data_files(self, recursive: bool = False) -> Iterator[FileEntry]:
        """Yield the non-hidden files in this directory, including empty ones."""
        for entry in self.entries():
            if entry.is_hidden:
                continue
            if not entry.is_folder:
                yield entry
            elif recursive:
                for nested in (self / entry.name).data_files(recursive):
                    yield replace(nested, name=f"{entry.name}/{nested.name}")

    def move_to(self, destination: SharedPath) -> None:
        """Rename this path to `destination`, which must not exist."""
        target = destination._path
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(self._path, target):
            raise OSError(f"could not move {self} to {destination}")

    def set_aside(self) -> None:
        """Archive a non-empty directory under the sibling `_replaced/` instead of deleting it."""
        if self.exists() and len(self._system.listStatus(self._path)):
            self.move_to(self.parent / REPLACED_DIR / f"{self.name}-{uuid4().hex}")

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class WorkFolder:
    """A uniquely named working directory that this run creates and can safely delete."""

    def __init__(self, parent: SharedPath, prefix: str) -> None:
        self.path = parent / f"{prefix}-{uuid4().hex}"
        self.path._system.mkdirs(self.path._path)

    def remove(self) -> None:
        self.path._system.delete(self.path._path, True)
        self.path._system.cancelDeleteOnExit(self.path._path)

    def remove_on_exit(self) -> None:
        self.path._system.deleteOnExit(self.path._path)


class Export:
    """Tracks the files an export has just written to a directory it created."""

    def __init__(self, folder: SharedPath) -> None:
        self.folder = folder
        self._written = [
            folder / entry.name for entry in folder.entries() if not entry.is_folder
        ]

    def remove(self) -> None:
        """Delete the exported files, then the directory if it is empty."""
        for file in self._written:
            file._system.delete(file._path, False)
        if not self.folder.entries():
            self.folder._system.delete(self.folder._path, False)


class WrittenFiles:
    """Tracks this run's output files by the write id that Spark embeds in part file names."""

    def __init__(self) -> None:
        self._writes: set[str] = set()

    def claim(self, folder: SharedPath) -> None:
        """Record the id of the single write that just populated `folder`."""
        if first_file := next(folder.data_files(recursive=True), None):
            self._writes.update(self._write_ids(first_file.name))

    def remove_from(self, folder: SharedPath) -> None:
        """Recursively delete tracked files under `folder`, and any directories left empty."""
        for entry in folder.entries():
            if entry.is_folder:
                self.remove_from(folder / entry.name)
            elif self._writes.intersection(self._write_ids(entry.name)):
                folder._system.delete((folder / entry.name)._path, False)
        if folder.exists() and not folder.entries():
            folder._system.delete(folder._path, False)

    @staticmethod
    def _write_ids(name: str) -> list[str]:
        return re.findall(r"part-\d+-([0-9a-f-]{36})", name)
