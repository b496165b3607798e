"""Directory utilities for Hadoop-compatible file systems (HDFS, object stores, local disk)."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cached_property
from urllib.parse import quote
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def resolve_arrow_location(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI such as `Folder.uri` to an Arrow file system and path.

    Used in executor tasks, which have no access to the Hadoop FileSystem API.
    """
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return FileSystem.from_uri("/" + path.lstrip("/"))
    return FileSystem.from_uri(
        uri if uri.startswith("/") else _as_arrow_uri(scheme, path)
    )


def _as_arrow_uri(scheme: str, path: str) -> str:
    return f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"


class Folder:
    """A directory that may not exist yet, with helpers for small marker and metadata files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified path, including the scheme, as Spark reports it."""
        return self._system.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def has_entries(self) -> bool:
        return self.exists() and len(self._system.listStatus(self._location)) > 0

    def create(self) -> None:
        self._system.mkdirs(self._location)

    def subfolders(self) -> list[Folder]:
        """List the immediate subdirectories, sorted by name."""
        if not self.exists():
            return []
        statuses = self._system.listStatus(self._location)
        names = sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )
        return [self / name for name in names]

    def files_matching(self, pattern: str) -> list[dict]:
        """Return the name, modified_at and length of each top-level file matching a glob."""
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        statuses = self._system.globStatus(
            Folder(self.spark, f"{escaped_path}/{pattern}")._location
        )
        return [
            {
                "name": status.getPath().getName(),
                "modified_at": datetime.fromtimestamp(
                    status.getModificationTime() / 1e3, UTC
                ),
                "length": status.getLen(),
            }
            for status in statuses or ()
            if status.isFile()
        ]

    def fresh(self, prefix: str = "") -> Folder:
        """Return a uniquely named subdirectory without creating it."""
        return self / f"{prefix}{uuid4().hex}"

    @contextmanager
    def workspace(self) -> Iterator[Folder]:
        """Create a temporary subdirectory that is deleted on success and kept on failure."""
        temp_dir = self.fresh()
        temp_dir.create()
        yield temp_dir
        temp_dir._system.delete(temp_dir._location, True)

    def has_note(self, name: str) -> bool:
        return (self / name).exists()

    def write_note(self, name: str, text: str = "") -> None:
        """Atomically write a small marker or metadata file. These files are write-once."""
        temp_path = self.fresh("_draft-")._location
        stream = self._system.create(temp_path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._system.rename(temp_path, (self / name)._location):
            raise OSError(f"could not write {name} in {self.path}")

    def read_note(self, name: str) -> str:
        stream = self._system.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
