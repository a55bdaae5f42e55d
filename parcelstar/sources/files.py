"""Utilities for small files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory at a path or URI, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self, pattern: str) -> list[str]:
        """List the entry names matching a glob pattern, in ascending order."""
        return [entry.getPath().getName() for entry in self._matching(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name, if any, without fetching the others from the JVM."""
        entries = self._matching(pattern)
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def has(self, pattern: str) -> bool:
        return bool(self._matching(pattern))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def uri_of(self, name: str) -> str:
        return self._files.makeQualified(self._child(name)).toString()

    def create_text(self, name: str, text: str) -> None:
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically, failing if it already exists."""
        temp_path = self._child(f"draft-{uuid.uuid4().hex}")
        target = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def move_to(self, path: str) -> None:
        """Move this directory to `path` on the same file system, failing if it already exists."""
        target = self._to_path(path)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._to_path(self.path), target
        ):
            raise OSError(f"Could not move {self.path} to {path}")

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def _matching(self, pattern: str):
        return self._files.globStatus(self._child(pattern)) or []


@contextmanager
def working_folder(spark: SparkSession, parent: str, purpose: str) -> Iterator[str]:
    """Create a temporary directory under `parent` and delete it recursively on context exit."""
    temp_dir = Folder(spark, f"{parent.rstrip('/')}/{purpose}-{uuid.uuid4().hex}")
    temp_dir._files.mkdirs(temp_dir._to_path(temp_dir.path))
    try:
        yield temp_dir.path
    finally:
        temp_dir._files.delete(temp_dir._to_path(temp_dir.path), True)


class CommitLog:
    """A directory of versioned JSON entries, where the latest entry is the current state.

    Writing an entry atomically publishes a job's output, so a job that stops before committing
    has no visible effect. The log assumes a single writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._last_seen = 0

    def latest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest version and its entry, or `(0, {})` if the log is empty.

        The directory is listed only until an entry is found. Later calls just probe for the next
        version, so a long log does not slow down a stream.
        """
        if not self._last_seen:
            self._last_seen = int(
                (self._folder.last_name("*.json") or "0").removesuffix(".json")
            )
            if not self._last_seen:
                return 0, {}
        version = self._last_seen
        while self._folder.has(_entry_name(version + 1)):
            version += 1
        self._last_seen = version
        return version, json.loads(self._folder.read_text(_entry_name(version)))

    def append(self, entry: dict[str, Any]) -> None:
        self.write(self.latest()[0] + 1, entry)

    def write(self, version: int, entry: dict[str, Any]) -> None:
        """Write the entry for `version`, failing if another job has already committed it."""
        self._folder.create_text(_entry_name(version), json.dumps(entry))


def _entry_name(version: int) -> str:
    return f"{version:012d}.json"
