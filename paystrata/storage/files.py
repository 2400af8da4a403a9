"""File utilities built on the session's Hadoop FileSystem, so they work with any cluster storage."""

from __future__ import annotations

import json
import uuid
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits first. No part of the failed write is visible."""


class Folder:
    """A folder on cluster storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._hadoop_path(path)
        self._fs = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(location).toString()

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def names(self, pattern: str = "*") -> list[str]:
        """List the names of the entries that match a glob pattern."""
        return sorted(
            entry.getPath().getName()
            for entry in self._fs.globStatus(self._at(pattern)) or ()
        )

    def paths(self, pattern: str) -> list[str]:
        """List the full paths of the entries that match a glob pattern, which may span several levels."""
        return sorted(
            entry.getPath().toString()
            for entry in self._fs.globStatus(self._at(pattern)) or ()
        )

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders created by the current run."""
        self._fs.delete(self._at(""), True)

    def make(self, name: str = "") -> None:
        """Create the folder, or the named subfolder, if it does not exist."""
        self._fs.mkdirs(self._at(name))

    def rename(self, name: str, new_name: str) -> bool:
        """Rename an entry. Return False and change nothing if the destination already exists."""
        return not self.exists(new_name) and self._fs.rename(
            self._at(name), self._at(new_name)
        )

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, document: Any) -> None:
        """Create a JSON file atomically, never overwriting an existing file."""
        temp_name = f".pending-{uuid.uuid4().hex}"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(json.dumps(document).encode())
        finally:
            stream.close()
        if not self.rename(temp_name, name):
            raise ConcurrentWriteError(
                f"{self.path}/{name} was written by someone else"
            )


class Journal:
    """An append-only log of JSON documents in one folder, versioned from 1. The latest holds the current state."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._last_seen = 0

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010d}.json"

    def last_number(self) -> int:
        """Return the latest version number, or 0 if empty. Uses exponential search to avoid listing the folder."""
        step = 1
        while step:
            if self._folder.exists(self._name(self._last_seen + step)):
                self._last_seen += step
                step *= 2
            else:
                step //= 2
        return self._last_seen

    def read(self, version: int) -> Any:
        return self._folder.read_json(self._name(version))

    def write(self, version: int, document: Any) -> None:
        """Write a document as ``version``. Raises :class:`ConcurrentWriteError` if that version already exists."""
        self._folder.create_json(self._name(version), document)


def uri_to_path(uri: str) -> str:
    """Convert a file URI from Spark's ``inputFiles`` or ``_metadata.file_path`` to a path."""
    return unquote(uri).replace(":///", ":/", 1)
