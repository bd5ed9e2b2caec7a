"""Utilities for directories and small control files on any Hadoop file system. Not used to read or write table rows."""

from __future__ import annotations

import json
import os
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from tallyhouse.errors import ConcurrentWriteError


class Folder:
    """A directory on a Hadoop file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self.hadoop_path = self._path_class(path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self.file_system.makeQualified(self.hadoop_path).toUri().toString()

    def names(self) -> list[str]:
        """List the directory's entry names in sorted order, excluding those that Spark treats as hidden."""
        if not self.file_system.exists(self.hadoop_path):
            return []
        entries = self.file_system.listStatus(self.hadoop_path)
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        names = (path.rpartition("/")[2] for path in listing.split("\n") if path)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has(self, name: str) -> bool:
        return self.file_system.exists(self._child(name))

    def size(self, pattern: str) -> int:
        """Return the total size in bytes of the files and directories that match a glob pattern."""
        matches = self.file_system.globStatus(self._child(pattern)) or ()
        return sum(
            self.file_system.getContentSummary(match.getPath()).getLength()
            for match in matches
        )

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory within this directory. Fails if the target already exists."""
        target_path = self._child(new_name)
        self.file_system.mkdirs(target_path.getParent())
        if self.file_system.exists(target_path) or not self.file_system.rename(
            self._child(name), target_path
        ):
            raise OSError(f"{self._child(name)} could not be moved to {target_path}")

    def read_json(self, name: str) -> Any:
        stream = self.file_system.open(self._child(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def read_last_json(self) -> Any:
        """Read the JSON file whose name sorts last."""
        names = self.names()
        if not names:
            raise FileNotFoundError(f"{self.hadoop_path} is empty")
        return self.read_json(names[-1])

    def create_json(self, name: str, value: Any) -> None:
        """Atomically create a JSON file. An existing file is never overwritten."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self.file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        committed = not self.has(name) and self._claim(temp_path, self._child(name))
        self.file_system.delete(temp_path, False)
        if not committed:
            raise ConcurrentWriteError(
                f"{self._child(name)} was written by another run"
            )

    def _claim(self, temp_path: JavaObject, target_path: JavaObject) -> bool:
        """Commit a temporary file to `target_path`, returning False if the target already exists.

        On a local file system a rename would overwrite the target, so use a hard link, which fails instead.
        """
        if self.file_system.getUri().getScheme() != "file":
            return self.file_system.rename(temp_path, target_path)
        try:
            os.link(
                *(
                    self.file_system.makeQualified(path).toUri().getPath()
                    for path in (temp_path, target_path)
                )
            )
        except FileExistsError:
            return False
        except OSError:
            # Fall back to a rename on mounts that do not support hard links.
            return self.file_system.rename(temp_path, target_path)
        return True

    def _child(self, name: str) -> JavaObject:
        return self._path_class(self.hadoop_path, name)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    file = Folder(spark, path)
    stream = file.file_system.open(file.hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a small file, which must not already exist, and return its fully qualified URI."""
    file = Folder(spark, path)
    stream = file.file_system.create(file.hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    return file.uri
