"""Hadoop file system utilities for operations that DataFrame readers and writers do not support."""

from __future__ import annotations

import re
from functools import cached_property
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def escape_glob(text: str) -> str:
    """Escape glob metacharacters so that the text matches literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", text)


class Location:
    """A file or directory accessed through the Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        child = Location(self.spark, f"{self.uri}/{name}")
        child._path_class, child._fs = self._path_class, self._fs
        return child

    def __str__(self) -> str:
        return self.uri

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.uri.rpartition("/")[0])

    @cached_property
    def _path_class(self) -> JavaClass:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _path(self) -> JavaObject:
        return self._path_class(self.uri)

    @cached_property
    def _fs(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified URI, including the scheme and absolute path."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def matches(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, relative to this directory."""
        prefix_length = len(self.qualified()) + 1
        return [
            status.getPath().toString()[prefix_length:]
            for status in self._fs.globStatus((self / pattern)._path) or ()
        ]

    def read_text(self) -> str:
        """Read a small text file, returning an empty string if it does not exist."""
        if not self.exists():
            return ""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_once(self, name: str, text: str) -> bool:
        """Make this folder appear in one step, with one file of a unique text in it, unless it exists already.

        Of several who try at once, one is told that it did: renaming a folder never replaces another that holds a file.
        """
        if not self.exists():
            staging_dir = UniqueFolder(self.parent, "_draft")
            (staging_dir / name).write_text(text)
            if not self._fs.rename(staging_dir._path, self._path):
                staging_dir.delete()
                if not self.exists():
                    raise OSError(f"Could not create {self}")
        return (self / name).read_text() == text

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")


class UniqueFolder(Location):
    """A directory with a generated unique name. These are the only directories the library deletes."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent}/{prefix}-{uuid4().hex}")

    def delete(self) -> None:
        self._fs.delete(self._path, True)

    def keep_until_exit(self) -> None:
        """Create the directory and register it for deletion when the Spark application's process exits."""
        self.make_folder()
        self._fs.deleteOnExit(self._path)
