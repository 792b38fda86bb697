"""Hadoop FileSystem helpers for paths on HDFS, object stores or local disk."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property
from os import PathLike
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Spark creates this file in the output directory once a write has been committed.
SUCCESS_MARKER = "_SUCCESS"

# Spark splits input by size, and duplicate rows compress to almost nothing. Without a row limit,
# one task could read a huge number of duplicates, causing skew that no later join could split.
FILE_SIZE_OPTIONS = {"maxRecordsPerFile": "1000000"}


@dataclass(frozen=True)
class Location:
    """A path accessed using a Spark session's Hadoop configuration."""

    spark: SparkSession
    path: str

    @classmethod
    def of(cls, spark: SparkSession, path: str | PathLike) -> Location:
        return cls(spark, str(path))

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def escaped(self) -> Location:
        """Return this location with glob metacharacters escaped."""
        return Location(self.spark, re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path))

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        fs, path = self._hadoop
        return fs.makeQualified(path).toUri().toASCIIString()

    def qualified(self) -> str:
        """Return the fully qualified path. Unlike ``uri``, it is not percent-encoded."""
        fs, path = self._hadoop
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._hadoop
        return fs.exists(path)

    def is_folder(self) -> bool:
        fs, path = self._hadoop
        return fs.getFileStatus(path).isDirectory()

    def folders_with(self, marker: str, prefix: str) -> list[str]:
        """Return sorted names of subdirectories starting with ``prefix`` that contain ``marker``."""
        fs, pattern = (self.escaped() / f"{prefix}*" / marker)._hadoop
        return sorted(
            status.getPath().getParent().getName() for status in fs.globStatus(pattern)
        )

    def names_starting(self, prefix: str) -> list[str]:
        """Return the sorted names in this directory that start with ``prefix``."""
        fs, pattern = (self.escaped() / f"{prefix}*")._hadoop
        return sorted(status.getPath().getName() for status in fs.globStatus(pattern))

    def stamp(self) -> str:
        """Return a change-detection fingerprint: total size, file count and modification time.

        Object stores have no directory modification time, so the success marker's is used, if any.
        """
        fs, path = self._hadoop
        summary = fs.getContentSummary(path)
        mtime_path = (self / SUCCESS_MARKER)._hadoop[1] if self.is_folder() else path
        mtime = (
            fs.getFileStatus(mtime_path).getModificationTime()
            if fs.exists(mtime_path)
            else 0
        )
        return (
            f"{summary.getLength()} bytes in {summary.getFileCount()} files at {mtime}"
        )

    def read_text(self) -> str:
        """Read a small control file."""
        fs, path = self._hadoop
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str = "") -> None:
        """Write a small control file, creating parent directories as needed."""
        fs, path = self._hadoop
        stream = fs.create(path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small control file, failing if it already exists."""
        parent, _, name = self.path.rpartition("/")
        temp_file = Location(self.spark, f"{parent}/.{name}.{uuid4().hex}")
        fs, path = self._hadoop
        if not self.exists():
            temp_file.write_text(text)
            if fs.rename(temp_file._hadoop[1], path):
                return
        raise FileExistsError(self.path)

    @cached_property
    def _hadoop(self) -> tuple[JavaObject, JavaObject]:
        """The Hadoop ``FileSystem`` and ``Path`` for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class ManagedFolder:
    """A directory created and owned by this run. Only these directories are ever deleted."""

    def __init__(self, location: Location) -> None:
        if location.exists():
            raise FileExistsError(location.path)
        self._system, self._path = location._hadoop
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)
