"""File system utilities for any storage backend in the cluster's Hadoop configuration."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property
from typing import NamedTuple

from py4j.java_collections import JavaArray
from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class StorageUsage(NamedTuple):
    """File count and total size in bytes of a file or directory tree."""

    file_count: int
    size: int


class Files:
    """Hadoop FileSystem wrapper for listing, renaming and small-file I/O, never for table data."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._drafts: set[str] = set()
        self._published: set[str] = set()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def glob(self, pattern: str) -> list[str]:
        """Return the files and directories matching a glob pattern."""
        fs, hadoop_path = self._locate(pattern)
        return self._paths(fs.globStatus(hadoop_path))

    def names(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, excluding hidden ones; empty if it's missing."""
        fs, hadoop_path = self._locate(directory)
        if not fs.isDirectory(hadoop_path):
            return []
        names = (
            path.rpartition("/")[2] for path in self._paths(fs.listStatus(hadoop_path))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def usage(self, path: str) -> StorageUsage:
        """Return the file count and total bytes under a path, or zeros if it does not exist."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            return StorageUsage(0, 0)
        summary = fs.getContentSummary(hadoop_path)
        return StorageUsage(summary.getFileCount(), summary.getLength())

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        fs, hadoop_path = self._locate(path)
        if not fs.mkdirs(hadoop_path):
            raise OSError(f"cannot create {path}")

    def rename(self, source: str, destination: str) -> None:
        """Move a file or directory. Fails if the destination exists."""
        fs, hadoop_path = self._locate(destination)
        if fs.exists(hadoop_path):
            raise FileExistsError(destination)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._path_class(source), hadoop_path):
            raise OSError(f"cannot rename {source} to {destination}")
        if source in self._drafts:
            self._published.add(destination)

    def withdraw(self, path: str) -> None:
        """Delete a path only if this instance staged and published it."""
        if path in self._published:
            self._published.remove(path)
            fs, hadoop_path = self._locate(path)
            fs.delete(hadoop_path, True)

    @contextmanager
    def staging(self, parent_dir: str) -> Iterator[str]:
        """Yield a unique hidden staging path and delete anything left there on exit."""
        path = f"{parent_dir}/_staging-{uuid.uuid4().hex}"
        self._drafts.add(path)
        try:
            yield path
        finally:
            self._drafts.remove(path)
            fs, hadoop_path = self._locate(path)
            fs.delete(hadoop_path, True)

    def first_line(self, path: str) -> str | None:
        """Return the first line of an optionally compressed UTF-8 file, or None if it has none."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        if (codec := self._codecs.getCodec(hadoop_path)) is not None:
            stream = codec.createInputStream(stream)
        stream_reader = self._class("java.io.InputStreamReader")(stream, "UTF-8")
        with closing(self._class("java.io.BufferedReader")(stream_reader)) as reader:
            return reader.readLine()

    def write_line(self, path: str, line: str) -> None:
        """Atomically create a single-line UTF-8 file. Fails if the file exists."""
        self.write_bytes(path, f"{line}\n".encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Atomically create a small file. Fails if the file exists."""
        with self.staging(path.rpartition("/")[0]) as staging_path:
            fs, hadoop_path = self._locate(staging_path)
            with closing(fs.create(hadoop_path, False)) as stream:
                stream.write(bytearray(content))
            self.rename(staging_path, path)

    def _paths(self, statuses: JavaArray | None) -> list[str]:
        """Extract paths from a FileStatus array, joining them in the JVM to minimize Py4J calls."""
        if not statuses:
            return []
        paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return (
            self._class("scala.Predef")
            .genericWrapArray(paths)
            .mkString("\n")
            .split("\n")
        )

    def _class(self, name: str) -> JavaClass:
        return getattr(self._spark._jvm, name)

    @cached_property
    def _settings(self) -> JavaObject:
        return self._spark._jsc.hadoopConfiguration()

    @cached_property
    def _path_class(self) -> JavaClass:
        return self._class("org.apache.hadoop.fs.Path")

    @cached_property
    def _codecs(self) -> JavaObject:
        return self._class("org.apache.hadoop.io.compress.CompressionCodecFactory")(
            self._settings
        )

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path
