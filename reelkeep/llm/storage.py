"""Read and write binary files on shared storage from Spark tasks."""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from reelkeep.sources.files import Files
from reelkeep.workspace import output_folder

_BUFFER_BYTES = 1024**2


def create_output_folder(spark: SparkSession, target: str | None, purpose: str) -> str:
    """Create ``target``, or a shared folder by default, and return its fully qualified path.

    The folder must not already exist.
    """
    files = Files(spark)
    folder = output_folder(spark, target, purpose)
    if files.exists(folder):
        raise FileExistsError(folder)
    files.make_folder(folder)
    return files.qualified(folder)


def _locate(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path (unescaped, ``s3a`` for S3) to an Arrow file system and path."""
    if path.startswith("/"):
        return FileSystem.from_uri(path)
    return FileSystem.from_uri(quote(re.sub(r"^s3a:", "s3:", path), safe="/:@"))


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to ``path`` on success.

    Partial output is never visible at ``path``. A retried task overwrites it with identical bytes.
    """
    fs, fs_path = _locate(path)
    folder = fs_path.rpartition("/")[0]
    fs.create_dir(folder)
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    stream = fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    )
    try:
        with stream:
            yield stream
    except BaseException:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, fs_path)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for a few random-access reads."""
    fs, fs_path = _locate(path)
    return fs.open_input_file(fs_path)


def open_buffered(path: str) -> io.BufferedReader:
    """Open a buffered reader for many small, mostly sequential reads."""
    return io.BufferedReader(open_file(path), _BUFFER_BYTES)
