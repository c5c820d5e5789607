"""Direct file I/O from Spark tasks, and shuffle file cleanup for multi-step jobs."""

import posixpath
import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from starhouse.sources.folders import Folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its fully qualified URL. Raise FileExistsError if it already exists."""
    folder = Folder(spark, path)
    if folder.has("."):
        raise FileExistsError(path)
    fs, fs_path = _resolve_filesystem(folder.url())
    fs.create_dir(fs_path)
    return folder.url()


def open_file(url: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(url)
    return fs.open_input_file(path)


def memory_map_file(url: str) -> pa.NativeFile:
    """Memory-map a local file, or fall back to opening a remote file for reading."""
    fs, path = _resolve_filesystem(url)
    return (
        pa.memory_map(path)
        if isinstance(fs, LocalFileSystem)
        else fs.open_input_file(path)
    )


@contextmanager
def create_file(url: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and rename on success, so failed or retried tasks never expose a partial file."""
    fs, path = _resolve_filesystem(url)
    temp_path = posixpath.join(posixpath.dirname(path), f"_draft-{uuid4().hex}")
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    fs.move(temp_path, path)


@contextmanager
def early_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each step's shuffle files once its result is stored, without waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _resolve_filesystem(url: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", url), safe=":/@"))
