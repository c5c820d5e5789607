"""Scratch storage that survives executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from starhouse.sources.folders import TemporaryFolder

_scoped_temp_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new empty folder under ``spark.checkpoint.dir``, kept until the application or the scope ends."""
    folder = TemporaryFolder(spark, _shared_root(spark), prefix)
    _scoped_temp_folders.get([]).append(folder)
    return folder.url()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created in this context. Intended for long-running applications."""
    temp_folders: list[TemporaryFolder] = []
    token = _scoped_temp_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in temp_folders:
            folder.remove()


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute ``df`` once by writing it to shared storage and reading it back.

    This truncates the lineage and survives executor loss. Unlike ``checkpoint()``, it also gives the
    optimizer the actual result size, which drives downstream join strategy selection.
    ``compression`` defaults to the session's codec.
    """
    path = f"{create_scratch_folder(df.sparkSession, 'rows')}/data"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return _local_root()


@cache
def _local_root() -> str:
    temp_dir = tempfile.mkdtemp(prefix="starhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"
