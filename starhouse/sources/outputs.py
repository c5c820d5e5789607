"""Outputs published at stable paths for downstream tools.

An output path contains only the current files. A new version is written to a staging directory and swapped
in by renaming, and the previous version is archived. Readers skip directories that start with an underscore::

    gold/
        dim_customer.csv/
        _previous/dim_customer.csv/20260919T060000.000000Z/

Each output must have a single writer at a time. On storage without native renames, the swap copies the files.
"""

from collections.abc import Callable
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import SparkSession

from starhouse.sources.folders import Folder


class NamedOutput:
    """An output at ``folder/name``, stored as a single file or a directory of part files."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.path = f"{folder}/{name}"
        self._folder = Folder(spark, folder)
        self._name = name
        self._leaving = f"_leaving/{name}"

    def current_path(self) -> str:
        """Return the current data location: ``path``, or the backup path if a writer was killed mid-swap."""
        return (
            f"{self._folder.url()}/{self._leaving}"
            if self._is_half_swapped()
            else self.path
        )

    def replace(self, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` with a staging path, then swap the result in. The callback may read the current output."""
        staging_dir = f"_drafts/{uuid4().hex}"
        write_fn(f"{self._folder.url()}/{staging_dir}")
        self._settle()
        try:
            if self._folder.has(self._name):
                self._folder.move(self._name, self._leaving)
            self._folder.move(staging_dir, self._name)
        finally:
            self._settle()

    def _settle(self) -> None:
        """Roll back an incomplete swap, or archive the previous version after a completed one."""
        if self._is_half_swapped():
            self._folder.move(self._leaving, self._name)
        elif self._folder.has(self._leaving):
            self._folder.move(
                self._leaving,
                f"_previous/{self._name}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%fZ}",
            )

    def _is_half_swapped(self) -> bool:
        return self._folder.has(self._leaving) and not self._folder.has(self._name)
