"""Parquet tables with atomic, manifest-based commits.

Stock Spark cannot update a Parquet table or overwrite one that it is reading, and a failed overwrite
loses the existing data. Each change is therefore written to a new folder first, and then committed
by a versioned manifest that lists the folders in the current snapshot::

    fact_sales/
        _published/000002.json
        000001-5f0c2a9e/sale_month=2026-07/     still referenced
        000001-5f0c2a9e/sale_month=2026-08/     superseded
        000002-b41d77c3/sale_month=2026-08/     replaces the superseded partition

If only some of a folder's files were rewritten, the manifest lists its remaining files instead. Nothing is
overwritten or deleted, so concurrent readers are unaffected. Each table must have a single writer at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from itertools import groupby
from posixpath import basename, dirname
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract
from pyspark.sql.types import StructType

from starhouse.operators.frames import create_empty_df
from starhouse.sources.folders import Folder

Transform = Callable[[DataFrame], DataFrame]

_MANIFEST_DIR = "_published"
_RELATIVE_PATH_PATTERN = r"[^/]+/([^/]+=[^/]*/)?[^/]+$"


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class Partitioning:
    """Partition spec with one folder per value of ``label``, which must be a short, plain, non-null string."""

    name: str
    label: Column


class Table:
    """A Parquet table at ``path``. With a ``catalog_name`` it can also be queried in SQL."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: Partitioning | None = None,
        catalog_name: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partitioning = partitioning
        self.catalog_name = catalog_name
        self._folder = Folder(spark, path)

    def version(self) -> int:
        """Return the latest committed version, or 0 if the table has never been written."""

        def is_missing(version: int) -> bool:
            return not self._folder.has(_manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def exists(self) -> bool:
        return self.version() > 0

    def last_batch(self) -> str | None:
        """Return the ``batch`` recorded in the latest commit, used to detect replayed batches."""
        return self._note()["batch"]

    def rebuilds(self) -> int:
        """Return the number of times :meth:`rebuild` has discarded the table's previous contents."""
        return self._note().get("rebuilds", 0)

    def folders(self) -> list[str]:
        """Return the paths of the folders and individual files in the current snapshot."""
        return [f"{self.path}/{folder}" for folder in self._note()["folders"]]

    def superseded_folders(self) -> list[str]:
        """Return superseded or orphaned folder and file paths, for a retention job to remove once readers finish."""
        manifest = self._note()
        if not manifest["version"]:
            return []
        unreferenced, partial_folders = [], {
            dirname(entry) for entry in manifest["folders"] if _is_parquet_file(entry)
        }
        for commit_dir in self._folder.subfolders():
            version = commit_dir.partition("-")[0]
            if version.isdigit() and int(version) <= manifest["version"]:
                unreferenced += sorted(
                    set(self._opened(self._leaves(commit_dir), partial_folders))
                    - set(manifest["folders"])
                )
        return [f"{self.path}/{folder}" for folder in unreferenced]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to ``partitions``. Later commits don't affect the result."""
        manifest = self._note()
        if not manifest["version"]:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        entries = [
            folder
            for folder in manifest["folders"]
            if partitions is None or _parse_partition_value(folder) in partitions
        ]
        return self._read(manifest, entries)

    def replace(self, rows: DataFrame, batch: str | None = None) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self._publish(rows, self._note(), [], batch)

    def rebuild(
        self, rows: DataFrame, pre_write: Transform = _identity, gather: bool = True
    ) -> None:
        """Fully refresh the table with rows not derived from it. Any stream writing to it must replay its input.

        ``pre_write`` is applied to the rows just before they are written. If ``gather`` is false, they are not
        rebalanced by partition first, so every task writes a file to each partition that it has rows for.
        """
        manifest = self._note()
        rebuild_count = manifest.get("rebuilds", 0) + bool(manifest["version"])
        self._publish(
            rows, manifest | {"rebuilds": rebuild_count}, [], None, pre_write, gather
        )

    def append(self, rows: DataFrame, batch: str | None = None) -> None:
        """Append rows, matching columns by name, without rewriting existing files."""
        manifest = self._note()
        if manifest["version"]:
            rows = rows.to(self.read(partitions=()).schema)
        self._publish(rows, manifest, manifest["folders"], batch)

    def create_if_missing(self, column_types: Mapping[str, str]) -> None:
        """Create an empty table with the given schema if the table does not exist."""
        if not self.exists():
            self.replace(create_empty_df(self.spark, column_types))

    def rewrite(
        self,
        changes_df: DataFrame,
        merge: Transform,
        batch: str | None = None,
        gather: bool = True,
    ) -> list[str]:
        """Overwrite the partitions affected by ``changes_df`` with ``merge`` applied to their existing rows.

        Return the affected partition values. Other partitions are left untouched. For ``gather``, see
        :meth:`rebuild`.
        """
        affected_partitions = sorted(
            row[0]
            for row in changes_df.select(self.partitioning.label).distinct().collect()
        )
        if affected_partitions:
            manifest = self._note()
            retained = [
                folder
                for folder in manifest["folders"]
                if _parse_partition_value(folder) not in affected_partitions
            ]
            self._publish(
                merge(self.read(affected_partitions)),
                manifest,
                retained,
                batch,
                gather=gather,
            )
        return affected_partitions

    def rewrite_files(
        self,
        row_filter: Transform,
        merge: Transform,
        batch: str | None = None,
        gather: bool = True,
    ) -> None:
        """Rewrite only the files containing rows selected by ``row_filter``, applying ``merge`` to all their rows.

        For ``gather``, see :meth:`rebuild`.
        """
        manifest = self._note()
        with_path_df = self.read().withColumn("_file", col("_metadata.file_path"))
        files_df = (
            row_filter(with_path_df)
            .select("_file")
            .distinct()
            .select(regexp_extract("_file", _RELATIVE_PATH_PATTERN, 0))
        )
        affected_files = {row[0] for row in files_df.collect()}
        retained = [
            entry
            for entry in self._opened(
                manifest["folders"], set(map(dirname, affected_files))
            )
            if entry not in affected_files
        ]
        self._publish(
            merge(self._read(manifest, sorted(affected_files))),
            manifest,
            retained,
            batch,
            gather=gather,
        )

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by partition to avoid small files while splitting large partitions across tasks."""
        if self.partitioning is None:
            return rows
        partition_col = self.partitioning.name
        return (
            rows.withColumn(partition_col, self.partitioning.label)
            .hint("rebalance", partition_col)
            .drop(partition_col)
        )

    def compact(self) -> None:
        """Compact the small folders left by appends into one folder, or one per partition."""
        self.replace(self.read(), self.last_batch())

    def register(self) -> None:
        """Create or replace the catalog view over the current snapshot in a single statement."""
        entries = self._note()["folders"]
        root = self.path.replace("`", "``")
        folders = [entry for entry in entries if not _is_parquet_file(entry)]
        selects = []
        if unpartitioned := [
            folder for folder in folders if not _parse_partition_value(folder)
        ]:
            selects.append(
                f"SELECT * FROM parquet.`{root}/{_build_glob(unpartitioned)}`"
            )
        for folder, files in groupby(filter(_is_parquet_file, entries), key=dirname):
            selects.append(
                f"SELECT * FROM parquet.`{root}/{folder}/{_build_glob(list(map(basename, files)))}`"
            )
        for prefix, partitions in groupby(
            filter(_parse_partition_value, folders),
            key=lambda folder: folder.partition("=")[0],
        ):
            commit_dir, partition_col = prefix.split("/")
            values = ", ".join(
                f"'{_parse_partition_value(folder)}'" for folder in partitions
            )
            selects.append(
                f"SELECT * EXCEPT ({partition_col}) FROM parquet.`{root}/{commit_dir}` WHERE {partition_col} IN ({values})"
            )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.catalog_name} AS {' UNION ALL '.join(selects)}"
        )

    def _note(self) -> dict:
        version = self.version()
        if not version:
            return {"version": 0, "folders": [], "batch": None}
        return json.loads(self._folder.read_text(_manifest_path(version)))

    def _read(self, manifest: dict, entries: list[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(manifest["schema"]))
        df = reader.parquet(
            *[f"{self.path}/{entry}" for entry in entries or manifest["folders"][:1]]
        )
        return df if entries else df.limit(0)

    def _opened(self, entries: list[str], folders: Collection[str]) -> list[str]:
        """Return the entries with the given folders expanded into their data files."""
        files = [
            f"{entry}/{name}"
            for entry in entries
            if entry in folders
            for name in self._folder.data_files(entry)
        ]
        return [entry for entry in entries if entry not in folders] + files

    def _publish(
        self,
        rows: DataFrame,
        base_manifest: dict,
        retained: list[str],
        batch: str | None,
        pre_write: Transform = _identity,
        gather: bool = True,
    ) -> None:
        version = base_manifest["version"] + 1
        commit_dir = f"{version:06d}-{uuid4().hex[:8]}"
        self._write_files(rows, f"{self.path}/{commit_dir}", pre_write, gather)
        folders = [*retained, *self._leaves(commit_dir)]
        manifest = base_manifest | {
            "version": version,
            "folders": folders,
            "batch": batch,
            "schema": rows.schema.jsonValue(),
        }
        self._folder.create_text(
            _manifest_path(version), json.dumps(manifest, indent=1)
        )
        if self.catalog_name:
            self.register()

    def _leaves(self, commit_dir: str) -> list[str]:
        return [
            f"{commit_dir}/{partition}"
            for partition in self._folder.subfolders(commit_dir)
        ] or [commit_dir]

    def _write_files(
        self, rows: DataFrame, path: str, pre_write: Transform, gather: bool
    ) -> None:
        if self.partitioning is None:
            pre_write(rows).write.parquet(path, compression="snappy")
            return
        partition_col = self.partitioning.name
        output_df = rows.withColumn(partition_col, self.partitioning.label)
        if gather:
            # Rebalance to avoid small files while splitting large partitions across tasks.
            output_df = output_df.hint("rebalance", partition_col)
        # Partitions are rewritten on every change and old files are retained, so stronger compression is worthwhile.
        pre_write(output_df).write.parquet(
            path, partitionBy=partition_col, compression="zstd"
        )
        if not Folder(self.spark, path).subfolders():
            # An empty partitioned write produces no data files, but SQL readers need one to infer the schema.
            rows.limit(0).write.parquet(path, mode="append")


def _manifest_path(version: int) -> str:
    return f"{_MANIFEST_DIR}/{version:06d}.json"


def _parse_partition_value(folder: str) -> str:
    return folder.partition("=")[2].partition("/")[0]


def _is_parquet_file(entry: str) -> bool:
    return entry.endswith(".parquet")


def _build_glob(names: list[str]) -> str:
    return names[0] if len(names) == 1 else "{" + ",".join(names) + "}"
