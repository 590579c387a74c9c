"""A store of Parquet tables with atomic multi-table commits.

Every write goes to a new subfolder. A small versioned manifest lists the subfolders of each table,
and `commit` publishes the next manifest. As a result, a job can read the table it is replacing, an
interrupted job's writes are invisible to readers, and a search never sees a partially written index.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from litrank.sources.files import Location
from litrank.sources.scratch import COMPRESSION_OPTIONS, scratch_path

MANIFESTS_DIR = "manifests"
DATA_DIR = "data"
DEFAULT_PARTITION = "all"
MAX_FOLDERS = 16
BATCHES_PER_MERGE = 8

Options = Mapping[str, str] | None


class TableStore:
    """The latest committed snapshot of the tables under `root`, plus this instance's uncommitted changes.

    Only one writer is supported at a time: the later of two concurrent commits fails. Without a `root`,
    tables are written to the shared scratch folder and last for the lifetime of the application.

    Attributes:
        properties: JSON values that are committed along with the tables.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self._root = Location(spark, root or scratch_path(spark, "store"))
        self.root = self._root.path
        self._version = self._newest_version()
        manifest = (
            json.loads(self._manifest(self._version).read_text())
            if self._version
            else {}
        )
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self._folders: dict[str, str] = manifest.get("folders", {})
        self.properties: dict = manifest.get("properties", {})

    def has(self, name: str, part: str | None = None) -> bool:
        return bool(self._table_folders(name, part))

    def read(self, name: str, part: str | None = None) -> DataFrame:
        """Read a table or one of its named partitions."""
        if not self.has(name, part):
            raise FileNotFoundError(f"{self.root} holds no table {name!r}")
        return self._read_folders(name, self._table_folders(name, part))

    def replace(
        self,
        name: str,
        df: DataFrame,
        part: str = DEFAULT_PARTITION,
        options: Options = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite a table, or one of its named partitions, with `df` and return the written rows.

        A table written with `partition_by` can only be overwritten, not appended to.
        """
        return self._write(
            name, df, part, keep=[], options=options, partition_by=partition_by
        )

    def append(
        self, name: str, df: DataFrame, part: str = DEFAULT_PARTITION
    ) -> DataFrame:
        """Append `df` to a table without rewriting existing data, and return the written rows."""
        return self._write(name, df, part, keep=self._table_folders(name, part))

    def add_batch(
        self,
        name: str,
        df: DataFrame,
        part: str = DEFAULT_PARTITION,
        options: Options = None,
    ) -> DataFrame:
        """Append a batch to an append-only table, using tiered compaction to keep the folder count low.

        Every `BATCHES_PER_MERGE` batches are compacted into one folder, and likewise at each higher tier. Each
        row is therefore rewritten a logarithmic number of times, and data written by `replace` is never rewritten.
        """
        n_batches = self._tables.get(name, {}).get("n_batches", {}).get(part, 0) + 1
        written_df = self._write(
            name, df, part, self._table_folders(name, part), options, n_batches
        )
        compaction_interval = BATCHES_PER_MERGE
        while n_batches % compaction_interval == 0:
            folders = self._table_folders(name, part)
            recent_df = self._read_folders(name, folders[-BATCHES_PER_MERGE:])
            self._write(
                name, recent_df, part, folders[:-BATCHES_PER_MERGE], options, n_batches
            )
            compaction_interval *= BATCHES_PER_MERGE
        return written_df

    def merge_batches(self) -> None:
        """Compact every table or named partition that spans multiple folders."""
        for name, table in self._tables.items():
            for part, folders in table["parts"].items():
                if len(folders) > 1:
                    self.replace(name, self.read(name, part), part)

    def is_fragmented(self, name: str) -> bool:
        """Return whether a table has accumulated enough folders to need compaction."""
        return len(self._table_folders(name)) > MAX_FOLDERS

    def forget(self, *names: str) -> None:
        """Drop the given tables from the next manifest."""
        for name in names:
            self._tables.pop(name, None)

    def start_over(self) -> None:
        """Drop all tables, folders and properties from the next manifest."""
        self._tables, self._folders, self.properties = {}, {}, {}

    def folder(self, name: str) -> str | None:
        """Return the path of a named non-table folder, such as a model or a streaming checkpoint."""
        return self._path(self._folders[name]) if name in self._folders else None

    def new_folder(self, name: str) -> str:
        """Register a new unique path under `name` and return it."""
        self._folders[name] = _unique_name(name)
        return self.folder(name)

    def commit(self) -> None:
        """Atomically publish all changes made through this instance."""
        manifest = {
            "version": self._version + 1,
            "tables": self._tables,
            "folders": self._folders,
            "properties": self.properties,
        }
        self._manifest(self._version + 1).publish_text(json.dumps(manifest, indent=2))
        self._version += 1

    def unused_folders(self) -> list[str]:
        """List folders orphaned by overwrites or interrupted jobs. Delete them only while no job is running."""
        referenced_folders = {
            folder for name in self._tables for folder in self._table_folders(name)
        }
        referenced_folders.update(self._folders.values())
        return [
            self._path(folder)
            for folder in (self._root / DATA_DIR).names()
            if folder not in referenced_folders
        ]

    def _table_folders(self, name: str, part: str | None = None) -> list[str]:
        parts = self._tables.get(name, {}).get("parts", {})
        return (
            parts.get(part, [])
            if part
            else [folder for folders in parts.values() for folder in folders]
        )

    def _manifest(self, version: int) -> Location:
        return self._root / MANIFESTS_DIR / f"{version:012d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous from 1, so no listing is needed."""
        upper_bound = 1
        while self._manifest(upper_bound).exists():
            upper_bound *= 2
        return bisect(
            range(1, upper_bound),
            False,
            upper_bound // 2,
            key=lambda version: not self._manifest(version).exists(),
        )

    def _read_folders(self, name: str, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self._tables[name]["schema"]).parquet(
            *map(self._path, folders)
        )

    def _write(
        self,
        name: str,
        df: DataFrame,
        part: str,
        keep: list[str],
        options: Options = None,
        n_batches: int = 0,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        folder = _unique_name(name)
        writer = df.write.options(**COMPRESSION_OPTIONS).options(**(options or {}))
        writer.parquet(self._path(folder), partitionBy=list(partition_by) or None)
        table = self._tables.setdefault(name, {"parts": {}})
        table["schema"] = ", ".join(
            f"`{column}` {dtype}" for column, dtype in df.dtypes
        )
        table["parts"][part] = [*keep, folder]
        table.setdefault("n_batches", {})[part] = n_batches
        return self.spark.read.schema(df.schema).parquet(self._path(folder))

    def _path(self, folder: str) -> str:
        return f"{self.root}/{DATA_DIR}/{folder}"


@contextmanager
def committing(spark: SparkSession, root: str | None) -> Iterator[TableStore]:
    """Open a store and commit it on exit, unless the block raises an exception."""
    store = TableStore(spark, root)
    yield store
    store.commit()


def _unique_name(name: str) -> str:
    return f"{name}-{uuid.uuid4().hex}"
