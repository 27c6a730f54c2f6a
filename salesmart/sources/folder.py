"""Parquet tables in a folder, written so that any job can be safely interrupted and rerun.

A table that can be recomputed, such as a mart, is stored as the plain folder ``<table>.parquet``,
which any reader can query. A table that accumulates rows gets a new subfolder, called a *load*,
for every write. A load becomes visible only once its commit marker exists::

    sales_fact.parquet                                    initial rows, if any
    sales_fact/load=000001.append.july/_COMMITTED         appends to them
    sales_fact/load=000002.replace.repair/                uncommitted, ignored
    sales_fact/load=000003.replace.repair/_COMMITTED      supersedes everything above

Readers therefore never see a partial load, and a job may replace a table it is reading. Superseded
loads are not cleaned up automatically. A table supports only one writer at a time.
"""

import logging
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.files import create_empty_file, matching_paths
from salesmart.operators.fingerprint import fingerprint_agg
from salesmart.schema.table import Table
from salesmart.session import run_concurrently
from salesmart.sources.tables import Increment, Tables, WritableTables

log = logging.getLogger(__name__)

# Pre-commit validation: receives the rows of a written load and raises to abort the commit.
Check = Callable[[DataFrame], None]

_COMMIT_MARKER = "_COMMITTED"
_LABEL = re.compile(r"[A-Za-z0-9_-]+")

# A version encodes a table's path count, latest modification time and file metadata fingerprint.
_VERSION = re.compile(r"files-(\d+)-(\d+)-.+")


class LoadMode(Enum):
    """How a load affects the table's existing rows."""

    APPEND = "append"
    REPLACE = "replace"
    REBUILD = "rebuild"


@dataclass(frozen=True, order=True)
class Load:
    """A single write to a table. Its label identifies the data so that reruns can be idempotent."""

    number: int
    mode: LoadMode
    label: str
    path: str

    @classmethod
    def at(cls, path: str) -> "Load":
        number, mode, label = path.rpartition("/load=")[2].split(".")
        return cls(int(number), LoadMode(mode), label, path)


class Folder(WritableTables):
    """Tables under one root directory on any file system that Spark supports."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark)
        self.root = root.rstrip("/")
        self._verified: set[Table] = set()
        self._listings: dict[str, list[Load]] | None = None

    def read(self, table: Table) -> DataFrame:
        return self._read(table, self.current_paths(table))

    def current_paths(self, table: Table) -> list[str]:
        """Return the data paths, oldest first. Raises on a missing table or schema mismatch."""
        loads = self.current_loads(table)
        is_replaced = loads and loads[0].mode is not LoadMode.APPEND
        plain_paths = (
            [] if is_replaced else matching_paths(self.spark, self.plain_path(table))
        )
        if not (plain_paths or loads):
            raise FileNotFoundError(f"{self.root} has no table {table.name}")
        if plain_paths and table not in self._verified:
            table.verify(self.spark.read.parquet(*plain_paths).schema)
            self._verified.add(table)
        return plain_paths + [load.path for load in loads]

    def stored_schema(self, table: Table) -> StructType:
        return self.read(table).schema

    def read_verified(self, table: Table) -> DataFrame:
        return self.read(table)

    def version(self, table: Table) -> str:
        """Compute a version from file paths, sizes and modification times, without reading data."""
        return self._version_of(self.current_paths(table))

    def change_since(self, table: Table, *versions: str | None) -> Increment:
        paths = self.current_paths(table)
        current_version = self._version_of(paths)
        for match in filter(
            None, (_VERSION.fullmatch(version or "") for version in versions)
        ):
            path_count, max_mtime = map(int, match.groups())
            if path_count > len(paths):
                continue
            if match[0] == current_version or match[0] == self._version_of(
                paths[:path_count], max_mtime
            ):
                is_new_file = (
                    F.unix_millis("_metadata.file_modification_time") > max_mtime
                )
                added_df = self._read(table, paths[:1]).filter(is_new_file)
                if paths[path_count:]:
                    added_df = added_df.union(self._read(table, paths[path_count:]))
                return Increment(added_df, match[0], current_version)
        return Increment(self._read(table, paths), None, current_version)

    def exists(self, table: Table) -> bool:
        return bool(
            self.loads(table) or matching_paths(self.spark, self.plain_path(table))
        )

    def loads(self, table: Table) -> list[Load]:
        """Return the committed loads from the last rebuild onward, including superseded ones."""
        return _loads_from_latest(
            LoadMode.REBUILD, self._listed(table, f"/{_COMMIT_MARKER}")
        )

    def current_loads(self, table: Table) -> list[Load]:
        """Return the latest load that replaced the whole table, if any, and all later loads."""
        return _loads_from_latest(LoadMode.REPLACE, self.loads(table))

    def has_load(self, table: Table, label: str) -> bool:
        return any(load.label == label for load in self.loads(table))

    def build_label(self, table: Table) -> str | None:
        """Return the label of the table's last rebuild, or None if it was never rebuilt."""
        return next(
            (load.label for load in self.loads(table) if load.mode is LoadMode.REBUILD),
            None,
        )

    def latest_label(self, table: Table) -> str | None:
        loads = self.loads(table)
        return loads[-1].label if loads else None

    def read_load(self, table: Table, label: str) -> DataFrame:
        """Read the latest load with the given label."""
        latest_load = max(load for load in self.loads(table) if load.label == label)
        return self._read(table, [latest_load.path])

    def read_base(self, table: Table) -> DataFrame:
        """Read the table's base data, excluding later appends."""
        return self._read(table, self.current_paths(table)[:1])

    def plain_path(self, table: Table) -> str:
        return f"{self.root}/{table.name}.parquet"

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite the plain Parquet table. Raises if existing data has a different schema."""
        if matching_paths(self.spark, f"{self.plain_path(table)}/[^_.]*"):
            self.read(table)
        df.selectExpr(*table.casts).write.mode("overwrite").parquet(
            self.plain_path(table)
        )
        self._verified.add(table)

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists(table):
            self._write(table, None, LoadMode.REPLACE, "empty", None)

    def note(self, table: Table, label: str) -> None:
        """Record a label as the table's latest, without adding rows."""
        if self.latest_label(table) != label:
            self._write(table, None, LoadMode.APPEND, label, None)

    def append(
        self,
        table: Table,
        df: DataFrame,
        label: str | None = None,
        check: Check | None = None,
    ) -> DataFrame:
        """Append ``df`` and return the stored rows. Idempotent when a label is given."""
        if label and self.has_load(table, label):
            return self.read_load(table, label)
        return self._read(
            table, [self._write(table, df, LoadMode.APPEND, label or "rows", check)]
        )

    def replace(
        self,
        table: Table,
        df: DataFrame,
        label: str = "all",
        check: Check | None = None,
    ) -> None:
        """Replace the table's contents with ``df``. Earlier labels still count as loaded."""
        self._write(table, df, LoadMode.REPLACE, label, check)

    def rebuild(
        self, table: Table, df: DataFrame, label: str, check: Check | None = None
    ) -> None:
        """Rebuild the table from ``df``, resetting its history so earlier loads can be repeated."""
        self._write(table, df, LoadMode.REBUILD, label, check)

    def copy_missing(self, source: Tables, *tables: Table) -> None:
        """Copy each table from ``source`` unless it already exists in this folder."""

        def copy_table(table: Table) -> None:
            self.replace(table, source.read_verified(table), "copy")

        run_concurrently(
            self.spark,
            copy_table,
            [table for table in tables if not self.exists(table)],
        )

    @contextmanager
    def as_only_writer(self) -> Iterator[None]:
        """Cache load listings within the block and update them on write. Assumes a single writer."""
        self._listings = {}
        try:
            yield
        finally:
            self._listings = None

    def _write(
        self,
        table: Table,
        df: DataFrame | None,
        mode: LoadMode,
        label: str,
        check: Check | None,
    ) -> str:
        if not _LABEL.fullmatch(label):
            raise ValueError(
                f"a label holds only letters, digits, '-' and '_': {label!r}"
            )
        all_loads = self._listed(table)
        committed_loads = self._listed(table, f"/{_COMMIT_MARKER}")
        load_number = all_loads[-1].number + 1 if all_loads else 1
        path = f"{self.root}/{table.name}/load={load_number:06d}.{mode.value}.{label}"
        all_loads.append(Load.at(path))
        if df is not None:
            df.selectExpr(*table.casts).write.parquet(path)
        if check:
            check(self._read(table, [path]))
        self._commit(path)
        committed_loads.append(Load.at(path))
        log.info("stored %s", path)
        return path

    def _commit(self, path: str) -> None:
        create_empty_file(self.spark, f"{path}/{_COMMIT_MARKER}")

    def _listed(self, table: Table, suffix: str = "") -> list[Load]:
        pattern = f"{self.root}/{table.name}/load=*{suffix}"
        listings = {} if self._listings is None else self._listings
        if pattern not in listings:
            paths = matching_paths(self.spark, pattern)
            listings[pattern] = sorted(
                Load.at(path.removesuffix(suffix)) for path in paths
            )
        return listings[pattern]

    def _version_of(self, paths: list[str], cutoff_ms: int | None = None) -> str:
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load(paths).select(
            "path", "length", F.unix_millis("modificationTime")
        )
        files_df = files_df.toDF("path", "length", "time")
        files_df = (
            files_df
            if cutoff_ms is None
            else files_df.filter(F.col("time") <= cutoff_ms)
        )
        max_mtime, fingerprint = files_df.agg(
            F.max("time"), fingerprint_agg(files_df.columns)
        ).first()
        return f"files-{len(paths)}-{max_mtime or 0}-{fingerprint}"

    def _read(self, table: Table, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(*paths)


def _loads_from_latest(mode: LoadMode, loads: list[Load]) -> list[Load]:
    matching_indices = [index for index, load in enumerate(loads) if load.mode is mode]
    return loads[max(matching_indices, default=0) :]
