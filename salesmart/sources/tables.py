"""The data source interface through which every job reads declared tables."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.operators.fingerprint import fingerprint
from salesmart.operators.lookup import lookup, size_in_bytes
from salesmart.schema.table import Table
from salesmart.schema.warehouse import LOOKUP_TABLES
from salesmart.session import MAX_CONCURRENT_ACTIONS

# Broadcast lookup tables up to this size to avoid skew: a few ids account for most joined rows.
SMALL_TABLE_BYTES = 2 * 2**20


@dataclass(frozen=True)
class Increment:
    """Rows added to a table between ``since`` and ``version``, or all rows if ``since`` is None."""

    rows: DataFrame
    since: str | None
    version: str


class Tables(ABC):
    """A folder, a database or a set of DataFrames, read through table definitions."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema."""

    @abstractmethod
    def stored_schema(self, table: Table) -> StructType:
        """Return the table's actual schema in the source."""

    def follow(self, df: DataFrame, *join_path: Table) -> DataFrame:
        """Join each table in ``join_path`` to ``df`` in order, using its id as the join key."""
        for table in join_path:
            df = lookup(df, self.for_joining(table, self.read(table)), table.id)
        return df

    def for_joining(self, table: Table, df: DataFrame) -> DataFrame:
        """Broadcast ``df`` (at most one row per table row) if ``table`` is a small lookup table."""
        is_small = (
            table in LOOKUP_TABLES
            and size_in_bytes(self.read(table)) <= SMALL_TABLE_BYTES
        )
        return F.broadcast(df) if is_small else df

    def read_named(self, dimension: Table) -> DataFrame:
        """Read a dimension joined to its lookup tables. Null or unmatched ids yield nulls."""
        return self.follow(self.read(dimension), *dimension.ancestors)

    def read_verified(self, table: Table) -> DataFrame:
        """Return a DataFrame suitable for repeated reads. Raises on a schema mismatch."""
        table.verify(self.stored_schema(table))
        return self.read(table)

    def version(self, table: Table) -> str:
        """Return a version identifier that is stable until the table changes."""
        table.verify(self.stored_schema(table))
        return f"rows-{fingerprint(self.read(table))}"

    def change_since(self, table: Table, *versions: str | None) -> Increment:
        """Return the increment since the first of ``versions`` that was followed only by appends."""
        current_version = self.version(table)
        df = self.read_verified(table)
        if current_version in versions:
            return Increment(df.limit(0), current_version, current_version)
        return Increment(df, None, current_version)


class WritableTables(Tables):
    """Tables that a job can overwrite."""

    concurrent_writes = MAX_CONCURRENT_ACTIONS

    @abstractmethod
    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""


class Frames(Tables):
    """Caller-provided DataFrames, keyed by table name."""

    def __init__(self, spark: SparkSession, frames: Mapping[str, DataFrame]):
        super().__init__(spark)
        self._frames = frames

    def read(self, table: Table) -> DataFrame:
        return self._frames[table.name].selectExpr(*table.casts)

    def stored_schema(self, table: Table) -> StructType:
        return self._frames[table.name].schema
