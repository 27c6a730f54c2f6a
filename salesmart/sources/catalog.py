"""Publish marts as Spark catalog tables for SQL-only consumers."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesmart.errors import SchemaMismatchError
from salesmart.schema.table import Table
from salesmart.sources.tables import WritableTables


class Catalog(WritableTables):
    """The ``report_`` tables of a namespace, which is created at ``location`` if it is missing."""

    def __init__(self, spark: SparkSession, namespace: str, location: str):
        super().__init__(spark)
        if not re.fullmatch(r"\w+(\.\w+)*", namespace):
            raise ValueError(f"not the name of a namespace: {namespace!r}")
        self.namespace = namespace
        escaped = re.sub(r"['\\]", r"\\\g<0>", location)
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{escaped}'")

    @staticmethod
    def name_of(table: Table) -> str:
        return "report_" + re.sub(r"top_(\d)", r"top\1", table.name)

    def read(self, table: Table) -> DataFrame:
        return self.spark.sql(f"SELECT * FROM {self._qualified(table)}")

    def stored_schema(self, table: Table) -> StructType:
        return self.read(table).schema

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Create the table if needed and overwrite it. Raise if the stored schema differs."""
        name = self._qualified(table)
        columns = ", ".join(
            f"`{field.name}` {field.sql_type}" for field in table.fields
        )
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet")
        if self.stored_schema(table).simpleString() != table.schema.simpleString():
            raise SchemaMismatchError(
                f"{name} does not have exactly the columns {columns}"
            )
        df.selectExpr(*table.casts).write.insertInto(name, overwrite=True)

    def _qualified(self, table: Table) -> str:
        return f"{self.namespace}.{self.name_of(table)}"
