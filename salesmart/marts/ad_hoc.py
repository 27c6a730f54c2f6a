"""Run ad hoc SQL queries against the tables in a folder."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.schema import marts, raw, warehouse
from salesmart.schema.table import Table
from salesmart.sources import Source, open_folder

_TABLES_BY_NAME = {
    table.name: table
    for module in (raw, warehouse, marts)
    for table in vars(module).values()
    if isinstance(table, Table)
}


def query_tables(spark: SparkSession, source: Source, sql: str) -> DataFrame:
    """Run Spark SQL over a folder's raw tables, warehouse tables and marts.

    Each existing table's current rows are registered as a temporary view named after the table.
    """
    folder = open_folder(spark, source)
    for table in filter(folder.exists, _TABLES_BY_NAME.values()):
        folder.read(table).createOrReplaceTempView(table.name)
    return spark.sql(sql)
