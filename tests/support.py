"""Test helpers for writing small input tables, querying them with SQL and comparing results."""

import datetime
import math
import re
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from decimal import Decimal
from os.path import commonprefix
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesmart.expected_sql import expected_sql
from salesmart.schema.raw import CSV_RECORDS, RAW_SALES
from salesmart.schema.table import Field, Table
from salesmart.schema.warehouse import WAREHOUSE
from salesmart.sources import Folder

ALL_TABLES = (RAW_SALES, CSV_RECORDS, *WAREHOUSE)

CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
}

_SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


@contextmanager
def configured(spark, settings: Mapping[str, str]):
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


class CrashBeforeCommitFolder(Folder):
    """A target that simulates a crash after writing a table's files but before committing them."""

    def __init__(self, spark, root: Path, table: Table, mode: str = ""):
        super().__init__(spark, str(root))
        self._fatal = re.compile(rf"/{table.name}/load=\d+\.{mode}")

    def _commit(self, path: str) -> None:
        if self._fatal.search(path):
            raise SimulatedCrash(path)
        super()._commit(path)


def make_df(spark, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from literal rows via Arrow, so reading it needs no Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def get_file_mtimes(root: Path) -> dict[Path, int]:
    """Return the modification time of every file under ``root``."""
    return {path: path.stat().st_mtime_ns for path in root.rglob("*") if path.is_file()}


def get_query_plan(df: DataFrame) -> str:
    query_execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        query_execution, "formatted"
    )


def reference_connected_components(
    nodes: Iterable, edges: Iterable[tuple]
) -> set[frozenset]:
    """Return the connected components of an undirected graph."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def is_within_one_edit(left: str, right: str) -> bool:
    """Return whether the Levenshtein distance between two strings is at most one code point."""
    prefix_length = len(commonprefix([left, right]))
    a, b = left[prefix_length:], right[prefix_length:]
    return a[1:] == b[1:] or a == b[1:] or a[1:] == b


def write_tables(
    root: Path, tables: Mapping[Table, list[dict]], files: int = 1
) -> Path:
    """Add Parquet files to each table's folder. Dates and decimals may be passed as strings."""
    for table, rows in tables.items():
        assert all(
            set(row) <= set(table.columns) for row in rows
        ), f"not a column of {table.name}"
        typed_rows = [
            {f.name: _coerce_value(f, row.get(f.name)) for f in table.fields}
            for row in rows
        ]
        folder = root / f"{table.name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        for part in range(files):
            arrow_table = pa.Table.from_pylist(
                typed_rows[part::files], to_arrow_schema(table.schema)
            )
            pq.write_table(arrow_table, folder / f"{part}-{uuid4().hex}.parquet")
    return root


def _coerce_value(field: Field, value):
    if value is not None and field.sql_type.startswith("decimal"):
        return Decimal(value)
    if isinstance(value, str) and field.sql_type == "date":
        return datetime.date.fromisoformat(value)
    return value


def csv_record(**raw_values: str) -> str:
    """Build a 50-field CSV record with the given values verbatim and all other fields null."""
    assert set(raw_values) <= set(RAW_SALES.columns)
    return ",".join(raw_values.get(column, "") for column in RAW_SALES.columns)


def csv_file(file_id: int, *records: str) -> list[dict]:
    texts = [",".join(RAW_SALES.columns), *records]
    return [
        {"file_id": file_id, "record_no": n, "csv_text": text}
        for n, text in enumerate(texts)
    ]


def run_sql(root: Path, query: str):
    connection = duckdb.connect()
    for table in ALL_TABLES:
        path = root / f"{table.name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table.name} AS SELECT * FROM '{files}'")
    return connection.sql(query)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, selecting only ``columns`` if given."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows: Iterable) -> list[tuple]:
    def sort_key(value):
        return value is not None, round(value, 6) if isinstance(value, float) else value

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-12)
        return a == b

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, job, root: Path) -> None:
    """Assert that the schema and rows match the job's reference SQL over the tables in ``root``."""
    full_sql = expected_sql(job)
    expected = run_sql(root, full_sql or expected_sql(job, partial=True))
    if not full_sql:
        result_df = result_df.select(*expected.columns)
    types = [
        _SPARK_TYPE_NAMES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    expected_dtypes = list(zip(expected.columns, types, strict=True))
    assert (
        result_df.dtypes == expected_dtypes
    ), f"{result_df.dtypes} is not {expected_dtypes}"
    assert_same_rows(result_df.collect(), expected.fetchall())
