"""Normalise a flat raw table into a snowflake schema of nine dimensions and a fact table."""

from collections.abc import Collection, Mapping
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.errors import SourceChangedError
from salesmart.marts.summary import aggregate_sales
from salesmart.operators.lookup import lookup
from salesmart.operators.rows import row_counts
from salesmart.plans.delivery import add_delivery
from salesmart.plans.dimensions import LOCATION_COLUMNS, all_members, write_dimensions
from salesmart.plans.fact import (
    build_fact_rows,
    require_one_sale_per_raw_row,
    read_raw_increment,
)
from salesmart.plans.publishing import copy_warehouse
from salesmart.plans.validation import is_half_built, validate
from salesmart.schema.raw import RAW_SALES
from salesmart.schema.table import Table
from salesmart.schema.warehouse import (
    DIMENSION_TABLES,
    DIM_STORE,
    DIM_SUPPLIER,
    SALES_FACT,
    WAREHOUSE,
)
from salesmart.scratch import temporary_steps
from salesmart.sources import Folder, Source, Tables, Target, open_source, open_target
from salesmart.sources.database import Database
from salesmart.sources.folder import Check


class _SimulatedFailure(Exception):
    """Raised to interrupt the first run of the recovery simulation."""


def normalize_snowflake(
    spark: SparkSession,
    source: Source,
    target: Target | Database = None,
    rebuild: bool = False,
) -> DataFrame:
    """Build and validate the snowflake schema from ``raw_sales``. Returns each table's row count.

    A rerun completes any unfinished work and loads appended raw rows as a delivery, preserving
    existing rows and ids. Any other source change is rejected unless ``rebuild`` is set, which
    rebuilds all ten tables, reassigns ids and drops sales from other sources. A database target
    is loaded from a warehouse staged in the scratch folder, and is never rebuilt.
    """
    tables = open_source(spark, source)
    warehouse = open_target(spark, None if isinstance(target, Database) else target)
    if rebuild or is_half_built(warehouse) or not warehouse.exists(SALES_FACT):
        _build_warehouse(tables, warehouse)
    elif read_raw_increment(tables, warehouse, SALES_FACT).since:
        add_delivery(tables, warehouse)
    else:
        raise SourceChangedError(
            f"{warehouse.root} was not made from this raw table; deliver it, or ask for a rebuild"
        )
    if isinstance(target, Database):
        return copy_warehouse(warehouse, target)
    return row_counts({table.name: warehouse.read(table) for table in WAREHOUSE})


def resume_stopped_normalize(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Simulate a failure partway through normalisation, then rerun the job to test recovery.

    The first run stores the suppliers and fails with the stores written but not committed.
    Returns sales per supplier, which are correct only if the second run's fact table uses the ids
    assigned by the first.
    """
    tables = open_source(spark, source)
    warehouse = open_target(spark, target)
    label = tables.version(RAW_SALES)
    raw = tables.read_verified(RAW_SALES)

    def simulate_failure(_staged_df: DataFrame) -> None:
        raise _SimulatedFailure

    if not warehouse.exists(SALES_FACT):
        with suppress(_SimulatedFailure):
            site_tables = [DIM_SUPPLIER, DIM_STORE, *DIM_STORE.ancestors]
            store_dimensions(
                raw, warehouse, site_tables, label, checks={DIM_STORE: simulate_failure}
            )
    normalize_snowflake(spark, tables, warehouse)

    totals = aggregate_sales(warehouse.read(SALES_FACT), "supplier_id")
    supplier_sales = lookup(totals, warehouse.read_named(DIM_SUPPLIER), "supplier_id")
    return supplier_sales.select(
        F.col("name").alias("supplier_name"),
        *LOCATION_COLUMNS,
        "orders_cnt",
        "total_revenue",
    )


def store_dimensions(
    raw: DataFrame,
    warehouse: Folder,
    tables: Collection[Table],
    label: str,
    checks: Mapping[Table, Check] | None = None,
) -> None:
    """Rebuild the given dimensions, skipping those whose latest build already has ``label``."""

    def rebuild_table(table: Table, rows: DataFrame) -> None:
        warehouse.rebuild(table, rows, label, checks.get(table) if checks else None)

    pending = [table for table in tables if warehouse.build_label(table) != label]
    write_dimensions(raw, warehouse, pending, all_members, rebuild_table)


def _build_warehouse(source: Tables, warehouse: Folder) -> None:
    snapshot = source.change_since(RAW_SALES)
    raw, label = snapshot.rows, snapshot.version

    def validate_before_commit(fact: DataFrame) -> None:
        require_one_sale_per_raw_row(fact, raw)
        validate(
            warehouse,
            {t: warehouse.read(t) for t in DIMENSION_TABLES} | {SALES_FACT: fact},
        )

    if warehouse.loads(SALES_FACT):
        # Use a distinct label so a rebuild is not mistaken for an earlier build of the same data.
        label += f"--after-{warehouse.loads(SALES_FACT)[-1].number}"
    store_dimensions(raw, warehouse, DIMENSION_TABLES, label)
    with temporary_steps(warehouse.spark):
        warehouse.rebuild(
            SALES_FACT, build_fact_rows(raw, warehouse), label, validate_before_commit
        )
