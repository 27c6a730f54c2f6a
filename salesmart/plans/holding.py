"""Load sales against externally maintained, possibly late-arriving dimensions.

A sale whose customer, seller or product does not exist yet would violate a foreign key. It is held
in ``held_sales``, with all its raw columns, until the dimension rows arrive.

Both jobs first record the unmatched ids in ``missing_ids`` and split the sales by that snapshot.
Retrying an interrupted job therefore neither loses nor duplicates rows, even if the dimensions
change between runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.constraints import require_equal
from salesmart.operators.lookup import LookupSpec, skew_aware_lookup
from salesmart.operators.rows import union_all
from salesmart.plans.fact import (
    COPIED_COLUMNS,
    FACT_INPUT_COLUMNS,
    build_fact_rows,
    get_max_fact_ids,
    get_pending_delivery,
    sale_lines,
    build_site_lookups,
    read_raw_increment,
    with_sale_ids,
)
from salesmart.schema.raw import HELD_SALES, MISSING_IDS
from salesmart.schema.warehouse import DIM_CUSTOMER, DIM_PRODUCT, DIM_SELLER, SALES_FACT
from salesmart.scratch import materialize, temporary_steps
from salesmart.session import run_concurrently
from salesmart.sources import Folder, Source, Tables, Target, open_source, open_target

# Raw foreign key columns supplied by the delivery, which may have no matching dimension row.
_REQUIRED_DIMENSIONS = {
    COPIED_COLUMNS[table.id]: table for table in (DIM_CUSTOMER, DIM_SELLER, DIM_PRODUCT)
}


def append_sales_fact(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    delivery: str | None = None,
) -> DataFrame:
    """Idempotently append a delivery to the fact table, holding back sales with unmatched ids.

    ``source`` provides the delivery, the dimensions, and the initial fact table if ``target`` has
    none. Returns every delivered sale with its ``status``: 'loaded', or 'held' with a null id.
    """
    tables = open_source(spark, source)
    warehouse = open_target(spark, target)
    raw, label = get_pending_delivery(tables, warehouse, SALES_FACT, delivery)
    warehouse.copy_missing(tables, SALES_FACT)
    site_lookups = build_site_lookups(tables)
    # Finish any interrupted release first: its snapshot of missing ids does not cover these rows.
    if warehouse.has_load(MISSING_IDS, _next_release_label(warehouse)):
        release_held_sales(spark, tables, warehouse)

    if not warehouse.has_load(SALES_FACT, label):
        with temporary_steps(spark):
            _hold_and_load(raw, tables, warehouse, site_lookups, label)

    result_df = warehouse.read_load(SALES_FACT, label).withColumn(
        "status", F.lit("loaded")
    )
    if warehouse.has_load(HELD_SALES, label):
        held_df = sale_lines(warehouse.read_load(HELD_SALES, label), site_lookups)
        held_df = held_df.withColumn("status", F.lit("held"))
        result_df = result_df.unionByName(held_df, allowMissingColumns=True)
    return result_df


def release_held_sales(
    spark: SparkSession, source: Source, target: Target
) -> DataFrame:
    """Move held sales whose dimension rows have arrived into the fact table, and return them.

    ``source`` provides the dimensions, and ``target`` is the one passed to ``append_sales_fact``.
    """
    tables = open_source(spark, source)
    warehouse = open_target(spark, target)
    label = _next_release_label(warehouse)
    with temporary_steps(spark):
        held_df, ready_df = _split_held_and_ready(
            warehouse.read(HELD_SALES), tables, warehouse, label
        )
        sales = build_fact_rows(ready_df, tables, _get_max_sale_id(warehouse))
        released_df = warehouse.append(SALES_FACT, sales, label)
        warehouse.replace(HELD_SALES, held_df, label)
    return released_df


def find_missing_dimension_ids(raw: DataFrame, dimensions: Tables) -> DataFrame:
    """Return the customer, seller and product ids in ``raw`` that have no dimension row."""
    return union_all(
        raw.dropna(subset=column)
        .groupBy(F.col(column).alias("missing_id"))
        .agg(
            F.count("*").alias("row_count"), F.min("sale_date").alias("first_sale_date")
        )
        .join(
            dimensions.read(table), F.col("missing_id") == F.col(table.id), "left_anti"
        )
        .select(F.lit(column).alias("column_name"), "*")
        for column, table in _REQUIRED_DIMENSIONS.items()
    )


def _hold_and_load(
    raw: DataFrame,
    source: Tables,
    warehouse: Folder,
    site_lookups: list[LookupSpec],
    label: str,
) -> None:
    held_df, ready_df = _split_held_and_ready(raw, source, warehouse, label)
    increment = read_raw_increment(source, warehouse, HELD_SALES)
    if increment.since and not warehouse.has_load(
        SALES_FACT, warehouse.latest_label(HELD_SALES)
    ):
        # An interrupted run already wrote its held rows, so only hold rows added since then.
        warehouse.append(
            HELD_SALES,
            _split_held_and_ready(increment.rows, source, warehouse, label)[0],
            label,
        )
    else:
        held_df = warehouse.append(HELD_SALES, held_df, label)

    def reconcile_row_counts(loaded_df: DataFrame) -> None:
        require_equal(
            "loaded plus held rows", loaded_df.count() + held_df.count(), raw.count()
        )

    sales = with_sale_ids(
        sale_lines(ready_df, site_lookups), _get_max_sale_id(warehouse)
    )
    warehouse.append(SALES_FACT, sales, label, reconcile_row_counts)


def _split_held_and_ready(
    raw: DataFrame, dimensions: Tables, warehouse: Folder, label: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``raw`` into rows to hold (all columns) and rows to load (fact input columns)."""
    missing_ids = warehouse.append(
        MISSING_IDS, find_missing_dimension_ids(raw, dimensions), label
    )

    def build_missing_id_lookup(column: str) -> LookupSpec:
        ids = missing_ids.filter(F.col("column_name") == column).select(
            "missing_id", F.lit(True)
        )
        return materialize(ids.toDF(column, f"lacks_{column}")), [column]

    lookups = run_concurrently(
        warehouse.spark, build_missing_id_lookup, _REQUIRED_DIMENSIONS
    )
    has_missing_id = F.coalesce(
        *(f"lacks_{column}" for column in _REQUIRED_DIMENSIONS), F.lit(False)
    )
    held_df = skew_aware_lookup(raw, *lookups).filter(has_missing_id)
    return held_df, skew_aware_lookup(raw.select(*FACT_INPUT_COLUMNS), *lookups).filter(
        ~has_missing_id
    )


def _next_release_label(warehouse: Folder) -> str:
    releases = [
        load
        for load in warehouse.loads(HELD_SALES)
        if load.label.startswith("release-")
    ]
    return f"release-{len(releases) + 1}"


def _get_max_sale_id(warehouse: Folder) -> int:
    return max(get_max_fact_ids(warehouse).first().sale_id or 0, 0)
