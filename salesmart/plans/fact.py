"""Build one fact row per raw row, resolving stores and suppliers to their ids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.constraints import require_equal
from salesmart.operators.fingerprint import fingerprint
from salesmart.operators.lookup import LookupSpec, skew_aware_lookup
from salesmart.plans.dimensions import SITE_DIMENSIONS, Dimension, build_id_index
from salesmart.schema.raw import RAW_SALES
from salesmart.schema.table import Table
from salesmart.schema.warehouse import MAX_FACT_IDS, SALES_FACT, SALE_LINES
from salesmart.scratch import materialize
from salesmart.session import run_concurrently
from salesmart.sources import Folder, Tables
from salesmart.sources.tables import Increment

# Fact columns that are copied unchanged, mapped to their raw source columns.
COPIED_COLUMNS = {
    "sale_date": "sale_date",
    "customer_id": "sale_customer_id",
    "seller_id": "sale_seller_id",
    "product_id": "sale_product_id",
    "quantity": "sale_quantity",
    "total_price": "sale_total_price",
}


def select_direct_fact_columns(raw: DataFrame) -> DataFrame:
    """Select the fact columns that need no lookup, to compute measures directly from raw rows."""
    return raw.select(*COPIED_COLUMNS.values()).toDF(*COPIED_COLUMNS)


def get_raw_key_columns(site: Dimension) -> list[str]:
    """Return the raw columns that hold a store's or supplier's name, city and country."""
    return [site.origins[0][column] for column in site.identity]


# The raw columns required to build the fact table.
FACT_INPUT_COLUMNS = (
    *COPIED_COLUMNS.values(),
    *(name for site in SITE_DIMENSIONS for name in get_raw_key_columns(site)),
)

# Expressions that select all fact columns except the primary key, once site ids are resolved.
LINE_COLUMNS = tuple(
    f"{COPIED_COLUMNS.get(name, name)} AS {name}" for name in SALE_LINES.columns
)


def read_raw_increment(source: Tables, target: Folder, table: Table) -> Increment:
    """Read the source's raw table increment since it was last loaded into ``table``."""
    versions = [load.label.partition("--")[0] for load in reversed(target.loads(table))]
    return source.change_since(RAW_SALES, *versions)


def get_pending_delivery(
    source: Tables, target: Folder, table: Table, delivery_name: str | None = None
) -> tuple[DataFrame, str]:
    """Return the raw rows to add to ``table`` and their load label, reused if already loaded.

    If the raw table has grown since its last delivery, only the appended rows are returned. Any
    other delivery is identified by ``delivery_name`` or else by a fingerprint of its sales, so a
    redelivery is detected even in different files or with different customer details.
    """
    labels = [load.label for load in target.loads(table)]
    increment = read_raw_increment(source, target, table)
    is_unchanged = increment.since == increment.version
    raw = source.read_verified(RAW_SALES) if is_unchanged else increment.rows
    if delivery_name:
        suffix = f"--named-{delivery_name}"
    elif increment.since:
        return raw, next(
            (label for label in labels if label.startswith(increment.version)),
            increment.version,
        )
    else:
        suffix = f"--sales-{fingerprint(raw.select('id', *FACT_INPUT_COLUMNS))}"
    return raw, next(
        (label for label in labels if label.endswith(suffix)),
        increment.version + suffix,
    )


def build_site_index(warehouse: Tables, site: Dimension) -> DataFrame:
    """Build the id index for stores or suppliers, using the raw table's column names."""
    return build_id_index(warehouse, site).toDF(
        *get_raw_key_columns(site), site.table.id, "matches"
    )


def build_site_lookups(warehouse: Tables) -> list[LookupSpec]:
    """Build the lookups that resolve ``store_id`` and ``supplier_id`` for raw rows."""

    def build_lookup(site: Dimension) -> LookupSpec:
        return materialize(
            build_site_index(warehouse, site).drop("matches")
        ), get_raw_key_columns(site)

    return run_concurrently(warehouse.spark, build_lookup, SITE_DIMENSIONS)


def build_fact_rows(raw: DataFrame, warehouse: Tables, last_id: int = 0) -> DataFrame:
    """Build fact rows from ``raw``, with resolved site ids and sale ids above ``last_id``."""
    return with_sale_ids(sale_lines(raw, build_site_lookups(warehouse)), last_id)


def require_one_sale_per_raw_row(fact: DataFrame, raw: DataFrame) -> None:
    require_equal("fact rows against raw rows", fact.count(), raw.count())


def sale_lines(raw: DataFrame, site_lookups: Sequence[LookupSpec]) -> DataFrame:
    """Return one fact row per raw row, without ``sale_id``."""
    return skew_aware_lookup(raw.select(*FACT_INPUT_COLUMNS), *site_lookups).selectExpr(
        *LINE_COLUMNS
    )


def get_max_fact_ids(warehouse: Folder) -> DataFrame:
    """Refresh and return the ``MAX_FACT_IDS`` row, stored so that only new sales are scanned."""
    last_version = warehouse.latest_label(MAX_FACT_IDS)
    increment = warehouse.change_since(SALES_FACT, last_version)
    if increment.version != last_version:
        ids = increment.rows.select(*MAX_FACT_IDS.columns)
        if increment.since:
            ids = ids.unionByName(warehouse.read(MAX_FACT_IDS))
        max_ids = ids.agg(*(F.max(column).alias(column) for column in ids.columns))
        warehouse.replace(MAX_FACT_IDS, max_ids, increment.version)
    return warehouse.read(MAX_FACT_IDS)


def with_sale_ids(lines: DataFrame, last_id: int = 0) -> DataFrame:
    """Assign each sale line a unique id above ``last_id``.

    Each task uses its own id range, which leaves gaps but avoids sorting the largest table. Keep
    this as the last step before a write, so that a retried task regenerates only its own ids.
    """
    return lines.select(
        (F.monotonically_increasing_id() + (last_id + 1)).alias("sale_id"), "*"
    )
