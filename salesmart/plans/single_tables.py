"""Jobs that build a single warehouse table, for previewing how a raw table would be normalised.

Each job builds its table and the dimensions it depends on with the same logic as the normalisation
job, and returns it with the natural keys of the referenced dimensions joined in.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.lookup import lookup, skew_aware_lookup
from salesmart.operators.ordering import with_row_number
from salesmart.plans.dimensions import (
    CATEGORY,
    DIMENSIONS,
    SITE_DIMENSIONS,
    STORE,
    SUPPLIER,
    all_members,
    resolve_foreign_keys,
)
from salesmart.plans.fact import (
    FACT_INPUT_COLUMNS,
    LINE_COLUMNS,
    get_raw_key_columns,
    require_one_sale_per_raw_row,
    build_site_index,
    build_site_lookups,
    with_sale_ids,
)
from salesmart.plans.normalize import store_dimensions
from salesmart.schema import warehouse as schema
from salesmart.schema.raw import RAW_SALES
from salesmart.schema.table import Table
from salesmart.scratch import materialize
from salesmart.sources import Source, open_source, open_target


def build_dim_country(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct countries of all customers, sellers, stores and suppliers."""
    return _build_dimension(spark, source, schema.DIM_COUNTRY)


def build_dim_city(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct (city, country) pairs of stores and suppliers. Country may be null."""
    return _build_dimension(spark, source, schema.DIM_CITY)


def build_dim_pet_type(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct customer pet types."""
    return _build_dimension(spark, source, schema.DIM_PET_TYPE)


def build_dim_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct product and pet category pairs with at least one non-null value."""
    return _build_dimension(spark, source, schema.DIM_CATEGORY)


def build_dim_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate customers by id, keeping the row with the greatest email."""
    return _build_dimension(spark, source, schema.DIM_CUSTOMER)


def build_dim_seller(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate sellers by id, keeping the row with the greatest email."""
    return _build_dimension(spark, source, schema.DIM_SELLER)


def build_dim_store(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate stores by name, city and country, keeping the row with the greatest email."""
    return _build_dimension(spark, source, schema.DIM_STORE)


def build_dim_supplier(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate suppliers by name, city and country, keeping the row with the greatest email."""
    return _build_dimension(spark, source, schema.DIM_SUPPLIER)


def build_dim_product(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate products by id, keeping the row with the greatest name."""
    product_columns = [
        column for column in schema.DIM_PRODUCT.columns if column != "category_id"
    ]
    products = _build_dimension(spark, source, schema.DIM_PRODUCT)
    return products.select(*product_columns, "category_id", *CATEGORY.identity)


def build_sales_fact(spark: SparkSession, source: Source) -> DataFrame:
    """Return one fact row per raw row, with the natural keys of its matched store and supplier."""
    raw = open_source(spark, source).read(RAW_SALES)
    warehouse = open_target(spark, None)
    store_dimensions(
        raw, warehouse, [STORE.table, SUPPLIER.table, *STORE.table.ancestors], "trial"
    )
    # Sites are joined on their natural key, so a matched row already has the dimension's values.
    natural_key_exprs = [
        f"if({site.table.id} IS NULL, NULL, {name}) AS {name}"
        for site in SITE_DIMENSIONS
        for name in get_raw_key_columns(site)
    ]
    joined = skew_aware_lookup(
        raw.select(*FACT_INPUT_COLUMNS), *build_site_lookups(warehouse)
    )
    fact = materialize(
        with_sale_ids(joined.selectExpr(*LINE_COLUMNS, *natural_key_exprs))
    )
    require_one_sale_per_raw_row(fact, raw)
    return fact


def assign_surrogate_key(spark: SparkSession, source: Source) -> DataFrame:
    """Assign ids from 1 to the ``raw_sales`` suppliers by name, city and country, nulls first."""
    key_columns = get_raw_key_columns(SUPPLIER)
    raw = open_source(spark, source).read(RAW_SALES)
    suppliers = raw.select(*key_columns).dropna(subset="supplier_name").distinct()
    return with_row_number(suppliers, key_columns, "supplier_id").select(
        "supplier_id", *key_columns
    )


def extend_surrogate_key(spark: SparkSession, source: Source) -> DataFrame:
    """Give each incoming store with a complete natural key its existing id or the next new one."""
    tables = open_source(spark, source)
    key_columns = get_raw_key_columns(STORE)
    incoming = tables.read(RAW_SALES).select(*key_columns).dropna().distinct()
    stores = materialize(
        lookup(incoming, build_site_index(tables, STORE).drop("matches"), *key_columns)
    )
    (max_id,) = tables.read(STORE.table).agg(F.max("store_id")).first()

    unmatched = stores.filter("store_id IS NULL").select(*key_columns)
    new_stores = with_row_number(unmatched, key_columns, "store_id", after=max_id or 0)
    existing_stores = stores.filter("store_id IS NOT NULL").withColumn(
        "is_new", F.lit(False)
    )
    return existing_stores.unionByName(new_stores.withColumn("is_new", F.lit(True)))


def _build_dimension(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    raw = open_source(spark, source).read(RAW_SALES)
    warehouse = open_target(spark, None)
    store_dimensions(raw, warehouse, table.ancestors, "trial")
    df = resolve_foreign_keys(all_members(raw, DIMENSIONS[table]), table, warehouse)
    parent_key_columns = [
        name for parent in table.parents for name in DIMENSIONS[parent].identity
    ]
    return warehouse.follow(df, *table.ancestors).select(
        *table.columns, *parent_key_columns
    )
