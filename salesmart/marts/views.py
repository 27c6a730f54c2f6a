"""Denormalized views of the fact table for ad hoc reporting, with one row per sale.

The views retain the fact table's ids, and filters on fact columns are pushed down to the scan.
"""

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators.lookup import LookupSpec, skew_aware_lookup
from salesmart.schema import warehouse as schema
from salesmart.schema.table import Table
from salesmart.scratch import materialize
from salesmart.session import run_concurrently
from salesmart.sources import Source, open_source


def _name_and_location_columns(prefix: str) -> tuple[str, ...]:
    return (
        f"name AS {prefix}_name",
        f"city_name AS {prefix}_city",
        f"country_name AS {prefix}_country",
    )


# Columns that the views expose from each dimension and its parent dimensions.
_VIEW_COLUMNS = {
    schema.DIM_PRODUCT: (
        "name AS product_name",
        "price AS product_price",
        "rating",
        "reviews",
        "product_category",
        "pet_category",
    ),
    schema.DIM_CUSTOMER: (
        "first_name AS customer_first_name",
        "last_name AS customer_last_name",
        "country_name AS customer_country",
        "pet_type_name AS customer_pet_type",
    ),
    schema.DIM_SELLER: (
        "last_name AS seller_last_name",
        "country_name AS seller_country",
    ),
    schema.DIM_STORE: _name_and_location_columns("store"),
    schema.DIM_SUPPLIER: _name_and_location_columns("supplier"),
}


def flatten_snowflake(spark: SparkSession, source: Source) -> DataFrame:
    """Return every sale with attributes from all nine dimensions in place of its foreign keys."""
    return _build_view(spark, source, *_VIEW_COLUMNS).drop(
        *(dimension.id for dimension in _VIEW_COLUMNS)
    )


def sales_product_view(spark: SparkSession, source: Source) -> DataFrame:
    """Return every sale with its product and that product's category."""
    return _build_view(spark, source, schema.DIM_PRODUCT)


def sales_customer_view(spark: SparkSession, source: Source) -> DataFrame:
    """Return every sale with its customer and that customer's country and pet type."""
    return _build_view(spark, source, schema.DIM_CUSTOMER)


def sales_store_view(spark: SparkSession, source: Source) -> DataFrame:
    """Return every sale with its store and that store's city and country."""
    return _build_view(spark, source, schema.DIM_STORE)


def sales_supplier_view(spark: SparkSession, source: Source) -> DataFrame:
    """Return every sale with its supplier and that supplier's city and country."""
    return _build_view(spark, source, schema.DIM_SUPPLIER)


def _build_view(spark: SparkSession, source: Source, *dimensions: Table) -> DataFrame:
    """Join the fact table to ``dimensions``, denormalizing each first so it needs only one join."""
    tables = open_source(spark, source)

    def build_lookup(dimension: Table) -> LookupSpec:
        dim_df = tables.read_named(dimension).selectExpr(
            dimension.id, *_VIEW_COLUMNS[dimension]
        )
        return materialize(dim_df), [dimension.id]

    lookups = run_concurrently(spark, build_lookup, dimensions)
    attribute_columns = [
        column for dim_df, _ in lookups for column in dim_df.columns[1:]
    ]
    sales = skew_aware_lookup(
        tables.read(schema.SALES_FACT), *lookups, deal_by="sale_id"
    )
    return sales.select(*schema.SALES_FACT.columns, *attribute_columns)
