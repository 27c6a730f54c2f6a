"""Data quality checks to run on a raw delivery before loading it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.measures import money_sum, money_sum_or_zero
from salesmart.functions.text import row_digest
from salesmart.operators.constraints import length_report, null_columns
from salesmart.operators.lookup import LookupSpec, skew_aware_lookup
from salesmart.operators.rows import union_all
from salesmart.plans.dimensions import (
    CUSTOMER,
    PRODUCT,
    SELLER,
    SITE_DIMENSIONS,
    Dimension,
    all_members,
)
from salesmart.plans.fact import get_raw_key_columns, build_site_index
from salesmart.plans.holding import find_missing_dimension_ids
from salesmart.schema.raw import RAW_SALES
from salesmart.schema.table import MONEY
from salesmart.scratch import materialize
from salesmart.session import run_concurrently
from salesmart.sources import Source, open_source

# Raw columns that map to a key or NOT NULL column in a dimension.
REQUIRED_COLUMNS = (
    "customer_country",
    "customer_pet_type",
    "seller_country",
    "sale_customer_id",
    "sale_seller_id",
    "sale_product_id",
    "store_city",
    "store_country",
    "supplier_city",
    "supplier_country",
)

# Dimensions whose ids come from the source data.
_ENTITIES = {"customer": CUSTOMER, "seller": SELLER, "product": PRODUCT}

# Attributes of those dimensions that reports use as grouping keys or measures.
_REPORTED_ATTRIBUTES = {
    CUSTOMER: ("country_name", "pet_type_name"),
    SELLER: ("country_name",),
    PRODUCT: ("product_category", "pet_category", "price", "rating"),
}


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Return raw rows with nulls in columns the dimensions require, listing the null columns."""
    raw = open_source(spark, source).read(RAW_SALES)
    invalid_rows = raw.filter(
        " OR ".join(f"{column} IS NULL" for column in REQUIRED_COLUMNS)
    )
    null_column_names = null_columns(REQUIRED_COLUMNS).alias("null_columns")
    return invalid_rows.select("id", "sale_date", "sale_total_price", null_column_names)


def check_varchar_length(spark: SparkSession, source: Source) -> DataFrame:
    """Check each raw string column against its declared length, measured in code points."""
    return length_report(open_source(spark, source).read(RAW_SALES), RAW_SALES)


def check_foreign_key(spark: SparkSession, source: Source) -> DataFrame:
    """Find customer, seller and product ids in the delivery that are missing from the warehouse."""
    tables = open_source(spark, source)
    return find_missing_dimension_ids(tables.read(RAW_SALES), tables)


def check_row_parity(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether a plain join to stores and suppliers would fan out rows and inflate revenue.

    The fan-out is derived from match counts, without running the join itself.
    """
    tables = open_source(spark, source)

    def build_duplicate_lookup(dimension: Dimension) -> LookupSpec:
        duplicates = build_site_index(tables, dimension).filter("matches > 1")
        counts = duplicates.selectExpr(
            *get_raw_key_columns(dimension), f"matches AS in_{dimension.table.name}"
        )
        return materialize(counts), get_raw_key_columns(dimension)

    lookups = run_concurrently(spark, build_duplicate_lookup, SITE_DIMENSIONS)
    raw = tables.read(RAW_SALES).select(
        "sale_total_price", *(c for _, join_keys in lookups for c in join_keys)
    )
    fan_out = F.expr("coalesce(in_dim_store, 1) * coalesce(in_dim_supplier, 1)")
    totals = skew_aware_lookup(raw, *lookups).agg(
        F.count("*").alias("raw_rows"),
        F.coalesce(F.sum(fan_out), F.lit(0)).alias("joined_rows"),
        F.count_if(fan_out > 1).alias("fanned_rows"),
        money_sum("sale_total_price").alias("raw_revenue"),
        money_sum(F.col("sale_total_price") * fan_out).alias("joined_revenue"),
    )
    return totals.withColumn("passed", F.expr("joined_rows = raw_rows"))


def report_entity_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Report customers, sellers and products that have conflicting versions in the delivery.

    ``top_versions`` counts the versions tied on the maximum email or product name. If it exceeds
    1, the remaining attributes break the tie.
    """
    raw = open_source(spark, source).read(RAW_SALES)
    versions = union_all(
        dimension.mentions(raw)
        .groupBy(*dimension.identity, *dimension.precedence)
        .count()
        .selectExpr(
            f"'{entity}' AS entity",
            f"{dimension.table.id} AS entity_id",
            f"{dimension.precedence[0]} AS ranked_by",
            "count AS row_count",
        )
        for entity, dimension in _ENTITIES.items()
    )
    tie_counts = versions.groupBy("entity", "entity_id", "ranked_by").agg(
        F.sum("row_count").alias("row_count"), F.count("*").alias("tied")
    )
    entities = tie_counts.groupBy("entity", "entity_id").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("tied").alias("versions"),
        F.max(F.struct("ranked_by", "tied"))["tied"].alias("top_versions"),
    )
    return entities.filter("versions > 1")


def report_overridden_details(spark: SparkSession, source: Source) -> DataFrame:
    """Report sales whose country, category, price or rating will be overridden by a dimension.

    A dimension keeps one version of each member and applies it to all of that member's sales.
    For each raw column, returns the count and revenue of rows that differ from that version.
    """
    raw = open_source(spark, source).read(RAW_SALES)

    def find_overrides(dimension: Dimension) -> DataFrame:
        (column_map,) = dimension.origins
        key = dimension.table.id
        attributes = _REPORTED_ATTRIBUTES[dimension]
        members = all_members(raw, dimension).select(
            key, F.struct(*attributes).alias("kept")
        )
        source_exprs = [
            f"{column_map[column]} AS {column}" for column in (key, *attributes)
        ]
        sales = raw.selectExpr(*source_exprs, "sale_total_price").dropna(subset=key)
        mismatch_exprs = [
            f"if({name} <=> kept.{name}, NULL, '{column_map[name]}')"
            for name in attributes
        ]
        return skew_aware_lookup(sales, (materialize(members), [key])).selectExpr(
            f"explode(array({', '.join(mismatch_exprs)})) AS column_name",
            "sale_total_price",
        )

    overrides = union_all(run_concurrently(spark, find_overrides, _REPORTED_ATTRIBUTES))
    return (
        overrides.dropna(subset="column_name")
        .groupBy("column_name")
        .agg(
            F.count("*").alias("overridden_rows"),
            money_sum_or_zero("sale_total_price").alias("overridden_revenue"),
        )
    )


def report_repeated_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicate raw rows and the excess revenue they add."""
    report_cols = (
        "id",
        "sale_date",
        "sale_customer_id",
        "sale_product_id",
        "sale_total_price",
    )
    raw = open_source(spark, source).read(RAW_SALES)
    hashed = raw.select(*report_cols, row_digest(RAW_SALES.columns).alias("digest"))
    counts = hashed.groupBy(*hashed.columns).agg(F.count("*").alias("copies"))
    excess_revenue = (
        F.expr("sale_total_price * (copies - 1)").cast(MONEY).alias("excess_revenue")
    )
    return counts.filter("copies > 1").select(*report_cols, "copies", excess_revenue)
