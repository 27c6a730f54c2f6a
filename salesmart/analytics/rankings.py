"""Product and seller rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.measures import (
    average_order_value,
    money_sum,
    money_sum_or_zero,
    share,
)
from salesmart.marts.summary import MartSource, aggregate_sales, summarize
from salesmart.operators.lookup import lookup
from salesmart.operators.ordering import (
    descending_order,
    rank_in_group,
    with_running_total,
    top_rows_per_group,
)
from salesmart.schema.table import MONEY
from salesmart.schema.warehouse import DIM_CATEGORY, DIM_PRODUCT, DIM_SELLER, SALES_FACT
from salesmart.scratch import materialize
from salesmart.sources import Source, open_source


def top_products_per_category(
    spark: SparkSession, source: MartSource, places: int = 10
) -> DataFrame:
    """Return the top products by quantity sold for each product category and pet category."""
    category_cols = ["product_category", "pet_category"]
    products = summarize(spark, source).follow(DIM_PRODUCT, DIM_CATEGORY)
    return top_rows_per_group(
        products, places, category_cols, "total_quantity", "product_id"
    ).select(
        *category_cols,
        "place",
        "product_id",
        "product_name",
        "total_quantity",
        "total_revenue"
    )


def seller_sales_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize orders, customers and revenue per seller, ranked by revenue within each country."""
    tables = open_source(spark, source)
    per_customer = aggregate_sales(tables.read(SALES_FACT), "seller_id", "customer_id")
    totals = per_customer.groupBy("seller_id").agg(
        F.sum("orders_cnt").alias("orders_cnt"),
        F.count("customer_id").alias("customers_cnt"),
        money_sum("total_revenue").alias("total_revenue"),
    )
    sellers = tables.read_named(DIM_SELLER).select("seller_id", "country_name")
    summary = (
        lookup(sellers, totals, "seller_id")
        .fillna(0, ["orders_cnt", "customers_cnt"])
        .withColumn("avg_check", average_order_value("total_revenue", "orders_cnt"))
    )
    return rank_in_group(
        summary, "country_name", "total_revenue", "seller_id", "country_rank"
    )


def product_revenue_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all sold products by revenue, with a cumulative revenue share for Pareto analysis."""
    sales = open_source(spark, source).read(SALES_FACT).filter("product_id IS NOT NULL")
    revenue = money_sum_or_zero("total_price").alias("total_revenue")
    products = materialize(sales.groupBy("product_id").agg(revenue))
    sort_order = descending_order("total_revenue", "product_id")
    grand_total = products.agg(F.sum("total_revenue")).scalar()
    return with_running_total(products, sort_order, "total_revenue", "running").select(
        "product_id",
        "total_revenue",
        "place",
        F.col("running").cast(MONEY).alias("running_revenue"),
        share(F.col("running"), grand_total).alias("running_share"),
    )
