"""Sales and price trends over time.

All window functions run on daily or monthly aggregates, so window partition size is bounded by
the date range regardless of how many sales a store, product or customer has.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.measures import average_order_value, money_sum
from salesmart.functions.periods import month_number, split_month_number
from salesmart.marts.summary import aggregate_sales
from salesmart.operators.lookup import skew_aware_lookup
from salesmart.schema.raw import RAW_SALES
from salesmart.schema.table import MONEY
from salesmart.schema.warehouse import DIM_CATEGORY, DIM_PRODUCT, SALES_FACT
from salesmart.sources import Source, Tables, open_source

TRAILING_DAYS = 30


def category_months(tables: Tables) -> DataFrame:
    """Compute ``total_revenue`` of dated sales per ``product_category`` and ``month_number``."""
    dated_sales = tables.read(SALES_FACT).filter("sale_date IS NOT NULL")
    sales = dated_sales.select(
        "product_id", month_number().alias("month_number"), "total_price"
    )
    products = tables.read(DIM_PRODUCT).select("product_id", "category_id")
    sales = skew_aware_lookup(sales, (products, ["product_id"]))
    revenue = money_sum("total_price").alias("revenue")
    totals = sales.groupBy("category_id", "month_number").agg(revenue)
    grouped = tables.follow(totals, DIM_CATEGORY).groupBy(
        "product_category", "month_number"
    )
    return grouped.agg(money_sum("revenue").alias("total_revenue"))


def monthly_revenue_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly revenue per category, with MoM and YoY changes and the year-to-date total."""
    category_window = Window.partitionBy("product_category").orderBy("month_number")
    ytd_window = Window.partitionBy("product_category", "year").orderBy("month_number")

    def change_since(months_ago: int) -> Column:
        prior_revenue = F.max("total_revenue").over(
            category_window.rangeBetween(-months_ago, -months_ago)
        )
        return (F.col("total_revenue") - prior_revenue).cast(MONEY)

    monthly_revenue = category_months(open_source(spark, source))
    return monthly_revenue.select(
        "*", *split_month_number(F.col("month_number"))
    ).select(
        "product_category",
        "year",
        "month",
        "total_revenue",
        change_since(1).alias("month_change"),
        change_since(12).alias("year_change"),
        money_sum("total_revenue", ytd_window).alias("ytd_revenue"),
    )


def store_rolling_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily revenue per store, with rolling 30-day revenue and average order value."""
    sales = open_source(spark, source).read(SALES_FACT).filter("sale_date IS NOT NULL")
    rolling_window = Window.partitionBy("store_id").orderBy(F.unix_date("sale_date"))
    rolling_window = rolling_window.rangeBetween(1 - TRAILING_DAYS, Window.currentRow)
    totals = aggregate_sales(sales, "store_id", "sale_date").select(
        "store_id",
        "sale_date",
        F.col("total_revenue").alias("day_revenue"),
        money_sum("total_revenue", rolling_window).alias("revenue_30d"),
        F.sum("orders_cnt").over(rolling_window).alias("orders_30d"),
    )
    return totals.withColumn(
        "avg_check_30d", average_order_value("revenue_30d", "orders_30d")
    )


def customer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly active customers and revenue for each first-purchase-month cohort."""
    sales = (
        open_source(spark, source)
        .read(SALES_FACT)
        .dropna(subset=["customer_id", "sale_date"])
    )
    activity = aggregate_sales(
        sales, "customer_id", F.trunc("sale_date", "month").alias("month")
    )
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    months_since = month_number("month") - month_number("cohort_month")
    cohorts = (
        activity.withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            F.count("*").alias("customers_cnt"),
            money_sum("total_revenue").alias("total_revenue"),
        )
    )
    # Every customer is active in their first month, so the maximum count is the cohort size.
    size = (
        F.max("customers_cnt")
        .over(Window.partitionBy("cohort_month"))
        .alias("cohort_size")
    )
    return cohorts.select(
        "cohort_month", "months_since", "customers_cnt", size, "total_revenue"
    )


def product_price_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build an SCD Type 2 history of list prices, which the product dimension does not retain.

    Uses the maximum price per day. ``valid_to`` is exclusive and equals the next ``valid_from``.
    """
    raw = open_source(spark, source).read(RAW_SALES)
    daily_prices = (
        raw.dropna(subset=["sale_product_id", "sale_date", "product_price"])
        .groupBy(F.col("sale_product_id").alias("product_id"), "sale_date")
        .agg(F.max("product_price").alias("price"), F.count("*").alias("orders_cnt"))
    )
    product_window = Window.partitionBy("product_id").orderBy("sale_date")
    periods = (
        daily_prices.withColumn(
            "changed", F.col("price") != F.lag("price").over(product_window)
        )
        .withColumn("period", F.count_if("changed").over(product_window))
        .groupBy("product_id", "period", "price")
        .agg(
            F.min("sale_date").alias("valid_from"),
            F.sum("orders_cnt").alias("orders_cnt"),
        )
    )
    next_start = F.lead("valid_from").over(
        Window.partitionBy("product_id").orderBy("period")
    )
    return periods.select(
        "product_id", "valid_from", next_start.alias("valid_to"), "price", "orders_cnt"
    )
