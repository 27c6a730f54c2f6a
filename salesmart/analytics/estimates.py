"""Approximate metrics that use mergeable sketches to avoid shuffling the whole fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.periods import year_and_month
from salesmart.operators.frequency import find_frequent_values
from salesmart.operators.lookup import skew_aware_lookup
from salesmart.schema.warehouse import DIM_COUNTRY, DIM_CUSTOMER, SALES_FACT
from salesmart.sources import Source, open_source

# 2^15 buckets give a standard error under 0.6%, so the 5% tolerance exceeds eight standard errors.
HLL_LG_CONFIG_K = 15

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Midpoint between the 1% share that must be reported and the 0.5% share that must not be.
FREQUENT_KEY_MIN_SHARE = 0.0075


def approx_customers_by_country(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct purchasing customers per country, monthly and all-time, to within 5%.

    The all-time row has a null year and month and is computed by merging the monthly sketches.
    """
    tables = open_source(spark, source)
    sales = tables.read(SALES_FACT).select("customer_id", "sale_date").dropna()
    customers = tables.read(DIM_CUSTOMER).select("customer_id", "country_id")
    monthly_sketches = (
        skew_aware_lookup(sales, (customers, ["customer_id"]))
        .groupBy("country_id", *year_and_month())
        .agg(
            F.count("*").alias("orders_cnt"),
            F.hll_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("customers"),
        )
    )
    keys = ["country_name", "year", "month"]
    grouped = tables.follow(monthly_sketches, DIM_COUNTRY).groupingSets(
        [keys, ["country_name"]], *keys
    )
    return grouped.agg(
        F.sum("orders_cnt").alias("orders_cnt"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers_est"),
    )


def approx_check_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the monthly p50, p90 and p99 of order value, which are robust to outliers."""
    priced_sales = (
        open_source(spark, source).read(SALES_FACT).filter("total_price IS NOT NULL")
    )
    monthly_quantiles = priced_sales.groupBy(*year_and_month()).agg(
        F.count("*").alias("priced_cnt"),
        F.percentile_approx("total_price", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
            "p"
        ),
    )
    return monthly_quantiles.selectExpr(
        "year", "month", "priced_cnt", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99"
    )


def approx_frequent_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find foreign key values that occur in about 1% or more of fact rows, in a single scan."""
    sales = open_source(spark, source).read(SALES_FACT)
    foreign_keys = {parent.id: F.col(parent.id) for parent in SALES_FACT.parents}
    frequent_keys = find_frequent_values(
        sales, foreign_keys, FREQUENT_KEY_MIN_SHARE
    ).filter("value IS NOT NULL")
    return frequent_keys.selectExpr(
        "column_name", "value AS key_id", "rows_est", "total_rows"
    )
