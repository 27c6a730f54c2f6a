"""Integrity and reconciliation checks for a stored warehouse and its marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.measures import money_sum_or_zero
from salesmart.functions.periods import year_and_month
from salesmart.marts.catalog import MARTS, Mart
from salesmart.marts.summary import LazySalesSummary, compute_totals_in_one_scan
from salesmart.operators.constraints import find_duplicate_keys, foreign_key_report
from salesmart.operators.lookup import skew_aware_lookup
from salesmart.operators.ordering import with_preceding_max
from salesmart.operators.rows import union_all
from salesmart.schema import marts
from salesmart.schema.warehouse import DIM_STORE, DIM_SUPPLIER, SALES_FACT, WAREHOUSE
from salesmart.sources import Source, open_source

# Natural keys by table, whether or not the table declares a unique constraint.
NATURAL_KEYS = {
    **{table: table.unique for table in WAREHOUSE if table.unique},
    DIM_STORE: ("name", "city_id"),
    DIM_SUPPLIER: ("name", "city_id"),
}

# Marts whose rows sum to total revenue.
ADDITIVE_MARTS = (
    marts.PRODUCT_REVENUE_BY_CATEGORY,
    marts.TIME_MONTHLY_YEARLY_TRENDS,
    marts.TIME_REVENUE_BY_YEAR,
    marts.STORE_SALES_BY_CITY_COUNTRY,
    marts.SUPPLIER_SALES_BY_COUNTRY,
)
_ADDITIVE_TOTALS = (
    marts.SALES_BY_PRODUCT,
    marts.SALES_BY_MONTH,
    marts.SALES_BY_STORE,
    marts.SALES_BY_SUPPLIER,
)


def check_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate natural keys in the dimensions, with the first and last id for each."""
    tables = open_source(spark, source)
    checks = [(table, tables.read(table), key) for table, key in NATURAL_KEYS.items()]
    return find_duplicate_keys(checks).select(
        "table_name", "first_id", "last_id", "row_count"
    )


def audit_warehouse_links(spark: SparkSession, source: Source) -> DataFrame:
    """Report nulls, orphans and unreferenced dimension rows for all twelve foreign keys."""
    tables = open_source(spark, source)
    table_dfs = {table: tables.read(table) for table in WAREHOUSE}
    return foreign_key_report(table_dfs, table_dfs)


def reconcile_mart_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each additive mart with the fact table and report its revenue under null keys."""
    tables = open_source(spark, source)
    summary = LazySalesSummary(
        tables, compute_totals_in_one_scan(tables.read(SALES_FACT), *_ADDITIVE_TOTALS)
    )

    def aggregate_mart(mart: Mart) -> DataFrame:
        has_null_key = F.expr(" OR ".join(f"{key} IS NULL" for key in mart.table.key))
        return mart.compute(spark, summary).agg(
            F.lit(mart.table.name).alias("mart"),
            F.count("*").alias("mart_rows"),
            money_sum_or_zero("total_revenue").alias("mart_revenue"),
            money_sum_or_zero(F.when(has_null_key, F.col("total_revenue"))).alias(
                "unknown_revenue"
            ),
        )

    fact_revenue = (
        tables.read(SALES_FACT).agg(money_sum_or_zero("total_price")).scalar()
    )
    return (
        union_all(
            aggregate_mart(mart) for mart in MARTS if mart.table in ADDITIVE_MARTS
        )
        .withColumn("fact_revenue", fact_revenue)
        .withColumn("balanced", F.expr("mart_revenue = fact_revenue"))
    )


def report_late_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Report late-arriving sales per month, to help size the refresh lookback window.

    A sale is late if it arrived after a sale with a later date. Lateness is derived from daily
    aggregates, which avoids sorting or shuffling the fact table.
    """
    sales = open_source(spark, source).read(SALES_FACT).filter("sale_date IS NOT NULL")
    is_late = F.expr(
        "longest_delay > 0 AND (overtaken_at IS NULL OR sale_id > overtaken_at)"
    )
    sales_with_stats = skew_aware_lookup(
        sales, (_daily_arrival_stats(sales), ["sale_date"])
    )
    return sales_with_stats.groupBy(*year_and_month()).agg(
        F.count("*").alias("orders_cnt"),
        F.count_if(is_late).alias("late_cnt"),
        money_sum_or_zero(F.when(is_late, F.col("total_price"))).alias("late_revenue"),
        F.max("longest_delay").alias("max_days_late"),
    )


def _daily_arrival_stats(sales: DataFrame) -> DataFrame:
    """Compute ``longest_delay`` and ``overtaken_at`` for each sale date.

    If a date was ever the high-water mark, ``overtaken_at`` is the id of the sale that moved the
    mark past it. Only a date's first sale can advance the mark, and its last has the longest delay.
    """
    boundary_ids = F.array_distinct(F.array(F.min("sale_id"), F.max("sale_id"))).alias(
        "ends"
    )
    daily_bounds = sales.groupBy("sale_date").agg(boundary_ids)
    arrivals = daily_bounds.select("sale_date", F.explode("ends").alias("sale_id"))
    arrivals = with_preceding_max(arrivals, ["sale_id"], "sale_date", "latest")

    delays = arrivals.selectExpr(
        "sale_date", "greatest(datediff(latest, sale_date), 0) AS delay"
    )
    watermark_advances = arrivals.filter("sale_date > latest").selectExpr(
        "latest AS sale_date", "sale_id"
    )
    return (
        delays.unionByName(watermark_advances, allowMissingColumns=True)
        .groupBy("sale_date")
        .agg(
            F.max("delay").alias("longest_delay"),
            F.min("sale_id").alias("overtaken_at"),
        )
    )
