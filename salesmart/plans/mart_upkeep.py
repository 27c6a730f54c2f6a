"""Refresh individual marts between full rebuilds and conform them to their target schemas."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.errors import NullsNotAllowedError
from salesmart.functions.measures import average_order_value, mean_amount, money_sum
from salesmart.functions.periods import year_and_month
from salesmart.marts.products import product_rating_reviews
from salesmart.marts.summary import aggregate_sales
from salesmart.operators.conform import NullPolicy, conform
from salesmart.operators.rows import union_all
from salesmart.plans.fact import select_direct_fact_columns, get_pending_delivery
from salesmart.plans.reporting import store_mart
from salesmart.schema.marts import (
    MONTHLY_SALES,
    PERIOD_AVG_CHECK,
    PRODUCT_RATING_REVIEWS,
)
from salesmart.schema.raw import RAW_SALES
from salesmart.schema.warehouse import SALES_FACT
from salesmart.scratch import materialize
from salesmart.sources import Source, Target, open_source, open_target

log = logging.getLogger(__name__)


def refresh_monthly_mart(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    delivery: str | None = None,
) -> DataFrame:
    """Idempotently merge a delivery into the stored monthly mart, and return the mart.

    The fact table is read only to initialise the mart. Later refreshes use the mart's own sums and
    counts, even for late-arriving sales of any age. ``refreshed`` flags the affected months.
    """
    tables = open_source(spark, source)
    marts = open_target(spark, target)
    if not marts.exists(MONTHLY_SALES):
        marts.replace(
            MONTHLY_SALES,
            _aggregate_monthly_totals(
                _months(tables.read(SALES_FACT), refreshed=False)
            ),
        )

    raw, label = get_pending_delivery(tables, marts, MONTHLY_SALES, delivery)
    if not marts.has_load(MONTHLY_SALES, label):
        existing_df = marts.read(MONTHLY_SALES).withColumn("refreshed", F.lit(False))
        incoming_df = _months(select_direct_fact_columns(raw), refreshed=True)
        combined_df = existing_df.unionByName(incoming_df, allowMissingColumns=True)
        marts.replace(MONTHLY_SALES, _aggregate_monthly_totals(combined_df), label)
    return marts.read(MONTHLY_SALES).drop("priced_cnt")


def overwrite_mart(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Overwrite the mart of average order value per customer with the delivery's period.

    A missing mart is first initialised from the fact table; the overwrite replaces all its rows.
    """
    tables = open_source(spark, source)
    marts = open_target(spark, target)

    def write_period(sales: DataFrame) -> None:
        avg_order_value = average_order_value("total_revenue", "orders_cnt").alias(
            "avg_check"
        )
        customer_averages = aggregate_sales(sales, "customer_id").select(
            "customer_id", avg_order_value
        )
        store_mart(marts, PERIOD_AVG_CHECK, customer_averages)

    if not marts.exists(PERIOD_AVG_CHECK):
        write_period(tables.read(SALES_FACT))
    write_period(select_direct_fact_columns(tables.read(RAW_SALES)))
    return marts.read(PERIOD_AVG_CHECK)


def conform_to_sink(spark: SparkSession, source: Source) -> DataFrame:
    """Preview the rating mart under each null policy, to help choose a policy for a target."""
    mart = materialize(product_rating_reviews(spark, source))
    policy_results = []
    for policy in NullPolicy:
        try:
            conformed_df = conform(mart, PRODUCT_RATING_REVIEWS, policy)
        except NullsNotAllowedError as error:
            log.warning("policy '%s' delivers nothing: %s", policy.value, error)
        else:
            policy_results.append(
                conformed_df.select(F.lit(policy.value).alias("policy"), "*")
            )
    return union_all(policy_results)


def _months(sales: DataFrame, refreshed: bool) -> DataFrame:
    return aggregate_sales(sales, *year_and_month()).withColumn(
        "refreshed", F.lit(refreshed)
    )


def _aggregate_monthly_totals(monthly_sales: DataFrame) -> DataFrame:
    totals = monthly_sales.groupBy("year", "month").agg(
        money_sum("total_revenue").alias("total_revenue"),
        F.sum("orders_cnt").alias("orders_cnt"),
        F.sum("priced_cnt").alias("priced_cnt"),
        F.bool_or("refreshed").alias("refreshed"),
    )
    avg_order_value = mean_amount("total_revenue", "priced_cnt")
    return totals.withColumn("avg_order_value", avg_order_value).sortWithinPartitions(
        *MONTHLY_SALES.key
    )
