"""Streaming jobs that keep marts up to date.

Per-key state lives in the state store, and each batch is partially aggregated per task before it
gets there. The marts are small, so they are rewritten in full after each batch.
"""

import math

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.measures import mean_amount
from salesmart.functions.periods import year_and_month
from salesmart.marts.summary import aggregate_sales, summarize
from salesmart.operators.lookup import lookup_few
from salesmart.operators.ordering import top_rows
from salesmart.operators.rows import create_literal_df
from salesmart.operators.versions import deduplicate_by_precedence
from salesmart.plans.fact import select_direct_fact_columns
from salesmart.schema import marts as schema
from salesmart.schema.raw import RAW_SALES
from salesmart.schema.table import Table
from salesmart.schema.warehouse import (
    DIM_COUNTRY,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    SALES_FACT,
)
from salesmart.scratch import materialize
from salesmart.sources import Folder, Source, Target, open_folder, open_target
from salesmart.streaming.runner import (
    AVAILABLE_NOW,
    StreamSource,
    TriggerConfig,
    deduplicate_stream,
    run_stream,
)


def stream_monthly_trends(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update monthly revenue, sales and average order value as raw sales arrive."""
    target_folder = open_target(spark, target)
    table = schema.MONTHLY_TRENDS

    def aggregate_by_month(raw_df: DataFrame) -> DataFrame:
        return aggregate_sales(select_direct_fact_columns(raw_df), *year_and_month())

    def write_batch(monthly_df: DataFrame, _label: str) -> None:
        avg_order_value = mean_amount("total_revenue", "priced_cnt")
        target_folder.overwrite(
            table, monthly_df.withColumn("avg_order_value", avg_order_value)
        )

    stream_source = StreamSource(
        open_folder(spark, source), RAW_SALES, aggregate_by_month
    )
    run_stream(stream_source, target_folder, table.name, write_batch, pace, "complete")
    return _read_or_empty(target_folder, table)


def stream_top_products(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update the ten best-selling products as fact rows arrive.

    Each batch compares only its changed products with the current top ten. Totals for all products
    are read at startup, and when product returns lower the cutoff for the top ten.
    """
    source_folder = open_folder(spark, source)
    target_folder = open_target(spark, target)
    table = schema.PRODUCT_TOP_10_SOLD
    totals_table = schema.PRODUCT_STANDINGS
    names_df = (
        summarize(spark, source_folder)
        .details(DIM_PRODUCT)
        .select("product_id", "product_name")
    )
    current_top: list[Row] = []

    def get_latest_totals(df: DataFrame) -> DataFrame:
        return deduplicate_by_precedence(
            df, totals_table.key, ["orders_cnt", *table.columns[2:]]
        )

    def collect_top_products(df: DataFrame) -> list[Row]:
        top_df = top_rows(get_latest_totals(df), 10, "total_quantity", "product_id")
        return top_df.select(*totals_table.columns).collect()

    def to_df(rows: list[Row]) -> DataFrame:
        return create_literal_df(spark, rows, totals_table.schema.toDDL())

    def write_batch(batch_df: DataFrame, label: str) -> None:
        changed_df = target_folder.append(totals_table, materialize(batch_df), label)
        new_top = (
            collect_top_products(changed_df.union(to_df(current_top)))
            if current_top
            else []
        )
        if not new_top or _product_rank_key(new_top[-1]) < _product_rank_key(
            current_top[-1]
        ):
            if len(target_folder.current_loads(totals_table)) > 1:
                target_folder.replace(
                    totals_table,
                    get_latest_totals(target_folder.read(totals_table)),
                    "merged",
                )
            new_top = collect_top_products(target_folder.read(totals_table))
        if new_top != current_top:
            target_folder.overwrite(
                table, lookup_few(to_df(new_top), names_df, "product_id")
            )
            current_top[:] = new_top

    stream_source = StreamSource(
        source_folder, SALES_FACT, lambda df: aggregate_sales(df, "product_id")
    )
    run_stream(stream_source, target_folder, table.name, write_batch, pace, "update")
    return _read_or_empty(target_folder, table)


def stream_customers_by_country(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update the exact count of distinct buyers per country as sales arrive.

    Each batch adds only its first-time buyers to the stored counts.
    """
    source_folder = open_folder(spark, source)
    target_folder = open_target(spark, target)
    table = schema.BUYERS_BY_COUNTRY
    customers_df = source_folder.read(DIM_CUSTOMER).select("customer_id", "country_id")

    def write_batch(batch_df: DataFrame, label: str) -> None:
        new_buyers_df = materialize(batch_df)
        if target_folder.has_load(table, label):
            return
        enriched_df = source_folder.follow(
            lookup_few(new_buyers_df, customers_df, "customer_id"), DIM_COUNTRY
        )
        increments_df = enriched_df.selectExpr(
            "country_name", "int(customer_id IS NOT NULL) AS customers_cnt"
        )
        by_country = (
            target_folder.read(table).unionByName(increments_df).groupBy("country_name")
        )
        target_folder.replace(
            table, by_country.agg(F.sum("customers_cnt").alias("customers_cnt")), label
        )

    target_folder.create(table)
    stream_source = StreamSource(
        source_folder,
        SALES_FACT,
        lambda df: deduplicate_stream(df[["customer_id"]], "customer_id"),
    )
    run_stream(stream_source, target_folder, table.name, write_batch, pace, "update")
    return target_folder.read(table)


def _product_rank_key(product: Row) -> tuple:
    """Return a sort key that is greater for higher-ranked products."""
    quantity = -math.inf if product.total_quantity is None else product.total_quantity
    return quantity, math.inf if product.product_id is None else -product.product_id


def _read_or_empty(folder: Folder, table: Table) -> DataFrame:
    if not folder.exists(table):
        folder.overwrite(table, folder.spark.createDataFrame([], table.schema).limit(0))
    return folder.read(table)
