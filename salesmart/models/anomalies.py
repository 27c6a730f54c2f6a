"""Detect sales whose amount or quantity is anomalous for their product and store.

All baselines are quantiles, which are robust to the outliers being detected. Each baseline is used
only if its sample size is large enough.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.lookup import skew_aware_lookup
from salesmart.schema.table import MONEY
from salesmart.schema.warehouse import DIM_PRODUCT, SALES_FACT
from salesmart.scratch import materialize
from salesmart.sources import Source, Tables, open_source

# Flag amounts that are off by both this factor and this many of the store's interquartile ranges.
AMOUNT_FACTOR = 3
AMOUNT_RANGES = 6

# Flag quantities above this multiple of the 90th percentile order size.
QUANTITY_FACTOR = 4

MIN_SALES_FOR_MEDIAN = 5
MIN_SALES_FOR_SPREAD = 20

_SALE_COLUMNS = (
    "sale_id",
    "sale_date",
    "product_id",
    "store_id",
    "quantity",
    "total_price",
)


def flag_unusual_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return anomalous sales with their expected amount and baseline order size.

    ``reasons`` lists 'amount' and 'quantity' for outliers, and 'sign' when the amount and quantity
    differ in sign, such as a charge for zero units. Ordinary returns are not flagged.
    """
    tables = open_source(spark, source)
    sales = tables.read(SALES_FACT).selectExpr(
        *_SALE_COLUMNS,
        "abs(bigint(quantity)) AS units",
        "ln(try_divide(double(total_price), quantity)) AS log_price",
    )
    product_baselines = _compute_product_baselines(sales, tables)
    enriched = skew_aware_lookup(sales, (product_baselines, ["product_id"]))
    enriched = materialize(
        enriched.withColumn("markup", F.expr("log_price - usual_log_price"))
    )
    scored = skew_aware_lookup(
        enriched, (_compute_store_baselines(enriched), ["store_id"])
    )

    store_markup = F.coalesce("store_markup", F.lit(0.0))
    tolerance = F.greatest(
        F.lit(math.log(AMOUNT_FACTOR)), AMOUNT_RANGES * F.col("store_range")
    )
    global_p90_units = product_baselines.agg(
        F.percentile_approx("own_order", 0.9)
    ).scalar()
    p90_units = F.coalesce(F.greatest("product_order", "store_order"), global_p90_units)
    reasons = F.concat_ws(
        ",",
        F.when(F.abs(F.col("markup") - store_markup) > tolerance, "amount"),
        F.when(F.col("units") > QUANTITY_FACTOR * F.col("large_order"), "quantity"),
        F.when(F.signum("total_price") != F.signum("quantity"), "sign"),
    )
    expected_total = F.col("quantity") * F.exp(F.col("usual_log_price") + store_markup)
    return (
        scored.withColumn("large_order", p90_units)
        .withColumns(
            {"expected_total": expected_total.try_cast(MONEY), "reasons": reasons}
        )
        .filter("reasons <> ''")
        .select(*_SALE_COLUMNS, "expected_total", "large_order", "reasons")
    )


def _compute_product_baselines(sales: DataFrame, tables: Tables) -> DataFrame:
    """Compute each product's median log unit price and 90th percentile order size.

    Products with too few sales fall back to the list price.
    """
    median = _approx_quantiles("log_price", 0.5)[0]
    p90_units = _approx_quantiles("units", 0.9)[0]
    product_stats = sales.groupBy("product_id").agg(
        _when_enough_rows("log_price", MIN_SALES_FOR_MEDIAN, median).alias("paid"),
        _when_enough_rows("units", MIN_SALES_FOR_SPREAD, p90_units).alias(
            "product_order"
        ),
        p90_units.alias("own_order"),
    )
    baselines = tables.follow(product_stats, DIM_PRODUCT).selectExpr(
        "product_id",
        "coalesce(paid, ln(price)) AS usual_log_price",
        "product_order",
        "own_order",
    )
    return materialize(baselines)


def _compute_store_baselines(sales: DataFrame) -> DataFrame:
    """Compute each store's median markup, markup IQR and 90th percentile order size."""
    quartiles = _approx_quantiles("markup", 0.25, 0.5, 0.75)
    baselines = sales.groupBy("store_id").agg(
        _when_enough_rows("markup", MIN_SALES_FOR_MEDIAN, quartiles[1]).alias(
            "store_markup"
        ),
        _when_enough_rows(
            "markup", MIN_SALES_FOR_SPREAD, quartiles[2] - quartiles[0]
        ).alias("store_range"),
        _when_enough_rows(
            "units", MIN_SALES_FOR_SPREAD, _approx_quantiles("units", 0.9)[0]
        ).alias("store_order"),
    )
    return materialize(baselines)


def _approx_quantiles(column: str, *probabilities: float) -> Column:
    return F.percentile_approx(column, list(probabilities), 200)


def _when_enough_rows(column: str, min_rows: int, statistic: Column) -> Column:
    return F.when(F.count(column) >= min_rows, statistic)
