"""Multi-dimensional sales breakdowns."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.id_sets import id_block, id_set
from salesmart.functions.measures import money_sum, share
from salesmart.marts.summary import aggregate_sales
from salesmart.operators.cooccurrence import find_cooccurring_pairs
from salesmart.operators.lookup import LookupSpec, lookup, skew_aware_lookup
from salesmart.schema import warehouse as schema
from salesmart.schema.table import Table
from salesmart.scratch import materialize
from salesmart.session import shuffle_partitions
from salesmart.sources import Source, open_source

# Maps each dimension of the revenue cube to its subtotal flag column.
_CUBE_AXES = {
    "year": "all_years",
    "country_name": "all_countries",
    "product_category": "all_categories",
}


def revenue_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Build a cube of revenue, orders and distinct customers by year, store country and category.

    The ``all_`` flags distinguish subtotal nulls from unknown values.
    """
    tables = open_source(spark, source)
    sales = tables.read(schema.SALES_FACT).selectExpr(
        "year(sale_date) AS year",
        "store_id",
        "product_id",
        "customer_id",
        "total_price",
    )
    sales = skew_aware_lookup(
        sales,
        (tables.read(schema.DIM_STORE).select("store_id", "city_id"), ["store_id"]),
        (
            tables.read(schema.DIM_PRODUCT).select("product_id", "category_id"),
            ["product_id"],
        ),
    )
    sales = tables.follow(
        sales, schema.DIM_CITY, schema.DIM_COUNTRY, schema.DIM_CATEGORY
    )

    # Store customer ids as bitmaps so they can be rolled up into subtotals along with the sums.
    cells = sales.groupBy(*_CUBE_AXES, id_block("customer_id")).agg(
        money_sum("total_price").alias("total_revenue"),
        F.count("*").alias("orders_cnt"),
        id_set("customer_id").alias("customers"),
    )
    sum_exprs = [
        money_sum("total_revenue").alias("total_revenue"),
        F.sum("orders_cnt").alias("orders_cnt"),
    ]
    # Partition by block so its subtotals need no further shuffle. At this point a block has at
    # most one row per cell, regardless of sales volume. Each task holds both the partial and the
    # final aggregates, so use twice the usual number of partitions.
    cells = cells.repartition(2 * shuffle_partitions(spark), "block")
    block_totals = (
        _expand_grouping_sets(cells)
        .groupBy(*_CUBE_AXES, *_CUBE_AXES.values(), "block")
        .agg(*sum_exprs, F.bit_count(F.bit_or("customers")).alias("customers_cnt"))
    )
    customer_count = F.sum("customers_cnt").alias("customers_cnt")
    return block_totals.groupBy(*_CUBE_AXES, *_CUBE_AXES.values()).agg(
        *sum_exprs, customer_count
    )


def _expand_grouping_sets(cells: DataFrame) -> DataFrame:
    """Replicate each cell per grouping set, nulling and flagging the rolled-up dimensions.

    Native grouping sets produce the same rows, but Spark loses track of their partitioning.
    """
    for dimension, flag_column in _CUBE_AXES.items():
        cells = cells.withColumn(flag_column, F.explode(F.lit([False, True])))
        cells = cells.withColumn(
            dimension, F.when(~F.col(flag_column), F.col(dimension))
        )
    return cells


def pet_type_category_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate revenue by the customer's pet type and the product's pet category."""
    tables = open_source(spark, source)
    sales = skew_aware_lookup(
        tables.read(schema.SALES_FACT).select(
            "customer_id", "product_id", "total_price"
        ),
        (
            tables.read(schema.DIM_PRODUCT).select("product_id", "category_id"),
            ["product_id"],
        ),
    )
    sales = tables.follow(sales, schema.DIM_CATEGORY)
    total_spent = money_sum("total_price").alias("spent")
    customer_spend = sales.groupBy("customer_id", "pet_category").agg(total_spent)
    totals = (
        tables.follow(customer_spend, schema.DIM_CUSTOMER, schema.DIM_PET_TYPE)
        .groupBy("pet_type_name", "pet_category")
        .agg(
            money_sum("spent").alias("total_revenue"),
            F.count("customer_id").alias("customers_cnt"),
        )
    )
    pet_type_revenue = F.sum("total_revenue").over(Window.partitionBy("pet_type_name"))
    return totals.withColumn(
        "revenue_share", share(F.col("total_revenue"), pet_type_revenue)
    )


def products_bought_together(spark: SparkSession, source: Source) -> DataFrame:
    """Find product pairs that co-occur in at least two baskets and compute their lift.

    A basket is keyed by customer, store and date. Lift above 1 means more often than by chance.
    """
    sales = open_source(spark, source).read(schema.SALES_FACT)
    return find_cooccurring_pairs(
        sales, ["customer_id", "store_id", "sale_date"], "product_id"
    ).selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "baskets_both",
        "baskets_a",
        "baskets_b",
        "double(baskets_both) * baskets_all / (double(baskets_a) * baskets_b) AS lift",
    )


def product_sales_by_store(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales by store and product, with each pair's share of store and product revenue."""
    tables = open_source(spark, source)
    pair_totals = materialize(
        aggregate_sales(tables.read(schema.SALES_FACT), "store_id", "product_id")
    )

    def build_lookup(dimension: Table, entity: str) -> LookupSpec:
        names = tables.read(dimension).selectExpr(
            dimension.id, f"name AS {entity}_name"
        )
        revenue = money_sum("total_revenue").alias(f"{entity}_revenue")
        totals = pair_totals.groupBy(dimension.id).agg(revenue)
        # Wrap the join key in a struct so that a null id still matches its total.
        named_totals = lookup(totals, names, dimension.id).withColumn(
            entity, F.struct(dimension.id)
        )
        return materialize(named_totals.drop(dimension.id)), [entity]

    keyed = pair_totals.withColumns(
        {"store": F.struct("store_id"), "product": F.struct("product_id")}
    )
    lookups = build_lookup(schema.DIM_STORE, "store"), build_lookup(
        schema.DIM_PRODUCT, "product"
    )
    return skew_aware_lookup(keyed, *lookups).select(
        *("store_id", "product_id", "store_name", "product_name"),
        *("orders_cnt", "total_quantity", "total_revenue"),
        share(F.col("total_revenue"), F.col("store_revenue")).alias("share_of_store"),
        share(F.col("total_revenue"), F.col("product_revenue")).alias(
            "share_of_product"
        ),
    )
