"""Warehouse maintenance jobs: deduplicate stores and partition the fact table by month."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.files import matching_paths
from salesmart.functions.measures import money_sum
from salesmart.functions.periods import year_and_month
from salesmart.marts.summary import aggregate_sales
from salesmart.operators.constraints import require_equal
from salesmart.operators.fingerprint import fingerprint_agg
from salesmart.operators.lookup import lookup, skew_aware_lookup, with_group_aggregates
from salesmart.schema.warehouse import DIM_STORE, FACT_BY_MONTH, SALES_FACT
from salesmart.scratch import materialize
from salesmart.sources import Source, Target, open_source, open_target

# Spark's placeholder for a null value in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def merge_duplicate_stores(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Deduplicate stores by name and city, keeping the lowest id and reassigning sales to it.

    Returns each remaining store with its merged row count and sales totals.
    """
    tables = open_source(spark, source)
    output = open_target(spark, target)
    stores = tables.read(DIM_STORE)
    sales = tables.read(SALES_FACT)
    id_mapping = _map_duplicate_stores(stores)

    def validate_totals(remapped: DataFrame) -> None:
        actual, expected = (aggregate_sales(df).first() for df in (remapped, sales))
        require_equal("fact totals after moving sales", actual, expected)

    # Write the fact table first so that a failure between the two writes leaves no orphaned sales.
    remapped = skew_aware_lookup(sales, (id_mapping, ["store_id"]))
    remapped = remapped.withColumn("store_id", F.coalesce("survivor_id", "store_id"))
    output.replace(SALES_FACT, remapped, "merged-stores", validate_totals)
    output.replace(
        DIM_STORE, stores.join(id_mapping, "store_id", "left_anti"), "merged-stores"
    )

    duplicate_counts = id_mapping.groupBy(
        F.col("survivor_id").alias("store_id")
    ).count()
    report = lookup(output.read(DIM_STORE), duplicate_counts, "store_id")
    report = lookup(
        report, aggregate_sales(output.read(SALES_FACT), "store_id"), "store_id"
    )
    return report.selectExpr(
        "store_id",
        "name",
        "city_id",
        "1 + coalesce(count, 0) AS merged_rows",
        "coalesce(orders_cnt, 0) AS orders_cnt",
        "total_revenue",
    )


def write_fact_by_month(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Maintain a plain Parquet copy of the fact table, partitioned by month (null if undated).

    The first run writes all partitions, then rewrites the latest month as it is still open. Later
    runs overwrite only those that differ from the source. Returns control totals per partition.
    """
    tables = open_source(spark, source)
    folder = open_target(spark, target)
    path = folder.plain_path(FACT_BY_MONTH)

    def read_sales() -> DataFrame:
        return tables.read(SALES_FACT).select("*", *year_and_month())

    if matching_paths(spark, f"{path}/year=*/month=*"):
        expected = _compute_month_fingerprints(read_sales())
        stored = _compute_month_fingerprints(folder.read(FACT_BY_MONTH))
        _overwrite_month_partitions(
            read_sales(),
            path,
            [month for month, _ in expected.items() - stored.items()],
        )
        for month in stored.keys() - expected.keys():
            tables.read(SALES_FACT).limit(0).write.mode("overwrite").parquet(
                f"{path}/{month}"
            )
    elif read_sales().isEmpty():
        return _aggregate_monthly_sales(read_sales())
    else:
        _overwrite_month_partitions(read_sales(), path)
        _overwrite_month_partitions(
            read_sales(),
            path,
            [*read_sales().agg(F.max_by(_partition_path(), "sale_date")).first()],
        )
    return _aggregate_monthly_sales(folder.read(FACT_BY_MONTH))


def _aggregate_monthly_sales(sales: DataFrame) -> DataFrame:
    return sales.groupBy("year", "month").agg(
        F.count("*").alias("orders_cnt"),
        F.sum("quantity").alias("total_quantity"),
        money_sum("total_price").alias("total_revenue"),
        F.min("sale_id").alias("min_sale_id"),
        F.max("sale_id").alias("max_sale_id"),
    )


def _map_duplicate_stores(stores: DataFrame) -> DataFrame:
    """Map each duplicate ``store_id`` to ``survivor_id``, the lowest id for its name and city."""
    store_keys = stores.select("store_id", "name", "city_id").dropna()
    survivor_id = F.min("store_id").alias("survivor_id")
    duplicates = with_group_aggregates(
        store_keys, ["name", "city_id"], survivor_id
    ).filter("store_id > survivor_id")
    return materialize(duplicates.select("store_id", "survivor_id"))


def _partition_path() -> Column:
    values = (
        F.nvl(F.col(name).cast("string"), F.lit(_NULL_PARTITION))
        for name in ("year", "month")
    )
    return F.format_string("year=%s/month=%s", *values)


def _compute_month_fingerprints(sales: DataFrame) -> dict[str, str]:
    """Return the fingerprint of each month's sales, keyed by partition path."""
    fingerprints = sales.groupBy("year", "month").agg(
        fingerprint_agg(SALES_FACT.columns).alias("sales")
    )
    return dict(fingerprints.select(_partition_path(), "sales").collect())


def _overwrite_month_partitions(
    sales: DataFrame, path: str, partitions: list[str] | None = None
) -> None:
    """Overwrite the given partitions (all by default), rebalancing large months across tasks."""
    df = (
        sales
        if partitions is None
        else sales.filter(_partition_path().isin(partitions))
    )
    writer = df.hint("rebalance", *FACT_BY_MONTH.partition_by).write.mode("overwrite")
    writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*FACT_BY_MONTH.partition_by).parquet(path)
