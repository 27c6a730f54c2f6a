"""Entity resolution for duplicate customers and suppliers that exact matching misses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.text import fold, row_digest
from salesmart.operators.components import connected_components
from salesmart.operators.lookup import lookup, skew_aware_lookup, with_group_aggregates
from salesmart.operators.similarity import build_one_edit_edges
from salesmart.schema.raw import RAW_SALES
from salesmart.scratch import materialize
from salesmart.sources import Source, open_source


def link_customer_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Group customer ids that are transitively linked by shared email addresses.

    Email matching ignores surrounding spaces and ASCII case. ``group_id`` is the group's lowest id.
    """
    raw = (
        open_source(spark, source)
        .read(RAW_SALES)
        .filter("sale_customer_id IS NOT NULL")
    )
    emails = raw.select("sale_customer_id", fold("customer_email")).toDF(
        "customer_id", "email"
    )
    emails = materialize(emails.distinct())

    # Linking each id to the lowest id with the same email connects them all with one edge each.
    min_id = F.min("customer_id").alias("first_id")
    edges = with_group_aggregates(emails.filter("email <> ''"), ["email"], min_id)
    components = connected_components(edges.select("customer_id", "first_id"))
    groups = with_group_aggregates(
        components.withColumnRenamed("node", "customer_id"),
        ["component"],
        F.min("customer_id").alias("group_id"),
        F.count("*").alias("group_size"),
    )
    return lookup(
        emails.select("customer_id").distinct(), groups, "customer_id"
    ).selectExpr(
        "customer_id",
        "coalesce(group_id, customer_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def cluster_supplier_spellings(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster supplier names in the same location that are transitively linked by single edits.

    Name matching ignores surrounding spaces and ASCII case. A cluster's ``usual_name`` is its most
    frequent spelling, with ties broken by name in ascending order.
    """
    location_cols = ["supplier_city", "supplier_country"]
    suppliers = (
        open_source(spark, source)
        .read(RAW_SALES)
        .select("supplier_name", *location_cols)
        .dropna()
    )
    spellings = materialize(
        suppliers.groupBy(*suppliers.columns)
        .agg(F.count("*").alias("row_count"))
        .withColumn("cleaned", fold("supplier_name"))
        .withColumn("node", row_digest([*location_cols, "cleaned"]))
    )
    names = spellings.select("node", "cleaned", *location_cols).distinct()
    components = connected_components(
        build_one_edit_edges(names, "node", "cleaned", location_cols)
    )

    clustered = skew_aware_lookup(spellings, (components, ["node"])).select(
        *suppliers.columns,
        "row_count",
        F.coalesce("component", "node").alias("component")
    )
    most_frequent_name = F.min(F.struct(-F.col("row_count"), "supplier_name"))[
        "supplier_name"
    ]
    agg_exprs = most_frequent_name.alias("usual_name"), F.count("*").alias("group_size")
    return with_group_aggregates(
        materialize(clustered), ["component"], *agg_exprs
    ).select(*suppliers.columns, "row_count", "usual_name", "group_size")
