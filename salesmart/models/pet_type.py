"""Predict a customer's pet type from the pet categories of their purchases.

The model is multinomial naive Bayes with equal weight per labelled customer, so a shared guest
account cannot dominate. Counts are integers, so subtracting a customer's contribution gives exactly
the model trained without that customer. This allows leave-one-out prediction in a single pass.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.operators.lookup import skew_aware_lookup
from salesmart.operators.rows import repartition_for_fanout
from salesmart.schema.warehouse import (
    DIM_CATEGORY,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    SALES_FACT,
)
from salesmart.scratch import materialize
from salesmart.sources import Source, Tables, open_source

# Total weight per customer, split across their categories.
CUSTOMER_WEIGHT = 1_000_000

# Additive smoothing: a pseudocount of half a customer's weight per pet type and category.
SMOOTHING = CUSTOMER_WEIGHT / 2


def predict_pet_type(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stored and predicted pet type for every customer with sales."""
    profiles = materialize(_build_customer_profiles(open_source(spark, source)))
    num_categories = (
        profiles.filter("NOT feature.is_total").select("feature").distinct().count()
    )
    labelled = profiles.filter("pet_type_id IS NOT NULL")
    grouped = labelled.groupBy("feature", F.col("pet_type_id").alias("candidate"))
    model = materialize(grouped.agg(F.sum("weight").alias("seen")))

    loo_weight = F.expr("seen - if(candidate = pet_type_id, weight, 0)")
    is_total = F.col("feature.is_total")
    prior_term = F.log(loo_weight) - F.col("sales") * F.log(
        loo_weight + SMOOTHING * num_categories
    )
    feature_term = F.col("sales") * F.log1p(loo_weight / SMOOTHING)
    # log(0) is null in Spark, so a pet type that no other customer has gets a null score.
    score = F.max(F.when(is_total, prior_term)) + F.sum(
        F.when(is_total, 0).otherwise(feature_term)
    )
    scores = (
        skew_aware_lookup(
            repartition_for_fanout(profiles, "customer_id"), (model, ["feature"])
        )
        .groupBy("customer_id", "pet_type_id", "candidate")
        .agg(F.round(score, 6).alias("score"))
    )
    prediction = F.max(F.when(F.isnotnull("score"), F.struct("score", "candidate")))[
        "candidate"
    ]
    return scores.groupBy("customer_id", "pet_type_id").agg(
        prediction.alias("predicted_pet_type_id")
    )


def _build_customer_profiles(tables: Tables) -> DataFrame:
    """Return each customer's ``sales`` and ``weight`` per pet category, plus a total row."""
    sales = skew_aware_lookup(
        tables.read(SALES_FACT).select("customer_id", "product_id"),
        (tables.read(DIM_PRODUCT).select("product_id", "category_id"), ["product_id"]),
    )
    category_counts = (
        tables.follow(sales, DIM_CATEGORY)
        .groupBy("customer_id", "pet_category")
        .count()
    )
    customer_counts = category_counts.join(tables.read(DIM_CUSTOMER), "customer_id")
    category_share = F.col("count") / F.sum("count").over(
        Window.partitionBy("customer_id")
    )
    customer_keys = ["customer_id", "pet_type_id"]
    feature = F.struct(
        (F.grouping("pet_category") == 1).alias("is_total"), "pet_category"
    )
    return (
        customer_counts.withColumn("weight", F.ceil(category_share * CUSTOMER_WEIGHT))
        .groupingSets(
            [[*customer_keys, "pet_category"], customer_keys],
            *customer_keys,
            "pet_category",
        )
        .agg(
            feature.alias("feature"),
            F.sum("count").alias("sales"),
            F.sum("weight").alias("weight"),
        )
        .drop("pet_category")
    )
