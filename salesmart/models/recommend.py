"""Recommend the products that each customer is likely to buy next.

Pet supplies are consumables, so purchase history is the strongest signal. The next purchase is
modelled as a draw from the customer's recency-weighted history, blended with a global popularity
prior. Customers with little history therefore get mostly best-sellers. Recency is measured from
each customer's own last purchase, so another customer's outlier date cannot decay their weights.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.lookup import skew_aware_lookup
from salesmart.operators.ordering import top_rows, top_rows_per_group
from salesmart.schema.warehouse import SALES_FACT
from salesmart.scratch import materialize
from salesmart.sources import Source, open_source

HALF_LIFE_DAYS = 730

# Weight of the popularity prior, as an equivalent number of undecayed purchases by the customer.
PRIOR_PURCHASES = 20


def recommend_products(
    spark: SparkSession, source: Source, top_k: int = 10, test_days: int = 90
) -> DataFrame:
    """Return the ``top_k`` products for each customer with purchases before the last ``test_days``.

    Those days are held out for evaluation; pass 0 to train on all sales.
    """
    fact = open_source(spark, source).read(SALES_FACT)
    sales = fact.select(
        "customer_id", "product_id", F.unix_date("sale_date").alias("day")
    ).dropna()
    (last_day,) = sales.agg(F.max("day")).first()
    train_df = sales.filter(F.col("day") <= (last_day or 0) - test_days)
    last_visits = materialize(
        train_df.groupBy("customer_id").agg(F.max("day").alias("last_visit"))
    )
    weight = F.sum(
        F.pow(F.lit(0.5), (F.col("last_visit") - F.col("day")) / HALF_LIFE_DAYS)
    )
    history = skew_aware_lookup(train_df, (last_visits, ["customer_id"]))
    interactions = materialize(
        history.groupBy("customer_id", "product_id").agg(weight.alias("weight"))
    )

    total_weight = interactions.agg(F.sum("weight")).scalar()
    prior = F.coalesce(
        PRIOR_PURCHASES * F.try_divide(F.col("weight"), total_weight), F.lit(0.0)
    )
    product_weights = interactions.groupBy("product_id").agg(
        F.sum("weight").alias("weight")
    )
    priors = materialize(product_weights.select("product_id", prior.alias("score")))

    customer_scores = skew_aware_lookup(
        interactions, (priors, ["product_id"])
    ).selectExpr("customer_id", "product_id", "weight + score AS score")
    customer_top_k = top_rows_per_group(
        customer_scores, top_k, ["customer_id"], "score", "product_id"
    )
    # No other unpurchased product can outrank the global top k, so the rest need no score.
    return _merge_recommendations(
        customer_top_k, top_rows(priors, top_k, "score", "product_id"), top_k
    )


def _merge_recommendations(
    customer_top_k: DataFrame, best_sellers: DataFrame, top_k: int
) -> DataFrame:
    """Merge each customer's top-k list with the global one and keep the ``top_k`` highest scores."""
    candidate_list = F.expr("collect_list(struct(-score AS rising, product_id, score))")
    global_only_sql = (
        "filter(common, offer -> NOT array_contains(own.product_id, offer.product_id))"
    )
    top_k_sql = f"slice(sort_array(concat(own, {global_only_sql})), 1, {top_k})"
    return (
        customer_top_k.groupBy("customer_id")
        .agg(candidate_list.alias("own"))
        .withColumn("common", best_sellers.agg(candidate_list).scalar())
        .selectExpr("customer_id", f"posexplode({top_k_sql}) AS (position, offer)")
        .selectExpr(
            "customer_id", "position + 1 AS place", "offer.product_id", "offer.score"
        )
    )
