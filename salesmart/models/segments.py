"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.measures import money_sum_or_zero
from salesmart.schema.warehouse import SALES_FACT
from salesmart.scratch import materialize
from salesmart.session import run_concurrently
from salesmart.sources import Source, open_source

MEASURES = ("recency_days", "orders_cnt", "total_spent")

# k-means can converge to a poor local optimum, so keep the best of several runs.
KMEANS_RUNS = 4


def segment_customers(
    spark: SparkSession, source: Source, num_segments: int = 5
) -> DataFrame:
    """Return the RFM measures and k-means ``segment`` for each customer with sales.

    Measures are log-transformed and standardised so that none dominates by its scale or heavy tail.
    """
    sales = (
        open_source(spark, source)
        .read(SALES_FACT)
        .dropna(subset=["customer_id", "sale_date"])
    )
    customers = materialize(
        sales.groupBy("customer_id").agg(
            F.max("sale_date").alias("last_sale"),
            F.count("*").alias("orders_cnt"),
            money_sum_or_zero("total_price").alias("total_spent"),
        )
    )
    (last_day,) = customers.agg(F.max(F.unix_date("last_sale"))).first()
    customers = customers.withColumn(
        "recency_days", F.lit(last_day or 0) - F.unix_date("last_sale")
    )
    features = _standardised_features(customers)
    if not features:
        return customers.select("customer_id", *MEASURES, F.lit(0).alias("segment"))

    features_df = customers.withColumn("features", array_to_vector(F.array(*features)))
    return (
        _fit_best_kmeans(features_df, num_segments)
        .transform(features_df)
        .select("customer_id", *MEASURES, "segment")
    )


def _standardised_features(customers: DataFrame) -> list[Column]:
    """Return the z-score of each log-transformed measure, skipping those with zero variance."""
    log_measures = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0))) for name in MEASURES
    ]
    stats = customers.agg(
        *(
            F.struct(F.avg(x), F.stddev_pop(x), F.min(x) < F.max(x))
            for x in log_measures
        )
    ).first()
    return [
        (x - mean) / stddev
        for x, (mean, stddev, has_variance) in zip(log_measures, stats, strict=True)
        if has_variance
    ]


def _fit_best_kmeans(features_df: DataFrame, num_segments: int) -> KMeansModel:
    # Sort the input so that seeded initialization is deterministic across runs.
    points = materialize(features_df.orderBy("customer_id").select("features"))

    def fit_with_seed(seed: int) -> KMeansModel:
        # Each initialization step finds another centre, however close it is to an existing one.
        kmeans = KMeans(
            k=num_segments, initSteps=num_segments, predictionCol="segment", seed=seed
        )
        return kmeans.fit(points)

    models = run_concurrently(
        features_df.sparkSession, fit_with_seed, range(KMEANS_RUNS)
    )
    return min(models, key=lambda model: model.summary.trainingCost)
