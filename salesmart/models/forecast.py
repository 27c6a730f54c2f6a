"""Monthly revenue forecast per product category, backtested on the most recent months.

Revenue is modelled as a linear trend per category times a seasonal index shared by all categories,
since few have enough sales to estimate their own. The index, slope and level are medians over the
full history, which makes them robust to mistyped amounts and outlier dates. A month with no sales
in any category is treated as missing data rather than zero revenue.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.analytics.trends import category_months
from salesmart.functions.measures import money_sum_or_zero
from salesmart.functions.periods import split_month_number
from salesmart.operators.lookup import lookup
from salesmart.scratch import materialize
from salesmart.sources import Source, open_source


def forecast_category_revenue(
    spark: SparkSession, source: Source, test_months: int = 6
) -> DataFrame:
    """Return actual and forecast revenue for the last ``test_months``, trained on earlier sales."""
    monthly_totals = materialize(category_months(open_source(spark, source)))
    (last_month,) = monthly_totals.agg(F.max("month_number")).first()
    series = _build_monthly_series(
        monthly_totals, (last_month or 0) - test_months + 1, test_months
    )

    seasonal_index = _compute_seasonal_index(series.filter("step < 0"))
    series = lookup(series, F.broadcast(seasonal_index), "month").fillna(1.0, "season")
    category_window = Window.partitionBy("product_category")
    seasonally_adjusted = F.when(F.col("step") < 0, F.col("revenue") / F.col("season"))
    prior_year_window = category_window.orderBy("step").rangeBetween(-12, -12)
    yoy_change = F.col("adjusted") - F.max("adjusted").over(prior_year_window)
    fitted = (
        series.withColumn("adjusted", seasonally_adjusted)
        .withColumn("monthly_change", yoy_change / 12)
        .withColumn(
            "slope",
            F.coalesce(F.median("monthly_change").over(category_window), F.lit(0.0)),
        )
        .withColumn(
            "level", F.median(F.expr("adjusted - slope * step")).over(category_window)
        )
    )
    return fitted.filter("step >= 0").selectExpr(
        "product_category",
        "year",
        "month",
        "revenue AS actual_revenue",
        "(level + slope * step) * season AS forecast_revenue",
    )


def _build_monthly_series(
    monthly_totals: DataFrame, test_start: int, test_months: int
) -> DataFrame:
    """Build a zero-filled monthly revenue series for each category with training data.

    A series covers every observed month since the category's first sale, plus the test months.
    ``step`` is 0 in the first test month and -1 in the last observed month before it.
    """
    month_number = F.col("month_number")
    train_df = monthly_totals.filter(month_number < test_start)
    observed_months = train_df.agg(F.collect_set(month_number)).first()[0]
    all_months = F.explode(
        F.lit([*observed_months, *range(test_start, test_start + test_months)])
    )
    first_months = train_df.groupBy("product_category").agg(
        F.min(month_number).alias("first")
    )
    calendar = first_months.withColumn("month_number", all_months).filter(
        "month_number >= first"
    )
    origin = F.when(
        month_number < test_start, max(observed_months, default=0) + 1
    ).otherwise(test_start)
    return (
        calendar.unionByName(monthly_totals, allowMissingColumns=True)
        .groupBy("product_category", "month_number")
        .agg(
            money_sum_or_zero("total_revenue").alias("revenue"),
            F.max("first").alias("first"),
        )
        .filter("first IS NOT NULL")
        .select(
            "product_category",
            *split_month_number(month_number),
            (month_number - origin),
            "revenue"
        )
        .toDF("product_category", "year", "month", "step", "revenue")
    )


def _compute_seasonal_index(history: DataFrame) -> DataFrame:
    """Return each calendar month's median ratio to the 12-month moving average (at most 12 rows)."""
    rolling_window = (
        Window.partitionBy("product_category").orderBy("step").rangeBetween(-6, 5)
    )
    smoothed = history.select(
        "*",
        F.avg("revenue").over(rolling_window).alias("usual"),
        F.count("*").over(rolling_window).alias("months_seen"),
    )
    ratios = (
        smoothed.filter("months_seen = 12")
        .groupBy("year", "month")
        .agg(F.expr("try_divide(double(sum(revenue)), double(sum(usual))) AS ratio"))
    )
    return (
        ratios.filter("ratio > 0")
        .groupBy("month")
        .agg(F.median("ratio").alias("season"))
    )
