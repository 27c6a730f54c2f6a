"""Tests for the models against reference implementations, baselines and held-out sales."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.analytics.trends import category_months
from salesmart.expected_sql import expected_sql
from salesmart.models.anomalies import flag_unusual_sales
from salesmart.models.forecast import forecast_category_revenue
from salesmart.models.pet_type import predict_pet_type
from salesmart.models.recommend import recommend_products
from salesmart.models.regression import fit_sales_on_rating
from salesmart.models.segments import segment_customers
from salesmart.schema.warehouse import WAREHOUSE
from salesmart.sources import open_source
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def read_with_modified_column(
    spark, root, table_name: str, column: str, expression: str
) -> dict:
    dfs = {table.name: open_source(spark, root).read(table) for table in WAREHOUSE}
    return dfs | {table_name: dfs[table_name].withColumn(column, F.expr(expression))}


def test_linear_regression_matches_numpy_least_squares(spark, sample):
    query = """
        SELECT 1, rating, reviews, price, sum(quantity)
        FROM sales_fact JOIN dim_product USING (product_id)
        GROUP BY product_id, rating, reviews, price
    """
    rows = [row for row in run_sql(sample, query).fetchall() if None not in row]
    observations = np.array(rows, dtype=float)
    expected, *_ = np.linalg.lstsq(observations[:, :4], observations[:, 4])
    actual = fit_sales_on_rating(spark, sample).collect()
    assert [row.term for row in actual] == ["intercept", "rating", "reviews", "price"]
    assert [row.coefficient for row in actual] == pytest.approx(expected, rel=1e-9)
    assert {row.products_cnt for row in actual} == {len(rows)}


@pytest.mark.parametrize("products", [0, 9])
def test_coefficients_are_null_without_unique_solution(spark, source_of, products):
    product_ids = range(products)
    source = source_of(
        dim_product=[
            {"product_id": n, "rating": n % 4, "reviews": n, "price": 3 * n + 1}
            for n in product_ids
        ],
        sales_fact=[
            {"sale_id": n, "product_id": n, "quantity": n * n} for n in product_ids
        ],
    )
    actual = collect_sorted_rows(
        fit_sales_on_rating(spark, source), "coefficient", "products_cnt"
    )
    assert actual == [(None, products)] * 4


@pytest.mark.parametrize("tables", ["sample", "large_sample"])
def test_forecast_outperforms_last_month_baseline(spark, request, tables):
    root = request.getfixturevalue(tables)
    totals = run_sql(root, expected_sql(category_months)).fetchall()
    monthly_revenue = [
        (category, day.year * 12 + day.month, revenue)
        for category, day, revenue in totals
    ]
    last_train_month = max(month for _, month, _ in monthly_revenue) - 6
    baseline = {
        category: revenue or 0
        for category, month, revenue in monthly_revenue
        if month == last_train_month
    }
    rows = forecast_category_revenue(spark, root).collect()
    absolute_error = sum(
        abs(float(row.actual_revenue) - row.forecast_revenue) for row in rows
    )
    assert absolute_error < sum(
        abs(row.actual_revenue - baseline.get(row.product_category, 0)) for row in rows
    )


def test_forecast_is_finite_and_has_no_test_data_leakage(spark, awkward):
    def collect_forecasts(source) -> list[tuple]:
        return collect_sorted_rows(
            forecast_category_revenue(spark, source).drop("actual_revenue")
        )

    original = collect_forecasts(awkward)
    assert original and np.isfinite([row[-1] for row in original]).all()
    price_expr = "if(sale_date >= '2023-09-01', 5, total_price)"
    modified_source = read_with_modified_column(
        spark, awkward, "sales_fact", "total_price", price_expr
    )
    assert_same_rows(collect_forecasts(modified_source), original)


def test_forecast_uses_full_ten_year_history(spark, source_of):
    # The first 61 of the 120 training months determine the median, provided none is dropped.
    sale_dates = [f"{2010 + n // 12}-{n % 12 + 1:02d}-01" for n in range(126)]
    sales = [
        {"sale_id": n, "sale_date": sale_date, "total_price": "100" if n < 61 else "10"}
        for n, sale_date in enumerate(sale_dates)
    ]
    forecasts = forecast_category_revenue(spark, source_of(sales_fact=sales)).collect()
    assert [row.forecast_revenue for row in forecasts] == pytest.approx([100] * 6)


def read_with_outlier_date(spark, root) -> dict:
    is_first_sale = (
        "(sale_id = min(if(customer_id + product_id > 0, sale_id, NULL)) OVER ())"
    )
    outlier_date_expr = f"if({is_first_sale}, DATE '2099-12-31', sale_date)"
    return read_with_modified_column(
        spark, root, "sales_fact", "sale_date", outlier_date_expr
    )


def test_outlier_date_does_not_zero_out_forecasts(spark, sample):
    rows = forecast_category_revenue(
        spark, read_with_outlier_date(spark, sample)
    ).collect()
    assert {row.year for row in rows} == {2099}
    assert sum(row.forecast_revenue > 0 for row in rows) > len(rows) / 2


def test_five_distinct_points_produce_five_segments(spark, source_of):
    amounts = ["100", "101", "1000", "10000", "100000"]
    sales = [
        {
            "sale_id": n,
            "customer_id": n,
            "sale_date": "2024-01-01",
            "total_price": amounts[n % 5],
        }
        for n in range(600)
    ]
    segments_df = segment_customers(spark, source_of(sales_fact=sales)).select(
        "total_spent", "segment"
    )
    assert collect_sorted_rows(segments_df.distinct(), "segment") == [
        (segment,) for segment in range(5)
    ]


def test_segment_inertia_is_close_to_best_kmeans_restart(spark, sample):
    rows = np.array(segment_customers(spark, sample).collect(), dtype=float)
    log_features = np.log1p(rows[:, 1:4].clip(min=0))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)

    def compute_centroids(segments) -> np.ndarray:
        return np.array(
            [points[segments == s].mean(axis=0) for s in np.unique(segments)]
        )

    def compute_inertia(segments) -> float:
        _, index = np.unique(segments, return_inverse=True)
        return ((points - compute_centroids(segments)[index]) ** 2).sum()

    def run_kmeans(seed: int) -> np.ndarray:
        centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
        for _ in range(50):
            segments = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = compute_centroids(segments)
        return segments

    assert set(rows[:, 4]) == set(range(5))
    assert compute_inertia(rows[:, 4]) < 1.1 * min(
        compute_inertia(run_kmeans(seed)) for seed in range(30)
    )


def test_customers_with_identical_features_share_a_segment(spark, source_of):
    sales = [
        {"sale_id": n, "customer_id": n, "sale_date": "2024-01-01"} for n in range(3)
    ]
    segments = collect_sorted_rows(
        segment_customers(spark, source_of(sales_fact=sales)), "segment"
    )
    assert segments == [segments[0]] * 3


def split_purchases_by_date(root) -> tuple[list, list]:
    """Split (customer, product) pairs into train and test sets, holding out the last 90 days."""
    query = "SELECT customer_id, product_id, sale_date FROM sales_fact"
    sales = [row for row in run_sql(root, query).fetchall() if None not in row]
    max_date = max((sale_date for _, _, sale_date in sales), default=None)
    train = [sale[:2] for sale in sales if (max_date - sale[2]).days >= 90]
    return train, [sale[:2] for sale in sales if (max_date - sale[2]).days < 90]


def test_recommendations_outperform_best_sellers_on_held_out_sales(spark, large_sample):
    train, test = split_purchases_by_date(large_sample)
    recommended = set(
        collect_sorted_rows(
            recommend_products(spark, large_sample), "customer_id", "product_id"
        )
    )
    train_customers = {customer for customer, _ in train}
    best_sellers = dict(Counter(product for _, product in train).most_common(10))
    hits = {
        customer for customer, product in test if (customer, product) in recommended
    }
    baseline_hits = {
        customer for customer, product in test if product in best_sellers
    } & train_customers
    assert len(hits) > len(baseline_hits)


def test_recommendations_remain_personalized_with_outlier_date(spark, sample):
    by_customer = recommend_products(
        spark, read_with_outlier_date(spark, sample)
    ).groupBy("customer_id")
    product_sets = [
        frozenset(row[1])
        for row in by_customer.agg(F.collect_set("product_id")).collect()
    ]
    assert len(set(product_sets)) > len(product_sets) / 2


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_each_training_customer_gets_ten_known_products_ranked_by_score(
    spark, request, tables
):
    root = request.getfixturevalue(tables)
    train, _ = split_purchases_by_date(root)
    by_customer = defaultdict(list)
    for customer, *recommendation in collect_sorted_rows(
        recommend_products(spark, root)
    ):
        by_customer[customer].append(recommendation)
    assert set(by_customer) == {customer for customer, _ in train}
    for recommendations in by_customer.values():
        ranks, products, scores = map(list, zip(*recommendations, strict=True))
        assert ranks == list(range(1, 11))
        assert len(set(products) & {product for _, product in train}) == 10
        assert np.isfinite(scores).all() and scores == sorted(scores, reverse=True)


def test_pet_type_accuracy_is_comparable_to_in_sample_baseline(spark, large_sample):
    query = """
        WITH customers AS (
            SELECT pet_type_id, mode(coalesce(pet_category, '')) AS favourite
            FROM dim_customer JOIN sales_fact USING (customer_id)
            LEFT JOIN dim_product USING (product_id) LEFT JOIN dim_category USING (category_id)
            WHERE pet_type_id IS NOT NULL GROUP BY customer_id, pet_type_id
        )
        SELECT pet_type_id = mode(pet_type_id) OVER (PARTITION BY favourite) FROM customers
    """
    baseline_accuracy = np.mean(run_sql(large_sample, query).fetchall())
    labelled_rows = (
        predict_pet_type(spark, large_sample).dropna(subset="pet_type_id").collect()
    )
    assert (
        np.mean([actual == predicted for _, actual, predicted in labelled_rows])
        > baseline_accuracy - 0.03
    )


def test_pet_type_prediction_is_known_class_without_label_leakage(spark, awkward):
    rows = collect_sorted_rows(predict_pet_type(spark, awkward))
    assert {predicted for _, _, predicted in rows} <= {
        actual for _, actual, _ in rows
    } - {None}
    (original_prediction,) = (
        predicted for customer, _, predicted in rows if customer == 0
    )
    for label in ("1", "77", "NULL"):
        label_expr = f"if(customer_id = 0, {label}, pet_type_id)"
        source = read_with_modified_column(
            spark, awkward, "dim_customer", "pet_type_id", label_expr
        )
        relabelled_row = (
            predict_pet_type(spark, source).filter("customer_id = 0").first()
        )
        assert relabelled_row.predicted_pet_type_id == original_prediction


def test_flags_injected_anomalies_but_not_returns_or_high_markup_stores(
    spark, source_of
):
    def make_sale(
        product: int, store: int, quantity: int | None, amount: float | None
    ) -> dict:
        total_price = None if amount is None else f"{amount:.2f}"
        return {
            "product_id": product,
            "store_id": store,
            "quantity": quantity,
            "total_price": total_price,
        }

    rng, sales = random.Random(6), []
    for _ in range(600):
        product, store, quantity = (
            rng.randint(1, 5),
            rng.randint(1, 6),
            rng.randint(1, 4),
        )
        markup = rng.uniform(0.85, 1) * (4 if store == 6 else 1)
        sales.append(
            make_sale(product, store, quantity, 10 * product * quantity * markup)
        )
    sales += [
        make_sale(1, 1, -2, -20),
        make_sale(1, 1, 0, 0),
        make_sale(1, 1, None, 10),
        make_sale(77, 1, 1, None),
    ]
    anomalies = [
        (make_sale(2, 1, 1, 2000), "amount"),
        (make_sale(2, 6, 1, 0.8), "amount"),
        (make_sale(9, 2, 1, 700), "amount"),
        (make_sale(3, 3, 300, 9000), "quantity"),
        (make_sale(3, 3, -1, 30), "sign"),
    ]
    first_anomaly_id = len(sales)
    sales += [row for row, _ in anomalies]
    source = source_of(
        sales_fact=[row | {"sale_id": sale_id} for sale_id, row in enumerate(sales)],
        dim_product=[{"product_id": 9, "price": "7"}],
    )
    expected = [
        (sale_id, reason)
        for sale_id, (_, reason) in enumerate(anomalies, first_anomaly_id)
    ]
    assert (
        collect_sorted_rows(flag_unusual_sales(spark, source), "sale_id", "reasons")
        == expected
    )


@pytest.mark.parametrize("tables", ["sample", "empty"])
def test_anomaly_false_positive_rate_is_low(spark, request, tables):
    root = request.getfixturevalue(tables)
    ((sales_count,),) = run_sql(root, "SELECT count(*) FROM sales_fact").fetchall()
    assert flag_unusual_sales(spark, root).count() <= 0.02 * sales_count
