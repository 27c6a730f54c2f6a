"""Test reports that have no SQL equivalent against exact values and brute-force results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import pytest

from salesmart.analytics.estimates import (
    approx_check_quantiles,
    approx_customers_by_country,
    approx_frequent_keys,
)
from salesmart.analytics.matching import cluster_supplier_spellings
from salesmart.schema.warehouse import SALES_FACT
from tests.support import (
    reference_connected_components,
    sort_rows,
    is_within_one_edit,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture(params=["large_sample", "awkward", "empty"])
def root(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_customers_are_within_five_percent(spark, root):
    query = """
        SELECT country_name, year(sale_date) AS y, month(sale_date) AS m,
               count(DISTINCT customer_id)
        FROM sales_fact
        LEFT JOIN dim_customer USING (customer_id) LEFT JOIN dim_country USING (country_id)
        WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
        GROUP BY GROUPING SETS ((country_name, y, m), (country_name))
    """
    exact_counts = {row[:3]: row[3] for row in run_sql(root, query).fetchall()}
    estimates = approx_customers_by_country(spark, root).collect()
    approx_counts = {row[:3]: row.customers_est for row in estimates}
    assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_quantiles_are_observed_prices_within_half_percent_rank_error(spark, root):
    query = """
        SELECT year(sale_date), month(sale_date), list(total_price ORDER BY total_price)
        FROM sales_fact WHERE total_price IS NOT NULL GROUP BY ALL
    """
    prices_by_month = {row[:2]: row[2] for row in run_sql(root, query).fetchall()}
    for row in approx_check_quantiles(spark, root).collect():
        prices = prices_by_month.pop((row.year, row.month))
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            assert estimate in prices
            assert bisect_left(prices, estimate) <= (quantile + 0.005) * len(prices)
            assert bisect_right(prices, estimate) >= (quantile - 0.005) * len(prices)
    assert not prices_by_month


def test_reports_all_frequent_keys_and_no_rare_keys(spark, root):
    reported = {row[:2]: row[2:] for row in approx_frequent_keys(spark, root).collect()}
    ((total,),) = run_sql(root, "SELECT count(*) FROM sales_fact").fetchall()
    for column in (parent.id for parent in SALES_FACT.parents):
        query = f"SELECT {column}, count({column}) FROM sales_fact GROUP BY ALL"
        for key, count in run_sql(root, query).fetchall():
            if (column, key) in reported:
                assert count >= 0.005 * total
                assert reported.pop((column, key)) == (
                    pytest.approx(count, abs=0.005 * total),
                    total,
                )
            else:
                assert count < 0.01 * total
    assert not reported


def test_spelling_clusters_match_pairwise_comparison(spark, root):
    query = (
        "SELECT supplier_name, supplier_city, supplier_country, count(*) FROM raw_sales"
    )
    counts_by_location = defaultdict(dict)
    for name, city, country, count in run_sql(root, f"{query} GROUP BY ALL").fetchall():
        if None not in (name, city, country):
            counts_by_location[city, country][name] = count

    def normalize(name: str) -> str:
        return name.strip(" ").translate(
            str.maketrans(ascii_uppercase, ascii_lowercase)
        )

    expected = []
    for location, counts in counts_by_location.items():
        edges = [
            pair
            for pair in combinations(counts, 2)
            if is_within_one_edit(*map(normalize, pair))
        ]
        for cluster in reference_connected_components(counts, edges):
            _, canonical_name = min((-counts[name], name) for name in cluster)
            expected += [
                (name, *location, counts[name], canonical_name, len(cluster))
                for name in cluster
            ]
    assert collect_sorted_rows(cluster_supplier_spellings(spark, root)) == sort_rows(
        expected
    )
