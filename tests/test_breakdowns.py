"""Test the revenue cube's shuffles and its subtotals on edge-case rows."""

import re
from itertools import product

import pytest

from salesmart.analytics.breakdowns import revenue_cube
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_matches_sql,
    configured,
    get_query_plan,
)


def get_shuffles(df) -> list[tuple[set[str], int]]:
    """Return the partition keys and partition count of each shuffle, from first to last."""
    matches = re.findall(
        r"Arguments: hashpartitioning\((.*), (\d+)\)", get_query_plan(df)
    )
    return [(set(re.findall(r"(\w+)#", key)), int(count)) for key, count in matches]


def test_cube_shuffles_customer_sets_per_cell_and_not_per_subtotal(spark, awkward):
    dimensions = {"year", "country_name", "product_category"}
    sales_keys, cell_keys, total_keys = (
        key for key, _ in get_shuffles(revenue_cube(spark, awkward))
    )
    # Sales are pre-aggregated into cube cells so a high-volume customer cannot skew one task.
    assert sales_keys > dimensions
    assert cell_keys == {"block"}
    assert total_keys == dimensions | {"all_years", "all_countries", "all_categories"}


def test_cube_partitions_scale_with_session_shuffle_partitions(spark, awkward):
    def get_partition_counts(shuffle_partitions: int) -> list[int]:
        with configured(
            spark, {"spark.sql.shuffle.partitions": str(shuffle_partitions)}
        ):
            return [count for _, count in get_shuffles(revenue_cube(spark, awkward))]

    baseline_counts = get_partition_counts(5)
    assert baseline_counts
    assert get_partition_counts(50) == [10 * count for count in baseline_counts]


@pytest.mark.parametrize(
    "settings", [{}, CLUSTER_LIKE_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_cube_handles_nulls_duplicates_and_extreme_ids(spark, source_of, settings):
    # Synthetic data: ID 9 has no matching dimension row, and product 2 is duplicated.
    customer_ids = [None, -(2**63), -1, 0, 63, 64, 2**63 - 1]
    rows = product(
        customer_ids,
        [None, "2023-12-31", "2024-01-01"],
        [None, 1, 2, 9],
        [None, 1, 2, 9],
    )
    columns = ["customer_id", "sale_date", "store_id", "product_id"]
    prices = [None, "-3.50", "0.00", "19.99", "99999999.99"]
    sales = [
        {
            "sale_id": n,
            "total_price": prices[n % 5],
            **dict(zip(columns, row, strict=True)),
        }
        for n, row in enumerate(rows)
    ]
    sale_without_customer_or_price = {"sale_id": len(sales), "sale_date": "1970-01-01"}
    root = source_of(
        sales_fact=[*sales, *sales[::7], sale_without_customer_or_price],
        dim_store=[{"store_id": n, "city_id": n} for n in (1, 2)],
        dim_city=[
            {"city_id": n, "city_name": "Springfield", "country_id": n} for n in (1, 2)
        ],
        dim_country=[
            {"country_id": n, "country_name": name}
            for n, name in [(1, "Peru"), (2, "")]
        ],
        dim_product=[{"product_id": n, "category_id": n} for n in (1, 2, 2)],
        dim_category=[
            {"category_id": 1, "product_category": "Toy"},
            {"category_id": 2},
        ],
    )
    with configured(spark, settings):
        assert_matches_sql(revenue_cube(spark, root), revenue_cube, root)


def test_cube_without_sales_has_no_grand_total(spark, empty):
    assert revenue_cube(spark, empty).collect() == []
