"""Tests for mart and view query plans and the precision of monetary sums."""

import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from salesmart.functions.measures import money_sum
from salesmart.marts.catalog import MARTS
from salesmart.marts.views import flatten_snowflake, sales_customer_view
from salesmart.schema.marts import SALES_BY_STORE, TIME_REVENUE_BY_YEAR
from salesmart.schema.warehouse import SALES_FACT
from tests.support import (
    configured,
    get_query_plan,
)


def sales(columns: str, *rows: tuple) -> list[dict]:
    column_names = ["sale_id", *columns.split()]
    return [
        dict(zip(column_names, (sale_id, *row), strict=True))
        for sale_id, row in enumerate(rows)
    ]


@pytest.mark.parametrize("mart", MARTS, ids=lambda mart: mart.table.name)
def test_mart_plan_prunes_columns_and_avoids_expensive_operators(spark, sample, mart):
    plan = get_query_plan(mart.compute(spark, sample))
    assert not re.search("Cartesian|NestedLoop|Python|Window", plan)
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert read_schemas and all(schema.count(":") <= 4 for schema in read_schemas)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_money_sum_supports_full_declared_precision(spark, ansi):
    amounts_df = spark.range(2).selectExpr(
        "CAST(499999999999999999.99 AS decimal(20, 2)) AS paid"
    )
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        assert amounts_df.agg(money_sum("paid")).first()[0] == Decimal(
            "999999999999999999.98"
        )


@pytest.mark.parametrize("view", [sales_customer_view, flatten_snowflake])
def test_view_filter_is_pushed_down_through_salted_join(
    spark, sample, cluster_like, view
):
    plan = get_query_plan(view(spark, sample).filter("sale_date = DATE '2024-01-31'"))
    assert "_salt" in plan and re.search(
        r"PushedFilters: .*EqualTo\(sale_date,2024-01-31\)", plan
    )
