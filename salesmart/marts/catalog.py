"""Catalog of all marts, with the output table and review query for each."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from salesmart.marts import customers, periods, products, quality, stores, suppliers
from salesmart.marts.summary import MartSource
from salesmart.operators.ordering import descending_order
from salesmart.schema import marts as schema
from salesmart.schema.table import Table


@dataclass(frozen=True)
class Mart:
    """A mart definition. Review rows are sorted by ``ranked_by`` descending, by key or unsorted."""

    table: Table
    compute: Callable[[SparkSession, MartSource], DataFrame]
    ranked_by: str | None = None
    rows_shown: int | None = None
    in_key_order: bool = False

    @property
    def control_column(self) -> str:
        """The last numeric column, whose sum serves as the mart's control total."""
        return [f.name for f in self.table.fields if isinstance(f.type, NumericType)][
            -1
        ]

    def review(self, df: DataFrame) -> DataFrame:
        """Apply the review query's sort order and row limit."""
        if self.ranked_by:
            df = df.orderBy(*descending_order(self.ranked_by, *self.table.key))
        elif self.in_key_order:
            df = df.orderBy(*map(F.asc_nulls_last, self.table.key))
        return df.limit(self.rows_shown) if self.rows_shown else df


MARTS = (
    Mart(schema.PRODUCT_TOP_10_SOLD, products.product_top_10_sold, "total_revenue", 10),
    Mart(
        schema.PRODUCT_REVENUE_BY_CATEGORY,
        products.product_revenue_by_category,
        "total_revenue",
        10,
    ),
    Mart(
        schema.PRODUCT_RATING_REVIEWS, products.product_rating_reviews, "avg_rating", 10
    ),
    Mart(
        schema.CUSTOMER_TOP_10_TOTAL_SPENT,
        customers.customer_top_10_total_spent,
        "total_spent",
        10,
    ),
    Mart(
        schema.CUSTOMER_DISTRIBUTION_BY_COUNTRY,
        customers.customer_distribution_by_country,
        "customers_cnt",
    ),
    Mart(schema.CUSTOMER_AVG_CHECK, customers.customer_avg_check, "avg_check", 10),
    Mart(
        schema.TIME_MONTHLY_YEARLY_TRENDS,
        periods.time_monthly_yearly_trends,
        in_key_order=True,
    ),
    Mart(schema.TIME_REVENUE_BY_YEAR, periods.time_revenue_by_year, in_key_order=True),
    Mart(
        schema.TIME_AVG_ORDER_BY_MONTH,
        periods.time_avg_order_by_month,
        in_key_order=True,
    ),
    Mart(schema.STORE_TOP_5_REVENUE, stores.store_top_5_revenue, "total_revenue"),
    Mart(
        schema.STORE_SALES_BY_CITY_COUNTRY,
        stores.store_sales_by_city_country,
        "total_revenue",
        10,
    ),
    Mart(schema.STORE_AVG_CHECK, stores.store_avg_check, "avg_check", 10),
    Mart(
        schema.SUPPLIER_TOP_5_REVENUE, suppliers.supplier_top_5_revenue, "total_revenue"
    ),
    Mart(
        schema.SUPPLIER_AVG_PRODUCT_PRICE,
        suppliers.supplier_avg_product_price,
        "avg_product_price",
        10,
    ),
    Mart(
        schema.SUPPLIER_SALES_BY_COUNTRY,
        suppliers.supplier_sales_by_country,
        "total_revenue",
    ),
    Mart(schema.QUALITY_EXTREME_RATINGS, quality.quality_extreme_ratings),
    Mart(schema.QUALITY_RATING_SALES_CORR, quality.quality_rating_sales_corr),
    Mart(schema.QUALITY_TOP_REVIEWS, quality.quality_top_reviews, "reviews_count"),
)
