"""Reporting mart schemas. A mart's key columns are nullable and also define its sort order."""

from salesmart.schema.table import (
    Field,
    Table,
    bigint,
    boolean,
    double,
    integer,
    money,
    text,
)


def _define_mart(name: str, key: tuple[Field, ...], *value_fields: Field) -> Table:
    return Table(name, (*key, *value_fields), key=tuple(field.name for field in key))


_PRODUCT = (bigint("product_id"),)
_CUSTOMER = (bigint("customer_id"),)
_STORE = (bigint("store_id"),)
_SUPPLIER = (bigint("supplier_id"),)
_CATEGORY = (text("product_category"), text("pet_category"))
_COUNTRY = (text("country_name"),)
_CITY = (text("city_name"), *_COUNTRY)
_YEAR = (integer("year"),)
_MONTH = (*_YEAR, integer("month"))

_PRODUCT_NAME = text("product_name")
_CUSTOMER_NAME = (text("first_name"), text("last_name"))
_REVENUE = money("total_revenue")

PRODUCT_TOP_10_SOLD = _define_mart(
    "product_top_10_sold", _PRODUCT, _PRODUCT_NAME, bigint("total_quantity"), _REVENUE
)
PRODUCT_REVENUE_BY_CATEGORY = _define_mart(
    "product_revenue_by_category", _CATEGORY, _REVENUE
)
PRODUCT_RATING_REVIEWS = _define_mart(
    "product_rating_reviews",
    _PRODUCT,
    _PRODUCT_NAME,
    double("avg_rating"),
    integer("reviews_count"),
)

CUSTOMER_TOP_10_TOTAL_SPENT = _define_mart(
    "customer_top_10_total_spent", _CUSTOMER, *_CUSTOMER_NAME, money("total_spent")
)
CUSTOMER_DISTRIBUTION_BY_COUNTRY = _define_mart(
    "customer_distribution_by_country", _COUNTRY, bigint("customers_cnt")
)
CUSTOMER_AVG_CHECK = _define_mart(
    "customer_avg_check", _CUSTOMER, *_CUSTOMER_NAME, money("avg_check")
)

TIME_MONTHLY_YEARLY_TRENDS = _define_mart(
    "time_monthly_yearly_trends", _MONTH, _REVENUE, bigint("orders_cnt")
)
TIME_REVENUE_BY_YEAR = _define_mart("time_revenue_by_year", _YEAR, _REVENUE)
TIME_AVG_ORDER_BY_MONTH = _define_mart(
    "time_avg_order_by_month", _MONTH, double("avg_order_value")
)

STORE_TOP_5_REVENUE = _define_mart(
    "store_top_5_revenue", _STORE, text("store_name"), _REVENUE
)
STORE_SALES_BY_CITY_COUNTRY = _define_mart(
    "store_sales_by_city_country", _CITY, _REVENUE
)
STORE_AVG_CHECK = _define_mart(
    "store_avg_check", _STORE, text("store_name"), money("avg_check")
)

SUPPLIER_TOP_5_REVENUE = _define_mart(
    "supplier_top_5_revenue", _SUPPLIER, text("supplier_name"), _REVENUE
)
SUPPLIER_AVG_PRODUCT_PRICE = _define_mart(
    "supplier_avg_product_price", _SUPPLIER, double("avg_product_price")
)
SUPPLIER_SALES_BY_COUNTRY = _define_mart(
    "supplier_sales_by_country", _COUNTRY, _REVENUE
)

QUALITY_EXTREME_RATINGS = _define_mart(
    "quality_extreme_ratings",
    _PRODUCT,
    _PRODUCT_NAME,
    double("rating"),
    text("rating_group"),
)
QUALITY_RATING_SALES_CORR = _define_mart(
    "quality_rating_sales_corr", (), double("rating_sales_corr")
)
QUALITY_TOP_REVIEWS = _define_mart(
    "quality_top_reviews", _PRODUCT, _PRODUCT_NAME, integer("reviews_count")
)

# Base aggregates for all 18 marts. Every measure is additive, so new sales can be merged in.
_ADDITIVE_MEASURES = (_REVENUE, bigint("orders_cnt"))
SALES_BY_PRODUCT = _define_mart(
    "sales_by_product", _PRODUCT, *_ADDITIVE_MEASURES, bigint("total_quantity")
)
SALES_BY_CUSTOMER = _define_mart("sales_by_customer", _CUSTOMER, *_ADDITIVE_MEASURES)
SALES_BY_STORE = _define_mart("sales_by_store", _STORE, *_ADDITIVE_MEASURES)
SALES_BY_SUPPLIER = _define_mart("sales_by_supplier", _SUPPLIER, *_ADDITIVE_MEASURES)
SALES_BY_SUPPLY = _define_mart(
    "sales_by_supply", (*_SUPPLIER, *_PRODUCT), bigint("orders_cnt")
)
SALES_BY_MONTH = _define_mart(
    "sales_by_month", _MONTH, *_ADDITIVE_MEASURES, bigint("priced_cnt")
)
AGGREGATE_TABLES = (
    SALES_BY_PRODUCT,
    SALES_BY_CUSTOMER,
    SALES_BY_STORE,
    SALES_BY_SUPPLIER,
    SALES_BY_SUPPLY,
    SALES_BY_MONTH,
)

# Empty marker table. Its latest label is the last warehouse version applied to all 18 marts.
MART_UPDATES = Table("mart_updates", ())

# Running totals per product after each micro-batch that changed them.
PRODUCT_STANDINGS = _define_mart(
    "product_standings", _PRODUCT, *_ADDITIVE_MEASURES, bigint("total_quantity")
)

# Marts that are updated incrementally on each load instead of being rebuilt.
MONTHLY_SALES = _define_mart(
    "monthly_sales",
    _MONTH,
    _REVENUE,
    bigint("orders_cnt"),
    bigint("priced_cnt"),
    double("avg_order_value"),
    boolean("refreshed"),
)
MONTHLY_TRENDS = _define_mart(
    "monthly_trends", _MONTH, _REVENUE, bigint("orders_cnt"), double("avg_order_value")
)
BUYERS_BY_COUNTRY = _define_mart("buyers_by_country", _COUNTRY, bigint("customers_cnt"))
PERIOD_AVG_CHECK = _define_mart("period_avg_check", _CUSTOMER, money("avg_check"))
