"""Sales totals by product, customer, store, supplier and month, used to build the marts.

The fact table is aggregated by id before joining a dimension. Partial aggregation reduces a hot key
to one row per task before any shuffle, and the join reuses the partitioning of the aggregation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.measures import money_sum
from salesmart.functions.periods import year_and_month
from salesmart.operators.lookup import lookup, lookup_few
from salesmart.operators.ordering import top_rows
from salesmart.schema.marts import (
    SALES_BY_CUSTOMER,
    SALES_BY_MONTH,
    SALES_BY_PRODUCT,
    SALES_BY_STORE,
    SALES_BY_SUPPLIER,
)
from salesmart.schema.table import Table
from salesmart.schema.warehouse import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_STORE,
    DIM_SUPPLIER,
    SALES_FACT,
)
from salesmart.scratch import materialize
from salesmart.session import run_concurrently
from salesmart.sources import Frames, Source, Tables, open_source

_TOTALS_BY_DIMENSION = {
    DIM_PRODUCT: SALES_BY_PRODUCT,
    DIM_CUSTOMER: SALES_BY_CUSTOMER,
    DIM_STORE: SALES_BY_STORE,
    DIM_SUPPLIER: SALES_BY_SUPPLIER,
}

# Dimension columns that the marts output or use as join keys.
_DIMENSION_ATTRIBUTES = {
    DIM_PRODUCT: ("name AS product_name", "category_id", "rating", "reviews"),
    DIM_CUSTOMER: ("first_name", "last_name", "country_id"),
    DIM_STORE: ("name AS store_name", "city_id"),
    DIM_SUPPLIER: ("name AS supplier_name", "city_id"),
}


def aggregate_sales(sales: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate the additive measures by ``keys``. Spark prunes any not selected downstream.

    ``orders_cnt`` counts all sales, and ``priced_cnt`` counts those with a non-null price.
    """
    return sales.groupBy(*keys).agg(*_additive_measures())


def compute_totals(table: Table, sales: DataFrame) -> DataFrame:
    """Aggregate ``sales`` to the grain and columns of the given totals table."""
    keys = year_and_month() if table == SALES_BY_MONTH else table.key
    return aggregate_sales(sales, *keys).select(*table.columns)


def compute_totals_in_one_scan(sales: DataFrame, *tables: Table) -> Tables:
    """Compute several totals tables in a single scan of ``sales`` using grouping sets."""
    keys = list(dict.fromkeys(key for table in tables for key in table.key))
    grouped = sales.select("*", *year_and_month()).groupingSets(
        [t.key for t in tables], *keys
    )
    totals = materialize(
        grouped.agg(F.grouping_id().alias("level"), *_additive_measures())
    )

    def get_grouping_id(table: Table) -> int:
        return int("".join("0" if key in table.key else "1" for key in keys), 2)

    frames = {
        table.name: totals.filter(F.col("level") == get_grouping_id(table))
        for table in tables
    }
    return Frames(sales.sparkSession, frames)


def _additive_measures() -> list[Column]:
    return [
        F.sum("quantity").alias("total_quantity"),
        money_sum("total_price").alias("total_revenue"),
        F.count("*").alias("orders_cnt"),
        F.count("total_price").alias("priced_cnt"),
    ]


class LazySalesSummary:
    """Sales totals computed on demand and pruned to the columns that a mart reads."""

    def __init__(self, tables: Tables, stored_totals: Tables | None = None):
        """If ``stored_totals`` is given, read totals from it instead of scanning the fact table."""
        self.tables = tables
        self._kept_totals = stored_totals

    def totals(self, table: Table) -> DataFrame:
        if self._kept_totals:
            return self._kept_totals.read(table)
        return compute_totals(table, self.tables.read(SALES_FACT))

    def details(self, dimension: Table) -> DataFrame:
        return self.tables.read(dimension).selectExpr(
            dimension.id, *_DIMENSION_ATTRIBUTES[dimension]
        )

    def by(self, dimension: Table) -> DataFrame:
        """Return totals and dimension attributes for each id with sales, including the null id."""
        return lookup(
            self.totals(_TOTALS_BY_DIMENSION[dimension]),
            self.details(dimension),
            dimension.id,
        )

    def top(self, dimension: Table, n: int, measure: str) -> DataFrame:
        """Return the top ``n`` rows of ``by(dimension)``, selected before joining attributes."""
        top_totals = top_rows(
            self.totals(_TOTALS_BY_DIMENSION[dimension]), n, measure, dimension.id
        )
        return lookup_few(top_totals, self.details(dimension), dimension.id)

    def by_month(self) -> DataFrame:
        return self.totals(SALES_BY_MONTH)

    def follow(self, dimension: Table, *parent_dimensions: Table) -> DataFrame:
        """Return ``by(dimension)`` joined to the given parent dimensions."""
        return self.tables.follow(self.by(dimension), *parent_dimensions)


class MaterializedSummary(LazySalesSummary):
    """Sales totals materialized up front for reuse across multiple marts."""

    def __init__(self, tables: Tables, stored_totals: Tables | None = None):
        super().__init__(tables, stored_totals)
        lazy_summary = LazySalesSummary(tables, stored_totals)
        totals = [lazy_summary.by_month(), *map(lazy_summary.by, _DIMENSION_ATTRIBUTES)]
        self._months, *by_dimension = run_concurrently(
            tables.spark, materialize, totals
        )
        self._by_dimension = dict(zip(_DIMENSION_ATTRIBUTES, by_dimension, strict=True))

    def by(self, dimension: Table) -> DataFrame:
        return self._by_dimension[dimension]

    def top(self, dimension: Table, n: int, measure: str) -> DataFrame:
        return top_rows(self.by(dimension), n, measure, dimension.id)

    def by_month(self) -> DataFrame:
        return self._months


MartSource = Source | LazySalesSummary


def summarize(spark: SparkSession, source: MartSource) -> LazySalesSummary:
    """Return ``source`` if it is already a summary, otherwise a lazy summary of that warehouse."""
    return (
        source
        if isinstance(source, LazySalesSummary)
        else LazySalesSummary(open_source(spark, source))
    )
