"""Linear regression of quantity sold per product."""

from fractions import Fraction
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession

from salesmart.marts.summary import aggregate_sales
from salesmart.operators.rows import create_literal_df
from salesmart.schema.warehouse import DIM_PRODUCT, SALES_FACT
from salesmart.sources import Source, open_source

# Maps each model term to its SQL expression and the scale factor that makes it an integer.
TERMS = {
    "intercept": ("1", 1),
    "rating": ("rating", 100),
    "reviews": ("reviews", 1),
    "price": ("price", 100),
}


def fit_sales_on_rating(spark: SparkSession, source: Source) -> DataFrame:
    """Fit quantity sold on rating, reviews and price by least squares, one observation per product.

    The normal equations are built from integer sums and solved with exact fractions, so detecting
    a singular system needs no tolerance. If the solution is not unique, all coefficients are null.
    """
    tables = open_source(spark, source)
    products = tables.follow(
        aggregate_sales(tables.read(SALES_FACT), "product_id"), DIM_PRODUCT
    )
    observations = products.dropna(
        subset=["rating", "reviews", "price", "total_quantity"]
    )

    moments = _sums_of_products(observations, [*TERMS.values(), ("total_quantity", 1)])
    solution = solve_exactly(moments[:-1])
    coefficients = map(float, solution) if solution else [None] * len(TERMS)
    rows = [
        (*estimate, int(moments[0][0]))
        for estimate in zip(TERMS, coefficients, strict=True)
    ]
    return create_literal_df(
        spark, rows, "term string, coefficient double, products_cnt bigint"
    )


def solve_exactly(augmented_matrix: list[list[Fraction]]) -> list[Fraction] | None:
    """Solve a linear system by Gauss-Jordan elimination, or return None if it is singular."""
    rows = [list(equation) for equation in augmented_matrix]
    for column in range(len(rows)):
        rows[column:] = sorted(rows[column:], key=lambda row: row[column] == 0)
        if rows[column][column] == 0:
            return None
        pivot_row = [value / rows[column][column] for value in rows[column]]
        rows = [
            [v - row[column] * p for v, p in zip(row, pivot_row, strict=True)]
            for row in rows
        ]
        rows[column] = pivot_row
    return [row[-1] for row in rows]


def _sums_of_products(
    df: DataFrame, variables: list[tuple[str, int]]
) -> list[list[Fraction]]:
    scaled = [
        f"CAST({expr} * {factor} AS decimal(19, 0))" for expr, factor in variables
    ]
    pairs = list(combinations_with_replacement(range(len(variables)), 2))
    sums = df.selectExpr(*(f"sum({scaled[i]} * {scaled[j]})" for i, j in pairs)).first()
    matrix = [[Fraction()] * len(variables) for _ in variables]
    for (i, j), total in zip(pairs, sums, strict=True):
        matrix[i][j] = matrix[j][i] = Fraction(total or 0) / (
            variables[i][1] * variables[j][1]
        )
    return matrix
