"""Column-level profiling of the raw table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.rows import create_literal_df
from salesmart.schema.raw import RAW_SALES
from salesmart.schema.table import Field
from salesmart.sources import Source, open_source


def profile_raw_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact missing and distinct counts, min, max and mode for each raw column.

    Values are returned as strings but ordered by their native type; ties for the mode go to the
    smallest value. The table is scanned once, and each task shuffles each value only once.
    """
    unpivot_sql = f"inline(array({', '.join(map(_unpivot_expr, RAW_SALES.fields))}))"
    values = open_source(spark, source).read(RAW_SALES).selectExpr(unpivot_sql)
    counts = values.groupBy("column_name", "number", "text").agg(
        F.count("*").alias("held")
    )
    zero_count_rows = [(name, 0) for name in RAW_SALES.columns]
    zero_counts = create_literal_df(
        spark, zero_count_rows, "column_name string, held long"
    )
    non_null_filter = "FILTER (WHERE text IS NOT NULL)"
    agg_exprs = (
        "sum(held) AS row_count",
        "sum(if(text IS NULL, held, 0)) AS null_rows",
        "sum(if(text = '', held, 0)) AS empty_rows",
        "count(text) AS distinct_values",
        f"(min(struct(number, text)) {non_null_filter}).text AS min_value",
        f"(max(struct(number, text)) {non_null_filter}).text AS max_value",
        f"(min(struct(-held, number, text)) {non_null_filter}).text AS top_value",
        f"coalesce(max(held) {non_null_filter}, 0) AS top_rows",
    )
    grouped = counts.unionByName(zero_counts, allowMissingColumns=True).groupBy(
        "column_name"
    )
    return grouped.agg(*map(F.expr, agg_exprs))


def _unpivot_expr(field: Field) -> str:
    """Build a SQL struct of the column name, an integer sort key and the value as a string."""
    name = field.name
    if field.sql_type.startswith("decimal"):
        sort_key = f"{name} * {10**field.type.scale}"
    else:
        sort_key = {"string": "NULL", "date": f"unix_date({name})"}.get(
            field.sql_type, name
        )
    return f"struct('{name}' AS column_name, bigint({sort_key}) AS number, string({name}) AS text)"
