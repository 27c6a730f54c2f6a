"""Approximate frequent values (heavy hitters) for multiple columns in a single scan."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The sketch size and the per-group top-k limit each contribute less than 0.1% error.
COUNTERS = 4096
VALUES_PER_GROUP = 1000

# Merge the per-task sketches in this many groups so that no single task receives them all.
MERGE_GROUPS = 128


def find_frequent_values(
    df: DataFrame, columns: Mapping[str, Column], min_share: float
) -> DataFrame:
    """Return each ``column_name`` and ``value`` with ``rows_est > min_share * total_rows``.

    All columns must have the same type. The estimation error is below 0.2% of the total row count.
    """
    projected = df.select(*(column.alias(name) for name, column in columns.items()))
    group_top_k = projected.groupBy(F.spark_partition_id() % MERGE_GROUPS).agg(
        F.count("*").alias("group_rows"),
        *(
            F.expr(f"approx_top_k({c}, {VALUES_PER_GROUP}, {COUNTERS}) AS {c}")
            for c in columns
        ),
    )
    merge_exprs = [f"flatten(collect_list({name})) AS {name}" for name in columns]
    return (
        group_top_k.selectExpr("sum(group_rows) AS total_rows", *merge_exprs)
        .unpivot("total_rows", list(columns), "column_name", "counts")
        .selectExpr("total_rows", "column_name", "inline(counts) AS (value, count)")
        .groupBy("column_name", "value", "total_rows")
        .agg(F.sum("count").alias("rows_est"))
        .filter(F.col("rows_est") > min_share * F.col("total_rows"))
    )
