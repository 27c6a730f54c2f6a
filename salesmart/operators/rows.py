"""Helpers to create, union, count and repartition DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import shuffle_partitions


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def repartition_for_fanout(rows: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition before a fan-out, since Spark would size partitions by the unexpanded input."""
    return rows.repartition(shuffle_partitions(rows.sparkSession), *key_cols)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals, without the Python workers of ``createDataFrame``."""
    records = [F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows]
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*records)))


def row_counts(dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each DataFrame, including empty ones."""
    spark = next(iter(dfs.values())).sparkSession
    zero_counts = create_literal_df(
        spark, [(name, 0) for name in dfs], "table_name string, tally int"
    )
    # Aggregate the union once to avoid a separate shuffle per DataFrame.
    tagged_dfs = [
        df.selectExpr(f"'{name}' AS table_name", "1 AS tally")
        for name, df in dfs.items()
    ]
    return (
        union_all([zero_counts, *tagged_dfs])
        .groupBy("table_name")
        .agg(F.sum("tally").alias("row_count"))
    )
