"""Fuzzy matching of strings at edit distance one, without pairwise comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.text import row_digest
from salesmart.operators.rows import repartition_for_fanout


def build_one_edit_edges(
    rows: DataFrame, node_col: str, text_col: str, scope_cols: Sequence[str]
) -> DataFrame:
    """Build edges between strings in a scope that differ by one inserted or replaced code point.

    Blocking keys come from splitting a string into a prefix and a suffix at every position, with
    and without dropping the code point there. Two distinct strings are one edit apart if and only
    if they share a key, so linking each to the smallest node in its blocks gives the same connected
    components as linking all pairs. Strings must be distinct within a scope, which limits a block
    to one string per code point.
    """
    blocking_keys = (
        repartition_for_fanout(rows, node_col)
        .withColumn("position", F.explode(F.sequence(F.lit(0), F.length(text_col))))
        .withColumn("dropped", F.explode(F.lit([0, 1])))
        .filter(F.col("position") + F.col("dropped") <= F.length(text_col))
        .withColumn("head", F.left(text_col, "position"))
        .withColumn(
            "tail", F.substr(text_col, F.col("position") + F.col("dropped") + 1)
        )
        .select(node_col, row_digest([*scope_cols, "head", "tail"]).alias("cut"))
    )
    min_node = F.min(node_col).over(Window.partitionBy("cut")).alias("first")
    return blocking_keys.select(node_col, min_node).filter(
        F.col(node_col) != F.col("first")
    )
