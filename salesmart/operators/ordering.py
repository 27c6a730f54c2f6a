"""Row numbers, running totals and ranks that avoid moving all rows to a single partition.

The rows are range-partitioned, sorted and materialised once, which fixes the partition boundaries
that Spark picks by sampling. Each partition then needs only one aggregate of those before it.
"""

import operator
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.lookup import skew_aware_lookup
from salesmart.scratch import materialize

Order = Sequence[Column | str]

# monotonically_increasing_id() stores the position within a partition in this many low bits.
_POSITION_BITS = 33


def descending_order(measure: str, *tie_break: str) -> list[Column]:
    """Order by ``measure`` descending (nulls last), then ``tie_break`` ascending (nulls first)."""
    return [F.desc_nulls_last(measure), *map(F.asc_nulls_first, tie_break)]


def top_rows(rows: DataFrame, count: int, measure: str, *tie_break: str) -> DataFrame:
    """Return the top ``count`` rows by ``measure``. Each task emits only its local top rows."""
    return rows.orderBy(*descending_order(measure, *tie_break)).limit(count)


def top_rows_per_group(
    rows: DataFrame, count: int, group: Sequence[str], measure: str, *tie_break: str
) -> DataFrame:
    """Return the top ``count`` rows of each group, with their row number in ``place``.

    Spark also applies the limit before the shuffle, so large groups stay cheap.
    """
    window = Window.partitionBy(*group).orderBy(*descending_order(measure, *tie_break))
    return rows.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= count
    )


def with_row_number(
    rows: DataFrame, order_by: Order, output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers from ``after + 1``. Deterministic if ``order_by`` has no ties."""
    partitioned_df = _range_partition_with_offsets(rows, order_by)
    return partitioned_df.withColumn(output_col, _place(partitioned_df) + after).drop(
        "_range", "_offset"
    )


def with_running_total(
    rows: DataFrame, order_by: Order, value_col: str, output_col: str
) -> DataFrame:
    """Add the row number as ``place`` and a running total of the non-null column ``value_col``."""
    partitioned_df = _range_partition_with_offsets(rows, order_by)
    window = Window.partitionBy("_range").orderBy("_offset")
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    preceding_total = F.coalesce(
        _aggregate_preceding_partitions(partitioned_df, F.sum(value_col), operator.add),
        F.lit(0),
    )
    new_cols = {
        "place": _place(partitioned_df),
        output_col: preceding_total + F.sum(value_col).over(window),
    }
    return partitioned_df.withColumns(new_cols).drop("_range", "_offset")


def with_preceding_max(
    rows: DataFrame, order_by: Order, value_col: str, output_col: str
) -> DataFrame:
    """Add the max of the non-null column ``value_col`` over preceding rows (null for the first)."""
    partitioned_df = _range_partition_with_offsets(rows, order_by)
    window = Window.partitionBy("_range").orderBy("_offset")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_max = F.greatest(
        _aggregate_preceding_partitions(partitioned_df, F.max(value_col), max),
        F.max(value_col).over(window),
    )
    return partitioned_df.withColumn(output_col, preceding_max).drop(
        "_range", "_offset"
    )


def rank_in_group(
    rows: DataFrame, group: str, measure: str, key_col: str, output_col: str
) -> DataFrame:
    """Add each row's SQL ``RANK`` within its group, by ``measure`` descending with nulls last.

    After one global sort, the rank follows from the distance between the first row of the group
    and the first tied row. Neither a large group nor a large tie has to fit in one task.
    """
    order_by = [group, *descending_order(measure, key_col)]
    numbered_df = with_row_number(rows, order_by, "_place").withColumns(
        {"_group": F.struct(group), "_tie": F.struct(group, measure)}
    )
    start_lookups = [
        (
            numbered_df.groupBy(column).agg(F.min("_place").alias(f"{column}_start")),
            [column],
        )
        for column in ("_group", "_tie")
    ]
    rank = F.col("_tie_start") - F.col("_group_start") + 1
    return skew_aware_lookup(numbered_df, *start_lookups).select(
        *rows.columns, rank.alias(output_col)
    )


def _range_partition_with_offsets(rows: DataFrame, order_by: Order) -> DataFrame:
    """Sort and materialise rows, adding the partition id ``_range`` and ``_offset`` within it."""
    sorted_df = materialize(
        rows.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    )
    return sorted_df.withColumns(
        {
            "_range": F.shiftright("_id", _POSITION_BITS).cast("int"),
            "_offset": F.col("_id").bitwiseAND(2**_POSITION_BITS - 1),
        }
    ).drop("_id")


def _place(partitioned_df: DataFrame) -> Column:
    preceding_count = F.coalesce(
        _aggregate_preceding_partitions(partitioned_df, F.count("*"), operator.add),
        F.lit(0),
    )
    return preceding_count + F.col("_offset") + 1


def _aggregate_preceding_partitions(
    partitioned_df: DataFrame, aggregate: Column, combine: Callable
) -> Column:
    """Combine ``aggregate`` over a row's preceding partitions. Collects one value per partition."""
    partition_aggs = partitioned_df.groupBy("_range").agg(aggregate.alias("summary"))
    # Each partition was written to its own file, so a single file means no preceding partitions.
    summaries = (
        sorted(partition_aggs.collect()) if len(partitioned_df.inputFiles()) > 1 else []
    )
    totals = accumulate((row.summary for row in summaries), combine)
    preceding_by_partition = {
        row["_range"]: total for row, total in zip(summaries[1:], totals, strict=False)
    }
    preceding_values = [
        preceding_by_partition.get(index)
        for index in range(max(preceding_by_partition, default=0) + 1)
    ]
    return F.get(F.lit(preceding_values), "_range").cast(
        partition_aggs.schema["summary"].dataType
    )
