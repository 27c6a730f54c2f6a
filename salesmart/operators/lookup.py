"""Lookup joins that preserve the row count, and null-safe existence checks."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.frequency import find_frequent_values
from salesmart.scratch import materialize
from salesmart.session import shuffle_partitions

# A lookup table and its join key columns. The table must be unique on the join key.
LookupSpec = tuple[DataFrame, Sequence[str]]

# A hot key is salted into buckets this many times smaller than an average partition, so that
# several buckets landing in the same partition cause little skew.
SALT_BUCKETS_PER_PARTITION = 16

# At most 500 keys can reach this fraction of the rows. Rarer keys are left to AQE.
MIN_HOT_KEY_FRACTION = 0.002


def lookup(rows: DataFrame, table: DataFrame, *on: str) -> DataFrame:
    """Left join ``table`` to ``rows``. Rows with a null or unmatched key get null lookup columns.

    Use this for pre-aggregated rows or lookup tables that stay small. To join unaggregated rows
    to a growing table, use ``skew_aware_lookup``.
    """
    return rows.join(table, list(on), "left")


def lookup_few(rows: DataFrame, table: DataFrame, *on: str) -> DataFrame:
    """Look up a few rows in a much larger table, using a semi join to avoid shuffling it."""
    if fits_broadcast(table):
        return lookup(rows, table, *on)
    rows = materialize(rows)
    return lookup(rows, table.join(rows, list(on), "left_semi"), *on)


def null_safe_anti_join(
    rows: DataFrame, table: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``table``, treating nulls as equal."""
    existing_keys = table.select(F.struct(*key_cols).alias("known_key"))
    return rows.join(
        existing_keys, F.struct(*key_cols) == F.col("known_key"), "left_anti"
    )


def skew_aware_lookup(
    rows: DataFrame, *lookups: LookupSpec, deal_by: str | None = None
) -> DataFrame:
    """Left join several lookup tables to rows that may be skewed on a key value or on null.

    Spark broadcasts each table within the session's broadcast threshold. For the others, one
    pass over ``rows`` detects the hot keys; their rows are salted across partitions, and only
    the matching lookup rows are replicated. ``rows`` should therefore be cheap to read twice.
    The joins are reordered by cost, so no lookup may depend on another.

    Set ``deal_by`` to a column that distinguishes the rows, if any, to derive the salt from it.
    Otherwise the salt includes the partition id, which prevents pushdown of later filters.
    """
    broadcast_lookups, shuffle_lookups = [], []
    for table, on in lookups:
        (broadcast_lookups if fits_broadcast(table) else shuffle_lookups).append(
            (table, tuple(on))
        )
    hot_keys = _find_hot_keys(rows, [on for _, on in shuffle_lookups])

    # Join the narrowest tables first and the broadcast tables last to minimise shuffle size.
    for table, on in sorted(shuffle_lookups, key=lambda spec: len(spec[0].columns)):
        if fits_broadcast(table, parts=shuffle_partitions(rows.sparkSession)):
            # Each partition of the table fits in memory, so use a hash join to avoid a sort.
            table = table.hint("shuffle_hash")
        if hot_keys[on]:
            rows = _salted_lookup(rows, table, on, hot_keys[on], deal_by)
        else:
            rows = lookup(rows, table, *on)
    for table, on in broadcast_lookups:
        rows = lookup(rows, table, *on)
    return rows


def with_group_aggregates(
    rows: DataFrame, group_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row. Unlike a window, no group has to fit in one task."""
    return skew_aware_lookup(
        rows, (rows.groupBy(*group_cols).agg(*aggregates), group_cols)
    )


def fits_broadcast(table: DataFrame, parts: int = 1) -> bool:
    """Return whether the table's size divided by ``parts`` is within the broadcast threshold."""
    return (
        size_in_bytes(table)
        <= parts * table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def size_in_bytes(table: DataFrame) -> int:
    """Return the optimiser's size estimate: the file size, or a very large value if unknown."""
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _find_hot_keys(
    rows: DataFrame, join_keys: list[tuple[str, ...]]
) -> dict[tuple, dict[int, int]]:
    """For each join key, map the hash of each hot value to its number of salt buckets.

    Frequencies are estimated with a sketch, whose errors affect performance but not correctness.
    """
    if not join_keys:
        return {}
    keys_by_alias = {f"key_{index}": key for index, key in enumerate(join_keys)}
    hashes = {alias: F.xxhash64(*key) for alias, key in keys_by_alias.items()}
    total_buckets = shuffle_partitions(rows.sparkSession) * SALT_BUCKETS_PER_PARTITION
    hot_keys = {key: {} for key in join_keys}
    for row in find_frequent_values(
        rows, hashes, max(1 / total_buckets, MIN_HOT_KEY_FRACTION)
    ).collect():
        hot_keys[keys_by_alias[row.column_name]][row.value] = math.ceil(
            total_buckets * row.rows_est / row.total_rows
        )
    return hot_keys


def _salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    bucket_counts: Mapping[int, int],
    deal_by: str | None,
) -> DataFrame:
    # Cast the join keys, since equal values of different types can hash differently.
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(rows.schema[name].dataType) for name in on)
    )
    bucket_map = F.expr(
        f"map({', '.join(f'{value}L, {count}' for value, count in bucket_counts.items())})"
    )
    num_buckets = F.coalesce(F.try_element_at(bucket_map, key_hash), F.lit(1))
    # The partition id spreads exact duplicates across buckets. Unlike a random number or a row's
    # position, it is stable across task retries.
    non_string_cols = [name for name, dtype in rows.dtypes if dtype != "string"]
    salt_hash = (
        F.hash(deal_by) if deal_by else F.hash(F.spark_partition_id(), *non_string_cols)
    )
    return lookup(
        rows.withColumn("_salt", F.pmod(salt_hash, num_buckets)),
        table.withColumn("_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))),
        *on,
        "_salt",
    ).drop("_salt")
