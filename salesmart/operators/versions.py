"""Deduplication of conflicting versions of an entity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_by_precedence(
    rows: DataFrame, key_cols: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest ``precedence`` values per key, compared left to right.

    Nulls sort lowest and strings sort by code point. Every output column is compared, so the
    result does not depend on row order. Using an aggregate allows partial aggregation before
    the shuffle and also supports streaming DataFrames.
    """
    if not precedence:
        return rows.select(*key_cols).distinct()
    deduplicated_df = rows.groupBy(*key_cols).agg(
        F.max(F.struct(*precedence)).alias("version")
    )
    return deduplicated_df.select(*key_cols, "version.*")
