"""Content fingerprints for detecting data that a job has already processed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fingerprint(df: DataFrame) -> str:
    """Return a short, order-independent checksum of all rows, including duplicates."""
    return df.agg(fingerprint_agg(df.columns)).first()[0]


def fingerprint_agg(columns: Sequence[str]) -> Column:
    """Return an aggregate expression that computes the ``fingerprint`` of ``columns`` per group."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = ", ".join(f"`{column}`, `{column}` IS NULL" for column in columns)
    hash_sum = f"coalesce(sum(CAST(xxhash64({hash_inputs}) AS decimal(38, 0))), 0)"
    return F.expr(
        f"concat(count(*), '-', lower(conv(string(pmod({hash_sum}, {2**64})), 10, 16)))"
    )
