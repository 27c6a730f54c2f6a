"""Format-preserving PII pseudonymization using only built-in Spark functions.

A pseudonym is a keyed permutation of the value. Equal values get the same pseudonym across
documents and runs, and distinct values never collide, with no lookup table or shuffle.
"""

import hashlib
import logging
from collections.abc import Callable, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.feistel import bind, permute
from salesmart.llm.pii_formats import FORMATS, PiiFormat
from salesmart.llm.selection import unique_column_name

log = logging.getLogger(__name__)

SECRET_CONF_KEY = "spark.salesmart.pseudonyms.secret"

# A match must not be part of a word or a longer number, but a date may have a time suffix.
_LEFT_BOUNDARY = r"(?<![\p{L}\p{N}_])(?<!\d[.-](?=\d))"
_RIGHT_BOUNDARY = r"(?:(?![\p{L}\p{N}_]|[.-]\d)|(?=T\d\d:))"


def pseudonymize(
    documents: DataFrame,
    secret: str,
    formats: Sequence[PiiFormat] = FORMATS,
    inverse: bool = False,
    kinds_column: str = "pii_kinds",
) -> DataFrame:
    """Pseudonymize valid matches of ``formats`` in ``text`` and add an array of their PII kinds.

    With ``inverse``, the same secret restores the original values, except for email case and a
    date's zero padding or month abbreviation. The key appears in the query plan, so treat event
    logs as being as sensitive as the secret.

    Null and empty texts are unchanged and get an empty array. Text around matches is preserved.
    Rows are processed independently, so duplicate rows produce identical output.
    """
    pattern = _combine_patterns(formats)
    key = hashlib.sha256(secret.encode()).hexdigest()
    temp_col = unique_column_name(documents, "found")
    matches = F.regexp_extract_all("text", F.lit(pattern), 0)
    replacements = F.transform(
        matches, lambda m: _build_replacement(m, formats, key, inverse)
    )

    kinds = F.array_compact(F.col(temp_col)["kind"])
    segments = F.zip_with(
        F.split("text", pattern),
        temp_col,
        lambda sep, repl: F.concat_ws("", sep, repl["text"]),
    )
    text = F.when(F.size(temp_col) > 0, F.array_join(segments, "")).otherwise(
        F.col("text")
    )
    output_columns = {"text": text, kinds_column: F.coalesce(kinds, F.array())}
    return (
        documents.withColumn(temp_col, replacements)
        .withColumns(output_columns)
        .drop(temp_col)
    )


def get_session_secret(spark: SparkSession) -> str:
    """Return the secret from the session config, or warn and return an empty string if unset."""
    secret = spark.conf.get(SECRET_CONF_KEY, "")
    if not secret:
        log.warning(
            "%s is not set, so anybody can reverse the pseudonyms", SECRET_CONF_KEY
        )
    return secret


def _combine_patterns(formats: Sequence[PiiFormat]) -> str:
    """Build a single regex that matches any of the formats, trying them in order."""
    groups = groupby(formats, lambda fmt: fmt.opening)
    branches = (
        f"{guard}(?:{'|'.join(fmt.pattern for fmt in group)})"
        for guard, group in groups
    )
    return f"{_LEFT_BOUNDARY}(?:{'|'.join(branches)}){_RIGHT_BOUNDARY}"


def _build_replacement(
    value: Column, formats: Sequence[PiiFormat], key: str, inverse: bool
) -> Column:
    """Build a (``text``, ``kind``) struct. Invalid values are unchanged and get a null kind."""

    def replace(format_idx: Column) -> Column:
        def dispatch(fn: Callable[[PiiFormat], Column]) -> Column:
            return F.coalesce(
                *(F.when(format_idx == i, fn(fmt)) for i, fmt in enumerate(formats))
            )

        kind = dispatch(lambda fmt: F.lit(fmt.kind))
        digits = dispatch(lambda fmt: fmt.digits(value)).cast("array<int>")
        permuted = bind(
            dispatch(lambda fmt: fmt.radices(value)),
            lambda radices: permute(
                digits, radices, F.concat(F.lit(key), kind), inverse
            ),
        )
        text = bind(
            permuted,
            lambda new_digits: dispatch(lambda fmt: fmt.write(value, new_digits)),
        )
        return F.struct(F.coalesce(text, value).alias("text"), kind.alias("kind"))

    matches = (
        F.when(
            value.rlike(f"^(?:{fmt.pattern})$"), F.when(fmt.is_valid(value), format_idx)
        )
        for format_idx, fmt in enumerate(formats)
    )
    return bind(F.coalesce(*matches), replace)
