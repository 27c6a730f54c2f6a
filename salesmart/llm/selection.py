"""Filter documents by a table of ids without shuffling the text of the whole corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.scratch import materialize

# Maximum Bloom filter size in 64-bit words, regardless of the number of ids. Ten million ids give a
# false positive rate of about 1 in 7; with billions, the filter saturates and every row is joined.
FILTER_WORDS = 2**20


def split_by_possible_match(
    df: DataFrame, ids: DataFrame, key: str = "doc_id"
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``ids`` and rows whose key definitely is not.

    Uses a broadcast single-hash Bloom filter, so neither output is shuffled. ``ids`` should be
    cheap to re-read.
    """
    word_col = unique_column_name(df, "word")
    bits_col = unique_column_name(df, "bits")
    slot = F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(64 * FILTER_WORDS))
    word_index = F.shiftright(slot, 6)
    bit_index = (slot % 64).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap = F.broadcast(
        ids.groupBy(word_index.alias(word_col)).agg(F.bit_or(bit_mask).alias(bits_col))
    )
    is_set = (
        (word_index == F.col(word_col))
        & (F.bit_get(bits_col, bit_index) == 1)
        & F.col(key).isNotNull()
    )
    return df.join(bitmap, is_set, "left_semi"), df.join(bitmap, is_set, "left_anti")


def keep_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids``."""
    possible_matches, _ = split_by_possible_match(documents, ids)
    return _filter_by(possible_matches, ids, "left_semi")


def exclude_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is null or not in ``ids``."""
    possible_matches, non_matches = split_by_possible_match(documents, ids)
    return non_matches.union(_filter_by(possible_matches, ids, "left_anti"))


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Keep the row with the longest text for each ``doc_id``, plus all rows with a null id.

    Ties are broken by a hash of the whole row. Only rows with a duplicate id are shuffled.
    """
    counts = documents.filter("doc_id IS NOT NULL").groupBy("doc_id").count()
    duplicate_ids = materialize(counts.filter("count > 1").select("doc_id"))
    if duplicate_ids.isEmpty():
        return documents
    sort_key = F.struct(F.length("text"), F.sha2(F.struct("*").cast("string"), 256))
    deduplicated = keep_ids(documents, duplicate_ids).groupBy("doc_id")
    deduplicated = deduplicated.agg(
        F.max_by(F.struct("*"), sort_key).alias("winner")
    ).select("winner.*")
    return exclude_ids(documents, duplicate_ids).union(deduplicated)


def uniform_draw(seed: int, *key_columns: Column | str) -> Column:
    """Return a uniform value in (0, 1) per row that is deterministic across runs and retries."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_columns), 12) + 0.5
    ) / 2**52


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _filter_by(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    join_key = unique_column_name(documents, "listed")
    # The id table grows with the corpus, so use a shuffle hash join and never broadcast it.
    ids = ids.select(F.col("doc_id").alias(join_key)).hint("shuffle_hash")
    return documents.join(ids, F.col("doc_id") == F.col(join_key), how)
