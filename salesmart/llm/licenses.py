"""Detect license notices in documents using only built-in Spark functions.

Texts and notices are split into overlapping windows of word shingles, and each window is hashed
into MinHash LSH bands. A band shared by a text and a notice gives a candidate start position for
the notice, which is then verified by computing the exact shingle containment at that position.

Because windows overlap, two consecutive shingles of a notice always fall in one window of the text,
whose Jaccard similarity with a window of the notice is then at least ``1 / WINDOW_SHINGLES``; the
same holds for a single-shingle notice. The number of bands is chosen to reach the requested recall
even for such a window. Longer notices have many windows, most with far higher similarity.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.license_notices import STANDARD_NOTICES, Notice
from salesmart.llm.selection import split_by_possible_match
from salesmart.operators.rows import create_literal_df
from salesmart.scratch import materialize

SHINGLE_WORDS = 3
WINDOW_SHINGLES = 8
WINDOW_STRIDE = 6

# This many characters of notices produce a broadcast index of about 20 MB. Longer lists are
# processed in batches, with one pass over the documents per batch.
INDEX_CHARS = 500_000


def scan_licenses(
    documents: DataFrame,
    notices: Sequence[Notice] = STANDARD_NOTICES,
    min_containment: float = 0.8,
    recall: float = 0.999,
    rows_per_band: int = 1,
    index_chars: int = INDEX_CHARS,
) -> DataFrame:
    """Return ``doc_id``, ``license`` and ``containment`` for each license found in a document.

    ``containment`` is the fraction of a notice's shingles found at one location in the text, and
    must be at least ``min_containment``. Case and punctuation are ignored. Where notices of the
    same family overlap in a text, only the best match is reported.

    A text or notice that is null or has fewer than three words matches nothing. Rows with the same
    id, including a null id, are reported as one document.
    """
    texts = documents.select(
        "doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key")
    )
    num_bands = min_bands_for_recall(1 / WINDOW_SHINGLES, rows_per_band, recall)
    batches = _parts(notices, index_chars)
    scored = [
        _compute_containment(texts, batch, num_bands, rows_per_band)
        for batch in batches
    ]
    matches = reduce(DataFrame.union, scored).filter(
        F.col("containment") >= min_containment
    )

    # Drop licenses whose notice only resembles, or is a prefix of, the declared one.
    best_matches = _suppress_overlapping_matches(_with_spans(matches)).groupBy(
        "doc_id", "license"
    )
    return best_matches.agg(F.max("closeness.containment").alias("containment"))


def min_bands_for_recall(similarity: float, rows_per_band: int, recall: float) -> int:
    """Return the minimum number of LSH bands needed to reach ``recall`` at this ``similarity``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows_per_band))


def _parts(notices: Sequence[Notice], max_chars: int) -> Iterator[list[Notice]]:
    batch, batch_chars = [], 0
    for notice in notices:
        if batch and batch_chars + len(notice.text or "") > max_chars:
            yield batch
            batch, batch_chars = [], 0
        batch.append(notice)
        batch_chars += len(notice.text or "")
    yield batch or [Notice("none", "")]


def _compute_containment(
    texts: DataFrame, batch: list[Notice], num_bands: int, rows_per_band: int
) -> DataFrame:
    """Find candidate notices with LSH and compute their containment around each hit."""
    rows = [
        (i, item.license, item.family or item.license, item.text)
        for i, item in enumerate(batch)
    ]
    schema = "notice int, license string, family string, text string"
    notices = materialize(
        _shingle_texts(create_literal_df(texts.sparkSession, rows, schema))
    )

    index = _compute_lsh_bands(
        notices, "notice", num_bands, rows_per_band
    ).withColumnRenamed("start", "offset")
    hits = _compute_lsh_bands(
        _shingle_texts(texts), "row_key", num_bands, rows_per_band
    ).join(F.broadcast(index), "band")
    location = F.struct("notice", (F.col("start") - F.col("offset")).alias("start"))
    retrieved = materialize(
        hits.groupBy("row_key").agg(F.collect_set(location).alias("places"))
    )

    filtered, _ = split_by_possible_match(texts, retrieved, "row_key")
    candidates = _shingle_texts(filtered.join(retrieved, "row_key")).select(
        "*", F.inline("places")
    )
    notice_sets = notices.withColumn("wanted", F.array_distinct("shingles"))
    notice_sets = notice_sets.withColumn("length", F.size("shingles")).drop("shingles")
    margin = WINDOW_SHINGLES + F.shiftright("length", 1)
    context_start = F.greatest(F.col("start") - margin, F.lit(0))
    context = F.slice("shingles", context_start + 1, F.col("length") + 2 * margin)
    overlap = F.size(F.array_intersect("wanted", context))
    total = F.size("wanted")
    return candidates.join(F.broadcast(notice_sets), "notice").select(
        "doc_id",
        "row_key",
        "family",
        "license",
        "wanted",
        "length",
        context.alias("there"),
        context_start.alias("origin"),
        (overlap / total).alias("containment"),
        (2 * overlap - total).alias("evidence"),
    )


def _with_spans(matches: DataFrame) -> DataFrame:
    """Add the ``first`` and ``last`` positions of a span that covers every matched shingle.

    The chosen span minimizes ``misfit``, its deviation from the notice in length and start offset.
    """
    max_int = F.lit(2**31 - 1)

    def annotate_hit(hit: Column, i: Column) -> Column:
        prev_hit = F.get("hits", i - 1)
        next_hit = F.get("hits", i + 1)
        return F.struct(
            hit["at"].alias("at"),
            (F.array_position("wanted", hit["shingle"]) - 1)
            .cast("int")
            .alias("offset"),
            F.when(next_hit["shingle"] == hit["shingle"], next_hit["at"])
            .otherwise(max_int)
            .alias("again"),
            F.when(~prev_hit["shingle"].eqNullSafe(hit["shingle"]), hit["at"]).alias(
                "debut"
            ),
        )

    def make_state(end: Column, best: Column) -> Column:
        return F.struct(end.alias("end"), best.alias("best"))

    def update_state(acc: Column, hit: Column) -> Column:
        cost = F.abs(acc["end"] - hit["at"] + 1 - F.col("length")) + hit["offset"]
        candidate = F.array(cost, hit["at"], acc["end"])
        # A span that starts after this hit must extend to the next occurrence of the same shingle.
        return make_state(
            F.greatest(acc["end"], hit["again"]), F.least(acc["best"], candidate)
        )

    indexed = F.transform(
        "there",
        lambda x, i: F.struct(x.alias("shingle"), (F.col("origin") + i).alias("at")),
    )
    hits = F.sort_array(
        F.filter(indexed, lambda x: F.array_contains("wanted", x["shingle"]))
    )
    links = F.sort_array(F.transform("hits", annotate_hit))
    span = F.aggregate(
        "links", make_state(F.array_max("links.debut"), F.array(max_int)), update_state
    )["best"]
    with_span = (
        matches.withColumn("hits", hits)
        .withColumn("links", links)
        .withColumn("span", span)
    )
    span_columns = {
        name: F.col("span")[i] for i, name in enumerate(["misfit", "first", "last"])
    }
    return with_span.withColumns(span_columns)


def _suppress_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Apply greedy non-maximum suppression to overlapping matches within each license family.

    A suppressed match cannot suppress others, as it may be pieced together from adjacent notices.
    """

    def append_match(acc: Column, match: Column) -> Column:
        def suppresses(other: Column) -> Column:
            has_priority = (other["closeness"] > match["closeness"]) | (
                other["license"] == match["license"]
            )
            return (
                has_priority
                & (other["first"] <= match["last"])
                & (match["first"] <= other["last"])
            )

        return F.when(F.exists(acc, suppresses), acc).otherwise(
            F.array_append(acc, match)
        )

    keys = ["doc_id", "row_key", "family"]
    by_start = Window.partitionBy(*keys).orderBy("first")
    prev_max_end = F.max("last").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = matches.withColumn("after_gap", F.col("first") > prev_max_end)
    islands = gaps.withColumn("chain", F.count_if("after_gap").over(by_start))

    score = F.struct("evidence", "containment").alias("closeness")
    fit = (-F.col("misfit")).alias("fit")
    match_set = F.collect_set(F.struct(score, fit, "first", "last", "license"))
    ranked = islands.groupBy(*keys, "chain").agg(
        F.sort_array(match_set, asc=False).alias("ranked")
    )
    return ranked.select(
        "doc_id", F.inline(F.aggregate("ranked", F.slice("ranked", 1, 1), append_match))
    )


def _shingle_texts(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with ``shingles``, the hashes of its word n-grams in text order."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    last_start = F.size("words") - SHINGLE_WORDS
    shingles = F.transform(
        F.when(last_start >= 0, F.sequence(F.lit(0), last_start)),
        lambda start: F.xxhash64(
            *(F.col("words")[start + i] for i in range(SHINGLE_WORDS))
        ),
    )
    return (
        texts.withColumn("words", words)
        .withColumn("shingles", shingles)
        .drop("text", "words")
    )


def _compute_lsh_bands(
    shingled: DataFrame, key: str, num_bands: int, rows_per_band: int
) -> DataFrame:
    """Return one row per window and band, with the key, window ``start`` and ``band`` hash.

    This produces many rows, but Spark streams them through generated code and never stores them.
    """
    last_index = F.size("shingles") - 1
    last_start = F.greatest(last_index - (WINDOW_SHINGLES - WINDOW_STRIDE), F.lit(0))
    starts = F.when(
        last_index >= 0, F.sequence(F.lit(0), last_start, F.lit(WINDOW_STRIDE))
    )
    windows = shingled.select(key, "shingles", F.explode(starts).alias("start"))
    shingle_cols = {
        f"shingle_{i}": F.col("shingles")[F.least(F.col("start") + i, last_index)]
        for i in range(WINDOW_SHINGLES)
    }
    seeds = F.explode(F.array(*(F.xxhash64(F.lit(band)) for band in range(num_bands))))
    seeded = windows.withColumns(shingle_cols).select(
        key, "start", *shingle_cols, seeds.alias("seed")
    )

    def min_hash(row: int) -> Column:
        seed = F.col("seed").bitwiseXOR(row)
        return F.least(
            *(F.xxhash64(F.col(name).bitwiseXOR(seed)) for name in shingle_cols)
        )

    return seeded.select(
        key, "start", F.xxhash64(*map(min_hash, range(rows_per_band))).alias("band")
    )
