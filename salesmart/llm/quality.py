"""Document quality filtering by importance resampling.

Fits two bag-of-n-grams models over hashed unigrams and bigrams: a target model on documents
labelled as good, and a raw model on all documents. A document's importance weight is its likelihood
ratio. Taking the top ``k`` by log weight plus Gumbel noise samples without replacement in
proportion to the weights (Xie et al., "Data selection for language models via importance
resampling", 2023).
"""

import math
import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.selection import split_by_possible_match, uniform_draw, keep_ids
from salesmart.llm.tasks import map_rows, apply_row_udf
from salesmart.llm.words import rehash, ngram_hashes, text_bytes, word_hashes
from salesmart.operators.ordering import with_row_number
from salesmart.scratch import materialize

BUCKETS = 10_000

# Fraction of good documents held out of the target model to estimate how unseen ones score.
HELD_OUT_SHARE = 0.25

# Pseudocount added to each bucket of both models. Ratios of much smaller counts are mostly noise,
# which would accumulate and penalize long documents.
SMOOTHING = 100

# Match alphanumeric runs and punctuation runs. Preserve case, since all caps signals low quality.
_TOKEN_PATTERN = re.compile(rb"[\w\x80-\xff]+|[^\w\x80-\xff\s]+")
_STEPS_PER_UNIT = 20


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    num_buckets: int = BUCKETS,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``log_weight``, ``sampling_key`` and ``selected`` for each document row.

    ``labels`` maps a subset of ``doc_id`` values to a ``quality`` of 1 (good) or 0. ``k`` defaults
    to the number of documents above the weight threshold that best separates held-out good
    documents from bad ones, or to all documents if the labels contain only one class.

    Null or blank texts get a null weight and are never selected. Null labels are ignored, and
    conflicting labels resolve to the minimum. Rows with the same id and text share a sampling key,
    and rows tied with the k-th are also selected.
    """
    scores, _, min_key = _resample(documents, labels, k, num_buckets, seed)
    is_selected = F.coalesce(F.col("sampling_key") >= min_key, F.lit(False))
    return scores.withColumn("selected", is_selected)


def filter_by_quality(
    documents: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    num_buckets: int = BUCKETS,
    seed: int = 0,
) -> DataFrame:
    """Return the rows selected by ``score_quality``.

    Rows that may have a rejected id are rescored to avoid shuffling the text.
    """
    scores, sampling_key, min_key = _resample(documents, labels, k, num_buckets, seed)
    rejected = scores.filter(
        F.isnull("sampling_key") | (F.col("sampling_key") < min_key)
    )
    to_rescore, selected = split_by_possible_match(
        documents.filter("doc_id IS NOT NULL"), rejected
    )
    to_rescore = to_rescore.union(documents.filter("doc_id IS NULL"))
    return selected.union(to_rescore.filter(sampling_key >= min_key))


def log_importance(
    raw: DataFrame, target: DataFrame, num_buckets: int = BUCKETS
) -> Column:
    """Fit both models and return the log-likelihood ratio of a raw document's ``text``."""
    raw_counts = _bucket_counts(raw, num_buckets)
    target_counts = _bucket_counts(target, num_buckets)
    raw_total = int(raw_counts.sum())
    target_total = int(target_counts.sum())

    def compute_log_weight(text: bytes) -> float | None:
        buckets, counts = np.unique(
            _ngram_buckets(text, num_buckets), return_counts=True
        )
        if not len(buckets):
            return None
        # Use leave-one-out raw counts so a document is not penalized for its own novel n-grams.
        remaining_total = max(raw_total - int(counts.sum()), 1)
        expected = np.maximum(raw_counts[buckets] - counts, 0) * (
            target_total / remaining_total
        )
        return float(
            counts
            @ np.log((target_counts[buckets] + SMOOTHING) / (expected + SMOOTHING))
        )

    return apply_row_udf(compute_log_weight, "double", text_bytes(), pinned=True)


def _resample(
    documents: DataFrame, labels: DataFrame, k: int | None, num_buckets: int, seed: int
) -> tuple[DataFrame, Column, float]:
    """Return the scores, the sampling key expression and the minimum selected key."""
    labels = labels.select("doc_id", "quality").dropna().groupBy("doc_id")
    labels = labels.agg((F.min("quality") > 0).alias("good"))
    in_target = F.col("good") & (uniform_draw(seed, "doc_id") >= HELD_OUT_SHARE)
    labels = materialize(labels.withColumn("in_target", in_target))

    target = keep_ids(documents.select("doc_id", "text"), labels.filter("in_target"))
    log_weight = log_importance(documents, target, num_buckets)
    noise = -F.log(-F.log(uniform_draw(seed, "doc_id", "text")))
    scores = documents.select(
        "doc_id", log_weight.alias("log_weight"), noise.alias("noise")
    )
    scores = scores.selectExpr(
        "doc_id", "log_weight", "log_weight + noise AS sampling_key"
    )
    scores = materialize(scores)

    valid_scores = scores.filter("log_weight IS NOT NULL")
    if k is None:
        k = _calibrate_selection_count(valid_scores, labels.filter("NOT in_target"))
    keys = valid_scores.select("sampling_key")
    top_k = with_row_number(keys, [F.desc("sampling_key")], "place").filter(
        F.col("place") <= k
    )
    min_key = top_k.agg(F.min("sampling_key")).first()[0]
    return scores, log_weight + noise, math.inf if min_key is None else min_key


def _ngram_buckets(text: bytes, num_buckets: int) -> np.ndarray:
    unigrams = word_hashes(_TOKEN_PATTERN.findall(text))
    # Give all repeated-token bigrams the same hash so repetition accumulates in one bucket.
    bigrams = np.where(
        unigrams[:-1] == unigrams[1:], np.uint64(0), ngram_hashes(unigrams, 2)
    )
    return (
        rehash(np.concatenate([unigrams, bigrams]), 0) % np.uint64(num_buckets)
    ).astype(np.int32)


def _bucket_counts(documents: DataFrame, num_buckets: int) -> np.ndarray:
    def count_ngrams(rows: Iterator[tuple]) -> Iterator[tuple]:
        counts = np.zeros(num_buckets, np.int64)
        for (text,) in rows:
            np.add.at(counts, _ngram_buckets(text, num_buckets), 1)
        return ((bucket, n) for bucket, n in enumerate(counts.tolist()) if n)

    subtotals = map_rows(
        documents.select(text_bytes()), count_ngrams, "bucket int, ngrams long"
    )
    totals = np.zeros(num_buckets, np.int64)
    for bucket, ngram_count in subtotals.groupBy("bucket").sum("ngrams").collect():
        totals[bucket] = ngram_count
    return totals


def _calibrate_selection_count(scores: DataFrame, held_out: DataFrame) -> int:
    """Count the documents above the threshold that minimizes held-out classification error.

    Thresholds are evaluated over roughly a thousand log-scale bins. Ties resolve to the lowest
    threshold, which is placed midway between the adjacent labelled documents.
    """
    score_bin = F.floor(F.asinh("log_weight") * _STEPS_PER_UNIT)
    rejection_cost = F.when(F.col("good"), 1 / HELD_OUT_SHARE).otherwise(-1)
    by_bin = scores.join(held_out, "doc_id").groupBy(score_bin.alias("step"))
    bins = sorted(
        by_bin.agg(F.sum(rejection_cost).alias("cost"), F.max("good")).collect()
    )
    if not any(has_good for _, _, has_good in bins):
        return scores.count()
    split_idx = int(np.argmin(np.cumsum([0, *(row.cost for row in bins[:-1])])))
    threshold = (
        (bins[split_idx - 1].step + bins[split_idx].step) / 2
        if split_idx
        else -math.inf
    )
    return scores.filter(score_bin > threshold).count()
