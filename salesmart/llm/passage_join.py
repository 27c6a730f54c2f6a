"""Similarity join that matches each query passage to a similar passage in an earlier document.

The join uses prefix filtering: a match lacks only a few of the query's tokens, so it must contain
one of the rarest. Candidates containing those tokens are verified in rounds of increasing size,
until one matches or none remain. A query with many matches therefore stops early, and one with too
many tokens absent from all earlier texts is never compared.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from salesmart.llm.compact_windows import sliding_distinct_counts, sliding_extreme
from salesmart.llm.selection import split_by_possible_match
from salesmart.llm.tasks import map_rows
from salesmart.operators.lookup import lookup, skew_aware_lookup
from salesmart.scratch import materialize, materialize_with_cleanup

# A passage's first and last tokens may occur up to this many tokens outside the source passage.
MARGIN = 5

_ROUND_GROWTH_FACTOR = 8


def find_similar_starts(
    queries: DataFrame, corpus: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``source_id`` for query passages similar to an earlier one.

    Both inputs have a ``doc_id`` and a segment of its ``tokens``, and should be cheap to re-read.
    A query segment begins at the first of its sorted ``starts``, which no other segment shares.
    Its passages must also be present in ``corpus``.
    """

    def verify_pairs(pairs: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, segment_start, starts, tokens, source_id, context in pairs:
            in_context = fast_isin(tokens, context)
            offsets = _filter_starts_by_coverage(
                tokens, starts - starts[0], in_context, width, threshold
            )
            if (
                len(offsets)
                and (
                    is_match := _matches_any_passage(
                        tokens, offsets, context, width, threshold
                    )
                ).any()
            ):
                yield doc_id, segment_start, starts[0] + offsets[is_match], source_id

    spark = queries.sparkSession
    probes = materialize_with_cleanup(
        spark, lambda: _build_probes(queries, corpus, width, threshold)
    )
    index = materialize_with_cleanup(
        spark, lambda: _build_context_index(corpus, probes, width)
    )
    schema = "doc_id long, stretch long, starts array<long>, source_id long"
    trimmed_tokens = F.slice(
        "tokens", F.col("starts")[0] - F.col("origin") + 1, F.size("tokens")
    )
    results = []
    lower = 0
    upper = _ROUND_GROWTH_FACTOR
    while not results or not probes.isEmpty():
        batch = index.filter(F.col("turn").between(lower, upper - 1))
        pairs = skew_aware_lookup(probes, (batch, ["key"]), deal_by="doc_id").filter(
            "source_id < doc_id"
        )
        pairs = pairs.withColumn("tokens", trimmed_tokens)
        pairs = pairs.select(
            "doc_id", "stretch", "starts", "tokens", "source_id", "context"
        )
        matches = materialize(map_rows(pairs, verify_pairs, schema))
        results.append(matches.withColumn("start", F.explode("starts")))
        probes = materialize(
            remove_matched_starts(probes.filter(F.col("count") > upper), results[-1])
        )
        lower, upper = upper, upper * _ROUND_GROWTH_FACTOR
    matches = reduce(DataFrame.union, results)
    return matches.groupBy("doc_id", "start").agg(F.min("source_id").alias("source_id"))


def remove_matched_starts(df: DataFrame, matches: DataFrame) -> DataFrame:
    """Remove each matched ``start`` from its segment's ``starts``, dropping rows with none left."""
    matched = matches.groupBy("doc_id", "stretch").agg(
        F.collect_set("start").alias("settled")
    )
    starts = F.coalesce(F.array_except("starts", "settled"), "starts")
    remaining = lookup(df, matched.hint("merge"), "doc_id", "stretch").withColumn(
        "starts", starts
    )
    return remaining.filter(F.size("starts") > 0).drop("settled")


def group_without_partial_agg(df: DataFrame, *keys: str) -> GroupedData:
    """Repartition, then group. Collecting partial lists before the shuffle only adds a sort."""
    return df.repartition(*keys).groupBy(*keys)


def fast_isin(tokens: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Compute ``np.isin``, but much faster for short arrays. ``values`` must not be empty."""
    values = np.sort(values)
    return values.take(values.searchsorted(tokens), mode="clip") == tokens


def _build_probes(
    queries: DataFrame, corpus: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Build probe rows with a join ``key``, the ``starts`` it covers and its token's ``count``."""

    def generate_probes(segments: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, segment_start, starts, tokens, position_counts in segments:
            counts = np.zeros(len(tokens), np.int64)
            counts[position_counts[::2]] = position_counts[1::2]
            for key, count, offsets in _generate_probe_keys(
                tokens, counts, starts - segment_start, width, threshold
            ):
                excerpt = tokens[offsets[0] : offsets[-1] + width]
                yield doc_id, segment_start, key, count, segment_start + offsets, segment_start + offsets[
                    0
                ], excerpt

    counts = corpus.select("doc_id", F.explode("tokens").alias("token")).groupBy(
        "token"
    )
    id_bounds = F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    counts = counts.agg(F.count("*").alias("count"), *id_bounds)
    queries = queries.select(
        "doc_id", F.col("starts")[0].alias("stretch"), "starts", "tokens"
    )
    postings = queries.select(
        "doc_id", "stretch", F.posexplode("tokens").alias("place", "token")
    )
    shared = materialize(counts.filter("first < last").drop("last")).hint(
        "shuffle_hash"
    )
    postings = skew_aware_lookup(postings, (shared, ["token"]), deal_by="doc_id")
    seen = group_without_partial_agg(
        postings.filter("first < doc_id"), "doc_id", "stretch"
    )
    seen = seen.agg(F.flatten(F.collect_list(F.array("place", "count"))).alias("known"))
    schema = (
        "doc_id long, stretch long, key long, count long, starts array<long>, origin long, "
        "tokens array<long>"
    )
    return map_rows(
        queries.join(seen.hint("merge"), ["doc_id", "stretch"]), generate_probes, schema
    )


def _generate_probe_keys(
    tokens: np.ndarray,
    counts: np.ndarray,
    starts: np.ndarray,
    width: int,
    threshold: float,
) -> Iterator[tuple]:
    """Yield ``(key, count, starts)`` such that every match for a start contains one of its keys.

    Tokens absent from all earlier texts have count 0. A key is a token, or its bitwise complement
    when only a source with repeated tokens, and hence a smaller token set, could still match.
    """
    starts = _filter_starts_by_coverage(tokens, starts, counts > 0, width, threshold)
    if not len(starts):
        return
    order = np.lexsort([tokens, counts])
    ranks = np.empty(len(tokens), np.int32)
    is_new = _differs_from_previous(tokens[order])
    ranks[order] = is_new.cumsum() - 1
    vocab = tokens[order[is_new]]
    counts = counts[order[is_new]]

    ranked = np.sort(ranks[starts[:, None] + np.arange(width)])
    is_distinct = _differs_from_previous(ranked)
    freqs = counts.take(ranked)
    num_rarer = is_distinct.cumsum(axis=1) - 1
    set_size = num_rarer[:, -1:] + 1
    in_prefix = (
        is_distinct & ((set_size - num_rarer) / set_size >= threshold) & (freqs > 0)
    )
    needs_repeats = (set_size - num_rarer) / (width + num_rarer) < threshold

    # Every match also contains both endpoint tokens. An endpoint key covers only one start, so it
    # has to be far rarer than the prefix tokens to be worth using.
    endpoint = np.minimum(ranks[starts], ranks[starts + width - 1])
    use_endpoint = counts[endpoint] * width < (
        freqs * (in_prefix & ~needs_repeats)
    ).sum(axis=1)
    in_prefix[use_endpoint] = False
    codes = np.concatenate(
        [2 * ranked[in_prefix] + needs_repeats[in_prefix], 2 * endpoint[use_endpoint]]
    )
    key_starts = np.concatenate([starts[in_prefix.nonzero()[0]], starts[use_endpoint]])
    order = np.lexsort([key_starts, codes])
    codes = codes[order]
    key_starts = key_starts[order]
    for first, stop in pairwise(
        [*_differs_from_previous(codes).nonzero()[0].tolist(), len(codes)]
    ):
        rank, use_complement = divmod(codes.item(first), 2)
        yield ~vocab[rank] if use_complement else vocab[rank], counts[rank], key_starts[
            first:stop
        ]


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    differs = np.ones(values.shape, bool)
    differs[..., 1:] = values[..., 1:] != values[..., :-1]
    return differs


def _build_context_index(corpus: DataFrame, probes: DataFrame, width: int) -> DataFrame:
    """Index each distinct ``context`` of a probed ``key`` with its first ``source_id``.

    ``turn`` determines the round in which a context is verified. Every token has its own context,
    over twice as long as a passage, so contexts are joined and deduplicated as digests, and only
    the remaining ones are sliced from their segments.
    """

    def canonicalize_key(name: str) -> Column:
        """Map a token and its bitwise complement to the same value."""
        return F.greatest(name, F.bitwise_not(name)).alias("unsigned")

    keys = materialize(
        probes.groupBy("key", "count").agg(F.max("doc_id").alias("last"))
    )
    # Use explode so that the hash is evaluated once per segment rather than once per token.
    segment_hash = F.explode(F.array(F.xxhash64("tokens"))).alias("stretch")
    corpus = corpus.select("doc_id", segment_hash, "tokens")
    radius = width - 1 + 2 * MARGIN
    context_start = F.greatest(F.col("at") - radius, F.lit(0))
    context = F.slice(
        "tokens", context_start + 1, F.col("at") + radius + 1 - context_start
    )

    postings = corpus.select("*", F.posexplode("tokens").alias("at", "token"))
    postings = postings.select("*", canonicalize_key("token"))
    postings, _ = split_by_possible_match(
        postings, keys.select(canonicalize_key("key")), "unsigned"
    )
    key_variants = F.explode(F.array("token", F.bitwise_not("token")))
    candidates, _ = split_by_possible_match(
        postings.withColumn("key", key_variants), keys, "key"
    )
    has_repeats = F.size(F.array_distinct(context)) < F.size(context)
    digest = F.when((F.col("key") == F.col("token")) | has_repeats, F.xxhash64(context))
    location = F.struct("doc_id", "stretch", "at").alias("place")
    keyed = materialize(candidates.select("key", digest.alias("digest"), location))
    keyed = keyed.filter("digest IS NOT NULL")
    probed = skew_aware_lookup(keyed, (keys, ["key"]), deal_by="place")
    distinct = probed.filter("place.doc_id < last").groupBy("key", "count", "digest")
    distinct = distinct.agg(F.min("place").alias("place"))

    entry = F.struct("key", "place.at", F.pmod("digest", "count").alias("turn"))
    entries = distinct.groupBy("place.doc_id", "place.stretch").agg(
        F.collect_list(entry).alias("cuts")
    )
    segments = corpus.join(entries.hint("shuffle_hash"), ["doc_id", "stretch"])
    segments = segments.select(
        F.col("doc_id").alias("source_id"), "tokens", F.inline("cuts")
    )
    return segments.select("key", "source_id", context.alias("context"), "turn")


def _filter_starts_by_coverage(
    tokens: np.ndarray,
    starts: np.ndarray,
    is_present: np.ndarray,
    width: int,
    threshold: float,
) -> np.ndarray:
    """Keep the starts of passages with both endpoints and enough tokens set in ``is_present``."""
    starts = starts[is_present[starts] & is_present[starts + (width - 1)]]
    if not len(starts):
        return starts
    missing = (~is_present).nonzero()[0]
    if (width - len(missing)) / width >= threshold:
        return starts
    # Keep one position per missing token, so that no passage counts it twice.
    if len(set(tokens[missing].tolist())) < len(missing):
        missing = np.sort(missing[np.unique(tokens[missing], return_index=True)[1]])
    num_missing = missing.searchsorted(starts + width) - missing.searchsorted(starts)
    return starts[(width - num_missing) / width >= threshold]


def _matches_any_passage(
    tokens: np.ndarray,
    starts: np.ndarray,
    context: np.ndarray,
    width: int,
    threshold: float,
) -> np.ndarray:
    """Check each start for a similar passage in ``context``, with both ends within ``MARGIN``."""
    tokens = tokens[starts[0] : starts[-1] + width]
    starts = starts - starts[0]
    vocab = np.sort(tokens)
    vocab = vocab[_differs_from_previous(vocab)]
    one_hot = context[:, None] == vocab
    query_sets = sliding_extreme(np.logical_or, tokens[:, None] == vocab, width)[
        starts
    ].astype(float)
    intersection = (
        query_sets @ sliding_extreme(np.logical_or, one_hot, width).astype(float).T
    )
    union = (
        query_sets.sum(axis=1)[:, None]
        + sliding_distinct_counts(context, width)
        - intersection
    )
    is_match = intersection / union >= threshold
    if np.count_nonzero(is_match):
        padding = np.zeros((MARGIN, len(vocab)), bool)
        in_margin = sliding_extreme(
            np.logical_or,
            np.concatenate([padding, one_hot, padding]),
            width + 2 * MARGIN,
        )
        for endpoint in (0, width - 1):
            is_match &= in_margin.T[vocab.searchsorted(tokens[starts + endpoint])]
    return is_match.any(axis=1)
