"""Remove passages that are exact or near duplicates of a passage in an earlier document.

Each text is tokenized into word shingles. For each of several hash functions, its passages are
grouped into compact windows, and each window is matched to the first window in the corpus with the
same min-hash. An interval join finds the passages for which enough hash functions agree on a
source, and these candidates are verified against that source. Matching only first occurrences keeps
the cost linear even if a third of the corpus shares a passage. It can miss duplicate pairs whose
first occurrences point to a third, less similar text, or that are too repetitive to align, so
passages left unresolved by verification are deduplicated by fingerprint. The first of each group of
identical passages is then compared with all earlier passages that share enough of its min-hashes.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.compact_windows import (
    interval_join,
    compact_windows,
    covered_runs,
    sliding_distinct_counts,
    sliding_extreme,
    tied_runs,
)
from salesmart.llm.passage_join import (
    MARGIN,
    fast_isin,
    group_without_partial_agg,
    find_similar_starts,
    remove_matched_starts,
)
from salesmart.llm.selection import (
    deduplicate_by_id,
    split_by_possible_match,
    unique_column_name,
    keep_ids,
)
from salesmart.llm.tasks import map_batches, map_rows, apply_row_udf, slice_batch
from salesmart.llm.words import (
    rehash,
    rehash_matrix,
    ngram_hashes,
    split_words,
    text_bytes,
    word_hashes,
    word_spans,
)
from salesmart.operators.lookup import skew_aware_lookup
from salesmart.scratch import (
    materialize,
    materialize_with_cleanup,
    short_lived_shuffles,
)

_STARTS_PER_BATCH = 4096
_STARTS_PER_SEGMENT = 256

# Placeholder min-hash for passages in which the minimum hash occurs more than once.
_TIE_SENTINEL = 0

# When comparing two given passages, the upper 32 bits of a hash are enough to distinguish tokens.
_TOKEN_BYTES = 4
_PASSAGES_SCHEMA = (
    "array<struct<start: long, end: long, n_words: long, source_id: long>>"
)


@dataclass(frozen=True)
class PassageRule:
    """Duplicate criteria: ``min_words`` words whose shingles reach a Jaccard ``similarity``.

    Exact duplicates are always detected. A near duplicate is detected if it shares ``votes`` of its
    ``hashes`` min-hashes with any source. With the defaults, this holds for over 99% of pairs at
    the similarity threshold.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 5
    votes: int = 2

    def __post_init__(self):
        if not (1 <= self.tokens <= 256 and 1 <= self.votes <= self.hashes):
            raise ValueError(
                f"needs 1 to 256 shingles and no more votes than hashes: {self}"
            )

    @property
    def tokens(self) -> int:
        return self.min_words - self.shingle_words + 1

    @property
    def padding(self) -> int:
        return self.tokens + MARGIN

    @property
    def suspicion(self) -> int:
        """Number of previously seen min-hashes that flags a possible duplicate or missed source."""
        return min(self.votes, self.hashes - self.votes + 1)


def remove_repeated_passages(
    documents: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Remove passages from ``text`` that also occur in a document with a smaller id.

    Adds a ``passages`` column listing the removed spans: ``start`` and exclusive ``end`` in code
    points of the original text, ``n_words``, and the ``source_id`` of the document that matches the
    beginning of the span. Matching ignores ASCII case and whitespace. Duplicates within a single
    document are kept.

    Null or short texts and rows with a null id are left unchanged. Rows that share an id are
    treated as versions of one document, and only the longest is returned.
    """
    documents = deduplicate_by_id(documents)
    texts = documents.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), text_bytes()
    )
    with short_lived_shuffles(documents.sparkSession):
        duplicates = materialize_with_cleanup(
            documents.sparkSession, lambda: _find_repeated_starts(texts, rule)
        )

    join_key = unique_column_name(documents, "owner")
    runs_col = unique_column_name(documents, "found")
    possible_matches, non_matches = split_by_possible_match(documents, duplicates)
    duplicates = duplicates.toDF(join_key, runs_col).hint("shuffle_hash")
    joined = possible_matches.join(
        duplicates, F.col("doc_id") == F.col(join_key), "left"
    )
    return_type = f"struct<text: string, passages: {_PASSAGES_SCHEMA}>"
    result = apply_row_udf(
        lambda *row: _remove_passages(*row, rule),
        return_type,
        F.make_valid_utf8("text"),
        runs_col,
    )
    cleaned = joined.withColumns(
        {"text": result["text"], "passages": result["passages"]}
    )
    return non_matches.withColumn("passages", F.array().cast(_PASSAGES_SCHEMA)).union(
        cleaned.drop(join_key, runs_col)
    )


def _find_repeated_starts(texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Return each document's runs of duplicate passage starts as flattened (start, end, source)."""
    spark = texts.sparkSession
    windows = materialize(_find_shared_windows(texts, rule))
    matched = materialize_with_cleanup(
        spark, lambda: _match_first_occurrences(windows, texts, rule)
    )
    query_segments = matched.filter("source_id IS NULL")
    candidate_segments = materialize_with_cleanup(
        spark, lambda: _build_candidate_segments(query_segments, windows, texts, rule)
    )
    fallback_runs = _starts_to_runs(
        find_similar_starts(
            query_segments, candidate_segments, rule.tokens, rule.similarity
        )
    )
    duplicates = (
        matched.filter("source_id < doc_id")
        .select(fallback_runs.columns)
        .union(fallback_runs)
    )
    runs = F.sort_array(F.collect_list(F.array("start", "end", "source_id")))
    return duplicates.groupBy("doc_id").agg(F.flatten(runs).alias("runs"))


def _match_first_occurrences(
    windows: DataFrame, texts: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return runs that duplicate a first occurrence, plus query segments (null ``source_id``)."""
    verified = materialize_with_cleanup(
        texts.sparkSession,
        lambda: _verified(
            materialize(_find_candidate_runs(windows, rule)), texts, rule
        ),
    )
    confirmed = verified.filter("source_id < doc_id").select(
        "doc_id", "start", "end", "source_id"
    )
    unresolved = verified.filter("source_id IS NULL").withColumnRenamed(
        "start", "stretch"
    )
    exact_duplicates = materialize(_find_exact_duplicates(unresolved))
    query_segments = _build_query_segments(unresolved, exact_duplicates, rule)
    return confirmed.union(_starts_to_runs(exact_duplicates)).unionByName(
        query_segments, allowMissingColumns=True
    )


def _starts_to_runs(starts: DataFrame) -> DataFrame:
    return starts.select(
        "doc_id", "start", (F.col("start") + 1).alias("end"), "source_id"
    )


def _hash_shingles(words: list[bytes], rule: PassageRule) -> np.ndarray:
    return ngram_hashes(word_hashes(words), rule.shingle_words)


def _truncate_hashes(tokens: np.ndarray) -> np.ndarray:
    return np.maximum(tokens >> np.uint64(32), 1).astype(np.uint32)


def _find_shared_windows(texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Return ``min_hash``, ``doc_id`` and ``place`` for windows whose min-hash is not unique.

    Two windows are enough to show that a min-hash is shared, so each task salts any further
    occurrences to avoid skew.
    """

    def generate_salted_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        window_arrays = (
            _compute_windows(batch_slice, rule)
            for batch in batches
            for batch_slice in slice_batch(batch)
        )
        hot_hashes = np.array([_TIE_SENTINEL])
        while chunk := list(islice(window_arrays, 8)):
            min_hash, doc_id, position = np.hstack(chunk)
            order = min_hash.argsort()
            needs_salt = np.empty(len(min_hash), bool)
            sorted_hashes = min_hash[order]
            needs_salt[order] = fast_isin(sorted_hashes, hot_hashes)
            needs_salt[order[2:][sorted_hashes[2:] == sorted_hashes[:-2]]] = True
            hot_hashes = np.append(min_hash[needs_salt], _TIE_SENTINEL)
            salt = np.where(needs_salt, doc_id | 1, 0)
            columns = [min_hash ^ salt, salt, doc_id, position]
            yield pa.record_batch(columns, names=["key", "salt", "doc_id", "place"])

    # Spark sorts by one numeric column much faster than by two, so XOR the salt into the key.
    salted = map_batches(
        texts, generate_salted_windows, "key long, salt long, doc_id long, place long"
    )
    with_counts = salted.withColumn(
        "alike", F.count("*").over(Window.partitionBy("key"))
    )
    shared = with_counts.filter("alike > 1 OR salt != 0")
    return shared.selectExpr("key ^ salt AS min_hash", "doc_id", "place")


def _compute_windows(texts: pa.RecordBatch, rule: PassageRule) -> np.ndarray:
    """Return the min-hash, document id and packed position (``place``) of each window.

    A position packs the window's first start with the offsets to its centre and its last start.
    """
    separator = np.zeros(1, np.uint64)
    words = [word_hashes(split_words(text)) for text in texts["text"].to_pylist()]
    # Shingle all texts in one pass, then drop the shingles that cross a document boundary.
    shingles = ngram_hashes(np.concatenate(words), rule.shingle_words)
    spans = pairwise(accumulate(map(len, words), initial=0))
    tokens = [
        shingles[first : max(first, end - rule.shingle_words + 1)]
        for first, end in spans
    ]
    boundaries = np.cumsum([0, *(len(doc_tokens) + 1 for doc_tokens in tokens)])
    tokens = np.concatenate(
        [
            separator,
            *(part for doc_tokens in tokens for part in (doc_tokens, separator)),
        ]
    )

    windows = []
    for seed in range(rule.hashes):
        hashes = rehash(tokens, seed)
        hashes[boundaries] = 0
        centre, first, last = compact_windows(hashes, rule.tokens)
        tied_windows = [
            (_TIE_SENTINEL, start, start, min(start + 255, end))
            for begin, end in zip(
                *tied_runs(first, last, boundaries, rule.tokens), strict=True
            )
            for start in range(begin, end + 1, 256)
        ]
        windows.append([hashes[centre].view(np.int64), centre, first, last])
        windows.append(np.array(tied_windows, np.int64).reshape(-1, 4).T)

    min_hash, centre, first, last = np.hstack(windows)
    doc_index = np.searchsorted(boundaries, first) - 1
    position = (
        (first - boundaries[doc_index] - 1) << 16
        | (centre - first) << 8
        | (last - first)
    )
    return np.stack([min_hash, texts["doc_id"].to_numpy()[doc_index], position])


def _find_candidate_runs(windows: DataFrame, rule: PassageRule) -> DataFrame:
    """Find runs of passage starts that may duplicate ``source_id`` at a relative offset ``shift``.

    Rows with a null source cover all suspected starts, which stay unresolved unless a candidate
    run confirms them.
    """

    def join_intervals(documents: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, matches in documents:
            intervals_by_source = defaultdict(list)
            for position, source_id, shift in matches.reshape(-1, 3).tolist():
                first = position >> 16
                last = (position >> 16) + (position & 255)
                intervals_by_source[None].append((first, last, 0))
                if source_id != doc_id:
                    intervals_by_source[source_id].append((first, last, shift))
            for source_id, intervals in intervals_by_source.items():
                min_votes = rule.suspicion if source_id is None else rule.votes
                for shift, runs in interval_join(intervals, min_votes).items():
                    for first, end in runs:
                        for start in range(first, end, _STARTS_PER_BATCH):
                            yield doc_id, source_id, shift, start, min(
                                start + _STARTS_PER_BATCH, end
                            )

    def unpack_centre(position_col: str) -> Column:
        return F.shiftright(position_col, 16) + F.shiftright(
            position_col, 8
        ).bitwiseAND(255)

    occurrence = F.struct("doc_id", "place")
    is_tied = F.col("min_hash") == _TIE_SENTINEL
    untied = windows.filter(~is_tied)
    first_occurrences = materialize(
        untied.groupBy("min_hash").agg(F.min(occurrence).alias("first"))
    )
    joined = skew_aware_lookup(
        untied, (first_occurrences, ["min_hash"]), deal_by="doc_id"
    )
    match = F.array(
        "place", "first.doc_id", unpack_centre("first.place") - unpack_centre("place")
    ).alias("match")
    matches = joined.filter(occurrence != F.col("first")).select("doc_id", match)
    tied = windows.filter(is_tied).select(
        "doc_id", F.array("place", "doc_id", F.lit(0))
    )
    matches_by_doc = group_without_partial_agg(matches.union(tied), "doc_id").agg(
        F.flatten(F.collect_list("match"))
    )
    output_schema = "doc_id long, source_id long, shift long, start long, end long"
    return map_rows(matches_by_doc, join_intervals, output_schema)


def _verified(candidates: DataFrame, texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Verify candidates, returning confirmed runs and unresolved segments (null ``source_id``).

    A segment holds nearby ``starts`` and the ``fingerprints`` and ``tokens`` of their passages.
    """

    def encode_padded_tokens(text: bytes) -> bytes:
        padding = bytes(rule.padding * _TOKEN_BYTES)
        return (
            padding
            + _truncate_hashes(_hash_shingles(split_words(text), rule)).tobytes()
            + padding
        )

    def select_texts(id_col: str) -> DataFrame:
        ids = materialize(
            candidates.select(F.col(id_col).alias("doc_id")).dropna().distinct()
        )
        return keep_ids(texts, ids).withColumnRenamed("doc_id", id_col)

    def verify_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, doc_rows in groupby(rows, itemgetter(0)):
            tokens = _hash_shingles(split_words(next(doc_rows)[-1]), rule)
            yield from (
                (doc_id, *run)
                for run in _verify_candidates(tokens, (r[1:-1] for r in doc_rows), rule)
            )

    source_tokens = apply_row_udf(encode_padded_tokens, "binary", "text").alias(
        "tokens"
    )
    sources = materialize(select_texts("source_id").select("source_id", source_tokens))
    with_sources = skew_aware_lookup(
        candidates, (sources, ["source_id"]), deal_by="doc_id"
    )
    runs = with_sources.select(
        "doc_id", "source_id", "start", "end", _excerpt(rule).alias("tokens")
    )
    # The row holding a document's text has a null start, so it sorts before that document's runs.
    runs_and_texts = runs.unionByName(
        select_texts("doc_id"), allowMissingColumns=True
    ).repartition("doc_id")
    output_schema = (
        "doc_id long, start long, end long, source_id long, starts array<long>, "
        "fingerprints array<long>, tokens binary"
    )
    return map_rows(
        runs_and_texts.sortWithinPartitions("doc_id", "start"),
        verify_partition,
        output_schema,
    )


def _excerpt(rule: PassageRule) -> Column:
    token_offset = F.col("start") + F.col("shift") + rule.padding - MARGIN
    num_tokens = F.col("end") - F.col("start") - 1 + rule.tokens + 2 * MARGIN
    return F.substring(
        "tokens", token_offset * _TOKEN_BYTES + 1, num_tokens * _TOKEN_BYTES
    )


def _verify_candidates(
    tokens: np.ndarray, runs: Iterator[tuple], rule: PassageRule
) -> Iterator[tuple]:
    truncated_tokens = _truncate_hashes(tokens)
    suspected, confirmed = np.zeros((2, len(tokens)), bool)
    for source_id, start, end, excerpt in runs:
        if source_id is None:
            suspected[start:end] = True
            continue
        run_tokens = truncated_tokens[start : end - 1 + rule.tokens]
        is_similar = _compare_aligned_passages(
            run_tokens, np.frombuffer(excerpt, np.uint32), rule
        )
        confirmed[start:end] |= is_similar
        boundaries = [
            0,
            *((is_similar[1:] != is_similar[:-1]).nonzero()[0] + 1).tolist(),
            len(is_similar),
        ]
        for first, stop in pairwise(boundaries):
            if is_similar[first]:
                yield start + first, start + stop, source_id, None, None, None

    if len(unresolved := np.flatnonzero(suspected & ~confirmed)):
        offset = unresolved[0]
        prev_starts = unresolved[:-1]
        next_starts = unresolved[1:]
        span_tokens = truncated_tokens[offset : unresolved[-1] + rule.tokens].astype(
            np.uint64
        )
        fingerprints = ngram_hashes(rehash(span_tokens, 0), rule.tokens).view(np.int64)[
            unresolved - offset
        ]
        is_boundary = (
            next_starts // _STARTS_PER_SEGMENT > prev_starts // _STARTS_PER_SEGMENT
        )
        is_boundary |= next_starts - prev_starts > rule.tokens
        for first, stop in pairwise(
            [0, *(is_boundary.nonzero()[0] + 1).tolist(), len(unresolved)]
        ):
            starts = unresolved[first:stop]
            segment = tokens[starts[0] : starts[-1] + rule.tokens]
            yield int(starts[0]), None, None, starts, fingerprints[
                first:stop
            ], segment.tobytes()


def _compare_aligned_passages(
    tokens: np.ndarray, excerpt: np.ndarray, rule: PassageRule
) -> np.ndarray:
    """Return whether each passage in ``tokens`` is similar to the aligned passage in ``excerpt``.

    A match must also begin and end with shared tokens, or removing it would delete adjacent words.
    """
    width = rule.tokens
    source_tokens = excerpt[MARGIN:-MARGIN]
    mismatches = tokens != source_tokens
    num_passages = len(tokens) - width + 1
    if not np.count_nonzero(mismatches):
        return np.ones(num_passages, bool)

    # Interleave the two token sequences so a passage and its counterpart form one sliding window.
    stacked = np.array([tokens, source_tokens])
    set_sizes = sliding_distinct_counts(stacked.ravel(), width)
    union_sizes = sliding_distinct_counts(stacked.T.ravel(), 2 * width)[::2]
    is_similar = (
        set_sizes[:num_passages] + set_sizes[-num_passages:] - union_sizes
    ) / union_sizes >= rule.similarity
    # Zeros are padding beyond either end of the source.
    is_similar &= np.logical_and(
        source_tokens[:num_passages], source_tokens[-num_passages:]
    )
    for endpoint in (0, width - 1):
        if len(
            misaligned := (
                is_similar & mismatches[endpoint : endpoint + num_passages]
            ).nonzero()[0]
        ):
            context = excerpt[misaligned[:, None] + np.arange(width + 2 * MARGIN)]
            is_similar[misaligned] = (
                context == tokens[misaligned + endpoint, None]
            ).any(axis=1)
    return is_similar | ~sliding_extreme(np.logical_or, mismatches, width)


def _find_exact_duplicates(unresolved: DataFrame) -> DataFrame:
    """Match each unresolved ``start`` to the first earlier document with the same fingerprint."""
    exploded = F.inline(F.arrays_zip("starts", "fingerprints")).alias(
        "start", "fingerprint"
    )
    passages = unresolved.select("doc_id", "stretch", exploded)
    doc_id_bounds = F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last")
    first_occurrences = (
        passages.groupBy("fingerprint").agg(*doc_id_bounds).filter("source_id < last")
    )
    first_occurrences = materialize(first_occurrences.drop("last"))
    possible_matches, _ = split_by_possible_match(
        passages, first_occurrences, "fingerprint"
    )
    joined = skew_aware_lookup(
        possible_matches, (first_occurrences, ["fingerprint"]), deal_by="doc_id"
    )
    return joined.filter("source_id < doc_id").drop("fingerprint")


def _build_query_segments(
    unresolved: DataFrame, exact_duplicates: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return unresolved ``starts``, minus exact duplicates, with ``tokens`` and ``min_hashes``."""

    def build_segments(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, segment_start, starts, tokens in rows:
            tokens = np.frombuffer(tokens, np.uint64)
            tokens = tokens[
                starts[0] - segment_start : starts[-1] - segment_start + rule.tokens
            ]
            signatures = sliding_extreme(
                np.minimum, rehash_matrix(tokens, rule.hashes), rule.tokens
            )
            signatures = signatures[starts - starts[0]]
            min_hashes = np.concatenate(
                [signatures[0], signatures[1:][signatures[1:] != signatures[:-1]]]
            )
            yield doc_id, starts, tokens.view(np.int64), min_hashes.view(np.int64)

    unmatched = remove_matched_starts(
        unresolved.select("doc_id", "stretch", "starts", "tokens"), exact_duplicates
    )
    output_schema = (
        "doc_id long, starts array<long>, tokens array<long>, min_hashes array<long>"
    )
    return map_rows(unmatched, build_segments, output_schema)


def _build_candidate_segments(
    query_segments: DataFrame, windows: DataFrame, texts: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return the ``tokens`` in and around all passages that have enough of the query min-hashes."""

    def build_segments(documents: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, positions in documents:
            window_starts = positions >> 16
            runs = covered_runs(
                window_starts.tolist(),
                (window_starts + (positions & 255)).tolist(),
                rule.votes,
            )
            words = split_words(text) if runs else []
            for first, end in runs:
                for start in range(first, end, _STARTS_PER_BATCH):
                    last = min(start + _STARTS_PER_BATCH, end) - 1
                    segment_words = words[
                        max(start - MARGIN, 0) : last + rule.min_words + MARGIN
                    ]
                    yield doc_id, _hash_shingles(segment_words, rule).view(np.int64)

    query_hashes = query_segments.select(
        F.explode("min_hashes").alias("min_hash")
    ).distinct()
    query_hashes = materialize(query_hashes.withColumn("wanted", F.lit(True)))
    candidate_windows = skew_aware_lookup(
        windows, (query_hashes, ["min_hash"]), deal_by="doc_id"
    )
    candidate_windows = candidate_windows.filter(
        F.col("wanted") | (F.col("min_hash") == _TIE_SENTINEL)
    )
    positions = materialize(
        group_without_partial_agg(candidate_windows, "doc_id").agg(
            F.collect_list("place").alias("places")
        )
    )
    possible_matches, _ = split_by_possible_match(texts, positions)
    with_positions = possible_matches.join(positions.hint("shuffle_hash"), "doc_id")
    return map_rows(with_positions, build_segments, "doc_id long, tokens array<long>")


def _remove_passages(
    text: str | None, runs: np.ndarray | None, rule: PassageRule
) -> tuple:
    """Remove passages starting in the sorted ``runs``; return the text and the removed spans."""
    if runs is None:
        return text, []
    merged: list[list[int]] = []
    for start, end, source_id in runs.reshape(-1, 3).tolist():
        end_word = end - 1 + rule.min_words
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end_word)
        else:
            merged.append([start, end_word, source_id])

    spans = word_spans(text)
    passages = [
        (spans.item(a, 0), spans.item(b - 1, 1), b - a, source)
        for a, b, source in merged
    ]
    boundaries = [
        0,
        *(offset for passage in passages for offset in passage[:2]),
        len(text),
    ]
    return (
        "".join(
            text[a:b] for a, b in zip(boundaries[::2], boundaries[1::2], strict=True)
        ),
        passages,
    )
