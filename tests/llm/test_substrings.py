import random
import tracemalloc
from contextlib import suppress
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from salesmart.llm.compact_windows import (
    interval_join,
    compact_windows,
    sliding_distinct_counts,
    tied_runs,
)
from salesmart.llm.passage_join import MARGIN, find_similar_starts
from salesmart.llm.substrings import (
    PassageRule,
    _compare_aligned_passages,
    remove_repeated_passages,
)
from salesmart.scratch import new_scratch_path
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    kept_clashing_columns,
    with_conflicting_columns,
    words,
)
from tests.support import make_df


def run_passage_deduplication(
    spark, texts: dict, rule: PassageRule = PassageRule()
) -> dict:
    docs_df = documents(
        spark, {doc_id: " ".join(text) for doc_id, text in texts.items()}
    )
    return {
        row.doc_id: row for row in remove_repeated_passages(docs_df, rule).collect()
    }


def get_removed_word_positions(text: list[str], row) -> set[int]:
    starts = (" ".join(text).count(" ", 0, passage.start) for passage in row.passages)
    return {
        start + n
        for start, passage in zip(starts, row.passages)
        for n in range(passage.n_words)
    }


def find_repeated_word_positions(texts: dict, rule: PassageRule, is_match) -> dict:
    """Find by brute force the word positions of passages that match one in an earlier document."""
    earlier_passages, positions = [], {}
    for doc_id, text in sorted(texts.items()):
        shingles = list(zip(*(text[n:] for n in range(rule.shingle_words))))
        passages = [
            shingles[n : n + rule.tokens] for n in range(len(text) - rule.min_words + 1)
        ]
        passages = [(passage, set(passage)) for passage in passages]
        starts = [
            n
            for n, passage in enumerate(passages)
            if any(is_match(passage, other) for other in earlier_passages)
        ]
        positions[doc_id] = {
            start + n for start in starts for n in range(rule.min_words)
        }
        earlier_passages += passages
    return positions


@given(st.lists(st.integers(0, 9), max_size=60), st.integers(1, 8))
def test_each_passage_belongs_to_its_min_hash_window_or_a_tied_run(values, width):
    hashes = np.array([0, *values, 0], np.uint64)
    centres, first, last = compact_windows(hashes, width)
    tied = zip(*tied_runs(first, last, np.flatnonzero(hashes == 0), width))
    runs = [*zip(centres, first, last), *((None, *run) for run in tied)]
    actual = [
        (start, centre)
        for centre, begin, end in runs
        for start in range(begin, end + 1)
    ]

    passages = [(n, hashes[n : n + width]) for n in range(len(hashes) - width + 1)]
    assert sorted(actual) == [
        (n, n + passage.argmin() if sum(passage == passage.min()) == 1 else None)
        for n, passage in passages
        if passage.all()
    ]


def test_interval_join_requires_minimum_overlap_count():
    windows = [(0, 9, 1), (5, 14, 1), (8, 20, 2), (30, 40, 2)]
    assert interval_join(windows, 2) == {1: [[5, 15]], 2: [[8, 15]]}
    assert interval_join(windows, 4) == {}


@given(
    st.lists(
        st.tuples(st.integers(0, 30), st.integers(0, 9), st.integers(0, 1)), max_size=12
    ),
    st.integers(1, 3),
)
def test_interval_join_matches_brute_force_overlap_count(spans, min_overlaps):
    windows = [(first, first + extent, label) for first, extent, label in spans]
    labels_by_start = [
        [label for first, last, label in windows if first <= n <= last]
        for n in range(40)
    ]
    expected = {
        (label, n)
        for n, labels in enumerate(labels_by_start)
        for label in labels
        if len(labels) >= min_overlaps
    }
    runs = [
        (label, run)
        for label, label_runs in interval_join(windows, min_overlaps).items()
        for run in label_runs
    ]
    assert sorted((label, n) for label, run in runs for n in range(*run)) == sorted(
        expected
    )
    assert not any((label, end) in expected for label, (_, end) in runs)


@given(st.lists(st.integers(0, 5), max_size=40), st.integers(1, 8))
def test_sliding_distinct_counts_match_set_sizes(values, width):
    expected = [len(set(values[n : n + width])) for n in range(len(values) - width + 1)]
    assert (
        sliding_distinct_counts(np.array(values, np.uint32), width).tolist() == expected
    )


def test_verification_matches_brute_force_jaccard():
    def is_similar(passage: list[int], context: list[int]) -> bool:
        source_tokens = set(context[MARGIN:-MARGIN])
        is_complete = (
            passage[0] in context and passage[-1] in context and 0 not in source_tokens
        )
        return (
            is_complete
            and len(source_tokens & set(passage)) / len(source_tokens | set(passage))
            >= 0.8
        )

    rng = random.Random(7)
    rule = PassageRule(min_words=12, shingle_words=1)
    for n in range(600):
        source = rng.choices(range(1, (4, 20, 1000)[n % 3]), k=40 + 2 * MARGIN)
        candidate = [t if rng.random() < 0.9 else rng.choice(source) for t in source]
        candidate, left_pad, right_pad = (
            candidate[MARGIN:-MARGIN],
            rng.randrange(9),
            rng.randrange(9),
        )
        source = (
            [0] * left_pad
            + source[left_pad : len(source) - right_pad]
            + [0] * right_pad
        )
        actual = _compare_aligned_passages(
            np.array(candidate, np.uint32), np.array(source, np.uint32), rule
        )
        pairs = (
            (candidate[start : start + 12], source[start : start + 12 + 2 * MARGIN])
            for start in range(29)
        )
        assert actual.tolist() == [is_similar(*pair) for pair in pairs]


def test_verification_does_not_materialize_every_passage():
    rule = PassageRule()
    source = np.arange(1, 4001, dtype=np.uint32)
    candidate = source[MARGIN:-MARGIN].copy()
    candidate[::40] += 4000
    tracemalloc.start()
    try:
        is_similar = _compare_aligned_passages(candidate, source, rule)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert 0.9 < is_similar.mean() < 1
    assert peak_bytes < rule.tokens * candidate.nbytes


def test_removes_exact_duplicate_span_and_keeps_first_occurrence(spark):
    rng = random.Random(0)
    passage = words(rng, 50)
    prefix = ["É", *words(rng, 80)]
    suffix = words(rng, 30)
    texts = {
        1: words(rng, 20) + passage + words(rng, 20),
        2: prefix + [word.upper() for word in passage] + suffix,
        3: words(rng, 20) + passage[1:] + words(rng, 20),
        4: passage,
        5: words(rng, 60) * 2,
    }
    result = run_passage_deduplication(spark, texts)
    assert result[2].text.split() == prefix + suffix and result[4].text == ""
    assert [(removed.n_words, removed.source_id) for removed in result[2].passages] == [
        (50, 1)
    ]
    assert all(
        result[n].text == " ".join(texts[n]) and not result[n].passages
        for n in (1, 3, 5)
    )


def test_detects_near_duplicates(spark):
    rng, texts = random.Random(1), {}
    for n in range(200):
        passage = words(rng, 70)
        texts[n] = passage
        texts[n + 200] = (
            words(rng, 9) + passage[:30] + apply_random_edits(rng, passage[30:40], 1)
        )
        texts[n + 200] += passage[40:]
    result = run_passage_deduplication(spark, texts)
    assert not any(result[n].passages for n in range(200))
    assert sum(bool(result[n].passages) for n in range(200, 400)) >= 198
    assert all(result[n].text.split()[:9] == texts[n][:9] for n in range(200, 400))


def test_detects_near_duplicate_when_first_occurrence_is_below_threshold(spark):
    # Each synthetic passage sits between two variants that are similar to it but not to each other.
    rng, texts = random.Random(4), {}
    for n in range(0, 120, 3):
        passage = words(rng, 70)
        texts[n] = [*passage[:27], "one", *passage[28:]]
        texts[n + 1] = passage
        texts[n + 2] = [*passage[:35], "other", *passage[36:]]
    result = run_passage_deduplication(spark, texts)
    for n in range(0, 120, 3):
        source_ids = [
            [removed.source_id for removed in result[n + k].passages] for k in range(3)
        ]
        assert source_ids == [[], [n], [n + 1]]


def test_passage_join_matches_brute_force(spark, cluster_like):
    def is_similar(passage: list[int], source: list[int], offset: int) -> bool:
        source_tokens = set(source[offset : offset + 20])
        context = source[max(offset - MARGIN, 0) : offset + 20 + MARGIN]
        has_endpoints = passage[0] in context and passage[-1] in context
        return (
            has_endpoints
            and len(source_tokens & set(passage)) / len(source_tokens | set(passage))
            >= 0.8
        )

    # Synthetic variants of two texts: one with no repeated tokens and one with many.
    rng = random.Random(5)
    originals = [words(rng, 40), words(rng, 40, vocabulary=25)]
    texts = [
        [int(w[1:]) for w in apply_random_edits(rng, originals[n % 2], n % 9)]
        for n in range(160)
    ]
    rows = [(n, list(range(len(text) - 19)), text) for n, text in enumerate(texts)]
    tokens_df = make_df(
        spark, rows, "doc_id long, starts array<long>, tokens array<long>"
    )

    def is_duplicate(n: int, start: int, source_id: int) -> bool:
        return any(
            is_similar(texts[n][start : start + 20], texts[source_id], offset)
            for offset in rows[source_id][1]
        )

    actual = find_similar_starts(tokens_df, tokens_df, 20, 0.8).collect()
    all_starts = [(n, start) for n, starts, _ in rows for start in starts]
    expected = {
        (n, start)
        for n, start in all_starts
        if any(is_duplicate(n, start, m) for m in range(n))
    }
    assert {row[:2] for row in actual} == expected and 0 < len(expected) < len(
        all_starts
    )
    assert all(row.source_id < row.doc_id and is_duplicate(*row) for row in actual)


def test_removes_all_exact_duplicates_and_only_similar_passages(spark, cluster_like):
    # With such a small vocabulary, a shingle rarely first occurs in the document being duplicated.
    rng = random.Random(2)
    rule = PassageRule(min_words=20, shingle_words=3)
    fragments = [words(rng, rng.randrange(8, 30), vocabulary=6) for _ in range(25)]
    texts = {
        n: apply_random_edits(rng, sum(rng.sample(fragments, 3), []), n % 2)
        for n in range(40)
    }
    exact = find_repeated_word_positions(texts, rule, lambda a, b: a[0] == b[0])
    similar = find_repeated_word_positions(
        texts, rule, lambda a, b: len(a[1] & b[1]) >= 0.8 * len(a[1] | b[1])
    )
    result = run_passage_deduplication(spark, texts, rule)
    assert sum(map(bool, exact.values())) > 10
    assert all(
        exact[n] <= get_removed_word_positions(texts[n], result[n]) <= similar[n]
        for n in texts
    )


def test_peak_disk_usage_stays_below_twice_input_size(spark, cluster_like, monkeypatch):
    def get_file_sizes() -> dict[Path, int]:
        sizes = {}
        for path in (path for folder in folders for path in Path(folder).rglob("*.*")):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    def write_and_measure(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        disk_usage.append(
            sum(
                size
                for file, size in get_file_sizes().items()
                if file not in existing_files
            )
        )

    # Synthetic variants of a few passages, many of them dissimilar to their first occurrence.
    rng = random.Random(6)
    passages = [words(rng, 90) for _ in range(40)]
    texts = {
        n: words(rng, 400) + apply_random_edits(rng, passages[n % 40], 2)
        for n in range(400)
    }
    texts = {n: " ".join(text) for n, text in texts.items()}
    docs_df = documents(spark, texts)
    disk_block_manager = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    )
    scratch_dir = Path(urlparse(new_scratch_path(spark, "step")).path).parent
    folders = [scratch_dir, *disk_block_manager.localDirsString()]
    original_write = DataFrameWriter.parquet
    existing_files = get_file_sizes()
    disk_usage = []
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_measure)

    assert remove_repeated_passages(docs_df).filter("size(passages) > 0").count() > 300
    assert max(disk_usage) < 2 * sum(map(len, texts.values()))


def test_handles_edge_case_rows(spark):
    long_text = " ".join(words(random.Random(3), 100_000))
    repetitive_text = "a " * 20_000
    rows = [
        (1, long_text),
        (1, long_text),
        (2, long_text),
        (None, long_text),
        (3, None),
        (4, ""),
        (5, repetitive_text),
        (6, repetitive_text),
    ]
    actual = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    expected = {
        1: long_text,
        2: "",
        None: long_text,
        3: None,
        4: "",
        5: repetitive_text,
        6: " ",
    }
    assert len(actual) == 7 and {row.doc_id: row.text for row in actual} == expected
    assert all(map(kept_clashing_columns, actual))
