import random
from itertools import permutations

import pytest

from salesmart.llm import licenses
from salesmart.llm.license_notices import STANDARD_NOTICES, Notice
from salesmart.llm.licenses import min_bands_for_recall, scan_licenses
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    uses_python_workers,
    with_conflicting_columns,
    words,
)


def run_license_scan(df, *args, **kwargs) -> dict:
    matches = scan_licenses(df, *args, **kwargs).collect()
    return {(row.doc_id, row.license): row.containment for row in matches}


def test_band_count_is_minimal_for_target_recall():
    num_bands = min_bands_for_recall(0.25, 2, 0.99)
    assert (1 - 0.25**2) ** num_bands <= 0.01 < (1 - 0.25**2) ** (num_bands - 1)


def test_detects_each_notice_at_every_window_offset_without_false_positives(spark):
    rng = random.Random(0)
    cases = [(notice, offset) for notice in STANDARD_NOTICES for offset in range(13)]
    texts = {
        n: " ".join([*words(rng, offset), notice.text.upper(), *words(rng, n % 11)])
        for n, (notice, offset) in enumerate(cases)
    }
    expected = {(n, notice.license): 1.0 for n, (notice, _) in enumerate(cases)}
    assert run_license_scan(documents(spark, texts)) == expected


@pytest.mark.parametrize("gap", [0, 3, 200])
def test_detects_separate_notices_from_same_license_family(spark, gap):
    filler = words(random.Random(2), gap)
    pairs = [
        (a, b)
        for a, b in permutations(STANDARD_NOTICES, 2)
        if a.family == (b.family or "")
    ]
    texts = {n: " ".join([a.text, *filler, b.text]) for n, (a, b) in enumerate(pairs)}
    expected = {
        (n, notice.license): 1.0 for n, pair in enumerate(pairs) for notice in pair
    }
    assert run_license_scan(documents(spark, texts)) == expected


@pytest.mark.parametrize("settings", [{}, {"rows_per_band": 2, "index_chars": 1500}])
def test_containment_of_edited_notices_matches_brute_force(spark, settings):
    def to_shingles(tokens: list[str]) -> set:
        return set(zip(tokens, tokens[1:], tokens[2:]))

    rng = random.Random(1)
    notice_tokens = {f"L{n}": words(rng, 10 + 15 * n) for n in range(6)}
    texts = {
        n: words(rng, n % 17)
        + apply_random_edits(rng, notice_tokens[f"L{n % 6}"], n % 7)
        + words(rng, 5)
        for n in range(300)
    }
    containment = {
        (n, name): len(to_shingles(tokens) & to_shingles(text))
        / len(to_shingles(tokens))
        for n, text in texts.items()
        for name, tokens in notice_tokens.items()
    }
    docs_df = documents(spark, {n: " ".join(text) for n, text in texts.items()})
    notices = [Notice(name, " ".join(tokens)) for name, tokens in notice_tokens.items()]
    assert run_license_scan(docs_df, notices, **settings) == {
        k: v for k, v in containment.items() if v >= 0.8
    }


def test_handles_edge_case_rows(spark):
    notice = "All rights reserved."
    rows = [
        (1, None),
        (2, ""),
        (3, notice),
        (3, notice),
        (None, notice),
        (4, "rights reserved"),
    ]
    rows.append((5, "x " * 200_000 + notice))
    notices = [Notice("closed", notice), Notice("empty", ""), Notice("none", None)]
    actual = run_license_scan(with_conflicting_columns(documents(spark, rows)), notices)
    assert actual == {(3, "closed"): 1.0, (None, "closed"): 1.0, (5, "closed"): 1.0}
    assert run_license_scan(documents(spark, rows[:3]), []) == {}


def test_scan_does_not_use_python_workers(spark, monkeypatch):
    monkeypatch.setattr(licenses, "materialize", lambda df: df)
    result_df = scan_licenses(documents(spark, {1: "text"}))
    assert not uses_python_workers(result_df)
