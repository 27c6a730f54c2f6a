import random

import pytest

from salesmart.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    documents,
    kept_clashing_columns,
    with_conflicting_columns,
    words,
)
from tests.support import make_df

ITEM_SCHEMA = "item_id long, text string"


def brute_force_overlap(tokens: list[str], items: dict, ngram_size: int) -> tuple:
    matched_positions, matched_item_ids = set(), set()
    for item_id, item in items.items():
        size = min(ngram_size, len(item))
        ngrams = (
            [item[n : n + size] for n in range(len(item) - size + 1)] if item else []
        )
        for start in range(len(tokens)):
            if tokens[start : start + size] in ngrams:
                matched_positions.update(range(start, start + size))
                matched_item_ids.add(str(item_id))
    return len(tokens), len(matched_positions), sorted(matched_item_ids)


@pytest.mark.parametrize("automaton_bytes", [10**6, 300])
def test_matches_brute_force_with_single_or_multiple_automata(spark, automaton_bytes):
    rng = random.Random(0)
    items = {n: words(rng, rng.choice([0, 3, 4, 9]), vocabulary=12) for n in range(30)}
    texts = {n: words(rng, rng.randrange(200), vocabulary=12) for n in range(80)}
    result_df = find_contamination(
        documents(spark, {n: ", ".join(text).upper() for n, text in texts.items()}),
        make_df(spark, [(n, " ".join(item)) for n, item in items.items()], ITEM_SCHEMA),
        window_words=4,
        automaton_bytes=automaton_bytes,
    )
    expected = {n: brute_force_overlap(text, items, 4) for n, text in texts.items()}
    assert {
        r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in result_df.collect()
    } == expected


def test_question_and_answer_spans_use_original_text_offsets(spark):
    text = "🙂 Señor:  WHAT is\n-- the capital? Surely La_Paz, not la pazo."
    items = [(1, "What is the capital", "La Paz")]
    benchmark_df = make_df(spark, items, "item_id long, question string, answer string")
    row = find_contamination(
        documents(spark, {1: text}), benchmark_df, ["question", "answer"]
    ).first()
    assert [text[s.start : s.end] for s in row.spans] == [
        "WHAT is\n-- the capital",
        "La_Paz",
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a b"),
        (3, "a b"),
        (None, "c"),
        (4, "x " * 500_000 + "a b"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    benchmark_df = make_df(
        spark, [(7, "a b"), (7, "a b"), (None, "c"), (8, None), (9, "?")], ITEM_SCHEMA
    )
    result_rows = find_contamination(
        docs_df, with_conflicting_columns(benchmark_df)
    ).collect()
    assert [(row.n_words, row.n_hit, row.item_ids) for row in result_rows] == [
        *[(0, 0, [])] * 2,
        *[(2, 2, ["7"])] * 2,
        (1, 1, []),
        (500_002, 2, ["7"]),
    ]
    assert all(map(kept_clashing_columns, result_rows))
    assert [
        row.doc_id for row in drop_contaminated(docs_df, benchmark_df).collect()
    ] == [1, 2]
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == len(rows)
