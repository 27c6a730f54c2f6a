"""All conversations here are made up for the tests."""

import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from salesmart.llm.chat import (
    WindowBudget,
    choose_spans,
    format_conversations,
    audit_windows,
)
from salesmart.llm.chat_template import (
    MARKERS,
    ChatTokenizer,
    parse_turns,
    read_vocabulary,
)
from tests.llm.corpus import with_conflicting_columns, words
from tests.support import make_df

TURN_SCHEMA = "conv_id long, turn long, role string, text string"

adversarial_text = st.lists(
    st.sampled_from([*MARKERS, "\\", "<", "<\\", "turn>", "\n", "é🙂"])
).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return ChatTokenizer(read_vocabulary())


def summary(turns: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    ]
    return len(turns), digests[0], len(assistant_text), digests[1]


@given(st.lists(st.tuples(adversarial_text, adversarial_text), max_size=4))
def test_content_is_never_parsed_as_marker(tokenizer, turns):
    formatted = [tokenizer.format_turn(*turn) for turn in turns]
    tokens = [token for _, turn_tokens, _ in formatted for token in turn_tokens]
    assert parse_turns("".join(text for text, _, _ in formatted)) == turns
    assert parse_turns(tokenizer.decode(tokens)) == turns
    assert sum(token in tokenizer.markers.values() for token in tokens) == 3 * len(
        turns
    )


@given(
    st.lists(
        st.tuples(st.integers(1, 120), st.sampled_from(["system", "user", "assistant"]))
    )
)
def test_spans_cover_each_turn_once_within_budget(turns):
    sizes = [size for size, _ in turns]
    roles = [role for _, role in turns]
    spans = list(choose_spans(sizes, roles, 0, WindowBudget(100, 30, 2)))
    assert [turn for _, new_turns in spans for turn in new_turns] == list(
        range(len(turns))
    )
    for context, new_turns in spans:
        system_turns = [0] if new_turns.start and roles[0] == "system" else []
        history = context[len(system_turns) :]
        assert context == [
            *system_turns,
            *range(new_turns.start - len(history), new_turns.start),
        ]
        assert len(history) <= 2 and sum(sizes[turn] for turn in history) <= 30
        assert (
            sum(sizes[turn] for turn in [*context, *new_turns]) <= 100
            or len([*history, *new_turns]) == 1
        )


def test_user_turn_stays_in_same_window_as_reply():
    roles = ["system", "user", "assistant", "user", "assistant"]
    spans = choose_spans([10, 20, 20, 20, 40], roles, 0, WindowBudget(100, 30, 2))
    assert list(spans) == [([], range(3)), ([0, 2], range(3, 5))]


def test_multi_section_conversation_round_trips(spark, cluster_like):
    rng = random.Random(0)
    conversations = {
        conv_id: [
            (
                "assistant" if n % 2 else "user" if n else first_role,
                " ".join(words(rng, n % 7)),
            )
            for n in range(length)
        ]
        for conv_id, first_role, length in [
            (1, "system", 500),
            (None, "user", 40),
            (3, "system", 9),
        ]
    }
    rows = [
        (c, 10 * n, *turn)
        for c, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    budget = WindowBudget(
        tokens=120, history_tokens=50, history_turns=2, section_turns=20
    )
    windows_df = format_conversations(make_df(spark, rows, TURN_SCHEMA), budget)

    actual = {
        row.conv_id: tuple(row[1:5]) for row in audit_windows(windows_df).collect()
    }
    assert actual == {
        conv_id: summary(turns) for conv_id, turns in conversations.items()
    }
    for window in windows_df.filter("conv_id = 1 AND first_turn > 0").collect():
        system_turn, *history = parse_turns(window.text)[: window.n_context]
        assert system_turn == conversations[1][0] and len(window.token_ids) <= 120
        assert (
            history
            and history == conversations[1][: window.first_turn][-len(history) :]
        )


@pytest.mark.parametrize("scatter", [False, True])
def test_windows_round_trip_regardless_of_partitioning(spark, cluster_like, scatter):
    rng = random.Random(1)
    conversations = {
        length: [
            (("user", "assistant")[n % 2], " ".join(words(rng, 5)))
            for n in range(length)
        ]
        for length in range(1, 25)
    }
    rows = [
        (c, n, *turn)
        for c, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    windows_df = format_conversations(
        make_df(spark, rows, TURN_SCHEMA), WindowBudget(80, 30, 1)
    )
    audit_rows = audit_windows(
        windows_df.repartition(3, "text") if scatter else windows_df
    ).collect()

    assert {row.conv_id: tuple(row[1:5]) for row in audit_rows} == {
        conv_id: summary(turns) for conv_id, turns in conversations.items()
    }
    window_counts = windows_df.select("conv_id", "n_windows").distinct().collect()
    assert sorted(window_counts) == sorted(
        (row.conv_id, row.n_windows) for row in audit_rows
    )


def test_handles_edge_case_rows(spark):
    long_text = "a" * 300_000 + " " * 300_000 + "é"
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
    ]
    rows += [(1, 2, "assistant", "same")] * 2 + [(2, 0, "assistant", long_text)]
    windows_df = format_conversations(
        with_conflicting_columns(make_df(spark, rows, TURN_SCHEMA))
    )
    expected_turns = [
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        *[("assistant", "same")] * 2,
        ("user", "last"),
    ]
    actual = {
        row.conv_id: tuple(row[1:5]) for row in audit_windows(windows_df).collect()
    }
    assert actual == {
        1: summary(expected_turns),
        2: summary([("assistant", long_text)]),
    }
    assert dict(windows_df.select("conv_id", "over_budget").collect()) == {
        1: False,
        2: True,
    }


def test_loss_mask_includes_end_marker_when_enabled(spark, tokenizer):
    turns_df = make_df(
        spark, [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello")], TURN_SCHEMA
    )
    window = format_conversations(turns_df, learn_end_marker=True).first()
    loss_tokens = [
        token for token, in_loss in zip(window.token_ids, window.loss_mask) if in_loss
    ]
    assert tokenizer.decode(loss_tokens) == "Hello</turn>"
