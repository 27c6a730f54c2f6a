"""Format conversations as training windows within a token budget.

Spans of whole turns are selected using prefix sums of token counts. Later windows repeat the system
turn and recent history as context, masked out of the loss so that each response is trained on once.
"""

import hashlib
import os
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.chat_template import (
    ChatTokenizer,
    parse_turns,
    read_vocabulary,
    unescape,
)
from salesmart.llm.tasks import map_rows
from salesmart.operators.lookup import skew_aware_lookup
from salesmart.operators.ordering import with_row_number
from salesmart.scratch import materialize

SYSTEM, ASSISTANT = "system", "assistant"

_WINDOW_SCHEMA = """
    conv_id long, first_turn long, n_context int, text string,
    token_ids array<int>, loss_mask array<boolean>, over_budget boolean, n_windows int
"""
_CONTENT_SCHEMA = "first_turn long, n_turns long, said string, learned string, chars long, tokens long"
_SUMMARY_SCHEMA = """
    n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long, n_windows long, n_tokens long
"""


@dataclass(frozen=True)
class WindowBudget:
    """Limits on a window's total ``tokens`` and on the history it may repeat as context.

    Conversations are processed in sections of ``section_turns`` turns, each starting a new window.
    """

    tokens: int = 1024
    history_tokens: int = 256
    history_turns: int = 4
    section_turns: int = 1024

    def __post_init__(self):
        if not 0 <= self.history_turns < self.section_turns:
            raise ValueError(f"a section has more turns than the history: {self}")


def format_conversations(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    vocabulary_path: str | os.PathLike | None = None,
    learn_end_marker: bool = False,
) -> DataFrame:
    """Build training windows from ``conv_id``, ``turn``, ``role`` and ``text`` columns.

    Each window has ``text``, ``token_ids`` and a ``loss_mask`` that is true for the text of new
    assistant turns, including their end markers if ``learn_end_marker`` is set. The first
    ``n_context`` turns are repeated context; ``first_turn`` is the index of the first new turn in
    the conversation. Turns are never truncated: an oversized turn gets its own window, flagged
    ``over_budget``. ``n_windows`` is the conversation's window count, or null if the conversation
    has multiple sections.

    A null role or text is treated as empty. Rows with a null ``turn`` sort last, ties are broken by
    role and text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form
    one conversation. Other columns are ignored.
    """
    broadcast_ranks = turns.sparkSession.sparkContext.broadcast(
        read_vocabulary(vocabulary_path)
    )

    def generate_windows(rows: Iterator[tuple]) -> Iterator[tuple]:
        tokenizer = ChatTokenizer(broadcast_ranks.value)
        for (conv_id, section), group in groupby(rows, itemgetter(0, 1)):
            windows = list(
                _build_windows(
                    [row[2:] for row in group], budget, tokenizer, learn_end_marker
                )
            )
            n_windows = len(windows) if section is None else None
            for offset, *window in windows:
                yield conv_id, (
                    section or 0
                ) * budget.section_turns + offset, *window, n_windows

    ordered = _assign_sections(turns, budget).repartition("conv_id", "section")
    ordered = ordered.sortWithinPartitions(
        "conv_id", "section", F.desc("context"), *_turn_order()
    )
    projected = ordered.select("conv_id", "section", "context", "role", "text")
    return map_rows(projected, generate_windows, _WINDOW_SCHEMA)


def audit_windows(
    windows: DataFrame, vocabulary_path: str | os.PathLike | None = None
) -> DataFrame:
    """Compute per-conversation counts and digests from the actual contents of the windows.

    ``turns_sha256`` hashes the newline-terminated role and text of each new turn parsed from the
    window text; ``loss_sha256`` hashes the decoded tokens selected by the loss mask. Windows may
    arrive in any order and are decoded map-side. A conversation whose windows are contiguous in one
    partition is also summarized there. For the rest, only decoded text is shuffled. Partial digests
    cannot be merged, so each conversation streams through a single task one window at a time.
    """
    broadcast_ranks = windows.sparkSession.sparkContext.broadcast(
        read_vocabulary(vocabulary_path)
    )

    def decode_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        tokenizer = ChatTokenizer(broadcast_ranks.value)
        for (conv_id, n_windows), group in groupby(rows, itemgetter(0, 1)):
            contents = (_decode_window(row[2:], tokenizer) for row in group)
            if n_windows and len(contents := sorted(contents)) == n_windows:
                yield conv_id, _summarize_conversation(contents), None
            else:
                yield from ((conv_id, None, content) for content in contents)

    def summarize_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, group in groupby(rows, itemgetter(0)):
            yield conv_id, *_summarize_conversation(row[1:] for row in group)

    input_cols = (
        "conv_id",
        "n_windows",
        "first_turn",
        "n_context",
        "text",
        "token_ids",
        "loss_mask",
    )
    decoded_schema = f"conv_id long, summary struct<{_SUMMARY_SCHEMA}>, content struct<{_CONTENT_SCHEMA}>"
    decoded = materialize(
        map_rows(windows.select(*input_cols), decode_partition, decoded_schema)
    )
    summarized = decoded.filter("summary IS NOT NULL").select("conv_id", "summary.*")
    pending = decoded.filter("content IS NOT NULL").select("conv_id", "content.*")
    shuffled = pending.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return summarized.union(
        map_rows(shuffled, summarize_partition, f"conv_id long, {_SUMMARY_SCHEMA}")
    )


def choose_spans(
    token_counts: list[int], roles: list[str], start: int, budget: WindowBudget
) -> Iterator[tuple[list[int], range]]:
    """Yield the context and new turn indices of each window, covering all turns from ``start``."""
    prefix_sums = [0, *accumulate(token_counts)]
    while start < len(token_counts):
        system_turns = [0] if start and roles[0] == SYSTEM else []
        available_tokens = budget.tokens - prefix_sums[len(system_turns)]
        history_budget = max(
            min(budget.history_tokens, available_tokens - token_counts[start]), 0
        )
        history_start = bisect_left(prefix_sums, prefix_sums[start] - history_budget)
        history_start = max(
            history_start, start - budget.history_turns, len(system_turns)
        )
        end = max(
            bisect_right(prefix_sums, prefix_sums[history_start] + available_tokens)
            - 1,
            start + 1,
        )
        if end < len(token_counts):
            # If a response does not fit, move its prompt to the next window with it.
            end = next(
                (n for n in range(end, start, -1) if roles[n - 1] == ASSISTANT), end
            )
        yield [*system_turns, *range(history_start, start)], range(start, end)
        start = end


def _turn_order() -> list:
    return [F.asc_nulls_last("turn"), "role", "text"]


def _assign_sections(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign each turn a ``section`` and replicate the turns that a section needs as ``context``.

    ``section`` is null for conversations that fit in a single section.
    """
    text_cols = [
        F.make_valid_utf8(F.nvl(name, F.lit(""))).alias(name)
        for name in ("role", "text")
    ]
    turns = turns.select(F.col("conv_id").cast("long"), "turn", *text_cols)
    turns = turns.withColumn("conversation", F.struct("conv_id"))
    turn_counts = turns.groupBy("conversation").count()
    long_convs = materialize(turn_counts.filter(F.col("count") > budget.section_turns))
    unsplit = turns.withColumns(
        {"section": F.lit(None).cast("long"), "context": F.lit(False)}
    )
    if long_convs.isEmpty():
        return unsplit

    # Only multi-section conversations need row numbers, which are assigned by range partitioning.
    long_conv_turns = turns.join(long_convs, "conversation", "left_semi")
    numbered = with_row_number(long_conv_turns, ["conv_id", *_turn_order()], "number")
    first_turn = F.min(F.struct("number", "turn", "role", "text")).alias("opening")
    first_turns = materialize(numbered.groupBy("conversation").agg(first_turn))
    joined = skew_aware_lookup(
        numbered, (first_turns, ["conversation"]), deal_by="number"
    )

    turn_index = F.col("number") - F.col("opening.number")
    section = F.floor(turn_index / budget.section_turns)
    offset = turn_index % budget.section_turns
    new_turns = joined.withColumns({"section": section, "context": F.lit(False)})
    history = joined.filter(offset >= budget.section_turns - budget.history_turns)
    history = history.withColumns({"section": section + 1, "context": F.lit(True)})
    system = new_turns.filter(
        (offset == 0) & (section > 0) & (F.col("opening.role") == SYSTEM)
    )
    system = system.withColumns(
        {name: F.col("opening")[name] for name in ("turn", "role", "text")}
    )
    sectioned = new_turns.union(history).union(
        system.withColumn("context", F.lit(True))
    )
    return unsplit.join(long_convs, "conversation", "left_anti").unionByName(
        sectioned[unsplit.columns]
    )


def _build_windows(
    section: list[tuple],
    budget: WindowBudget,
    tokenizer: ChatTokenizer,
    learn_end_marker: bool,
) -> Iterator[tuple]:
    is_context, roles, texts = zip(*section, strict=True)
    formatted, tokens, text_starts = zip(
        *map(tokenizer.format_turn, roles, texts), strict=True
    )
    first_new_turn = sum(is_context)
    for context_turns, new_turns in choose_spans(
        list(map(len, tokens)), roles, first_new_turn, budget
    ):
        window_turns = [*context_turns, *new_turns]
        token_ids = np.concatenate(
            [tokens[turn] for turn in window_turns], dtype=np.int32
        )
        mask, end = np.zeros(len(token_ids), bool), 0
        for turn in window_turns:
            start, end = end, end + len(tokens[turn])
            if turn in new_turns and roles[turn] == ASSISTANT:
                mask[
                    start + text_starts[turn] : end if learn_end_marker else end - 1
                ] = True
        text = "".join(formatted[turn] for turn in window_turns)
        yield new_turns.start - first_new_turn, len(
            context_turns
        ), text, token_ids, mask, end > budget.tokens


def _decode_window(window: tuple, tokenizer: ChatTokenizer) -> tuple:
    first_turn, n_context, formatted, tokens, mask = window
    new_turns = parse_turns(formatted)[n_context:]
    turns_text = "".join(f"{role}\n{text}\n" for role, text in new_turns)
    loss_text = unescape(tokenizer.decode(tokens[mask].tolist()))
    return (
        first_turn,
        len(new_turns),
        turns_text,
        loss_text,
        len(formatted),
        len(tokens),
    )


def _summarize_conversation(contents: Iterable[tuple]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = np.zeros(5, np.int64)
    for _, n_turns, turns_text, loss_text, n_chars, n_tokens in contents:
        turns_hash.update(turns_text.encode())
        loss_hash.update(loss_text.encode())
        totals += n_turns, len(loss_text), n_chars, 1, n_tokens
    n_turns, loss_chars, *sizes = totals.tolist()
    return n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), *sizes
