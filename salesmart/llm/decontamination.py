"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Documents and benchmark items use the same normalization: A-Z is lowercased, and each run of
non-alphanumeric ASCII characters becomes a single space. The automaton indexes every window (word
n-gram) of every item, and scans a document in one pass regardless of the number of items.
"""

import math
import re
from collections import defaultdict
from collections.abc import Sequence

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.selection import unique_column_name
from salesmart.llm.tasks import apply_row_udf
from salesmart.llm.words import text_bytes
from salesmart.scratch import materialize

WINDOW_WORDS = 10

# Approximate bytes of window text per automaton, which takes about 200 MB of memory. Larger
# benchmarks are sharded across multiple automata, each requiring its own pass over the documents.
AUTOMATON_BYTES = 4_000_000

_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else 0x20 for byte in range(256)
).lower()

_FINDINGS_SCHEMA = """struct<
    n_words: long, n_hit: long, item_ids: array<string>,
    spans: array<struct<first_word: long, end_word: long, start: long, end: long>>
>"""


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` to each document.

    ``benchmark`` has an ``item_id`` and the text columns in ``fields``, such as a question and an
    answer. A field shorter than ``window_words`` words is a single window. ``n_hit`` counts the
    words covered by any matching window. ``spans`` lists the merged matches as zero-based,
    half-open ranges, both in words and as ``start`` and ``end`` code point offsets into the
    original text. ``item_ids`` is a sorted array of strings.

    Null and empty texts have no words. Each document row is evaluated independently. Duplicate
    items count once; items with a null ID still match but are omitted from ``item_ids``.
    """
    scanned, findings_col = _scan_documents(
        documents, benchmark, fields, window_words, automaton_bytes
    )
    output_cols = {
        name: F.col(findings_col)[name]
        for name in ("n_words", "n_hit", "item_ids", "spans")
    }
    return scanned.withColumns(output_cols).drop(findings_col)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Return the rows with no ``find_contamination`` matches, including rows without text."""
    scanned, findings_col = _scan_documents(
        documents, benchmark, fields, window_words, automaton_bytes
    )
    return scanned.filter(F.col(findings_col)["n_hit"] == 0).drop(findings_col)


def _scan_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str],
    window_words: int,
    automaton_bytes: int,
) -> tuple[DataFrame, str]:
    """Return the documents with a findings column added, along with that column's name."""
    windows = materialize(_build_benchmark_windows(benchmark, fields, window_words))
    total_bytes = windows.agg(F.sum(F.length("window"))).first()[0] or 0
    n_shards = max(1, math.ceil(total_bytes / automaton_bytes))
    shard = F.pmod(F.xxhash64("window", "item_id"), F.lit(n_shards))

    findings_col = unique_column_name(documents, "findings")
    documents = documents.withColumn(findings_col, F.lit(None).cast(_FINDINGS_SCHEMA))
    for shard_id in range(n_shards):
        documents = materialize(documents) if shard_id else documents
        documents = documents.withColumn(
            findings_col,
            _match_windows(windows.filter(shard == shard_id), findings_col),
        )
    return documents, findings_col


def _build_benchmark_windows(
    benchmark: DataFrame, fields: Sequence[str], width: int
) -> DataFrame:
    def extract_windows(text: bytes) -> list[bytes]:
        words = _normalize_words(text)
        starts = range(max(len(words) - width, 0) + 1) if words else ()
        return [b" ".join(words[start : start + width]) for start in starts]

    item_id = F.col("item_id").cast("string")
    texts = benchmark.select(item_id, F.explode(F.array(*fields)).alias("text"))
    window = F.explode(apply_row_udf(extract_windows, "array<binary>", text_bytes()))
    return texts.select("item_id", window.alias("window")).distinct()


def _match_windows(windows: DataFrame, findings_col: str) -> Column:
    item_ids_by_window = defaultdict(list)
    for item_id, window in windows.collect():
        item_ids_by_window[bytes(window)] += [] if item_id is None else [item_id]
    automaton = ahocorasick.Automaton()
    for window, item_ids in item_ids_by_window.items():
        automaton.add_word(
            _join_and_pad(window), (window.count(b" ") + 1, tuple(item_ids))
        )
    automaton.make_automaton()
    broadcast_automaton = windows.sparkSession.sparkContext.broadcast(
        automaton if item_ids_by_window else None
    )
    return apply_row_udf(
        lambda *row: _read(broadcast_automaton.value, *row),
        _FINDINGS_SCHEMA,
        text_bytes(),
        findings_col,
    )


def _read(
    automaton: ahocorasick.Automaton | None, text: bytes, previous: dict | None
) -> tuple:
    """Scan one text and merge its matches with the ``previous`` findings from other automata."""
    words = _normalize_words(text)
    normalized = _join_and_pad(b" ".join(words))
    item_ids = set(previous["item_ids"]) if previous else set()
    hits = (
        [(span["first_word"], span["end_word"]) for span in previous["spans"]]
        if previous
        else []
    )

    last_position = words_read = 0
    for position, (length, window_item_ids) in (
        automaton.iter(normalized) if automaton else ()
    ):
        words_read += normalized.count(" ", last_position, position)
        last_position = position
        hits.append((words_read - length, words_read))
        item_ids.update(window_item_ids)

    runs: list[list[int]] = []
    for first, end in sorted(hits):
        if runs and first <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([first, end])
    word_offsets = (
        [word.span() for word in _WORD_PATTERN.finditer(text.decode(errors="replace"))]
        if runs
        else []
    )
    spans = [
        (first, end, word_offsets[first][0], word_offsets[end - 1][1])
        for first, end in runs
    ]
    return len(words), sum(end - first for first, end in runs), sorted(item_ids), spans


def _normalize_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _join_and_pad(words: bytes) -> str:
    """Decode one character per byte and pad with spaces so matches align with word boundaries."""
    return f" {words.decode('latin-1')} "
