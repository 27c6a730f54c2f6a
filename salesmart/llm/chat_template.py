r"""Chat template for formatting, tokenizing, parsing and decoding turns.

A turn is formatted as ``<turn>role<say>text</turn>``, where each marker is a special token. Within
a role or text, backslashes are doubled and markers are escaped with a backslash after the opening
bracket, as in ``<\/turn>``, so content cannot be mistaken for a marker.
"""

import base64
import os
import re
from itertools import pairwise
from pathlib import Path

import tiktoken

OPEN, SAY, CLOSE = "<turn>", "<say>", "</turn>"
MARKERS = ("<|endoftext|>", OPEN, SAY, CLOSE)

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern, applied before byte-level BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NEEDS_ESCAPE_PATTERN = re.compile(
    rf"(?=\\)|(?<=<)(?={'|'.join(re.escape(m[1:]) for m in MARKERS)})"
)
_ESCAPED_CHAR_PATTERN = re.compile(r"\\(.)")
_TURN_PATTERN = re.compile(f"{OPEN}(.*?){SAY}(.*?){CLOSE}", re.DOTALL)

# BPE merging is quadratic in piece length, so runs longer than this are encoded in chunks.
_MAX_RUN_CHARS = 4096
_LONG_RUN_PATTERN = re.compile(rf"\s{{{_MAX_RUN_CHARS}}}|\S{{{_MAX_RUN_CHARS}}}")


def escape(content: str) -> str:
    return (
        _NEEDS_ESCAPE_PATTERN.sub(r"\\", content)
        if "\\" in content or "<" in content
        else content
    )


def unescape(content: str) -> str:
    return _ESCAPED_CHAR_PATTERN.sub(r"\1", content)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse formatted text back into ``(role, text)`` pairs."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def read_vocabulary(path: str | os.PathLike | None = None) -> dict[bytes, int]:
    """Load BPE ranks from a local ``.tiktoken`` file, by default from ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a vocabulary file, or set TOKENIZER_DIR")
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    entries = map(bytes.split, file.read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in entries}


class ChatTokenizer:
    """Byte-level BPE tokenizer with one special token per marker appended to the vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.markers = {marker: len(ranks) + n for n, marker in enumerate(MARKERS)}
        self._encoding = tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self.markers,
        )

    def format_turn(self, role: str, text: str) -> tuple[str, list[int], int]:
        """Return the formatted turn, its tokens, and the token index at which its text starts."""
        role, text = escape(role), escape(text)
        header = [self.markers[OPEN], *self._encode(role), self.markers[SAY]]
        tokens = [*header, *self._encode(text), self.markers[CLOSE]]
        return f"{OPEN}{role}{SAY}{text}{CLOSE}", tokens, len(header)

    def decode(self, tokens: list[int]) -> str:
        return self._encoding.decode(tokens)

    def _encode(self, text: str) -> list[int]:
        splits = (
            [run.end() for run in _LONG_RUN_PATTERN.finditer(text)]
            if len(text) > _MAX_RUN_CHARS
            else []
        )
        tokens: list[int] = []
        for start, end in pairwise([0, *splits, len(text)]):
            tokens += self._encoding.encode_ordinary(text[start:end])
        return tokens
