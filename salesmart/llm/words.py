"""Tokenize text and compute the 64-bit word and shingle hashes used to compare documents."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

# A word is a run of anything but ASCII whitespace. The pattern behaves the same in Java and Python.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


def text_bytes() -> Column:
    """Cast the ``text`` column to binary for ``split_words``, treating null as empty."""
    return F.coalesce("text", F.lit("")).cast("binary").alias("text")


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def split_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into words, lowercasing ASCII letters only."""
    return text.lower().split()


def word_spans(text: str) -> np.ndarray:
    """Return each word's start and exclusive end offsets, in code points."""
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    is_whitespace = (code_points == 0x20) | (
        (code_points >= 0x09) & (code_points <= 0x0D)
    )
    return np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]).reshape(-1, 2)


def word_hashes(words: list[bytes]) -> np.ndarray:
    # Use byte digests: converting each hash to a Python int and back costs more than the hashing.
    return np.frombuffer(b"".join(map(xxh3_64_digest, words)), ">u8").astype(np.uint64)


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a rolling hash for each window of ``width`` hashes; empty if the input is shorter.

    The n-gram length doubles for each bit of ``width`` after the leading one, and grows by one more
    where that bit is set.
    """
    ngrams, length = hashes.copy(), 1
    for bit in f"{width:b}"[1:]:
        ngrams = (
            ngrams[:-length] * np.uint64(pow(_GAMMA, length, 2**64)) + ngrams[length:]
        )
        length *= 2
        if bit == "1":
            ngrams = ngrams[:-1] * np.uint64(_GAMMA) + hashes[length:]
            length += 1
    return ngrams


def rehash(hashes: np.ndarray, seed: int) -> np.ndarray:
    """Apply a seed-specific permutation of the 64-bit integers to the hashes."""
    return _mix_bits(hashes + np.uint64(_GAMMA * (seed + 1) % 2**64))


def rehash_matrix(hashes: np.ndarray, num_seeds: int) -> np.ndarray:
    """Apply ``rehash`` for each seed in ``range(num_seeds)``, returning one column per seed."""
    return _mix_bits(
        hashes[:, None]
        + np.arange(1, num_seeds + 1, dtype=np.uint64) * np.uint64(_GAMMA)
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer in place."""
    values ^= values >> np.uint64(30)
    values *= np.uint64(_FIRST_MIX)
    values ^= values >> np.uint64(27)
    values *= np.uint64(_SECOND_MIX)
    values ^= values >> np.uint64(31)
    return values
