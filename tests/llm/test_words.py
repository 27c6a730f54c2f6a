import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh3_64_intdigest

from salesmart.llm.words import (
    WORD_PATTERN,
    rehash,
    rehash_matrix,
    ngram_hashes,
    word_hashes,
    word_spans,
)

HASHES = st.lists(st.integers(0, 2**64 - 1), max_size=30)


@given(st.text("a\u00e9\U0001f600\u00a0\x00\x08\x0e\x1c \t\n\v\f\r"))
def test_word_spans_match_regex(text):
    assert word_spans(text).tolist() == [
        list(word.span()) for word in re.finditer(WORD_PATTERN, text)
    ]


@given(st.lists(st.binary()))
def test_word_hashes_match_xxh3(words):
    assert word_hashes(words).tolist() == list(map(xxh3_64_intdigest, words))


@given(HASHES, st.integers(1, 10), st.integers(1, 50))
def test_ngram_hashes_match_polynomial_hash(values, repetitions, width):
    values = values * repetitions
    reversed_ngrams = [
        values[n : n + width][::-1] for n in range(len(values) - width + 1)
    ]
    expected = [
        sum(v * 0x9E3779B97F4A7C15**n for n, v in enumerate(ngram)) % 2**64
        for ngram in reversed_ngrams
    ]
    assert ngram_hashes(np.array(values, np.uint64), width).tolist() == expected


@given(HASHES)
def test_rehash_matrix_matches_per_seed_rehash(values):
    hashes = np.array(values, np.uint64)
    assert rehash_matrix(hashes, 5).T.tolist() == [
        rehash(hashes, seed).tolist() for seed in range(5)
    ]
    assert hashes.tolist() == values
