"""Tests for flat-array word and block operations, checked against plain Python."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from slotcast.llm.arrays import Words, window_hashes
from slotcast.llm.frames import blocks
from tests.llm.corpus import words_of

TEXTS = st.lists(
    st.lists(st.sampled_from([*"ab\x00é \t\n\x1f", "abcdefgh"]), max_size=14).map(
        "".join
    ),
    max_size=6,
)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 4))
def test_window_hashes_match_iff_words_match(texts, width):
    words = Words(pa.array(["cut off", *texts])[1:])
    expected = list(map(words_of, texts))
    assert words.counts.tolist() == list(map(len, expected))
    windows = [
        tuple(tokens[start : start + width])
        for tokens in expected
        for start in range(len(tokens) - width + 1)
    ]
    hashes = window_hashes(words.hashes(), width)[words.begins_window(width)].tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_blocks_cover_all_rows_without_splitting_texts():
    texts = pa.array(["aaaa", "bbbb", "c" * 50, "", "d"])
    assert [texts[rows].to_pylist() for rows in blocks(texts, 10)] == [
        ["aaaa", "bbbb"],
        ["c" * 50],
        ["", "d"],
    ]
    assert not list(blocks(texts[:0]))
