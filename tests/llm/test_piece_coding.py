"""Tests for SentencePiece encoding and decoding against the sentencepiece library."""

import hashlib
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotcast.llm import queries
from slotcast.llm.arrays import flat_lists, list_array
from slotcast.llm.merge_rounds import NO_PIECE, MergeTable
from slotcast.llm.piece_coding import with_decoded_text, with_token_ids
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents, sort_nulls_first
from tests.rows import values


def encode_texts(model, texts):
    return list_array(*model.encode(pa.array(texts, pa.string()))).to_pylist()


def reference_bpe_merge(word, ranks):
    pieces = list(word)
    while pairs := [
        (ranks[a + b], pos)
        for pos, (a, b) in enumerate(zip(pieces, pieces[1:]))
        if a + b in ranks
    ]:
        pos = min(pairs)[1]
        pieces[pos : pos + 2] = [pieces[pos] + pieces[pos + 1]]
    return pieces


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=4), st.integers(0, 4), min_size=1
    ),
    st.lists(st.text("ab", min_size=1, max_size=25), min_size=1, max_size=4),
)
def test_batched_bpe_merges_match_sequential_merges_for_any_ranks(ranks, words):
    pieces = ["a", "b", *ranks]
    table = MergeTable(
        {piece: piece_id for piece_id, piece in enumerate(pieces)},
        np.array([0, 0, *ranks.values()]),
    )
    is_word_start = np.array([pos == 0 for word in words for pos in range(len(word))])
    merged_ids = table.merge(
        np.array([pieces.index(letter) for letter in "".join(words)]), is_word_start
    )
    expected = [piece for word in words for piece in reference_bpe_merge(word, ranks)]
    assert [
        pieces[piece_id] for piece_id in merged_ids if piece_id != NO_PIECE
    ] == expected


@settings(deadline=None, database=None)
@given(st.lists(st.one_of(st.text(), st.text(" ▁\n\rthe=é語😀<s>")), max_size=5))
def test_encode_matches_sentencepiece_for_any_text(piece_model, piece_library, texts):
    assert encode_texts(piece_model, texts) == [
        piece_library.encode(text) for text in texts
    ]


def test_encode_matches_sentencepiece_for_repeated_characters_and_long_words(
    piece_model, piece_library
):
    texts = [
        char * length + suffix
        for char in " a=-"
        for length in range(50)
        for suffix in ("", "a", "\n")
    ]
    texts += [
        " " * 200_000 + "a",
        "ab" * 100_000,
        "".join(random.Random(0).choices("etaoinshr", k=30_000)),
    ]
    assert encode_texts(piece_model, texts) == piece_library.encode(texts)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.one_of(
                st.sampled_from([0, 1, 2, 35, 172, 198, 259, 28705]),
                st.integers(0, 31_999),
            )
        )
    )
)
def test_decode_matches_sentencepiece_for_any_ids(piece_model, piece_library, rows):
    decoded = piece_model.decode(*flat_lists(pa.array(rows, pa.list_(pa.int32()))))
    assert decoded.to_pylist() == [piece_library.decode(ids) or "" for ids in rows]


def test_decode_rejects_out_of_vocabulary_id(piece_model):
    with pytest.raises(ValueError, match="token ids"):
        piece_model.decode(np.array([32_000]), np.array([0, 1]))


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_encode_decode_round_trip(spark, piece_model, piece_library, rows):
    decoded = with_decoded_text(
        with_token_ids(make_documents(spark, rows), piece_model), piece_model
    )
    expected_ids = [
        piece_library.encode(text or "", add_bos=True, add_eos=True)
        for _, text, *_ in rows
    ]
    expected = [
        (row[0], len(ids), ids, (row[1] or "").replace("▁", " "))
        for row, ids in zip(rows, expected_ids)
    ]
    assert values(
        decoded, "doc_id", "n_tokens", "token_ids", "decoded_text"
    ) == sort_nulls_first(expected)


def test_invalid_utf8_bytes_are_replaced(spark, piece_model):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    tokenized = with_token_ids(
        spark.sql("SELECT string(X'61FF62') AS text"), piece_model, decode=True
    )
    assert values(tokenized, "decoded_text") == [("a\ufffdb",)]


def test_null_ids_decode_to_empty_string(spark, piece_model):
    df = spark.sql("VALUES (NULL), (array(NULL, 264)) AS rows(token_ids)")
    assert values(with_decoded_text(df, piece_model), "decoded_text") == [("",), ("a",)]


def test_query_token_id_and_text_hashes_match_sentencepiece(
    spark, medium_dir, piece_library
):
    expected = []
    for doc_id, text in values(
        queries.read(spark, medium_dir, "documents"), "doc_id", "text"
    ):
        ids = piece_library.encode(text, add_bos=True, add_eos=True)
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            piece_library.decode(ids).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert values(queries.piece_round_trips(spark, medium_dir)) == expected
