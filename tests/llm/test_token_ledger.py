"""Tests for token counts against the reference tokenizer libraries, and for token ledger totals."""

import base64
import os
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from slotcast.llm.arrays import list_array
from slotcast.llm.queries import VOCABULARY_FILES
from slotcast.llm.token_ledger import (
    TokenLedger,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)
from slotcast.llm.vocabularies import SPLIT_PATTERN
from slotcast.schemas import LONG, TEXT, schema_of
from slotcast.sources.small_tables import create_small_table
from slotcast.sources.storage import Folder
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents, sort_nulls_first
from tests.rows import values

COUNTS = schema_of(source=TEXT, lang=TEXT, tokenizer=TEXT, n_chars=LONG, n_tokens=LONG)
WEB = ("web", "en", "v1", 40, 10)
BOOK = ("books", "en", "v1", 400, 90)
UNKNOWN = (None, None, "v1", None, 1)


@pytest.fixture(scope="module")
def byte_library():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILES[1]).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text("  \n\t\u00a0\u2003\x1c's1.é語", max_size=12), max_size=8))
def test_encoding_by_distinct_word_matches_tiktoken_on_full_texts(
    vocabularies, byte_library, texts
):
    actual = list_array(*vocabularies[1].encode(pa.array(texts, pa.string())))
    assert actual.to_pylist() == list(map(byte_library.encode_ordinary, texts))


def test_long_whitespace_run_is_encoded_losslessly(vocabularies, byte_library):
    text = " " * 1_500_000 + "end"
    assert (
        byte_library.decode(vocabularies[1].encode(pa.array([text]))[0].tolist())
        == text
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_counts_tokens_per_row_and_tokenizer(
    spark, vocabularies, piece_library, byte_library, rows
):
    expected = [
        (
            doc_id,
            source,
            lang,
            vocabulary.version,
            len(text or ""),
            len(encode(text or "")),
        )
        for doc_id, text, lang, source in rows
        for vocabulary, encode in zip(
            vocabularies, (piece_library.encode, byte_library.encode_ordinary)
        )
    ]
    assert values(
        count_tokens(make_documents(spark, rows), vocabularies)
    ) == sort_nulls_first(expected)


def test_totals_reflect_inserts_deletes_and_updates(spark, tmp_path):
    def make_counts(*rows):
        return create_small_table(spark, rows, COUNTS)

    ledger = TokenLedger(spark, str(tmp_path))
    assert values(ledger.totals()) == []
    ledger.commit(build_insert_deltas(make_counts(WEB, WEB, WEB, BOOK, UNKNOWN)), 0)
    ledger.commit(build_insert_deltas(make_counts()), 1)
    ledger.commit(build_delete_deltas(make_counts(BOOK)), 2)
    ledger.commit(
        build_update_deltas(
            make_counts(WEB, WEB),
            make_counts((*WEB[:4], 13), ("web", "fi", "v2", 40, 20)),
        ),
        3,
    )
    assert values(ledger.totals()) == [
        (None, None, "v1", 1, 0, 1),
        ("web", "en", "v1", 2, 80, 23),
        ("web", "fi", "v2", 1, 40, 20),
    ]
    grand_totals = ledger.rollup().filter("all_sources AND all_langs")
    assert values(grand_totals, "tokenizer", "n_tokens") == [("v1", 24), ("v2", 20)]


def test_commit_is_idempotent_for_replayed_and_interrupted_batches(spark, tmp_path):
    batch = build_insert_deltas(create_small_table(spark, [WEB], COUNTS))
    ledger = TokenLedger(spark, str(tmp_path))
    assert ledger.commit(batch, "first")
    with patch.object(
        Folder, "publish_json", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        ledger.commit(batch, "second")
    assert values(ledger.totals(), "n_docs") == [(1,)]

    restarted = TokenLedger(spark, str(tmp_path))
    assert [
        restarted.commit(batch, batch_id) for batch_id in ("second", "second", "first")
    ] == [True, False, False]
    assert values(restarted.totals(), "n_docs") == [(2,)]
