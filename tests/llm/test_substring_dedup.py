"""Tests for substring deduplication against a brute-force index of all sliding windows."""

import random
from unittest.mock import patch

import numpy as np
import pytest

from slotcast.llm import queries, queries_sql, substring_dedup
from slotcast.llm.substring_dedup import count_min_estimates, with_repeats_removed
from tests.comparison import assert_same_table, run_sql
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    sort_nulls_first,
    words_of,
)
from tests.rows import values

RNG = random.Random(3)
SMALL_VOCAB_ROWS = [
    (n, " ".join(RNG.choices("abcde", k=RNG.randrange(30))))
    for n in RNG.sample(range(99), 99)
]


def brute_force_substring_dedup(rows, window):
    def extract_windows(doc_id, words):
        rank = float("inf") if doc_id is None else doc_id
        return [
            (tuple(words[start : start + window]), (rank, start))
            for start in range(len(words) - window + 1)
        ]

    docs = [(row[0], words_of(row[1])) for row in rows]
    first_seen = {}
    for words, location in (
        occurrence for doc in docs for occurrence in extract_windows(*doc)
    ):
        first_seen[words] = min(location, first_seen.get(words, location))
    for doc_id, words in docs:
        starts = [
            location[1]
            for ngram, location in extract_windows(doc_id, words)
            if first_seen[ngram] < location
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        yield doc_id, len(words), len(removed), [
            word for pos, word in enumerate(words) if pos not in removed
        ]


def run_substring_dedup(spark, rows, window):
    deduplicated = with_repeats_removed(
        make_documents(spark, rows), window, text_bytes_per_shard=1_000
    )
    results = deduplicated.select(
        "doc_id", "n_words", "n_removed", "kept_text"
    ).collect()
    return sort_nulls_first((*row[:3], words_of(row.kept_text)) for row in results)


@pytest.mark.parametrize(
    ("rows", "window"),
    [(SMALL_VOCAB_ROWS + EDGE_CASE_DOCUMENTS, 4), ([], 20)],
    ids=["odd", "empty"],
)
def test_removes_duplicate_windows_after_first_occurrence(spark, rows, window):
    assert run_substring_dedup(spark, rows, window) == sort_nulls_first(
        brute_force_substring_dedup(rows, window)
    )


def test_undersized_count_min_sketch_does_not_change_results(spark):
    with patch.object(substring_dedup, "CELLS_PER_WINDOW", 0):
        assert run_substring_dedup(spark, SMALL_VOCAB_ROWS, 5) == sort_nulls_first(
            brute_force_substring_dedup(SMALL_VOCAB_ROWS, 5)
        )


def test_reports_removed_spans_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "a b c"),
        (2, " x\n\na  b\tc y\nz a b c\n"),
        (3, "a b c"),
        (4, "a b"),
        (5, "q q q q"),
    ]
    actual = values(
        with_repeats_removed(make_documents(spark, rows).coalesce(1), 3),
        "doc_id",
        "removed_spans",
        "kept_text",
    )
    assert actual == [
        (1, [], "a b c"),
        (2, [(1, 4), (6, 9)], " x\n\ny\nz "),
        (3, [(0, 3)], ""),
        (4, [], "a b"),
        (5, [(1, 4)], "q "),
    ]


def test_count_min_sketch_never_underestimates_and_rarely_overestimates():
    fingerprints = (
        np.random.default_rng(0).integers(0, 200_000, 20_000).astype(np.uint32)
    )
    true_counts = np.bincount(fingerprints)[fingerprints]
    ones = np.ones(len(fingerprints), np.uint8)
    assert (count_min_estimates(fingerprints, ones, width_bits=6) >= true_counts).all()
    errors = count_min_estimates(fingerprints, ones, width_bits=17) - true_counts
    assert errors.min() == 0 and np.mean(errors > 0) < 0.01


def test_query_matches_sql(spark, medium_dir):
    assert_same_table(
        queries.repeated_passages(spark, medium_dir),
        run_sql(queries_sql.REPEATED_PASSAGES, medium_dir),
    )
