"""Tests for MinHash signatures, connected components and near-deduplication against an all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from slotcast.llm import queries, queries_sql
from slotcast.llm.components import connected_components
from slotcast.llm.minhash import MinHasher
from slotcast.llm.near_dedup import drop_near_duplicates, with_near_duplicate_groups
from slotcast.sources.storage import working_tables
from tests.comparison import assert_same_table, run_sql
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    sort_nulls_first,
    generate_text,
)
from tests.rows import values


def numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def brute_force_near_dedup(rows, hasher):
    shingle_sets = [hasher.shingle_set((row[1] or "").encode()) for row in rows]
    groups = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if shingle_sets[i] and 100 * len(shingle_sets[i] & shingle_sets[j]) >= 80 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    for row, row_group, shingles in zip(rows, groups, shingle_sets):
        min_doc_id = min(
            {other[0] for other, group in zip(rows, groups) if group == row_group}
            - {None},
            default=None,
        )
        yield row[0], len(shingles), min_doc_id, row[0] == min_doc_id


def test_shingling_lowercases_only_ascii_and_short_texts_yield_one_shingle():
    hasher = MinHasher(shingle_words=3)
    texts = ["A b\nc a B c", "É é", "", "a b", "A  B", "b a", "a"]
    assert hasher.shingle_set("É  A".encode()) == {("É".encode(), b"a")}
    hashes, offsets = hasher.shingle_hashes(pa.array(texts))
    sizes = [len(hasher.shingle_set(text.encode())) for text in texts]
    assert np.diff(offsets).tolist() == sizes == [3, 1, 0, 1, 1, 1, 1]
    assert hashes[-4] == hashes[-3] and len(set(hashes.tolist())) == 7


@pytest.mark.parametrize("size", [9, 90, 900])
def test_signatures_estimate_jaccard_similarity_even_with_mostly_empty_bins(size):
    hasher = MinHasher(shingle_words=1)
    texts = [
        numbered_words(f"{pair}-", start, start + size)
        for pair in range(100)
        for start in (0, size // 9)
    ]
    signatures = hasher.signatures(*hasher.shingle_hashes(pa.array(texts)))
    assert np.mean(signatures[0::2] == signatures[1::2]) == pytest.approx(0.8, abs=0.02)
    buckets = hasher.sketch(pa.array(texts)).field("buckets").to_pylist()
    assert all(
        set(left) & set(right) for left, right in zip(buckets[0::2], buckets[1::2])
    )


def test_path_and_star_graphs_each_form_one_component(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 300)),
        (100, 999),
    ]
    with working_tables(spark, "test") as materialize:
        labels = values(
            connected_components(
                spark.createDataFrame(edges, "one long, other long"), materialize
            )
        )
    assert labels == [(node, 0) for node in range(40)] + [
        (node, 100) for node in [*range(100, 300), 999]
    ]


def test_components_match_brute_force(spark):
    at_threshold = [(1, numbered_words("a", 0, 44)), (2, numbered_words("a", 0, 54))]
    below_threshold = [(3, numbered_words("b", 0, 43)), (4, numbered_words("b", 0, 54))]
    chain = [
        (20 - step, numbered_words("c", 8 * step, 8 * step + 100)) for step in range(6)
    ]
    # These collide in the same LSH buckets, but each matches only within its pair, not a bucket's first representative.
    shared_prefix_pairs = [
        (
            100 + 2 * pair + variant,
            f"{numbered_words('p', 0, 100)} {numbered_words(f'{pair}-', 0, 14 + variant)}",
        )
        for pair in range(30)
        for variant in (0, 1)
    ]
    hot_bucket_rows = [
        (300 + number, generate_text(1, 90).upper() + f" {number % 20}")
        for number in range(60)
    ]
    rows = (
        at_threshold
        + below_threshold
        + chain
        + shared_prefix_pairs
        + hot_bucket_rows
        + EDGE_CASE_DOCUMENTS
    )
    grouped = with_near_duplicate_groups(make_documents(spark, rows))
    actual = values(grouped, "doc_id", "n_shingles", "component_id", "kept")
    assert actual == sort_nulls_first(brute_force_near_dedup(rows, MinHasher()))
    assert [row[2] for row in actual if row[0] in (1, 2, 3, 4, 20, 159)] == [
        1,
        1,
        3,
        4,
        15,
        158,
    ]


def test_keeps_exactly_one_row_per_component(spark):
    text = generate_text(2, 100)
    docs = make_documents(
        spark,
        [
            (3, text),
            (2, text + " end"),
            (2, text + " end"),
            (None, text),
            (5, ""),
            (6, None),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert values(deduplicated, "doc_id", "text") == [
        (2, text + " end"),
        (5, ""),
        (6, None),
    ]


def test_empty_input_returns_no_groups(spark):
    assert with_near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_query_matches_sql(spark, medium_dir):
    assert_same_table(
        queries.near_copies(spark, medium_dir),
        run_sql(queries_sql.NEAR_DUPLICATES, medium_dir),
    )
