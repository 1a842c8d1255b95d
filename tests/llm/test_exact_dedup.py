"""Tests for exact deduplication against a dictionary-based reference implementation."""

import hashlib
import re
from collections import defaultdict
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from slotcast.llm import queries, queries_sql
from slotcast.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicate_groups
from tests.comparison import assert_same_table, run_sql
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents, sort_nulls_first
from tests.rows import values

WHITESPACE_VARIANTS = [
    (5, "a b"),
    (3, "a \t\n b"),
    (4, "a\vb"),
    (2, " a b"),
    (1, "a b\r\n"),
    (6, "A b"),
    (7, "a\u00a0b"),
]
ROWS = [
    *WHITESPACE_VARIANTS,
    *EDGE_CASE_DOCUMENTS,
    *((100 + i, "hot" if i % 3 else str(i)) for i in range(300)),
]


def expected_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append((doc_id, text))
    return groups


@pytest.mark.parametrize(
    ("rows", "partitions_per_salt"), [(ROWS, 1), (ROWS, 3), ([], 16)]
)
def test_duplicate_groups_are_independent_of_salting(spark, rows, partitions_per_salt):
    docs = make_documents(spark, rows).repartition(7)
    groups = expected_duplicate_groups(rows)
    expected = [
        (
            doc_id,
            members[0][0],
            len(members),
            rank == 0,
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, members in groups.items()
        for rank, (doc_id, _) in enumerate(members)
    ]
    assert values(
        find_exact_duplicate_groups(docs, partitions_per_salt)
    ) == sort_nulls_first(expected)
    deduplicated = drop_exact_duplicates(docs, partitions_per_salt)
    assert deduplicated.dtypes == docs.dtypes
    assert values(deduplicated, "doc_id", "text") == sort_nulls_first(
        members[0] for members in groups.values()
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    with patch.object(F, "sha2", return_value=lit("collision")):
        actual = find_exact_duplicate_groups(
            make_documents(spark, WHITESPACE_VARIANTS), partitions_per_salt=2
        )
    assert values(actual, "doc_id", "keep_id") == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 3),
        (5, 3),
        (6, 6),
        (7, 7),
    ]


def test_query_matches_sql(spark, medium_dir):
    assert_same_table(
        queries.exact_copies(spark, medium_dir),
        run_sql(queries_sql.EXACT_DUPLICATES, medium_dir),
    )
