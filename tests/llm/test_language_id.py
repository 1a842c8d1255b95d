"""Tests for language identification with hyperdimensional language profiles."""

import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from slotcast.llm import queries
from slotcast.llm.language_id import (
    Encoder,
    filter_identified_docs,
    fit_language_profiles,
    with_language,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    make_documents,
    generate_text,
)
from tests.rows import values

EXAMPLES = [
    (seed, generate_text(seed, 200, lang), lang, "web")
    for seed, lang in enumerate(list(SYLLABLES) * 3)
]


@pytest.fixture(scope="module")
def profiles(spark):
    return fit_language_profiles(
        make_documents(
            spark, [*EXAMPLES, (20, "123", "digits", None), (21, "abc", None, None)]
        )
    )


def reference_vector(encoder, text):
    letters = "  " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + "  "
    alphabet = sorted(set(letters))
    trigrams = [
        [alphabet.index(letter) for letter in letters[start : start + 3]]
        for start in range(len(letters) - 2)
    ]
    trigrams = np.array([trigram for trigram in trigrams if any(trigram)], int).reshape(
        -1, 3
    )
    bits = encoder._bind(trigrams, np.array(list(map(ord, alphabet))))
    return (1 - 2 * np.unpackbits(bits, axis=1).astype(int)).sum(axis=0)


def test_each_vector_in_batch_is_sum_of_its_own_trigram_vectors():
    encoder = Encoder(256)
    texts = [
        "Ab, ba!",
        "",
        "...",
        " x  Éé ",
        *(generate_text(seed, 9, "ru") for seed in range(200)),
    ]
    expected = [reference_vector(encoder, text) for text in texts]
    np.testing.assert_array_equal(
        np.vstack(list(encoder.bundle(pa.array(texts)))), expected
    )
    np.testing.assert_array_equal(
        next(encoder.bundle(pa.array(texts), together=True))[0], sum(expected)
    )


def test_encoding_is_sensitive_to_letter_order():
    forward, backward = next(Encoder().bundle(pa.array(["abc", "cba"])))
    assert abs(forward @ backward) / (forward @ forward) < 0.1


def test_profiles_do_not_depend_on_partitioning(spark, profiles):
    assert profiles.languages == ("en", "fi", "ru")
    single_partition_profiles = fit_language_profiles(
        make_documents(spark, EXAMPLES).coalesce(1)
    )
    np.testing.assert_array_equal(
        single_partition_profiles.prototypes, profiles.prototypes
    )


def test_edge_case_rows_are_undetermined_only_without_letters(spark, profiles):
    actual = values(
        with_language(make_documents(spark, EDGE_CASE_DOCUMENTS), profiles),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert len(actual) == len(EDGE_CASE_DOCUMENTS)
    assert [(row[0], row[2]) for row in actual if row[1] == "und"] == [
        (None, 0),
        *((n, 0) for n in range(9001, 9005)),
    ]
    assert all(0 <= score <= 1 for *_, score in actual)


def test_unknown_scripts_are_rejected_and_wrong_labels_replaced(spark, profiles):
    rows = [
        (1, generate_text(50, 12, "fi")),
        (2, "これは日本語の文章ですから学習していません"),
        (3, None),
        (4, generate_text(51, 12, "ru")),
    ]
    docs = make_documents(spark, rows)
    assert filter_identified_docs(docs, profiles).dtypes == docs.dtypes
    assert values(filter_identified_docs(docs, profiles), "doc_id", "lang") == [
        (1, "fi"),
        (4, "ru"),
    ]


def test_language_ties_are_broken_alphabetically(spark):
    docs = make_documents(
        spark, [(1, "same text", "zz", None), (2, "same text", "aa", None)]
    )
    assert (
        values(with_language(docs, fit_language_profiles(docs)), "lang_pred", "score")
        == [("aa", 1)] * 2
    )


def test_language_is_undetermined_without_training_examples(spark):
    empty_profiles = fit_language_profiles(make_documents(spark, []))
    assert values(
        with_language(make_documents(spark, [(1, "text")]), empty_profiles),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert with_language(make_documents(spark, []), empty_profiles).collect() == []


def test_held_out_documents_are_identified(spark, medium_dir):
    labels = dict(
        values(queries.read(spark, medium_dir, "documents"), "doc_id", "lang")
    )
    actual = values(queries.language_predictions(spark, medium_dir))
    assert [row[:2] for row in actual] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in labels
    ]
    assert (
        np.mean(
            [labels[doc_id] == lang for doc_id, held_out, lang, _ in actual if held_out]
        )
        > 0.99
    )
