"""Tests for word counts, tokenizer fertility metrics and rejection thresholds. Noisy texts are synthetic."""

import math
from collections import Counter

import pyarrow as pa
import pytest

from slotcast.llm import queries, queries_sql
from slotcast.llm.quality_rules import COUNT_COLUMNS, evaluate_quality
from slotcast.llm.text_measures import fertility, detect_dominant_scripts, word_counts
from tests.comparison import assert_same_table, run_sql
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    sort_nulls_first,
    generate_text,
    words_of,
)
from tests.rows import values

EXPECTED_METRICS = {
    "": (0, 0, 0, 0, 0),
    "é\u00a0b  <#>\x0b|": (3, 7, 4, 0, 0),
    "a\n \na\n \na \na": (4, 4, 0, 2, 4),
    "a b c d a b c": (7, 7, 0, 0, 6),
    "a b c d a b": (6, 6, 0, 0, 0),
    "c a b c": (4, 4, 0, 0, 0),
}


def test_counts_are_exact_and_do_not_cross_text_boundaries():
    counts = word_counts(pa.array(EXPECTED_METRICS))
    assert list(zip(*(counts[name].tolist() for name in COUNT_COLUMNS))) == list(
        EXPECTED_METRICS.values()
    )


def test_detects_dominant_script_by_letter_count():
    assert detect_dominant_scripts(
        pa.array(["abc д", "a дом 12345", "語", "", "1!"])
    ).to_pylist() == [*("LATIN", "CYRILLIC", "CJK", "NONE", "NONE")]


def test_fertility_metrics_match_sentencepiece_tokenization(
    vocabularies, piece_library
):
    texts = [generate_text(1, 40), "plain\n𓀀𓀁 𓀂", "a"]
    metrics = fertility(pa.array(texts), vocabularies[0])
    for i, text in enumerate(texts):
        pieces = piece_library.encode(text, out_type=str)
        probabilities = [count / len(pieces) for count in Counter(pieces).values()]
        assert metrics["chars_per_token"][i] == len(text) / len(pieces)
        assert metrics["fallback_share"][i] == (12 if i == 1 else 0) / len(pieces)
        assert metrics["entropy"][i] == pytest.approx(
            -sum(p * math.log2(p) for p in probabilities)
        )


def test_thresholds_are_per_language_with_script_fallback(spark, vocabularies):
    clean = [
        (seed, generate_text(seed, 400, lang), lang, "web")
        for seed, lang in enumerate(["en", "ru"] * 30)
    ]
    noisy = generate_text(70, 400).replace(" ", "#%; ")
    edge_cases = [
        (100, noisy, "en", "web"),
        (101, noisy, None, "web"),
        (102, generate_text(71, 400), "rare", "web"),
        (103, " ".join(f"λόγος{number}" for number in range(400)), "el", "web"),
        (104, generate_text(72, 20) * 20, "en", "web"),
        (105, generate_text(73, 49), "en", "web"),
    ]
    reasons = dict(
        values(
            evaluate_quality(make_documents(spark, clean + edge_cases), vocabularies),
            "doc_id",
            "reason",
        )
    )
    expected_rejections = {
        100: "chars_per_token",
        101: "chars_per_token",
        104: "base",
        105: "base",
    }
    assert (
        reasons
        == dict.fromkeys(row[0] for row in clean + edge_cases) | expected_rejections
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_only_base_rules_apply_to_small_groups(
    spark, vocabularies, no_broadcasts, rows
):
    expected = [
        (doc_id, len(words_of(text)), len(words_of(text)) >= 50)
        for doc_id, text, *_ in rows
    ]
    evaluated = evaluate_quality(make_documents(spark, rows), vocabularies)
    assert values(evaluated, "doc_id", "n_words", "kept") == sort_nulls_first(expected)


def test_query_matches_sql_counts_and_quality_labels(spark, medium_dir):
    evaluated = queries.fertility_verdicts(spark, medium_dir)
    assert_same_table(
        evaluated.select("doc_id", *COUNT_COLUMNS, "base_failed"),
        run_sql(queries_sql.WORD_COUNTS, medium_dir),
    )
    labelled = (
        evaluated.where("NOT base_failed")
        .join(queries.read(spark, medium_dir, "labels"), "doc_id")
        .toPandas()
    )
    pass_rates = labelled.groupby("quality")["kept"].mean()
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.2
