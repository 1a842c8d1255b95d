"""Tests for Kneser-Ney models against a recursive reference, and for the perplexity filter. Noisy texts are synthetic."""

import math
from collections import Counter, defaultdict
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, length, lit

from slotcast.llm import queries
from slotcast.llm.kneser_ney import (
    BEGIN,
    END,
    FALLBACK_DISCOUNTS,
    estimate_discounts,
    train_ngram_models,
)
from slotcast.llm.ngram_scoring import log_probabilities
from slotcast.llm.perplexity_filter import evaluate_perplexity, train_on_trusted
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    generate_text,
    words_of,
)
from tests.rows import values


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(
            ngram for text in texts if words_of(text) for ngram in self.grams(text)
        )
        for n in range(order, 0, -1):
            self.discounts[n] = (
                0,
                *estimate_discounts(
                    *map(Counter(counts.values()).__getitem__, (1, 2, 3, 4))
                ),
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        words = [BEGIN] * (self.order - 1) + words_of((text or "").lower()) + [END]
        return list(zip(*(words[start:] for start in range(self.order))))

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:])
            if len(ngram) > 1
            else 1 / (len(self.followers[()]) + 1)
        )
        counts = self.followers.get(ngram[:-1])
        discounts = self.discounts[len(ngram)]
        if not counts:
            return lower_order_prob
        count = counts.get(ngram[-1], 0)
        discount_mass = sum(discounts[min(freq, 3)] for freq in counts.values())
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(counts.values())

    def log_probability(self, text):
        return sum(math.log(self.probability(ngram)) for ngram in self.grams(text))


TRAINING_ROWS = [(seed, generate_text(seed % 45, 40)) for seed in range(60)] + [
    (60, None),
    (61, "<S> A\t</S>"),
]
UNSEEN = [(seed, generate_text(seed, 40).title()) for seed in range(100, 120)]
SCORING_ROWS = [*TRAINING_ROWS[::7], *UNSEEN, (200, "never seen"), (201, "")]


def test_discounts_are_estimated_from_counts_of_counts():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        estimate_discounts(5, 0, 0, 0)
        == estimate_discounts(1, 1, 50, 1)
        == FALLBACK_DISCOUNTS
    )


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceNgramModel([text for _, text in TRAINING_ROWS], 3)
    for context in [(BEGIN, BEGIN), ("th", "he"), ("new", "words")]:
        total = sum(
            model.probability((*context, word))
            for word in [*model.followers[()], "unknown"]
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize("order", [2, 4])
def test_log_probabilities_match_reference_model(spark, order):
    def make_input(rows):
        return make_documents(spark, rows).select(
            "doc_id", (col("doc_id") % 2).cast("int").alias("model"), "text"
        )

    models = train_ngram_models(make_input(TRAINING_ROWS), order)
    reference_models = [
        ReferenceNgramModel(
            [text for doc_id, text in TRAINING_ROWS if doc_id % 2 == fold], order
        )
        for fold in (0, 1)
    ]
    expected = {
        doc_id: reference_models[doc_id % 2].log_probability(text)
        for doc_id, text in SCORING_ROWS
    }
    for max_frequent in (0, 200):
        actual = values(
            log_probabilities(make_input(SCORING_ROWS), models, max_frequent),
            "doc_id",
            "log_probability",
        )
        assert dict(actual) == pytest.approx(expected, rel=1e-6)


def test_multi_round_processing_preserves_all_ngrams_and_documents(spark):
    def make_input(rows):
        return make_documents(spark, rows).select(
            "doc_id", lit(0).alias("model"), "text"
        )

    def force_three_rounds(module, rows):
        return patch(
            f"slotcast.llm.{module}.TEXT_BYTES_PER_ROUND",
            sum(len(text or "") for _, text in rows) // 2,
        )

    with force_three_rounds("ngram_counts", TRAINING_ROWS), force_three_rounds(
        "ngram_scoring", SCORING_ROWS * 2
    ):
        scored = log_probabilities(
            make_input(SCORING_ROWS * 2),
            train_ngram_models(make_input(TRAINING_ROWS)),
            max_frequent=200,
        )
    reference = ReferenceNgramModel([text for _, text in TRAINING_ROWS], 3)
    expected = [
        (doc_id, pytest.approx(reference.log_probability(text), rel=1e-6))
        for doc_id, text in SCORING_ROWS
    ]
    assert values(scored, "doc_id", "log_probability") == [
        row for row in expected for _ in range(2)
    ]


def test_single_continuation_contexts_keep_backoff_weights(spark):
    docs = make_documents(spark, [(0, "a b c a b"), (1, "b a b c d")]).select(
        "doc_id", lit(0).alias("model"), "text"
    )
    scored = log_probabilities(docs, train_ngram_models(docs.where("doc_id = 0")))
    expected = map(
        ReferenceNgramModel(["a b c a b"], 3).log_probability,
        ["a b c a b", "b a b c d"],
    )
    assert dict(values(scored, "doc_id", "log_probability")) == pytest.approx(
        dict(enumerate(expected)), rel=1e-6
    )


def test_model_is_stored_compactly_and_read_without_shuffle(spark):
    words = "transform(sequence(1, 200), place -> pmod(xxhash64(id, place), 40))"
    models = train_ngram_models(
        spark.range(300).selectExpr("0 AS model", f"array_join({words}, ' ') AS text")
    )
    assert (
        models.pieces.agg(F.sum(length("body"))).first()[0] < 8 * models.weights.count()
    )
    assert (
        "Exchange" not in models.weights._jdf.queryExecution().executedPlan().toString()
    )
    assert not spark.catalog.listTables(pattern="slotcast_*")


def test_drops_highest_perplexity_decile_per_language(spark):
    clean = [
        (seed, generate_text(seed, 60, lang), lang, "web")
        for seed, lang in enumerate(["en", "en", "fi"] * 18, 100)
    ]
    noisy = [
        (doc_id - 100, text.replace(" ", "$$ "), *rest)
        for doc_id, text, *rest in clean[:6]
    ]
    docs = make_documents(spark, clean + noisy)
    models = train_on_trusted(docs, docs.where("doc_id >= 100"))
    evaluated = evaluate_perplexity(docs, models)
    assert values(evaluated.where("NOT kept"), "doc_id") == [
        (doc_id,) for doc_id in range(6)
    ]
    # Check for data leakage: a model trained on these texts would give about 12x lower perplexity.
    assert evaluated.agg(F.min("perplexity")).first()[0] > 100

    edge_cases = values(
        evaluate_perplexity(make_documents(spark, EDGE_CASE_DOCUMENTS), models, (0, 1)),
        "n_words",
        "kept",
        "perplexity",
    )
    assert [row[0] for row in edge_cases] == sorted(
        len(words_of(row[1])) for row in EDGE_CASE_DOCUMENTS
    )
    assert all(
        is_kept == (n_words > 0) == (perplexity is not None)
        for n_words, is_kept, perplexity in edge_cases
    )
    assert evaluate_perplexity(make_documents(spark, []), models).collect() == []


def test_trains_on_all_and_only_trusted_documents(spark):
    docs = make_documents(
        spark, [*((n, f"word{n}") for n in range(6_100)), (None, "nameless")]
    )
    trusted = docs.where("doc_id < 6000 OR doc_id IS NULL")
    models = train_on_trusted(docs, trusted.union(trusted), order=2)
    # Each text adds one unigram and two bigrams (with BEGIN and END); both models also store both boundary tokens.
    assert models.weights.count() == 3 * 6_000 + 4


@pytest.mark.parametrize("trusted", [0, 1])
def test_keeps_all_ties_with_little_or_no_trusted_text(spark, trusted):
    docs = make_documents(
        spark, [(0, "a b"), (1, "A b"), (2, "a  b"), (3, "a B"), (4, None)]
    )
    evaluated = evaluate_perplexity(
        docs, train_on_trusted(docs, spark.range(trusted).toDF("doc_id"), order=2)
    )
    actual = values(
        evaluated.select("doc_id", "kept", isnotnull("perplexity").alias("scored"))
    )
    assert actual == [
        *((doc_id, True, bool(trusted)) for doc_id in range(4)),
        (4, False, False),
    ]


def test_query_keeps_clean_and_drops_most_low_quality_documents(spark, medium_dir):
    evaluated = queries.perplexity_verdicts(spark, medium_dir)
    assert evaluated.count() == queries.read(spark, medium_dir, "documents").count()
    pass_rates = (
        evaluated.join(queries.read(spark, medium_dir, "labels"), "doc_id")
        .toPandas()
        .groupby("quality")["kept"]
        .mean()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.5
