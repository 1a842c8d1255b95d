"""Tests for domain classification and resampling to target domain and source shares."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from slotcast.llm import queries
from slotcast.llm.domain_classifier import train_domain_classifier
from slotcast.llm.frames import sample_labelled_docs
from slotcast.llm.mixing import MixTargets, sample_mix, fit_mix, with_mix_rates
from slotcast.operators.lookup import BROADCAST_SETTING, DEFAULT_BROADCAST_BYTES, Lookup
from slotcast.session import session_setting
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    sort_nulls_first,
    generate_text,
)
from tests.rows import values

LANGS = ["en", "en", "en", "fi"] * 100
ROWS = [
    (n, generate_text(n, 20 + n % 30, lang), lang, "web" if n % 3 else "books")
    for n, lang in enumerate(LANGS)
]


def make_domain_labels(spark, rows):
    return spark.createDataFrame(
        [(row[0], row[2]) for row in rows], "doc_id long, domain string"
    )


@pytest.fixture(scope="module")
def classifier(spark):
    labels = make_domain_labels(
        spark,
        [*ROWS[:80], *ROWS[:2], (None, "", "fi"), (5, "", None), (10**9, "", "absent")],
    )
    return train_domain_classifier(make_documents(spark, ROWS), labels)


def expected_shares(docs_with_rates):
    """Return expected token totals per domain and per source as fractions of the input token count."""
    rows = docs_with_rates.select("source", "n_tokens", "posteriors", "rate").collect()
    shares = {}
    total_tokens = sum(row.n_tokens for row in rows)
    for row in rows:
        for name, weight in {**row.posteriors, row.source: 1}.items():
            shares[name] = (
                shares.get(name, 0) + row.rate * row.n_tokens * weight / total_tokens
            )
    return shares


def test_unlabelled_documents_are_classified(classifier):
    _, posteriors = classifier.classify(pa.array([row[1] for row in ROWS[80:]]))
    assert [classifier.domains[index] for index in posteriors.argmax(axis=1)] == LANGS[
        80:
    ]
    np.testing.assert_allclose(posteriors.sum(axis=1), 1)


def test_sample_size_is_bounded_with_duplicate_ids(spark):
    assert (
        sample_labelled_docs(
            make_documents(spark, ROWS[:50] * 3),
            make_domain_labels(spark, ROWS[:50]),
            7,
        ).count()
        == 7
    )


def test_expected_totals_meet_domain_and_source_targets(spark, classifier):
    docs = make_documents(spark, ROWS)
    mix = fit_mix(
        docs,
        classifier,
        MixTargets({"en": 1, "fi": 1, "absent": 5}, {"web": 1, "books": 3}, size=0.5),
    )
    docs_with_rates = with_mix_rates(docs, mix)
    assert expected_shares(docs_with_rates) == pytest.approx(
        {"en": 0.25, "fi": 0.25, "web": 0.125, "books": 0.375}, abs=2e-4
    )
    assert docs_with_rates.where(
        "rate < 0 OR rate > 4 OR abs(copies - rate) >= 1"
    ).isEmpty()

    sampled = sample_mix(docs.repartition(3), mix)
    assert sampled.dtypes == docs.dtypes
    copies = values(docs_with_rates, "doc_id", "copies")
    assert values(sampled, "doc_id") == [
        (doc_id,) for doc_id, count in copies for _ in range(count)
    ]
    assert sampled.count() == pytest.approx(200, abs=25)


def test_infeasible_targets_yield_least_squares_totals_matching_projected_gradient_descent(
    spark, classifier
):
    docs = make_documents(spark, ROWS)
    mix = fit_mix(docs, classifier, MixTargets({"fi": 1}, max_rate=2))

    token_counts, posteriors = classifier.classify(pa.array([row[1] for row in ROWS]))
    sources, targets, expected = zip(
        *values(mix.sources, "source", "target_total", "expected_total")
    )
    memberships = np.hstack(
        [posteriors, [[row[3] == source for source in sources] for row in ROWS]]
    )
    shares = memberships.T * token_counts / token_counts.sum()
    step_matrix = memberships @ np.linalg.pinv(shares @ memberships, 1e-9)
    rates = np.ones(len(ROWS))
    for _ in range(50_000):
        rates = np.clip(
            rates - step_matrix @ (shares @ rates - [*mix.target_totals, *targets]),
            0,
            2,
        )
    assert np.append(mix.expected_totals, expected) == pytest.approx(
        shares @ rates, abs=2e-3
    )
    assert values(
        with_mix_rates(docs, mix).where("lang = 'fi'").select("rate").distinct()
    ) == [(2,)]


def test_many_equal_sized_sources_keep_their_shares(spark, classifier):
    docs = make_documents(
        spark, [(n, generate_text(n, 20), "en", f"host {n}") for n in range(1_000)]
    )
    docs_with_rates = with_mix_rates(docs, fit_mix(docs, classifier, MixTargets({})))
    assert [rate for (rate,) in values(docs_with_rates, "rate")] == pytest.approx(
        [1] * 1_000
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [DEFAULT_BROADCAST_BYTES, 0], ids=["broadcast", "salted"]
)
def test_meets_per_source_targets_with_high_source_cardinality(
    spark, classifier, broadcast_bytes
):
    hosts = [f"host {n // 2}" for n in range(800)] + [None] * 200
    rows = [
        (n, generate_text(n, 20 + n % 37, LANGS[2 + n % 2]), None, host)
        for n, host in enumerate(hosts)
    ]
    weights = {
        host: sum(len(row[1].split()) for row in rows if row[3] == host) ** 0.5
        for host in set(hosts)
    }
    docs = make_documents(spark, rows)
    with session_setting(spark, BROADCAST_SETTING, str(broadcast_bytes)):
        mix = fit_mix(docs, classifier, MixTargets({"en": 3, "fi": 2}))
        shares = expected_shares(with_mix_rates(docs, mix))
        assert sample_mix(docs, mix).dtypes == docs.dtypes
    assert (shares["en"], shares["fi"]) == pytest.approx((0.6, 0.4), abs=1e-4)
    assert (
        sum(
            abs(shares[host] - weight / sum(weights.values()))
            for host, weight in weights.items()
        )
        < 1e-4
    )


def test_fit_step_joins_sources_to_batches_instead_of_individual_documents(
    spark, classifier
):
    join_row_counts, original_join = [], Lookup.join

    def spy_join(lookup, facts, *args):
        join_row_counts.append(facts.count())
        return original_join(lookup, facts, *args)

    with patch.object(Lookup, "join", spy_join):
        fit_mix(
            make_documents(spark, ROWS),
            classifier,
            MixTargets({"fi": 1}, max_rate=2),
            max_steps=2,
        )
    assert join_row_counts == [2, 2, 2]


@pytest.mark.parametrize(
    ("sources", "size"),
    [(None, 1), ({"web": 1, "books": 1}, 0)],
    ids=["evened", "named"],
)
def test_unseen_source_is_included_unless_source_targets_are_explicit(
    spark, classifier, sources, size
):
    mix = fit_mix(
        make_documents(spark, ROWS), classifier, MixTargets({"en": 1, "fi": 1}, sources)
    )
    shares = expected_shares(
        with_mix_rates(make_documents(spark, [(*row[:3], "new") for row in ROWS]), mix)
    )
    assert shares == pytest.approx(
        {"en": size / 2, "fi": size / 2, "new": size}, abs=0.01
    )


@pytest.mark.parametrize("labelled", [0, 1], ids=["no domain", "one domain"])
def test_edge_case_rows_are_mixed_by_source_only_with_fewer_than_two_domains(
    spark, labelled
):
    docs = make_documents(spark, EDGE_CASE_DOCUMENTS)
    classifier = train_domain_classifier(
        docs, make_domain_labels(spark, EDGE_CASE_DOCUMENTS[:labelled])
    )
    docs_with_rates = with_mix_rates(
        docs, fit_mix(docs, classifier, MixTargets({}, {"books": 1, None: 1}, size=0.5))
    )
    rates = [
        (row.doc_id, row.rate) for row in docs_with_rates.where("rate > 0.01").collect()
    ]
    assert docs_with_rates.count() == len(EDGE_CASE_DOCUMENTS)
    assert sort_nulls_first(rates) == [(9004, 4), (9007, pytest.approx(0.25, abs=0.02))]


def test_empty_input_returns_empty_mix(spark, classifier):
    docs = make_documents(spark, [])
    assert (
        sample_mix(docs, fit_mix(docs, classifier, MixTargets({"en": 1}))).collect()
        == []
    )


def test_query_meets_standard_targets_and_downsamples_toxic_text(spark, medium_dir):
    doc_rates = queries.mix_rates(spark, medium_dir).join(
        queries.labelled_domains(spark, medium_dir), "doc_id", "left"
    )
    doc_rates = doc_rates.toPandas()
    token_shares = (
        doc_rates["rate"] * doc_rates["n_tokens"] / doc_rates["n_tokens"].sum()
    )
    for domain, share in queries.STANDARD_TARGETS.domains.items():
        assert (token_shares * doc_rates[f"p_{domain}"]).sum() == pytest.approx(
            share, abs=1e-3
        )
    mean_rates = doc_rates.groupby("domain")["rate"].mean()
    assert mean_rates["clean"] > 1 and mean_rates["toxic"] < 0.1
