"""Resample a corpus to match target token shares by domain and by source, with soft domain membership.

Each document belongs to one source, and to each domain with the posterior probability from a classifier. Its sampling
*rate* is its expected number of copies in the mix. Rates are fitted by projected gradient descent on the squared
residual between expected and target token totals, projecting onto ``0 <= rate <= max_rate`` after each step.

The residual is weighted by the inverse Gram matrix of the memberships, so a step size of one always reduces the loss.
Sources are disjoint, so their block of that matrix is diagonal, and only the within-source covariance of the
posteriors has to be inverted. A step is then a small vector for the domains and one offset (*shift*) per source. The
shifts are stored in a table to support any number of sources. That table is joined to *bundles*, rows that each pack
a bounded number of documents from one source. This avoids replicating the shifts per document in the join, and
prevents a large source from becoming a hot key.

Each step makes one pass over all documents, aggregates the totals for several step sizes and selects the best. Rates
are not persisted between steps: each task replays the previous steps for its own rows, so failed tasks can be retried.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    floor,
    isnull,
    lit,
    make_valid_utf8,
    map_from_arrays,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from slotcast.llm.arrays import sizes_to_offsets, flat_lists, list_array, row_numbers
from slotcast.llm.domain_classifier import DomainClassifier
from slotcast.llm.frames import (
    blocks,
    map_texts,
    store,
    struct_array,
    sum_vectors,
    sanitize_text,
    deterministic_uniform,
    temp_column_name,
    with_struct_fields,
)
from slotcast.operators.lookup import Lookup
from slotcast.schemas import DOUBLE, TEXT, schema_of
from slotcast.sources.small_tables import create_small_table
from slotcast.sources.storage import working_tables

# Step size 0 gives the totals before the step, the baseline for measuring how much they change.
_STEP_LENGTHS = np.append(0, 2.0 ** np.arange(12))
_RESIDUAL_COLUMNS = [f"miss_{index}" for index in range(len(_STEP_LENGTHS))]
# Within-source posterior variance below this threshold is rounding noise.
_MIN_VARIANCE = 1e-9
# Rows are tiny once the text is dropped, so a step needs far fewer tasks than the corpus has partitions.
_ROWS_PER_TASK = 50_000
_DOCUMENTS_PER_BATCH = 10_000
_PACKED_DOCS_SCHEMA = (
    "source string, n_tokens array<long>, posteriors array<array<double>>"
)


@dataclass(frozen=True)
class MixTargets:
    """Relative token weights by domain and by source, where a token is a word.

    Unlisted domains and sources have weight 0, and those missing from the corpus are ignored. If ``sources`` is None,
    each source's weight is its token count raised to ``source_exponent``, which flattens the distribution. If no
    weight is positive, the input shares are preserved. ``size`` is the ratio of output tokens to input tokens.
    """

    domains: Mapping[str, float]
    sources: Mapping[str | None, float] | None = None
    source_exponent: float = 0.5
    size: float = 1.0
    max_rate: float = 4.0

    def __post_init__(self) -> None:
        if (
            min(
                [
                    self.size,
                    self.max_rate,
                    *self.domains.values(),
                    *(self.sources or {}).values(),
                ]
            )
            < 0
        ):
            raise ValueError("weights, size and max_rate must not be negative")


@dataclass(frozen=True)
class DescentState:
    """Gradient descent state that is serialized with each task. Each entry in ``steps`` has one value per domain."""

    start_rate: float
    max_rate: float
    steps: tuple[np.ndarray, ...] = ()

    def rates(self, posteriors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
        """Compute rates by replaying the steps. Each subtracts a posterior-weighted domain term and the source's shift."""
        rates = np.full(len(posteriors), self.start_rate, np.float64)
        for step, shift in zip(self.steps, shifts.T, strict=True):
            rates = np.clip(rates - posteriors @ step - shift, 0, self.max_rate)
        return rates


@dataclass(frozen=True)
class MixModel:
    """A fitted sampling rate model. Totals are fractions of the input token count; both arrays are indexed by domain.

    ``sources`` is a materialized table with the ``target_total``, ``expected_total`` and shifts of each ``source``.
    Sources not seen during fitting use ``unseen_shifts``, so their rates depend only on domain posteriors. If the
    targets specify source weights, ``unseen_shifts`` is None and unseen sources are excluded.
    """

    classifier: DomainClassifier
    descent: DescentState
    sources: DataFrame
    unseen_shifts: list[float] | None
    target_totals: np.ndarray
    expected_totals: np.ndarray


def fit_mix(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: MixTargets,
    tolerance: float = 1e-4,
    max_steps: int = 100,
) -> MixModel:
    """Fit sampling rates on all documents until the totals are within ``tolerance``, stall, or ``max_steps`` is reached.

    The convergence check sums the absolute residuals of all sources, so small sources are not ignored. If the rate
    bounds make the targets infeasible, the result is the closest least-squares fit; compare its expected totals
    with its target totals. A null source is treated as a regular source.
    """
    spark = docs.sparkSession
    num_domains = len(classifier.domains)
    mean_cols, descent = _numbered_column_names("mean", num_domains), DescentState(
        min(targets.size, targets.max_rate), targets.max_rate
    )
    classified = map_texts(
        partial(_classify, classifier),
        "n_tokens long, posteriors array<double>",
        sanitize_text(),
    )
    with working_tables(
        spark, "memberships"
    ) as materialize, ExitStack() as step_cleanup:
        memberships = (
            docs.select(_source_column(), classified.alias("found"))
            .select("source", "found.*")
            .filter("n_tokens > 0")
        )
        memberships = materialize(memberships)
        sources = materialize(_compute_source_weights(memberships, mean_cols, targets))
        num_tasks = 1 + memberships.count() // _ROWS_PER_TASK
        bundles = memberships.coalesce(num_tasks).mapInArrow(
            _pack_by_source, _PACKED_DOCS_SCHEMA
        )
        bundles = materialize(
            bundles.withColumn("bundle", monotonically_increasing_id())
        )
        bundles, sources = bundles.coalesce(num_tasks), sources.coalesce(num_tasks)
        total_tokens, total_weight = (
            value or 0
            for value in sources.agg(F.sum("tokens"), F.sum("weight")).first()
        )
        total_tokens = max(total_tokens, 1)
        share = col("tokens") / total_tokens
        source_target = targets.size * (
            col("weight") / total_weight if total_weight else share
        )
        sources = sources.select(
            "source",
            *mean_cols,
            share.alias("share"),
            source_target.alias("target_total"),
        )
        sources = sources.withColumn(
            "miss", descent.start_rate * col("share") - col("target_total")
        )

        # The implied totals are the domain totals that would result from the source targets alone.
        sums = [
            F.sum(col(name) * col(mean_col))
            for name in ("share", "target_total")
            for mean_col in mean_cols
        ]
        source_error, *sums = (
            value or 0.0 for value in sources.agg(F.sum(F.abs("miss")), *sums).first()
        )
        input_shares, implied_totals = np.reshape(sums, (2, num_domains))
        target_totals = _domain_targets(classifier, targets, input_shares)
        scatter = sum_vectors(
            _join_sources(bundles, sources, mean_cols, descent),
            _batch_scatter_matrix,
            num_domains**2,
        )
        precision = _pseudo_inverse(
            scatter.reshape(num_domains, num_domains) / total_tokens
        )

        totals, residual, max_delta = (
            descent.start_rate * input_shares,
            implied_totals - target_totals,
            np.inf,
        )
        while (
            np.abs(totals - target_totals).max(initial=source_error) > tolerance
            and max_delta > tolerance / 10
            and len(descent.steps) < max_steps
        ):
            gradient = precision @ residual
            mean_gradient = sum(
                col(mean_col) * value
                for mean_col, value in zip(mean_cols, gradient.tolist())
            )
            sources = sources.withColumn(
                "gap", col("miss") / col("share") - mean_gradient
            ).drop("miss")
            trials = _evaluate_step_sizes(
                _join_sources(bundles, sources, mean_cols, descent),
                sources,
                descent,
                gradient,
                total_tokens,
            )
            with step_cleanup.pop_all():
                trials = step_cleanup.enter_context(working_tables(spark, "mix-step"))(
                    trials.coalesce(num_tasks)
                )

            by_domain, within_sources, (losses, source_errors, source_deltas) = (
                _collect_step_metrics(trials, num_domains)
            )
            trial_residuals = within_sources + implied_totals - target_totals
            best_index = 1 + np.argmin(
                (losses + (trial_residuals @ precision * trial_residuals).sum(axis=1))[
                    1:
                ]
            )
            step_size, new_totals = (
                float(_STEP_LENGTHS[best_index]),
                implied_totals + by_domain[best_index],
            )
            updates = {
                f"shift_{len(descent.steps)}": step_size * col("gap"),
                "miss": col(_RESIDUAL_COLUMNS[best_index]),
            }
            sources = (
                trials.filter("cell IS NULL")
                .withColumns(updates)
                .drop("cell", "gap", *_RESIDUAL_COLUMNS)
            )
            descent = replace(descent, steps=(*descent.steps, step_size * gradient))
            max_delta = np.abs(new_totals - totals).max(
                initial=source_deltas[best_index]
            )
            totals, residual, source_error = (
                new_totals,
                trial_residuals[best_index],
                source_errors[best_index],
            )

        expected_total = (col("target_total") + col("miss")).alias("expected_total")
        sources = sources.select(
            "source",
            "target_total",
            expected_total,
            *_numbered_column_names("shift", len(descent.steps)),
        )
        sources = store(sources, "mix-sources")
    unseen_shifts = (
        None
        if targets.sources and total_weight
        else [-float(input_shares @ step) for step in descent.steps]
    )
    return MixModel(classifier, descent, sources, unseen_shifts, target_totals, totals)


def with_mix_rates(docs: DataFrame, mix: MixModel, seed: int = 0) -> DataFrame:
    """Add ``n_tokens``, the domain ``posteriors``, the sampling ``rate`` and ``copies`` (the stochastically rounded rate).

    Rounding depends only on the id, text and seed, so it is consistent across duplicate rows and reruns. Texts that
    are null or have no words get rate 0. Texts are classified without truncation.
    """
    result_col = temp_column_name()
    rated = with_struct_fields(
        _with_rate_struct(docs, mix, result_col), col(result_col)
    ).drop(result_col)
    domains = lit(list(mix.classifier.domains)).cast("array<string>")
    return rated.withColumns(
        {
            "posteriors": map_from_arrays(domains, "posteriors"),
            "copies": _sample_copy_count("rate", seed),
        }
    )


def sample_mix(docs: DataFrame, mix: MixModel, seed: int = 0) -> DataFrame:
    """Return the resampled corpus, repeating each row unchanged ``copies`` times as computed by ``with_mix_rates``."""
    result_col = temp_column_name()
    copy_col = temp_column_name()
    rated = _with_rate_struct(docs, mix, result_col)
    return rated.withColumn(
        copy_col,
        explode(array_repeat(lit(0), _sample_copy_count(f"{result_col}.rate", seed))),
    ).drop(result_col, copy_col)


def _source_column() -> Column:
    return make_valid_utf8(col("source").cast("string")).alias("source")


def _with_rate_struct(docs: DataFrame, mix: MixModel, output_col: str) -> DataFrame:
    """Add a struct of token count, posteriors and rate. Rows are nested during the join to avoid column name collisions."""
    source_shifts = mix.sources.drop("expected_total")
    packed = docs.select(
        struct("*").alias("row"),
        _source_column(),
        xxhash64("doc_id", sanitize_text()).alias("spread"),
    )
    joined = Lookup(source_shifts, ["source"]).join(packed, ["spread"], "left")
    fitted = _double_array(_numbered_column_names("shift", len(mix.descent.steps)))
    fallback = lit(mix.unseen_shifts).cast("array<double>")
    with_shifts = joined.select(
        "row.*",
        when(isnull("target_total"), fallback).otherwise(fitted).alias(output_col),
    )
    rate_fn = partial(_compute_rates, mix.classifier, mix.descent)
    schema = "n_tokens long, posteriors array<double>, rate double"
    return with_shifts.withColumn(
        output_col, map_texts(rate_fn, schema, sanitize_text(), col(output_col))
    )


def _sample_copy_count(rate_col: str, seed: int) -> Column:
    return floor(
        col(rate_col) + deterministic_uniform(lit(seed), "doc_id", sanitize_text())
    ).cast("int")


def _compute_source_weights(
    memberships: DataFrame, mean_cols: list[str], targets: MixTargets
) -> DataFrame:
    """Return the token count, token-weighted mean posteriors and target weight of each source."""
    token_count = F.sum("n_tokens")
    mean_posteriors = [
        F.sum(col("n_tokens") * col("posteriors")[index]) / token_count
        for index in range(len(mean_cols))
    ]
    sources = (
        memberships.groupBy("source")
        .agg(token_count, *mean_posteriors)
        .toDF("source", "tokens", *mean_cols)
    )
    if targets.sources is None:
        return sources.withColumn("weight", col("tokens") ** targets.source_exponent)
    weights = [(source, float(weight)) for source, weight in targets.sources.items()]
    weights_df = create_small_table(
        memberships.sparkSession, weights, schema_of(source=TEXT, weight=DOUBLE)
    )
    return (
        Lookup(weights_df, ["source"]).join(sources, how="left").fillna(0.0, "weight")
    )


def _domain_targets(
    classifier: DomainClassifier, targets: MixTargets, input_shares: np.ndarray
) -> np.ndarray:
    weights = np.where(
        input_shares > 0,
        [targets.domains.get(name, 0.0) for name in classifier.domains],
        0.0,
    )
    weights = weights if weights.any() else input_shares
    return targets.size * weights / (weights.sum() or 1)


def _pseudo_inverse(covariance: np.ndarray) -> np.ndarray:
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    is_significant = eigenvalues > _MIN_VARIANCE
    return (
        eigenvectors[:, is_significant]
        / eigenvalues[is_significant]
        @ eigenvectors[:, is_significant].T
    )


def _join_sources(
    bundles: DataFrame, sources: DataFrame, mean_cols: list[str], descent: DescentState
) -> DataFrame:
    shift_cols = _numbered_column_names("shift", len(descent.steps))
    joined = Lookup(sources, ["source"]).join(bundles, ["bundle"])
    return joined.withColumns(
        {"means": _double_array(mean_cols), "shifts": _double_array(shift_cols)}
    ).drop("bundle", *mean_cols, *shift_cols)


def _evaluate_step_sizes(
    joined: DataFrame,
    sources: DataFrame,
    descent: DescentState,
    gap: np.ndarray,
    total: int,
) -> DataFrame:
    """Return each source with its residual for every candidate step size. Rows with a non-null ``cell`` hold domain sums.

    ``gap`` is the domain component of the gradient, and ``total`` is the input token count.
    """
    schema = ", ".join(
        [
            "source string",
            "cell long",
            *(f"{name} double" for name in _RESIDUAL_COLUMNS),
        ]
    )
    partial_sums = joined.mapInArrow(
        partial(_compute_step_residuals, descent, gap, total), schema
    )
    passthrough_exprs = [
        f"max({name}) AS {name}" for name in sources.columns if name != "source"
    ]
    agg_exprs = map(
        F.expr,
        passthrough_exprs + [f"sum({name}) AS {name}" for name in _RESIDUAL_COLUMNS],
    )
    return (
        partial_sums.unionByName(sources, allowMissingColumns=True)
        .groupBy("source", "cell")
        .agg(*agg_exprs)
    )


def _collect_step_metrics(
    trials: DataFrame, num_domains: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect the line search metrics for each step size.

    Returns the domain residuals relative to the totals implied by the source targets, their within-source component,
    and the loss, absolute error and absolute change summed over sources.
    """
    templates = "{0}", "{0} * {0} / share", "abs({0})", "abs({0} - {1})"
    sum_exprs = [
        ", ".join(
            f"sum({template.format(name, _RESIDUAL_COLUMNS[0])})"
            for name in _RESIDUAL_COLUMNS
        )
        for template in templates
    ]
    metrics = {
        row.cell: row[1:]
        for row in trials.groupBy("cell")
        .agg(*(F.expr(f"array({expr})") for expr in sum_exprs))
        .collect()
    }
    domain_sums = np.reshape(
        [metrics[cell][0] for cell in range(2 * num_domains)],
        (2, num_domains, len(_RESIDUAL_COLUMNS)),
    )
    return domain_sums[0].T, domain_sums[1].T, np.array(metrics[None][1:])


def _numbered_column_names(prefix: str, count: int) -> list[str]:
    return [f"{prefix}_{index}" for index in range(count)]


def _double_array(names: list[str]) -> Column:
    return F.expr(f"array({', '.join(names)})").cast("array<double>")


def _as_lists(matrix: np.ndarray) -> pa.Array:
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _as_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _classify(classifier: DomainClassifier, texts: pa.Array) -> pa.Array:
    token_counts, posteriors = classifier.classify(texts)
    return struct_array(n_tokens=token_counts, posteriors=_as_lists(posteriors))


def _compute_rates(
    classifier: DomainClassifier,
    descent: DescentState,
    texts: pa.Array,
    shifts: pa.Array,
) -> pa.Array:
    token_counts, posteriors = classifier.classify(texts)
    rates = np.zeros(len(texts))
    is_eligible = shifts.is_valid().to_numpy(zero_copy_only=False) & (token_counts > 0)
    if is_eligible.any():
        rates[is_eligible] = descent.rates(
            posteriors[is_eligible], _as_matrix(shifts.filter(is_eligible))
        )
    return struct_array(
        n_tokens=token_counts, posteriors=_as_lists(posteriors), rate=rates
    )


def _pack_by_source(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each batch into one row per source, with lists of its documents' token counts and posteriors."""
    for batch in batches:
        encoded = pc.dictionary_encode(batch["source"], null_encoding="encode")
        source_ids = encoded.indices.to_numpy()
        sorted_batch, offsets = batch.take(
            np.argsort(source_ids, kind="stable")
        ), sizes_to_offsets(np.bincount(source_ids))
        list_columns = {
            name: list_array(sorted_batch[name], offsets)
            for name in ("n_tokens", "posteriors")
        }
        yield pa.record_batch({"source": encoded.dictionary, **list_columns})


def _unpack_documents(bundles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Explode bundles into bounded-size batches with one row per document, repeating the source-level columns."""
    for block in (
        bundles[rows] for rows in blocks(bundles["n_tokens"], 4 * _DOCUMENTS_PER_BATCH)
    ):
        doc_columns = {
            name: block[name].flatten() for name in ("n_tokens", "posteriors")
        }
        source_batch = block.drop_columns(list(doc_columns)).take(
            row_numbers(flat_lists(block["n_tokens"])[1])
        )
        yield pa.record_batch(
            dict(zip(source_batch.column_names, source_batch.columns)) | doc_columns
        )


def _batch_scatter_matrix(bundles: pa.RecordBatch) -> np.ndarray:
    scatter = 0
    for batch in _unpack_documents(bundles):
        centred = _as_matrix(batch["posteriors"]) - _as_matrix(batch["means"])
        scatter += (batch["n_tokens"].to_numpy() * centred.T @ centred).ravel()
    return scatter


def _compute_step_residuals(
    descent: DescentState,
    gap: np.ndarray,
    total: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's residuals against the source targets for every candidate step size, summed by source and by cell."""
    for batch in chain.from_iterable(map(_unpack_documents, batches)):
        posteriors = _as_matrix(batch["posteriors"])
        rate_updates = np.outer(
            _STEP_LENGTHS, posteriors @ gap + batch["gap"].to_numpy()
        )
        rates = np.clip(
            descent.rates(posteriors, _as_matrix(batch["shifts"])) - rate_updates,
            0,
            descent.max_rate,
        )
        target_rates = batch["target_total"].to_numpy() / batch["share"].to_numpy()
        residuals = (rates - target_rates) * batch["n_tokens"].to_numpy() / total

        encoded = pc.dictionary_encode(batch["source"], null_encoding="encode")
        sources = encoded.dictionary
        column_names = ["source", "cell", *_RESIDUAL_COLUMNS]
        by_source = [
            np.bincount(encoded.indices.to_numpy(), step_residuals)
            for step_residuals in residuals
        ]
        yield pa.record_batch(
            [sources, pa.nulls(len(sources), pa.int64()), *by_source], column_names
        )
        by_cell = residuals @ np.hstack(
            [posteriors, posteriors - _as_matrix(batch["means"])]
        )
        yield pa.record_batch(
            [pa.nulls(2 * len(gap), sources.type), np.arange(2 * len(gap)), *by_cell],
            column_names,
        )
