"""Train interpolated modified Kneser-Ney n-gram models (Chen and Goodman, 1998) from sharded counts.

With ``c`` the count of an n-gram, ``D(c)`` its discount and ``lower`` the model of the next lower order,

    p(word | context) = (c - D(c)) / total(context) + backoff(context) * lower(word | shorter context).

Lower orders use continuation counts: the number of distinct words preceding an n-gram. The lowest order backs off
to a uniform distribution over the vocabulary plus one unknown word.

Only counts are stored. Three *weights* are derived for each n-gram: ``own`` (its discounted count) and, for its use
as a context, ``share`` (1 / total) and ``backoff``. They are combined at scoring time, so training needs no join
between orders.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from slotcast.llm.ngram_counts import (
    BEGIN,
    END,
    NgramArrays,
    count_ngrams,
    decode_chunks,
    merge_ngram_counts,
)

__all__ = [
    "BEGIN",
    "END",
    "FALLBACK_DISCOUNTS",
    "UNSEEN",
    "NgramModels",
    "estimate_discounts",
    "train_ngram_models",
    "weights_of",
]

# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Weights for an n-gram that was not seen in training.
UNSEEN = np.array([0, 0, 1], np.float32)

_MAX_FREQUENCY = 10_000


@dataclass(frozen=True)
class NgramModels:
    """A set of n-gram models trained together.

    Attributes:
        pieces: N-gram counts, split into ``shards`` shards. They stay on shared storage regardless of size.
        discounts: Discounts indexed by n-gram order, model and count (0, 1, 2 or 3+).
        word_shares: Normalization factor (1 / total) of the empty context, for each model with training text.
        word_constants: Log-probability of an unknown word in the empty context, for the same models.
        frequencies: Histogram of n-grams by the greater of their count and their context total.
    """

    order: int
    pieces: DataFrame
    shards: int
    discounts: np.ndarray
    word_shares: dict[int, float]
    word_constants: dict[int, float]
    frequencies: dict[int, int]

    @property
    def weights(self) -> DataFrame:
        """A DataFrame with one row per n-gram: ``key, count, own, share, backoff``."""
        discounts = self.discounts

        def compute_shard_weights(pieces: pa.Table) -> pa.Table:
            ngrams = keys, _, _, counts, *_ = merge_ngram_counts(
                list(decode_chunks(pieces))
            )
            columns = [keys.view(np.int64), counts, *weights_of(discounts, ngrams).T]
            return pa.table(columns, ["key", "count", "own", "share", "backoff"])

        schema = "key long, count long, own float, share float, backoff float"
        return self.pieces.groupBy("shard").applyInArrow(compute_shard_weights, schema)


def train_ngram_models(texts: DataFrame, order: int = 3) -> NgramModels:
    """Train one model per ``model`` id on the ``text`` of its rows. Ids are expected to be a few small integers.

    Each text is one sequence between begin and end markers. Texts without words are skipped.
    """
    if order < 2:
        raise ValueError("the order must be at least 2")
    pieces, num_shards = count_ngrams(texts, order)
    shard_histograms_df = pieces.groupBy("shard").applyInArrow(
        _compute_count_histograms, "size long, model long, seen long, grams long"
    )
    histogram_rows = (
        shard_histograms_df.groupBy("size", "model", "seen").sum("grams").collect()
    )

    count_of_counts = np.zeros(
        (order + 1, max((row.model for row in histogram_rows), default=0) + 1, 6),
        np.int64,
    )
    frequencies = {}
    discounts = np.zeros((*count_of_counts.shape[:2], 4))
    for size, model, count, num_ngrams in histogram_rows:
        if size:
            count_of_counts[size, model, count] = num_ngrams
        else:
            frequencies[count] = num_ngrams
    for idx in np.ndindex(count_of_counts.shape[:2]):
        discounts[idx][1:] = estimate_discounts(*count_of_counts[idx][1:5].tolist())

    normalizers, unk_log_probs = {}, {}
    for model, unigram_hist in enumerate(count_of_counts[1]):
        if num_bigrams := int(count_of_counts[2, model, 1:].sum()):
            discount_mass = discounts[1, model, 1:] @ [
                unigram_hist[1],
                unigram_hist[2],
                unigram_hist[3:].sum(),
            ]
            normalizers[model], unk_log_probs[model] = 1 / num_bigrams, float(
                np.log(discount_mass / num_bigrams / (unigram_hist[1:].sum() + 1))
            )
    return NgramModels(
        order, pieces, num_shards, discounts, normalizers, unk_log_probs, frequencies
    )


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate discounts for counts of 1, 2 and 3+ from the numbers of n-grams with counts of 1 to 4."""
    if not (n1 and n2 and n3):
        return FALLBACK_DISCOUNTS
    ratio = n1 / (n1 + 2 * n2)
    discounts = (
        1 - 2 * ratio * n2 / n1,
        2 - 3 * ratio * n3 / n2,
        3 - 4 * ratio * n4 / n3,
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def weights_of(discounts: np.ndarray, ngrams: NgramArrays) -> np.ndarray:
    """Compute ``own``, ``share`` and ``backoff`` per n-gram. The last two are meaningless after an end marker."""
    _, sizes, models, counts, totals, singleton_counts, *other_counts = ngrams
    is_continued_once = (totals == 0) & (sizes < len(discounts) - 1)
    totals = totals + is_continued_once
    successor_counts = [singleton_counts + is_continued_once, *other_counts]
    discounted_counts = counts - discounts[sizes, models, np.minimum(counts, 3)]
    next_orders = np.minimum(sizes + 1, len(discounts) - 1)
    discount_mass = sum(
        discounts[next_orders, models, count] * n
        for count, n in enumerate(successor_counts, start=1)
    )
    normalizers = (totals > 0) / np.maximum(totals, 1)
    return np.stack(
        [
            discounted_counts,
            normalizers,
            np.where(totals > 0, discount_mass * normalizers, 1),
        ],
        axis=1,
        dtype=np.float32,
    )


def _compute_count_histograms(pieces: pa.Table) -> pa.Table:
    """Compute count-of-counts (0 to 4, and 5+) per n-gram size and model. Size 0 holds the frequency histogram."""
    _, sizes, models, counts, totals, *_ = merge_ngram_counts(
        list(decode_chunks(pieces))
    )
    shape = (
        int(sizes.max(initial=0)) + 1,
        int(models.max(initial=0)) + 1,
        _MAX_FREQUENCY + 1,
    )
    count_bins = np.ravel_multi_index((sizes, models, np.minimum(counts, 5)), shape)
    histogram = np.bincount(
        np.concatenate(
            [count_bins, np.minimum(np.maximum(counts, totals), _MAX_FREQUENCY)]
        )
    )
    nonzero_bins = np.flatnonzero(histogram)
    return pa.table(
        [*np.unravel_index(nonzero_bins, shape), histogram[nonzero_bins]],
        ["size", "model", "seen", "grams"],
    )
