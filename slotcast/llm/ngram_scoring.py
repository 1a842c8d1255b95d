"""Score documents with a sharded join against n-gram models that are too large to broadcast.

Three optimizations keep the join small. The most frequent n-grams, which would be hot keys, are broadcast and
looked up map-side. A Bloom filter prunes most unseen n-grams, along with all longer n-grams that contain them.
The remaining lookups are deduplicated per block of documents. The frequent n-gram table and the Bloom filter
are both capped in size, and neither affects the results.

The model is bucketed by shard and is not shuffled. A large corpus is scored in rounds, each of which processes a
subset of the documents and releases its shuffle files.
"""

from collections.abc import Mapping
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from slotcast.llm import sharding
from slotcast.llm.arrays import (
    Words,
    sizes_to_offsets,
    factorize,
    first_occurrence_mask,
)
from slotcast.llm.frames import store, sanitize_text
from slotcast.llm.kneser_ney import UNSEEN, NgramModels, weights_of
from slotcast.llm.ngram_counts import (
    compress,
    decode_chunks,
    expand,
    lowercase_and_pad,
    ngram_keys,
    range_partition_ids,
    merge_ngram_counts,
)

MAX_FREQUENT_NGRAMS = 500_000
MAX_BLOOM_FILTER_WORDS = 1 << 21
TEXT_BYTES_PER_ROUND = 64 << 20

_KEYS_PER_BLOOM_FILTER_WORD = 8
# An n-gram's three float32 weights, packed into one value.
_RESPONSE_DTYPE = np.dtype("V12")
# Weight source of each n-gram in a block: unseen, requested from a shard, or broadcast (indexed from _FREQUENT up).
_NOWHERE, _ASKED, _FREQUENT = range(3)


def log_probabilities(
    docs: DataFrame, models: NgramModels, max_frequent: int = MAX_FREQUENT_NGRAMS
) -> DataFrame:
    """Replace ``text`` with ``n_words`` and the ``log_probability`` (natural log) of the words and end-of-text marker.

    Each row is scored by the model identified by its ``model`` column. Other columns should be few and small.
    The input is scanned once per round, and the result is materialized.
    """
    num_rounds = sharding.round_count(
        sharding.total_text_bytes(docs), TEXT_BYTES_PER_ROUND
    )
    assigned_round = pmod(xxhash64(*docs.drop("model").columns), lit(num_rounds))
    schema = (
        docs.drop("text").schema.toDDL().replace(" NOT NULL", "")
        + ", n_words long, log_probability double"
    )
    lookup_data = docs.sparkSession.sparkContext.broadcast(
        _collect_lookup_data(models, max_frequent)
    )
    score_fn = partial(
        _score_block,
        models.order,
        models.word_shares,
        models.word_constants,
        lookup_data,
    )

    def score_round(round_id: int) -> DataFrame:
        round_docs = docs.where(assigned_round == round_id).withColumn(
            "text", sanitize_text()
        )
        requests = sharding.scatter_requests(
            round_docs,
            models.shards,
            partial(_build_block_requests, models.order, models.shards, lookup_data),
        )
        lookup_fn = partial(_lookup_ngrams, models.discounts)
        responses = sharding.process_requests_with_join(
            requests, models.pieces, np.dtype(np.uint64), lookup_fn
        )
        return store(
            sharding.gather_responses(responses, _RESPONSE_DTYPE, score_fn, schema),
            "log-probabilities",
        )

    try:
        return reduce(DataFrame.union, map(score_round, range(num_rounds)))
    finally:
        lookup_data.destroy()


def _frequent_count_threshold(
    count_histogram: Mapping[int, int], max_frequent: int
) -> float:
    """Return the lowest count above one reached by at most ``max_frequent`` n-grams, or infinity if there is none."""
    threshold, cumulative_ngrams = float("inf"), 0
    for count, num_ngrams in sorted(count_histogram.items(), reverse=True):
        cumulative_ngrams += num_ngrams
        if count > 1 and cumulative_ngrams <= max_frequent:
            threshold = count
    return threshold


def _bloom_filter_bits(keys: np.ndarray) -> np.ndarray:
    """Return each key's Bloom filter mask. Its low bits select two bits; its key range selects the 64-bit word."""
    return np.uint64(1) << (keys & 63) | np.uint64(1) << (keys >> 6 & 63)


def _collect_lookup_data(
    models: NgramModels, max_frequent: int
) -> tuple[pd.Index, np.ndarray, np.ndarray]:
    """Collect the frequent keys, the weights indexed by source, and the Bloom filter (built one segment per shard)."""
    threshold = _frequent_count_threshold(models.frequencies, max_frequent)
    discounts = models.discounts
    filter_size = min(
        sum(models.frequencies.values()) // _KEYS_PER_BLOOM_FILTER_WORD + 1,
        MAX_BLOOM_FILTER_WORDS,
    )

    def build_shard_lookup_data(pieces: pa.Table) -> pa.Table:
        ngrams = keys, _, _, counts, totals, *_ = merge_ngram_counts(
            list(decode_chunks(pieces))
        )
        filter_indices = range_partition_ids(keys, filter_size)
        frequencies = np.maximum(counts, totals)
        start = filter_indices.min(initial=filter_size - 1)
        segment = np.zeros(filter_indices.max(initial=start) + 1 - start, np.uint64)
        np.bitwise_or.at(segment, filter_indices - start, _bloom_filter_bits(keys))
        frequent_indices = np.flatnonzero(frequencies >= threshold)
        weights = weights_of(discounts, [column[frequent_indices] for column in ngrams])
        arrays = {
            "stretch": segment,
            "keys": keys[frequent_indices],
            "frequencies": frequencies[frequent_indices],
            "weights": weights,
        }
        return pa.table(
            {
                "start": [start],
                **{name: [array.tobytes()] for name, array in arrays.items()},
            }
        )

    schema = (
        "start long, stretch binary, keys binary, frequencies binary, weights binary"
    )
    shard_rows = (
        models.pieces.groupBy("shard")
        .applyInArrow(build_shard_lookup_data, schema)
        .collect()
    )
    bloom_filter = np.zeros(filter_size, np.uint64)
    for shard in shard_rows:
        segment = np.frombuffer(shard.stretch, np.uint64)
        bloom_filter[shard.start : shard.start + len(segment)] |= segment
    keys, frequencies, weights = (
        np.frombuffer(b"".join(shard[name] for shard in shard_rows), dtype)
        for name, dtype in (
            ("keys", np.uint64),
            ("frequencies", np.int64),
            ("weights", np.float32),
        )
    )
    # Give the most frequent n-grams the lowest indices to keep the block contexts small.
    sort_order = np.lexsort((keys, -frequencies))
    weights_by_source = np.concatenate(
        [np.tile(UNSEEN, (_FREQUENT, 1)), weights.reshape(-1, len(UNSEEN))[sort_order]]
    )
    return pd.Index(keys[sort_order]), weights_by_source, bloom_filter


def _build_block_requests(
    order: int, shards: int, lookup_data: Broadcast, block: pa.RecordBatch
) -> sharding.BlockRequests:
    frequent_keys, _, bloom_filter = lookup_data.value
    words = Words(lowercase_and_pad(order, block["text"]))
    hashes = words.hashes()
    model_ids = block["model"].to_numpy().repeat(words.counts)
    sources, starts, requested_keys = (
        np.full((order, len(words)), _NOWHERE, np.int32),
        np.arange(len(words)),
        [],
    )
    for ngram_size, source in enumerate(sources, start=1):
        keys = ngram_keys(
            [hashes[offset:][starts] for offset in range(ngram_size)], model_ids[starts]
        )
        frequent_indices = frequent_keys.get_indexer(keys)
        source[starts] = frequent_indices + _FREQUENT
        rare_positions = np.flatnonzero(frequent_indices < 0)
        keys = keys[rare_positions]
        bits = _bloom_filter_bits(keys)
        is_requested = (
            bloom_filter[range_partition_ids(keys, len(bloom_filter))] & bits == bits
        )
        source[starts[rare_positions]] = np.where(is_requested, _ASKED, _NOWHERE)
        requested_keys.append(keys[is_requested])
        starts = np.flatnonzero((source[:-1] != _NOWHERE) & (source[1:] != _NOWHERE))

    key_indices, keys = factorize(np.concatenate(requested_keys))
    # Copy the block's rows, because serializing a slice would include the entire parent batch.
    documents = block.drop_columns("text").take(np.arange(len(block)))
    is_first_occurrence = first_occurrence_mask(key_indices)
    context = {
        "documents": documents.append_column("n_words", pa.array(words.counts - order)),
        "kinds": compress(np.minimum(sources, _FREQUENT).ravel()),
        "frequent": compress(sources[sources >= _FREQUENT]),
        "is_new": np.packbits(is_first_occurrence),
        "repeats": compress(key_indices[~is_first_occurrence]),
    }
    return keys.to_numpy(), range_partition_ids(keys.to_numpy(), shards), context


def _lookup_ngrams(
    discounts: np.ndarray, keys: np.ndarray, pieces: pa.Table
) -> np.ndarray:
    """Return the weights for each key, aggregating only entries whose low bits match a requested key."""
    mask = (1 << (16 * len(keys)).bit_length()) - 1
    candidates = []
    is_requested = np.zeros(mask + 1, bool)
    is_requested[keys.view(np.int64) & mask] = True
    for entries in decode_chunks(pieces):
        indices = np.flatnonzero(is_requested.take(entries[0].view(np.int64) & mask))
        candidates.append([column.take(indices) for column in entries])
    if not candidates:
        return UNSEEN.view(_RESPONSE_DTYPE).repeat(len(keys))
    ngrams = merge_ngram_counts(candidates)
    weights = np.vstack([weights_of(discounts, ngrams), UNSEEN])
    return (
        weights.view(_RESPONSE_DTYPE)
        .ravel()
        .take(pd.Index(ngrams[0]).get_indexer(keys))
    )


def _score_block(
    order: int,
    word_shares: Mapping[int, float],
    word_constants: Mapping[int, float],
    lookup_data: Broadcast,
    responses: np.ndarray,
    note: sharding.BlockContext,
) -> pa.Table:
    documents = note["documents"]
    weights_by_source = lookup_data.value[1]
    source_types = expand(note["kinds"])
    requested_positions = np.flatnonzero(source_types == _ASKED)
    sources = source_types.astype(np.intp)
    is_first_occurrence = np.unpackbits(
        note["is_new"], count=len(requested_positions)
    ).view(bool)
    key_indices = is_first_occurrence.cumsum() - 1
    key_indices[~is_first_occurrence] = expand(note["repeats"])
    sources[requested_positions], sources[np.flatnonzero(source_types == _FREQUENT)] = (
        len(weights_by_source) + key_indices,
        expand(note["frequent"]),
    )
    weights = np.concatenate(
        [weights_by_source, responses.view(np.float32).reshape(-1, len(UNSEEN))]
    )

    lengths = documents["n_words"].to_numpy() + order
    model_ids = documents["model"].to_pylist()
    scale = np.repeat(
        [word_shares.get(model_id, 0.0) for model_id in model_ids], lengths
    )
    backoff = 1
    lower_order_probs = np.exp(
        [word_constants.get(model_id, 0.0) for model_id in model_ids]
    ).repeat(lengths)
    for source in sources.reshape(order, -1):
        ngram_weights, *context_weights = weights.take(source, axis=0).T
        probabilities = (
            ngram_weights.astype(np.float64) * scale + backoff * lower_order_probs
        )
        (scale, backoff), lower_order_probs = context_weights, np.roll(
            probabilities, -1
        )

    # Mask each document's trailing windows, which overlap the next document.
    offsets = sizes_to_offsets(lengths)
    probabilities[offsets[1:, None] - np.arange(1, order)] = 1
    doc_log_probs = np.add.reduceat(np.log(probabilities), offsets[:-1])
    return pa.table(documents.append_column("log_probability", pa.array(doc_log_probs)))
