"""Count n-grams of all orders into a compact table sharded by 64-bit n-gram key.

Each order takes one shuffle. A shard aggregates its n-grams and emits their suffixes and contexts for the next lower
order. Records are combined map-side, so a frequent key is sent only once per upstream block or shard.

Shuffle records would use several times the disk space of the input, so a large corpus is counted in rounds, each of
which cleans up its shuffle files. N-grams are assigned to rounds by the hash of their second-to-last word. Their
suffixes share that word, so everything except unigrams is fully counted within one round. The output is one sorted
*chunk* per round, order and shard, at about six bytes per entry. An n-gram's statistics are summed over its entries.

Most contexts have a total continuation count of one. That count is implicit, since every observed n-gram has a
continuation unless it ends the text. Only contexts made of ``BEGIN`` tokens, which are never counted as n-grams,
are always stored explicitly.
"""

import pickle
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from slotcast.llm import sharding
from slotcast.llm.arrays import GOLDEN_RATIO_64, Words, sizes_to_offsets, mix64
from slotcast.llm.frames import blocks, sanitize_text
from slotcast.sources.storage import create_bucketed_table

# Texts are lowercased, so no word can collide with these boundary tokens.
BEGIN, END = "<S>", "</S>"
TEXT_BYTES_PER_ROUND = 24 << 20

# Columnar n-gram data: key, size, model and count, followed by the n-gram's statistics as a context: the total count
# of its continuations, and the number of continuations with a count of one, two, and three or more.
NgramArrays = list[np.ndarray]

_PACKET_SCHEMA = "shard long, kind long, body binary"
_GRAMS, _CONTEXTS, _PIECE = range(3)
_CONTEXT_DTYPE = np.dtype(
    [
        ("key", "u8"),
        ("model", "u2"),
        ("total", "i8"),
        ("once", "u4"),
        ("twice", "u4"),
        ("more", "u4"),
    ]
)


def count_ngrams(texts: DataFrame, order: int) -> tuple[DataFrame, int]:
    """Count n-grams in (model, text) rows. Return the (shard, body) chunks, bucketed by shard, and the number of shards."""
    spark = texts.sparkSession
    text_bytes = sharding.total_text_bytes(texts)
    shards = sharding.shard_count_for_size(spark, text_bytes)
    num_rounds = sharding.round_count(text_bytes, TEXT_BYTES_PER_ROUND)
    num_tasks = min(
        shards, max(shards // num_rounds, 2 * spark.sparkContext.defaultParallelism)
    )
    texts = texts.select("model", sanitize_text().alias("text"))

    def build_round_chunks(round_index: int) -> DataFrame:
        packets = texts.mapInArrow(
            partial(_emit_highest_order_ngrams, order, shards, num_rounds, round_index),
            _PACKET_SCHEMA,
        )
        for ngram_size in range(order, 0, -1):
            packets = _aggregate_order(packets, ngram_size, shards, num_tasks)
        return packets.drop("kind")

    return (
        create_bucketed_table(
            spark,
            map(build_round_chunks, range(num_rounds)),
            "ngrams",
            "shard",
            num_tasks,
        ),
        shards,
    )


def lowercase_and_pad(order: int, texts: pa.Array) -> pa.Array:
    """Lowercase each text, prepend enough ``BEGIN`` tokens to give the first word a full context, and append ``END``."""
    return pc.binary_join_element_wise(
        *[BEGIN] * (order - 1), pc.utf8_lower(texts.cast(pa.string())), END, " "
    )


def ngram_keys(word_hashes: Sequence[np.ndarray], models: np.ndarray) -> np.ndarray:
    """Compute a 64-bit key for each (n-gram, model) pair. ``word_hashes`` holds one array per word position."""
    combined = word_hashes[0]
    for next_hashes in word_hashes[1:]:
        combined = combined * GOLDEN_RATIO_64 + next_hashes
    return mix64(combined) + models.astype(np.uint64) * GOLDEN_RATIO_64


def range_partition_ids(keys: np.ndarray, num_partitions: int) -> np.ndarray:
    """Return each key's partition id, splitting the key space into ``num_partitions`` equal-width ranges."""
    return ((keys >> 32) * np.uint64(num_partitions) >> 32).view(np.int64)


def compress(values: np.ndarray) -> list[bytes]:
    """Compress non-negative integers. Each byte plane is compressed separately because the high bytes rarely vary."""
    downcast = values.astype(np.min_scalar_type(int(values.max(initial=0))))
    planes = downcast.view(np.uint8).reshape(len(downcast), downcast.itemsize).T
    return [zstandard.compress(np.ascontiguousarray(plane), 1) for plane in planes]


def expand(planes: Sequence[bytes]) -> np.ndarray:
    """Decompress the byte planes produced by ``compress`` into the original integers."""
    columns = [np.frombuffer(zstandard.decompress(plane), np.uint8) for plane in planes]
    return np.stack(columns, axis=1).ravel().view(f"u{len(planes)}")


def decode_chunks(chunks: pa.Table) -> Iterator[NgramArrays]:
    """Yield the decoded entries of each chunk, sorted by key."""
    for body in chunks["body"]:
        key_deltas, *columns = map(expand, pickle.loads(body.as_py()))
        yield [key_deltas.cumsum(dtype=np.uint64), *columns]


def merge_ngram_counts(entries: Sequence[NgramArrays]) -> NgramArrays:
    """Sum the entries' counts into one row per n-gram, sorted by key."""
    keys, *columns = map(np.concatenate, zip(*entries))
    return _sum_by_key(keys, columns[:2], columns[2:])


def _sum_by_key(
    keys: np.ndarray, attributes: Sequence[np.ndarray], measures: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Return the sorted distinct keys, their ``attributes`` (constant per key) and the sums of their ``measures``."""
    sort_indices = keys.argsort()
    sorted_keys = keys[sort_indices]
    offsets = np.append(
        np.flatnonzero(np.diff(sorted_keys, prepend=~sorted_keys[:1])), len(keys)
    )
    first_indices = sort_indices[offsets[:-1]]
    sums = (
        np.diff(sizes_to_offsets(column[sort_indices].astype(np.int64))[offsets])
        for column in measures
    )
    return [
        sorted_keys[offsets[:-1]],
        *(column[first_indices] for column in attributes),
        *sums,
    ]


def _emit_highest_order_ngrams(
    order: int,
    shards: int,
    num_rounds: int,
    round_index: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in (batch[rows] for batch in batches for rows in blocks(batch["text"])):
        words = Words(lowercase_and_pad(order, block["text"]))
        hashes = words.hashes()
        starts = np.flatnonzero(
            range_partition_ids(hashes[order - 2 :], num_rounds) == round_index
        )
        rows = words.bounds.searchsorted(starts, "right") - 1
        is_ngram = (starts + order <= words.bounds[rows + 1]) & (
            words.counts[rows] > order
        )
        starts, models = starts[is_ngram], block["model"].to_numpy()[rows[is_ngram]]
        yield _build_ngram_packets(
            [hashes[starts + position] for position in range(order)], models, shards
        )


def _aggregate_order(
    packets: DataFrame, ngram_size: int, shards: int, num_tasks: int
) -> DataFrame:
    """Aggregate one order's records into chunks and emit records for the next lower order. Existing chunks pass through."""

    def count_shard(shard_packets: pa.Table) -> pa.Table:
        *word_hashes, models, counts = _unpack_fields(
            shard_packets, _GRAMS, _ngram_dtype(ngram_size)
        )
        keys, *word_hashes, models, counts = _sum_by_key(
            ngram_keys(word_hashes, models), [*word_hashes, models], [counts]
        )
        context_keys, context_models, *context_stats = _unpack_fields(
            shard_packets, _CONTEXTS, _CONTEXT_DTYPE
        )
        ngram_zeros = np.zeros(len(keys), np.uint8)
        context_zeros = np.zeros(len(context_keys), np.uint8)
        ngrams = [
            keys,
            ngram_zeros + ngram_size,
            models,
            counts,
            *[ngram_zeros] * len(context_stats),
        ]
        body = _encode_chunk(
            ngram_size,
            merge_ngram_counts(
                [
                    ngrams,
                    [
                        context_keys,
                        context_zeros + ngram_size,
                        context_models,
                        context_zeros,
                        *context_stats,
                    ],
                ]
            ),
        )

        output_batches = [
            _build_packets(
                shard_packets["shard"][:1].to_numpy(), pa.array([body]), _PIECE
            )
        ]
        if ngram_size > 1:
            contexts = _sum_by_key(
                ngram_keys(word_hashes[:-1], models),
                [models],
                [counts, counts == 1, counts == 2, counts > 2],
            )
            output_batches.append(
                _build_record_packets(
                    contexts[0], contexts, _CONTEXT_DTYPE, shards, _CONTEXTS
                )
            )
            output_batches.append(_build_ngram_packets(word_hashes[1:], models, shards))
        prior_chunks = shard_packets.filter(pc.equal(shard_packets["kind"], _PIECE))
        output_batches.append(
            _build_packets(
                prior_chunks["shard"].to_numpy(),
                prior_chunks["body"].combine_chunks(),
                _PIECE,
            )
        )
        return pa.Table.from_batches(output_batches)

    return sharding.group_by_shard(packets, num_tasks).applyInArrow(
        count_shard, _PACKET_SCHEMA
    )


def _encode_chunk(ngram_size: int, ngrams: NgramArrays) -> bytes:
    keys, sizes, models, counts, totals, singletons, *other_stats = ngrams
    is_explicit = (totals > 1) | (
        keys == ngram_keys([Words(pa.array([BEGIN])).hashes()] * ngram_size, models)
    )
    stored_rows = np.flatnonzero(is_explicit | (counts > 0))
    keys, *columns = (
        values[stored_rows]
        for values in (
            keys,
            sizes,
            models,
            counts,
            totals * is_explicit,
            singletons * is_explicit,
            *other_stats,
        )
    )
    return pickle.dumps(
        [compress(column) for column in (np.diff(keys, prepend=np.uint64(0)), *columns)]
    )


def _ngram_dtype(ngram_size: int) -> np.dtype:
    return np.dtype(
        [
            *((f"word_{position}", "u8") for position in range(ngram_size)),
            ("model", "u2"),
            ("count", "u4"),
        ]
    )


def _build_ngram_packets(
    word_hashes: Sequence[np.ndarray], models: np.ndarray, shards: int
) -> pa.RecordBatch:
    keys, *fields = _sum_by_key(
        ngram_keys(word_hashes, models),
        [*word_hashes, models],
        [np.ones(len(models), bool)],
    )
    return _build_record_packets(
        keys, fields, _ngram_dtype(len(word_hashes)), shards, _GRAMS
    )


def _build_record_packets(
    keys: np.ndarray,
    fields: Sequence[np.ndarray],
    record_type: np.dtype,
    shards: int,
    kind: int,
) -> pa.RecordBatch:
    shard_ids = range_partition_ids(keys, shards).astype(np.min_scalar_type(shards))
    return _build_packets(
        *sharding.split_by_shard(np.rec.fromarrays(fields, record_type), shard_ids),
        kind,
    )


def _build_packets(shards: np.ndarray, bodies: pa.Array, kind: int) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "shard": shards,
            "kind": np.full(len(shards), kind),
            "body": bodies.cast(pa.binary()),
        }
    )


def _unpack_fields(
    packets: pa.Table, kind: int, record_type: np.dtype
) -> list[np.ndarray]:
    records = sharding.decode_records(
        packets["body"].filter(pc.equal(packets["kind"], kind)), record_type
    )[0]
    return [np.ascontiguousarray(records[name]) for name in record_type.names]
