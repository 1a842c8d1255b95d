"""Substring deduplication: remove passages seen earlier in the corpus, with a count-min sketch as a prefilter.

1. Each block of documents sketches its word windows. A corpus-wide sketch is too large to broadcast, so it is
   sharded by hash, and blocks send sparse entries of five bytes per window. Each shard merges the sketches and
   tells the blocks which windows are candidate duplicates. Counts are never underestimated.
2. Only the candidates are grouped, by a 128-bit BLAKE2 digest of their words, to find each first occurrence.
3. Words covered by later occurrences are removed.

Both passes pre-aggregate identical windows within a block, so a passage found in every document causes no shard skew.
"""

from collections.abc import Callable
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from slotcast.llm import sharding
from slotcast.llm.arrays import (
    GOLDEN_RATIO_64,
    Words,
    binary_array,
    sizes_to_offsets,
    window_coverage_mask,
    factorize,
    first_occurrence_mask,
    flat_bytes,
    list_array,
    mix64,
    row_counts,
    row_numbers,
    window_hashes,
)
from slotcast.llm.frames import (
    id_rank,
    map_texts,
    store,
    struct_array,
    sanitize_text,
    temp_column_name,
    with_struct_fields,
)

WINDOW_WORDS = 20
SKETCH_DEPTH = 3
CELLS_PER_WINDOW = 4

_SKETCH_ENTRY_DTYPE = np.dtype([("fingerprint", "<u4"), ("count", "u1")])
_OCCURRENCE_DTYPE = np.dtype([("digest", "V16"), ("rank", "<i8"), ("start", "<i4")])
# ``flags`` has one byte per word of the document, set where a flagged window starts.
_FLAGS_SCHEMA = "rank long, text_hash long, flags binary"
_RESULT_SCHEMA = "n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>, kept_text string"


def with_repeats_removed(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    text_bytes_per_shard: int = sharding.TEXT_BYTES_PER_SHARD,
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``removed_spans`` (as word positions) and the deduplicated ``kept_text``.

    A word and its trailing whitespace are removed if it lies in a window that also occurs earlier: in a smaller
    ``doc_id``, or at an earlier position under the same id. Windows are matched on the original text. Rows with the
    same id rank equally, so duplicate rows get the same result, and null ids rank last. Null text is treated as empty,
    and text shorter than a window is unchanged. ``docs`` is read four times and must not change between reads.
    """
    shards = sharding.shard_count(docs, text_bytes_per_shard)
    texts = docs.select(
        id_rank().alias("rank"),
        _text_hash().alias("text_hash"),
        sanitize_text().alias("text"),
    )

    candidates = _flag_windows(
        texts,
        shards,
        partial(_build_sketch_requests, window),
        _SKETCH_ENTRY_DTYPE,
        _is_candidate_duplicate,
    )
    candidate_texts = texts.join(candidates.hint("shuffle_hash"), ["rank", "text_hash"])
    duplicates = _flag_windows(
        candidate_texts,
        shards,
        partial(_build_digest_requests, window),
        _OCCURRENCE_DTYPE,
        _has_earlier_occurrence,
    )

    match_col = temp_column_name()
    join_condition = (id_rank() == col(f"{match_col}.rank")) & (
        _text_hash() == col(f"{match_col}.text_hash")
    )
    flagged_docs = docs.join(
        duplicates.select(struct("*").alias(match_col)).hint("shuffle_hash"),
        join_condition,
        "left",
    )
    flags = coalesce(col(f"{match_col}.flags"), lit(b""))
    return with_struct_fields(
        flagged_docs,
        map_texts(
            partial(_remove_flagged_spans, window),
            _RESULT_SCHEMA,
            sanitize_text(),
            flags,
        ),
    ).drop(match_col)


def count_min_estimates(
    fingerprints: np.ndarray, counts: np.ndarray, width_bits: int
) -> np.ndarray:
    """Merge sparse entries into one count-min sketch and estimate each entry's count. Never underestimates."""
    estimates = np.full(len(counts), np.iinfo(np.uint32).max, np.uint32)
    keys = mix64(fingerprints.astype(np.uint64))
    counts = counts.astype(np.uint32)
    for _ in range(SKETCH_DEPTH):
        keys *= GOLDEN_RATIO_64
        buckets = (keys >> 64 - width_bits).view(np.int64)
        sketch_row = np.zeros(1 << width_bits, np.uint32)
        np.add.at(sketch_row, buckets, counts)
        np.minimum(estimates, sketch_row[buckets], out=estimates)
    return estimates


def _text_hash() -> Column:
    """Hash the text to distinguish documents that share an id."""
    return xxhash64(sanitize_text())


def _flag_windows(
    texts: DataFrame,
    shards: int,
    build_requests: Callable,
    record_dtype: np.dtype,
    predicate: Callable,
) -> DataFrame:
    """Return the flags of each document with at least one window flagged by its own block or by a shard."""
    responses = sharding.process_requests(
        sharding.scatter_requests(texts, shards, build_requests),
        record_dtype,
        predicate,
    )
    flags_df = sharding.gather_responses(
        responses, np.dtype(bool), _merge_block_flags, _FLAGS_SCHEMA
    )
    return store(flags_df.dropDuplicates(["rank", "text_hash"]), "marked-windows")


def _build_block_context(
    block: pa.RecordBatch, words: Words, asked: np.ndarray, known: np.ndarray
) -> sharding.BlockContext:
    state = np.zeros(len(words), np.uint8)
    state[asked] = 1
    state[known] |= 2
    keys = {name: block[name].to_numpy() for name in ("rank", "text_hash")}
    return {"asked_and_known": state, "bounds": words.bounds, **keys}


def _merge_block_flags(responses: np.ndarray, note: sharding.BlockContext) -> pa.Table:
    flags = note["asked_and_known"] > 1
    flags[np.flatnonzero(note["asked_and_known"] & 1)[responses]] = True
    columns = {
        "rank": note["rank"],
        "text_hash": note["text_hash"],
        "flags": binary_array(flags, note["bounds"]),
    }
    return pa.table(columns).filter(row_counts(flags, note["bounds"]) > 0)


def _build_sketch_requests(
    window: int, block: pa.RecordBatch
) -> sharding.BlockRequests:
    words = Words(block["text"])
    starts = np.flatnonzero(words.begins_window(window))
    codes, uniques = factorize(window_hashes(words.hashes(), window)[starts])
    counts = np.bincount(codes)
    hashes = uniques.to_numpy()
    entries = np.empty(len(hashes), _SKETCH_ENTRY_DTYPE)
    entries["fingerprint"], entries["count"] = hashes >> 32, np.minimum(counts, 2)
    context = _build_block_context(
        block,
        words,
        asked=starts[first_occurrence_mask(codes)],
        known=starts[counts[codes] > 1],
    )
    return entries, hashes.astype(np.uint32), context


def _is_candidate_duplicate(entries: np.ndarray) -> np.ndarray:
    width_bits = (CELLS_PER_WINDOW * len(entries)).bit_length()
    return count_min_estimates(entries["fingerprint"], entries["count"], width_bits) > 1


def _build_digest_requests(
    window: int, block: pa.RecordBatch
) -> sharding.BlockRequests:
    words = Words(block["text"])
    starts = np.flatnonzero(flat_bytes(block["flags"])[0])
    normalized, offsets = words.single_spaced()
    normalized = normalized.tobytes()
    digests = bytearray()
    for start, end in zip(
        memoryview(offsets[starts]), memoryview(offsets[starts + window])
    ):
        digests += blake2b(normalized[start:end], digest_size=16).digest()

    row_indices = row_numbers(words.bounds)[starts]
    occurrences = np.empty(len(starts), _OCCURRENCE_DTYPE)
    occurrences["digest"] = np.frombuffer(digests, "V16")
    occurrences["rank"], occurrences["start"] = (
        block["rank"].to_numpy()[row_indices],
        starts - words.bounds[row_indices],
    )
    is_duplicate = _has_earlier_occurrence(occurrences)
    context = _build_block_context(
        block, words, asked=starts[~is_duplicate], known=starts[is_duplicate]
    )
    return (
        occurrences[~is_duplicate],
        np.frombuffer(digests, "<u4")[::4][~is_duplicate],
        context,
    )


def _has_earlier_occurrence(found: np.ndarray) -> np.ndarray:
    """Flag occurrences whose digest also appears at a smaller rank, or at the same rank with an earlier start."""
    group_ids, uniques = factorize(
        binary_array(found["digest"], np.arange(len(found) + 1))
    )
    is_first = np.ones(len(found), bool)
    for field in ("rank", "start"):
        values = found[field].astype(np.int64)
        group_min = np.full(len(uniques), np.iinfo(np.int64).max)
        np.minimum.at(group_min, group_ids[is_first], values[is_first])
        is_first &= values == group_min[group_ids]
    return ~is_first


def _remove_flagged_spans(
    window: int, texts: pa.Array, flags: pa.Array
) -> pa.StructArray:
    words = Words(texts)
    flag_values, flag_offsets = flat_bytes(flags)
    is_start = np.zeros(len(words), bool)
    is_start[np.repeat(np.diff(flag_offsets) > 0, words.counts)] = flag_values
    removed = np.flatnonzero(window_coverage_mask(is_start, window))

    row_indices = np.searchsorted(words.bounds, removed, side="right") - 1
    # Adding the row index prevents a span at the end of one text from merging with a span at the start of the next.
    first_indices = np.flatnonzero(np.diff(removed + row_indices, prepend=-2) > 1)
    starts = removed[first_indices]
    row_indices = row_indices[first_indices]
    sizes = np.diff(first_indices, append=len(removed))
    spans = struct_array(
        start=starts - words.bounds[row_indices],
        end=starts + sizes - words.bounds[row_indices],
    )

    keep_mask = np.ones(words.text_bounds[-1], bool)
    keep_mask[words.text_bounds[1:] - 1] = False
    next_starts = np.append(words.starts, len(keep_mask))[starts + sizes]
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(next_starts, words.text_bounds[row_indices + 1] - 1)
    for start, end in zip(byte_starts.tolist(), byte_ends.tolist()):
        keep_mask[start:end] = False
    output_sizes = (
        np.diff(words.text_bounds)
        - 1
        - np.bincount(row_indices, byte_ends - byte_starts, len(texts)).astype(np.int64)
    )

    return struct_array(
        n_words=words.counts,
        n_removed=np.diff(np.searchsorted(removed, words.bounds)),
        removed_spans=list_array(
            spans, np.searchsorted(row_indices, np.arange(len(texts) + 1))
        ),
        kept_text=binary_array(
            words.data[: len(keep_mask)][keep_mask], sizes_to_offsets(output_sizes)
        ).view(pa.string()),
    )
