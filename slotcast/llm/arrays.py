"""Utilities for representing texts, words and other ragged data as flat NumPy arrays.

A ragged array is a flat ``values`` array plus ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 0x20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to row offsets."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def row_numbers(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_row(offsets: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its row."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def row_counts(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` in each row."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode values, returning the codes and the distinct values in order of first occurrence."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy(), encoded.dictionary


def first_occurrence_mask(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each code from ``factorize``."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def distinct_per_row(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate hashes within each row and return them with the updated offsets."""
    is_first = first_occurrence_mask(
        factorize(hashes + row_numbers(offsets).view(np.uint64) * GOLDEN_RATIO_64)[0]
    )
    return hashes[is_first], offsets - sizes_to_offsets(row_counts(~is_first, offsets))


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow string or binary array into bytes and offsets. The array must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array with one value per row (zero-copy for contiguous input)."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    data = np.ascontiguousarray(values).view(np.uint8)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flat_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric Arrow list array into values and offsets. Null lists are treated as empty."""
    return lists.flatten().to_numpy(), sizes_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten texts into Unicode code points and offsets."""
    joined = flat_bytes(texts)[0].tobytes().decode()
    return np.frombuffer(joined.encode("utf-32-le"), "<i4"), sizes_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def window_coverage_mask(is_start: np.ndarray, window_size: int) -> np.ndarray:
    """Return a mask of the elements covered by a window of ``window_size`` starting wherever ``is_start`` is true."""
    cumulative_starts = np.cumsum(is_start, dtype=np.int32)
    return (
        cumulative_starts
        > np.concatenate([np.zeros(window_size, np.int32), cumulative_starts])[
            : len(cumulative_starts)
        ]
    )


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute an order-sensitive hash of the sliding window starting at each element, zero-padded at the end."""
    combined = hashes.copy()
    for shift in range(1, window_size):
        combined *= GOLDEN_RATIO_64
        combined[:-shift] += hashes[shift:]
    return mix64(combined)


class Words:
    """The words in a batch of texts, stored as byte ranges into a single buffer of space-terminated texts."""

    def __init__(self, texts: pa.Array) -> None:
        data, self.text_bounds = flat_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        self.data = np.concatenate([data, np.full(8, SPACE, np.uint8)])
        self.is_space = (self.data == SPACE) | (self.data - np.uint8(0x09) < 5)
        word_boundaries = np.flatnonzero(np.diff(self.is_space, prepend=True))
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(word_boundaries, self.text_bounds) // 2
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def begins_window(self, window_size: int) -> np.ndarray:
        """Return a mask of the words that start a full window of ``window_size`` words within one text."""
        is_last = np.zeros(len(self), bool)
        is_last[self.bounds[1:][self.counts > 0] - 1] = True
        return ~window_coverage_mask(is_last[::-1], window_size - 1)[::-1]

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word, in 8-byte chunks."""
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        hashes += lengths.view(np.uint64) * GOLDEN_RATIO_64

        long_word_idx = np.flatnonzero(lengths > 8)
        tail_offsets = sizes_to_offsets((lengths[long_word_idx] - 1) >> 3)
        word_idx = long_word_idx[row_numbers(tail_offsets)]
        byte_offsets = 8 * (positions_in_row(tail_offsets) + 1)
        tail_hashes = mix64(
            chunks[self.starts[word_idx] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
        )
        hashes[long_word_idx] += np.add.reduceat(
            mix64(tail_hashes + byte_offsets.view(np.uint64)), tail_offsets[:-1]
        )
        return hashes

    def single_spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes and offsets of all words, each including a single trailing space."""
        keep_mask = ~self.is_space
        keep_mask[self.ends] = True
        normalized = self.data[keep_mask]
        offsets = sizes_to_offsets(self.ends - self.starts + 1)
        normalized[offsets[1:] - 1] = SPACE
        return normalized, offsets
