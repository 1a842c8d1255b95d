"""Word shingling and MinHash LSH bucketing, using one-permutation hashing with optimal densification.

See Li, Owen and Zhang (2012) and Shrivastava (2017). Each shingle is hashed once, regardless of signature length.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slotcast.llm.arrays import (
    GOLDEN_RATIO_64,
    Words,
    sizes_to_offsets,
    distinct_per_row,
    list_array,
    mix64,
    row_numbers,
    window_hashes,
)
from slotcast.llm.frames import struct_array

_EMPTY_HASH = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class MinHasher:
    """Computes MinHash signatures and LSH buckets for texts.

    Two texts with Jaccard similarity ``s`` share a bucket with probability about ``1 - (1 - s ** band_rows) ** bands``.
    With the defaults, the false negative rate is 1 in 200,000 at a similarity of 0.8, and 1 in 150 million at 0.85.
    """

    shingle_words: int = 5
    bands: int = 40
    band_rows: int = 6

    def shingle_set(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the word shingles of ASCII-lowercased UTF-8 text. Non-empty short texts yield a single shingle."""
        words = text.lower().split()
        return set(
            zip(
                *(words[start:] for start in range(min(self.shingle_words, len(words))))
            )
        )

    def shingle_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash for every shingle in each text's ``shingle_set``, along with the row offsets."""
        words = Words(pc.ascii_lower(texts))
        word_hashes = words.hashes()
        hashes = window_hashes(word_hashes, self.shingle_words)
        is_start = words.begins_window(self.shingle_words)
        for width in range(1, self.shingle_words):
            text_starts = words.bounds[:-1][words.counts == width]
            hashes[text_starts] = window_hashes(
                word_hashes[(text_starts[:, None] + np.arange(width)).ravel()], width
            )[::width]
            is_start[text_starts] = True
        starts = np.flatnonzero(is_start)
        return distinct_per_row(hashes[starts], np.searchsorted(starts, words.bounds))

    def signatures(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each row's minimum hash per equal-width bin of the hash range. Rows must be non-empty."""
        num_bins = self.bands * self.band_rows
        min_hashes = np.full((len(offsets) - 1) * num_bins, _EMPTY_HASH, np.uint64)
        np.minimum.at(
            min_hashes,
            row_numbers(offsets) * num_bins
            + ((hashes >> 32) * num_bins >> 32).view(np.int64),
            hashes,
        )

        # Densify: each empty bin copies the first filled bin in its random probe sequence, which all texts share.
        is_filled = min_hashes != _EMPTY_HASH
        empty_indices = np.flatnonzero(~is_filled)
        bin_ids = empty_indices % num_bins
        for attempt in count(1):
            if not len(empty_indices):
                return min_hashes.reshape(-1, num_bins)
            probes = (
                mix64(
                    np.arange(
                        attempt * num_bins, (attempt + 1) * num_bins, dtype=np.uint64
                    )
                )
                % num_bins
            ).view(np.int64)
            source_indices = empty_indices - bin_ids + probes[bin_ids]
            found = is_filled[source_indices]
            min_hashes[empty_indices[found]] = min_hashes[source_indices[found]]
            empty_indices = empty_indices[~found]
            bin_ids = bin_ids[~found]

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle count and one LSH bucket per band. Texts without words get no buckets."""
        hashes, offsets = self.shingle_hashes(texts)
        sizes = np.diff(offsets)
        bands = self.signatures(hashes, np.unique(offsets)).reshape(
            -1, self.bands, self.band_rows
        )
        buckets = np.arange(self.bands, dtype=np.uint64) * GOLDEN_RATIO_64
        for row in range(self.band_rows):
            buckets = mix64(buckets + bands[:, :, row])
        bucket_offsets = sizes_to_offsets((sizes > 0) * self.bands)
        return struct_array(
            size=sizes,
            buckets=list_array(buckets.ravel().view(np.int64), bucket_offsets),
        )
